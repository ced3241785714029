"""Word-list jobs: anagram classes, anagram lookups and spellable words.

Words are matched by letter signature (an equi-join key).  Containment of a
word in a phrase is decomposed per letter: each (word, letter, count) row
joins the phrases holding that letter at least as often, and a word fits a
phrase when all of its distinct letters matched.  Phrases are a parameter
list, so their side of that join is small and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.letters import letter_counts, lowered_code_points, signature

DEFAULT_PHRASES = ["solka terminvan", "bel orra tis"]


def read_words(lexicon: DataFrame) -> DataFrame:
    """Non-null, non-empty words, untrimmed, repeats kept."""
    return lexicon.where(F.col("word").isNotNull() & (F.col("word") != "")).select("word")


def anagram_classes(words: DataFrame) -> DataFrame:
    """``(signature, words, n_words)``: distinct words per signature, sorted."""
    return (
        words.select("word").distinct()
        .groupBy(signature("word").alias("signature"))
        .agg(F.array_sort(F.collect_list("word")).alias("words"))
        .select("signature", "words", F.size("words").alias("n_words"))
    )


def anagram_lookup(words: DataFrame, probes: DataFrame | None = None) -> DataFrame:
    """``(probe, word)`` for every dictionary word sharing the probe's signature."""
    dictionary = words.select("word").distinct().withColumn("signature", signature("word"))
    if probes is None:
        probe_rows = dictionary.select(F.col("word").alias("probe"), "signature")
    else:
        probe_rows = probes.select(F.col("probe")).distinct().withColumn("signature", signature("probe"))
    return probe_rows.join(dictionary, "signature").select("probe", "word")


def _phrase_letters(phrases: DataFrame) -> DataFrame:
    """``(phrase, ch, n)`` per distinct letter of each phrase, spaces removed."""
    chars = lowered_code_points(F.regexp_replace("phrase", " ", ""))
    return phrases.select("phrase", F.explode(letter_counts(chars)).alias("ch", "n"))


def spellable_words(words: DataFrame, phrases: Sequence[str] = tuple(DEFAULT_PHRASES)) -> DataFrame:
    """``(phrase, word, remainder)`` for words spellable from each phrase's letters.

    ``remainder`` is the phrase's letters minus the word's, sorted and joined.
    """
    spark = words.sparkSession
    phrase_df = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    plet = _phrase_letters(phrase_df)
    dictionary = words.select("word").distinct().withColumn("_chars", lowered_code_points("word"))
    wlet = dictionary.select(
        "word", F.size(F.array_distinct("_chars")).alias("_distinct"),
        F.explode(letter_counts(F.col("_chars"))).alias("ch", "n"),
    )
    fits = (
        wlet.join(F.broadcast(plet.withColumnRenamed("n", "pn")), "ch")
        .where(F.col("n") <= F.col("pn"))
        .groupBy("phrase", "word", "_distinct")
        .agg(F.count(F.lit(1)).alias("_matched"))
        .where(F.col("_matched") == F.col("_distinct"))
        .select("phrase", "word")
    )
    phrase_counts = plet.groupBy("phrase").agg(F.map_from_entries(F.collect_list(F.struct("ch", "n"))).alias("_pm"))
    word_counts = dictionary.select("word", letter_counts(F.col("_chars")).alias("_wm"))
    left = F.map_zip_with(
        "_pm", "_wm", lambda k, a, b: a - F.coalesce(b, F.lit(0))
    )
    remainder = F.array_join(
        F.flatten(
            F.transform(
                F.array_sort(F.map_keys(F.col("_left"))),
                lambda c: F.array_repeat(c, F.element_at(F.col("_left"), c)),
            )
        ),
        "",
    )
    return (
        fits.join(F.broadcast(phrase_counts), "phrase")
        .join(word_counts, "word")
        .withColumn("_left", left)
        .select("phrase", "word", remainder.alias("remainder"))
    )


def _counts_to_sorted(m) -> F.Column:
    """A ``map<string,int>`` of letter counts as its letters sorted and joined."""
    return F.array_join(
        F.flatten(F.transform(F.array_sort(F.map_keys(m)), lambda c: F.array_repeat(c, F.element_at(m, c)))), ""
    )


def _minus(state: str, sig: str) -> F.Column:
    """The sorted letters of ``state`` less those of ``sig`` (``sig`` fits)."""
    sm = letter_counts(F.filter(F.split(F.col(state), ""), lambda c: c != ""))
    wm = letter_counts(F.filter(F.split(F.col(sig), ""), lambda c: c != ""))
    left = F.map_filter(F.map_zip_with(sm, wm, lambda k, a, b: a - F.coalesce(b, F.lit(0))), lambda k, v: v > 0)
    return _counts_to_sorted(left)


def sentence_anagrams(words: DataFrame, phrases: Sequence[str] = tuple(DEFAULT_PHRASES)) -> DataFrame:
    """``(phrase, words)``: every ordered word list whose letters are exactly the phrase's.

    States are the letter multisets still to spell, as sorted strings.  The
    search first maps which states are reachable (a containment join per
    level, on (phrase, letter), against the classes of words that fit the
    phrase), then keeps only states that can still reach the empty multiset,
    and finally expands sequences along those states, one word per level, so
    every partial sequence it builds completes.  Levels are checkpointed.
    """
    spark = words.sparkSession
    uniq = list(dict.fromkeys(phrases))
    phrase_df = spark.createDataFrame([(p,) for p in uniq], "phrase string").withColumn(
        "full", F.array_join(F.array_sort(lowered_code_points(F.regexp_replace("phrase", " ", ""))), "")
    )
    fitting = spellable_words(words, uniq).select("phrase", "word", signature("word").alias("sig"))
    classes = fitting.select("phrase", "sig").distinct()
    class_letters = classes.select(
        "phrase", "sig",
        F.size(F.array_distinct(F.filter(F.split("sig", ""), lambda c: c != ""))).alias("_nd"),
        F.explode(letter_counts(F.filter(F.split("sig", ""), lambda c: c != ""))).alias("ch", "wn"),
    ).checkpoint(eager=True)

    # 1. States reachable from each phrase, and the word-class edges between them.
    frontier = phrase_df.select("phrase", F.col("full").alias("state")).where(F.col("state") != "")
    seen = frontier
    edges = []
    while True:  # every word uses up a letter
        if frontier.isEmpty():
            break
        letters = frontier.select(
            "phrase", "state", F.explode(letter_counts(F.split("state", ""))).alias("ch", "sn")
        )
        step = (
            letters.join(class_letters, ["phrase", "ch"])
            .where(F.col("wn") <= F.col("sn"))
            .groupBy("phrase", "state", "sig", "_nd")
            .agg(F.count(F.lit(1)).alias("_m"))
            .where(F.col("_m") == F.col("_nd"))
            .select("phrase", "state", "sig", _minus("state", "sig").alias("next"))
            .checkpoint(eager=True)
        )
        edges.append(step)
        frontier = (
            step.select("phrase", F.col("next").alias("state")).where(F.col("state") != "").distinct()
            .join(seen, ["phrase", "state"], "left_anti").checkpoint(eager=True)
        )
        seen = seen.unionByName(frontier).checkpoint(eager=True)
    if not edges:
        graph = spark.createDataFrame([], "phrase string, state string, sig string, next string")
    else:
        graph = edges[0]
        for e in edges[1:]:
            graph = graph.unionByName(e)
        graph = graph.distinct().checkpoint(eager=True)

    # 2. States that can still be spelled out completely.
    alive = phrase_df.select("phrase", F.lit("").alias("state"))
    while True:
        grown = (
            graph.join(alive.select("phrase", F.col("state").alias("next")), ["phrase", "next"], "left_semi")
            .select("phrase", "state").unionByName(alive).distinct().checkpoint(eager=True)
        )
        if grown.count() == alive.count():
            break
        alive = grown
    live = graph.join(alive.select("phrase", F.col("state").alias("next")), ["phrase", "next"], "left_semi")
    live_words = live.join(fitting, ["phrase", "sig"]).select("phrase", "state", "next", "word").checkpoint(eager=True)

    # 3. Expand sequences along live edges only.
    done = phrase_df.where(F.col("full") == "").select("phrase", F.array().cast("array<string>").alias("words"))
    partial = phrase_df.where(F.col("full") != "").select(
        "phrase", F.col("full").alias("state"), F.array().cast("array<string>").alias("words")
    )
    while True:
        if partial.isEmpty():
            break
        grown = (
            partial.join(live_words, ["phrase", "state"])
            .select("phrase", F.col("next").alias("state"), F.concat("words", F.array("word")).alias("words"))
            .checkpoint(eager=True)
        )
        done = done.unionByName(grown.where(F.col("state") == "").select("phrase", "words"))
        partial = grown.where(F.col("state") != "")
    return done
