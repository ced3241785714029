"""Set algebra and word-list jobs."""

from __future__ import annotations

import pytest

from tessera.functions.letters import signature
from tessera.operators import lexicon as lex
from tessera.operators import sets as ops
from tessera.plans import lexicon as lex_plans
from tessera.plans import sets as plans
from tests.oracle import assert_same

SETS = "set_name string, k bigint"


def test_union_and_quantifiers(spark):
    df = spark.createDataFrame([("s", 1), ("t", 2), ("e", None), ("s", -4), ("s", 1)], SETS)
    assert sorted(r.k for r in ops.set_union(df, "s", "t").collect()) == [-4, 1, 2]
    got = {r.set_name: (r.all_match, r.any_match) for r in ops.set_quantifiers(df).collect()}
    assert got == {"s": (False, True), "t": (True, True), "e": (True, False)}
    assert sorted(r.value for r in ops.set_map(df, "s").collect()) == [-4, 1]
    small = [tuple(r) for r in ops.smallest_k(df, 3).orderBy("position").collect()]
    assert small == [(1, -4), (2, 1), (3, 1)]


def test_signatures(spark):
    df = spark.createDataFrame([("Mora",), ("roam",), ("Amor-",), ("Robert",)], "word string")
    assert [r.s for r in df.select(signature("word").alias("s")).collect()] == ["amor", "amor", "-amor", "beorrt"]


def test_anagrams(spark):
    words = spark.createDataFrame([(w,) for w in ["ate", "eat", "tea", "married", "admirer",
                                                  "parley", "pearly", "player", "replay"]], "word string")
    classes = {r.signature: r.n_words for r in lex.anagram_classes(words).collect()}
    assert classes["aet"] == 3
    probes = spark.createDataFrame([("married",), ("player",)], "probe string")
    got = {(r.probe, r.word) for r in lex.anagram_lookup(words, probes).collect()}
    assert {w for p, w in got if p == "married"} == {"married", "admirer"}
    assert {w for p, w in got if p == "player"} == {"parley", "pearly", "player", "replay"}


def test_spellable_remainder(spark):
    words = spark.createDataFrame([("r",), ("lard",), ("lards",), ("Dal",)], "word string")
    got = {(r.phrase, r.word): r.remainder for r in lex.spellable_words(words, ["lard"]).collect()}
    assert got == {("lard", "r"): "adl", ("lard", "lard"): "", ("lard", "Dal"): "r"}


@pytest.mark.parametrize("job, sql", [
    (plans.set_union, plans.SET_UNION_SQL),
    (plans.set_intersect, plans.SET_INTERSECT_SQL),
    (plans.set_diff, plans.SET_DIFF_SQL),
    (plans.set_quantifiers, plans.SET_QUANTIFIERS_SQL),
    (plans.set_map, plans.SET_MAP_SQL),
    (plans.smallest_k, plans.SMALLEST_K_SQL),
    (lex_plans.read_word_list, lex_plans.READ_WORD_LIST_SQL),
    (lex_plans.anagram_classes, lex_plans.ANAGRAM_CLASSES_SQL),
    (lex_plans.anagram_lookup, lex_plans.ANAGRAM_LOOKUP_SQL),
    (lex_plans.spellable_words, lex_plans.SPELLABLE_WORDS_SQL),
])
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_against_sql(spark, request, where, job, sql):
    tables = request.getfixturevalue(where)
    assert_same(job(spark, tables), sql, tables)


def _brute_anagrams(words, phrase):
    from collections import Counter
    target = Counter(phrase.replace(" ", "").lower())
    dictionary = sorted(set(words))
    out = []

    def go(left, acc):
        if not left:
            out.append(tuple(acc))
            return
        for w in dictionary:
            c = Counter(ch.lower() for ch in w)
            if c and all(left[k] >= v for k, v in c.items()):
                go(left - c, acc + [w])

    go(target, [])
    return sorted(out)


def test_sentence_anagrams_brute_force(spark):
    vocab = ["a", "ab", "ba", "Ba", "b", "abc", "c", "cab", "x y", "zz"]
    words = spark.createDataFrame([(w,) for w in vocab], "word string")
    got = lex.sentence_anagrams(words, ["ab c", "zzz", " "]).collect()
    by_phrase = {}
    for r in got:
        by_phrase.setdefault(r.phrase, []).append(tuple(r.words))
    assert sorted(by_phrase["ab c"]) == _brute_anagrams(vocab, "ab c")
    assert "zzz" not in by_phrase
    assert by_phrase[" "] == [()]


def test_sentence_anagrams_on_table(spark, sf_small):
    rows = lex_plans.sentence_anagrams(spark, sf_small).collect()
    vocab = [r.word for r in lex_plans.read_word_list(spark, sf_small).collect()]
    for phrase in lex.DEFAULT_PHRASES:
        got = sorted(tuple(r.words) for r in rows if r.phrase == phrase)
        assert got == _brute_anagrams(vocab, phrase)
