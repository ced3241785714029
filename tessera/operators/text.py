"""Term ranking and inverted indexes over articles ``(line_no, title, text)``.

The text is tokenised once per article: ``array_intersect`` of the article's
space-separated tokens with the term list gives the distinct terms the article
mentions, so every ranking is one scan and one small aggregate over at most
``len(terms)`` keys, partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import code_points, mentions, space_tokens
from tessera.operators.ranking import small_position

# The programming languages ranked by default, in the order that breaks ties.
LANGUAGES = [
    "JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
    "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy",
]


def _distinct(terms: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(terms))


def filter_mentions(articles: DataFrame, term: str) -> DataFrame:
    """Articles whose text has a token exactly equal to ``term``."""
    return articles.where(mentions("text", term))


def count_term_documents(articles: DataFrame, term: str) -> DataFrame:
    """One row: ``term`` and the number of articles mentioning it (0 if none)."""
    return filter_mentions(articles, term).agg(F.count(F.lit(1)).alias("n_articles")).select(
        F.lit(term).alias("term"), "n_articles"
    )


def mentioned_terms(articles: DataFrame, terms: Sequence[str]) -> DataFrame:
    """The inverted index in long form: one ``(term, line_no)`` per mention.

    Each pair appears once however often the term occurs in the text.
    """
    listed = F.array(*[F.lit(t) for t in _distinct(terms)])
    return articles.select(
        F.explode(F.array_intersect(space_tokens("text"), listed)).alias("term"), "line_no"
    )


def term_postings(articles: DataFrame, terms: Sequence[str]) -> DataFrame:
    """``(term, line_no, n_tokens)``: how many tokens of each article equal each term.

    An article is one row, so its matching tokens are counted in place and
    nothing is shuffled.
    """
    hits = articles.select("line_no", F.filter(space_tokens("text"), lambda t: t.isin(_distinct(terms))).alias("hits"))
    found = hits.select("line_no", "hits", F.explode(F.array_distinct("hits")).alias("term"))
    return found.select("term", "line_no", F.size(F.filter("hits", lambda t: t == F.col("term"))).cast("bigint").alias("n_tokens"))


def term_counts(index: DataFrame) -> DataFrame:
    """``(term, n_articles)`` from a long-form index, counting distinct articles."""
    return index.groupBy("term").agg(F.countDistinct("line_no").alias("n_articles"))


def rank_terms(articles: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Every listed term with its article count, zeros kept.

    ``position`` orders by count descending, ties in term-list order.
    """
    spark = articles.sparkSession
    listed = _distinct(terms)
    counts = mentioned_terms(articles, listed).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_articles")
    )
    # The term list is a parameter: its size is bounded by the caller.
    term_table = spark.createDataFrame(
        [(t, i) for i, t in enumerate(listed)], "term string, term_order int"
    )
    ranked = term_table.join(F.broadcast(counts), "term", "left").select(
        "term", F.coalesce("n_articles", F.lit(0)).cast("bigint").alias("n_articles"), "term_order"
    )
    return small_position(ranked, F.desc("n_articles"), F.asc("term_order")).select(
        "term", "n_articles", F.col("position").cast("int")
    )


def rank_index(index: DataFrame) -> DataFrame:
    """Terms of a long-form index ranked by distinct articles, ties by term."""
    return small_position(term_counts(index), F.desc("n_articles"), F.asc("term")).select(
        "term", "n_articles", F.col("position").cast("int")
    )


def rank_matched_terms(articles: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Listed terms with at least one mention, ranked in one pass over the text."""
    counts = mentioned_terms(articles, terms).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_articles")
    )
    return small_position(counts, F.desc("n_articles"), F.asc("term")).select(
        "term", "n_articles", F.col("position").cast("int")
    )


def char_frequencies(articles: DataFrame) -> DataFrame:
    """``(ch, n, position)``: occurrences of every code point, rarest first.

    The histogram is combined map-side, so the shuffle carries at most one row
    per distinct character and partition; its size is bounded by the alphabet.
    """
    counts = (
        articles.select(F.explode(code_points("text")).alias("ch"))
        .where(F.col("ch") != "")
        .groupBy("ch")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return small_position(counts, F.asc("n"), F.asc("ch")).select(
        "ch", "n", F.col("position").cast("int")
    )
