"""Article parsing, mentions, rankings and indexes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import text
from tessera.operators.coding import huffman_code_lengths
from tessera.plans import text as plans
from tessera.sources.articles import parse_articles
from tests.oracle import assert_same


def _articles(spark, texts):
    rows = [(i + 1, f"doc-{i}", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_no bigint, title string, text string")


def test_parse_layout(spark):
    good = "<page> <title>Title</title><text>body text</text>  </page>"
    rows = [
        (1, good),
        (2, "<page> <title></title><text>x</text>  </page>"),  # empty title is valid
        (3, "no separator at all"),
        (4, "<page> <title>cut</title><text>sho"),  # cut short
        (5, None),
        (6, "<page></title><text>early separator, long enough here to pass"),
    ]
    lines = spark.createDataFrame(rows, "line_no bigint, line string")
    checked = parse_articles(lines)
    got = {r.line_no: (r.title, r.text) for r in checked.valid.collect()}
    assert got == {1: ("Title", "body text"), 2: ("", "x")}
    assert sorted(r.line_no for r in checked.rejected.collect()) == [3, 4, 5, 6]


def test_mention_is_exact_space_token(spark):
    df = _articles(spark, ["Go Go", "Go,", "go", "Gopher", "a\tGo"])
    assert text.count_term_documents(df, "Go").first().n_articles == 1


def test_rank_keeps_zeros_and_list_order(spark):
    df = _articles(spark, ["X Y", "X", "nothing"])
    got = [tuple(r) for r in text.rank_terms(df, ["Z", "Y", "X"]).orderBy("position").collect()]
    assert got == [("X", 2, 1), ("Y", 1, 2), ("Z", 0, 3)]


def test_rankings_agree(spark):
    df = _articles(spark, ["a b c", "a b", "a", "d d d", "e"])
    terms = ["a", "b", "c", "d", "e", "f"]
    matched = {tuple(r) for r in text.rank_matched_terms(df, terms).collect()}
    from_index = {tuple(r) for r in text.rank_index(text.mentioned_terms(df, terms)).collect()}
    assert matched == from_index
    assert ("a", 3, 1) in matched and all(r[0] != "f" for r in matched)


def test_term_postings_counts_tokens(spark):
    df = _articles(spark, ["Java Java Scala", "Java,", "Scala"])
    got = {tuple(r) for r in text.term_postings(df, ["Java", "Scala"]).collect()}
    assert got == {("Java", 1, 2), ("Scala", 1, 1), ("Scala", 3, 1)}


def test_char_frequencies_counts_code_points(spark):
    df = _articles(spark, ["ttexxx", "", "\U0001F600"])
    got = [tuple(r) for r in text.char_frequencies(df).orderBy("position").collect()]
    assert got == [("e", 1, 1), ("\U0001F600", 1, 2), ("t", 2, 3), ("x", 3, 4)]


def test_huffman_is_optimal_and_prefix_free():
    freqs = [("a", 45), ("b", 13), ("c", 12), ("d", 16), ("e", 9), ("f", 5)]
    codes = huffman_code_lengths(freqs)
    assert sum(n * len(codes[s]) for s, n in freqs) == 224
    values = list(codes.values())
    assert not any(a != b and b.startswith(a) for a in values for b in values)
    assert huffman_code_lengths([("z", 3)]) == {"z": "0"}


@pytest.mark.parametrize(
    "job, sql",
    [
        (plans.read_articles, plans.READ_ARTICLES_SQL),
        (plans.mention_filter, plans.MENTION_FILTER_SQL),
        (plans.term_document_count, plans.TERM_DOCUMENT_COUNT_SQL),
        (plans.term_postings, plans.TERM_POSTINGS_SQL),
        (plans.language_index, plans.LANGUAGE_INDEX_SQL),
        (plans.language_ranking, plans.LANGUAGE_RANKING_SQL),
        (plans.ranking_matched_terms, plans.RANKING_MATCHED_TERMS_SQL),
        (plans.char_frequencies, plans.CHAR_FREQUENCIES_SQL),
    ],
)
def test_against_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sql, sf_mid)


def test_prefix_code_laws(spark, sf_small):
    rows = plans.prefix_code(spark, sf_small).collect()
    codes = [r.code for r in rows]
    assert all(set(c) <= {"0", "1"} and c for c in codes)
    assert not any(a != b and b.startswith(a) for a in codes for b in codes)
    total = {r.total_bits for r in rows}
    assert len(total) == 1 and total.pop() == sum(r.n * len(r.code) for r in rows)


def test_ranking_from_index_equals_matched(spark, sf_mid):
    a = {tuple(r) for r in plans.ranking_from_index(spark, sf_mid).collect()}
    b = {tuple(r) for r in plans.ranking_matched_terms(spark, sf_mid).collect()}
    assert a == b


def test_odd_tables_parse(spark, odd_dir):
    checked = plans.articles(spark, odd_dir)
    n_in = spark.read.parquet(f"{odd_dir}/articles.parquet").count()
    assert checked.valid.count() + checked.rejected.count() == n_in
    assert checked.valid.where(F.col("text").isNull()).count() == 0
