"""The token index and ranked answers from it."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.operators import search
from tessera.plans import text as plans
from tests.oracle import assert_same


def _answers(spark, texts, queries):
    articles = spark.createDataFrame(list(enumerate(texts, 1)), "line_no bigint, text string")
    rows = search.search(search.token_index(articles), search.index_totals(articles), queries).collect()
    return {(r.query, r.line_no): (r.score, r.position) for r in rows}


def test_scores_by_hand(spark):
    texts = ["a  b a", "b", "", "B b, c"]  # seven tokens in four articles; only exact tokens match
    got = _answers(spark, texts, ["a b", "b a a", "missing", "", " "])
    rarity = lambda n: math.log(1 + (4 - n + 0.5) / (n + 0.5))
    part = lambda f, length: 2.2 * f / (f + 0.3 + 0.9 * length / (7 / 4))
    want = {1: rarity(1) * part(2, 3) + rarity(2) * part(1, 3), 2: rarity(2) * part(1, 1)}
    assert set(got) == {(q, n) for q in ("a b", "b a a") for n in (1, 2)}
    for (_, line_no), (score, position) in got.items():
        assert math.isclose(score, want[line_no]) and position == line_no


def test_no_articles_and_no_queries(spark):
    assert _answers(spark, [], ["a"]) == {}
    assert _answers(spark, ["a"], []) == {}


def test_against_sql(spark, sf_mid):
    found = plans.search_articles(spark, sf_mid).checkpoint()
    assert_same(found.drop("position"), plans.SEARCH_ARTICLES_SQL, sf_mid)
    for query in plans.DEFAULT_SEARCHES:
        rows = found.where(F.col("query") == query).orderBy("position").collect()
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
