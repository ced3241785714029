"""Feed parsing and post-set operators."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tessera.operators import posts as ops
from tessera.plans import posts as plans
from tessera.sources.feeds import parse_feed_posts
from tests.oracle import assert_same

POST = "seq bigint, author string, text string, retweets int"


def test_parse_variants(spark):
    # Records made up for the test: valid forms, and the broken ones a feed may send.
    rows = [
        (1, "f1", '{"user": "u", "text": "a \\"quoted\\" \\ud83d\\ude00", "retweets": 51.0}'),
        (2, "f1", '{"text": "b", "retweet_count": "7.9"}'),
        (3, "f1", '{"text": "c", "retweets": null, "retweet_count": 3}'),
        (4, "f1", '{"text": "d", "retweets": -2.5}'),
        (5, "f1", '{"text": "trunc'),
        (6, "f1", '{"text": 5, "retweets": 1}'),
        (7, "f1", '{"retweets": 1}'),
        (8, "f1", '[1, 2]'),
        (9, "f1", '{"text": "e", "retweets": "many"}'),
    ]
    checked = parse_feed_posts(spark.createDataFrame(rows, "record_id bigint, feed string, payload string"))
    got = {r.seq: (r.text, r.retweets) for r in checked.valid.collect()}
    assert got == {1: ('a "quoted" \U0001F600', 51), 2: ("b", 7), 4: ("d", -2)}
    assert sorted(r.record_id for r in checked.rejected.collect()) == [3, 5, 6, 7, 8, 9]


def test_share_counts_of_all_kinds(spark):
    # Counts made up for the test, as a feed may send them.
    counts = {"51.0": 51, "-0.5": 0, "2147483647.9": 2147483647, "2147483648": None, "1e3": 1000, "1e999": None, "true": None, "{}": None, "[1]": None,
              '""': None, '" +7.9 "': 7, '"7\\n"': 7, '"7\\u0085"': None, '"7d"': None, '"NaN"': None, '".5"': 0, '"0x10"': None}
    rows = [(i, None, f'{{"text": "", "retweets": {count}, "retweet_count": 4}}') for i, count in enumerate(counts)]
    rows += [(99, "f", None), (99, "f", ""), (99, "f", '{"text": "a", "retweets": 1} {}'), (99, "f", '{"text": "a", "retweets": 1}, 2')]
    checked = parse_feed_posts(spark.createDataFrame(rows, "record_id bigint, feed string, payload string"))
    assert {r.seq: r.retweets for r in checked.valid.collect()} == {i: n for i, n in enumerate(counts.values()) if n is not None}
    assert sorted({(r.record_id, r.reason) for r in checked.rejected.collect() if r.record_id == 99}) == [(99, "not one JSON value")]


def test_filters_parse_a_payload_few_times(spark):
    checked = parse_feed_posts(spark.createDataFrame([(1, "f", "{}")], "record_id bigint, feed string, payload string").repartition(2))
    for rows in checked:
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert 0 < plan.count("parseJson") <= 8


def test_union_left_wins(spark):
    rows = [(1, "a", "same", 1), (2, "b", "same", 9), (3, "b", "other", 2)]
    df = spark.createDataFrame(rows, POST)
    got = {r.text: (r.author, r.retweets) for r in ops.union_feeds(df, ["a", "b"]).collect()}
    assert got == {"same": ("a", 1), "other": ("b", 2)}
    got = {r.text: r.author for r in ops.union_feeds(df, ["b", "a"]).collect()}
    assert got["same"] == "b"


def test_ranking_and_top(spark):
    rows = [(1, "a", "t1", 20), (2, "b", "t2", 20), (3, "c", "t3", 7), (4, "d", "t4", 9)]
    df = spark.createDataFrame(rows, POST)
    ranked = [(r.position, r.text) for r in ops.posts_by_score(ops.union_feeds(df)).orderBy("position").collect()]
    assert ranked == [(1, "t1"), (2, "t2"), (3, "t4"), (4, "t3")]
    assert ops.top_post(ops.union_feeds(df)).first().text == "t1"
    assert ops.top_post(df.limit(0)).count() == 0
    assert ops.filter_posts(df, F.col("author") == "a").count() == 1
    assert ops.filter_posts(df, F.col("retweets") == 20).count() == 2


def test_global_position_many_partitions(spark):
    df = spark.range(5000).select((F.col("id") % 97).cast("int").alias("retweets"),
                                  F.format_string("t%05d", "id").alias("text"),
                                  F.lit("a").alias("author"), F.col("id").alias("seq")).repartition(13)
    ranked = ops.posts_by_score(df).collect()
    want = sorted(((-r.retweets, r.text) for r in df.collect()))
    assert [(-r.retweets, r.text) for r in sorted(ranked, key=lambda r: r.position)] == want
    assert sorted(r.position for r in ranked) == list(range(1, 5001))


def test_length_bands(spark):
    rows = [(1, "a", "x" * 88, 0), (2, "a", "x" * 125, 0), (3, "a", "x" * 128, 0),
            (4, "a", "x" * 140, 0), (5, "a", "x" * 141, 0), (6, "a", "\U0001F600" * 140, 0)]
    got = {r.band: r.n_posts for r in ops.length_budget(spark.createDataFrame(rows, POST)).collect()}
    assert got == {"green": 2, "orange": 3, "red": 1}


def test_json_lines_round_trip(spark, sf_mid):
    lines = plans.write_posts_json(spark, sf_mid)
    posts = {r.seq: r for r in plans.valid_posts(spark, sf_mid).collect()}
    for r in lines.collect():
        obj = json.loads(r.line)
        p = posts[r.seq]
        assert obj == {"user": p.author, "text": p.text, "retweets": p.retweets}


@pytest.mark.parametrize("job, sql", [
    (plans.read_feed_posts, plans.READ_FEED_POSTS_SQL),
    (plans.dedup_first, plans.DEDUP_FIRST_SQL),
    (plans.union_feeds, plans.UNION_FEEDS_SQL),
    (plans.filter_posts, plans.FILTER_POSTS_SQL),
    (plans.keyword_posts, plans.KEYWORD_POSTS_SQL),
    (plans.posts_by_score, plans.POSTS_BY_SCORE_SQL),
    (plans.top_post, plans.TOP_POST_SQL),
    (plans.trending_posts, plans.TRENDING_POSTS_SQL),
    (plans.length_budget, plans.LENGTH_BUDGET_SQL),
    (plans.remove_by_key, plans.REMOVE_BY_KEY_SQL),
    (plans.contains_by_key, plans.CONTAINS_BY_KEY_SQL),
])
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_against_sql(spark, request, where, job, sql):
    tables = request.getfixturevalue(where)
    assert_same(job(spark, tables), sql, tables)


def test_merges_do_not_depend_on_partitioning(spark, sf_mid):
    posts = plans.valid_posts(spark, sf_mid)
    one = posts.coalesce(1)
    many = posts.repartition(17, "seq")
    for op in (ops.dedup_first, ops.union_feeds):
        assert sorted(map(tuple, op(one).collect())) == sorted(map(tuple, op(many).collect()))
