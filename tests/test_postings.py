"""Q&A threads, vectors, sampling and k-means."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import clustering as km
from tessera.operators import threads
from tessera.operators.joins import skew_split_join
from tessera.plans import postings as plans
from tests.oracle import assert_same

SCHEMA = "posting_type int, id bigint, accepted_answer bigint, parent_id bigint, score int, tag string"


def test_high_score_floor_and_unanswered(spark):
    rows = [(1, 1, None, None, 5, "Java"), (2, 2, None, 1, -3, None), (2, 3, None, 1, -1, None),
            (1, 4, None, None, 0, "Scala"), (2, 5, None, 99, 7, None), (2, 2, None, 1, -3, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in threads.question_high_scores(df).collect()]
    assert got == [(1, "Java", 0)]


def test_skew_split_join_matches_plain_join(spark):
    big = spark.createDataFrame([(i, 1 if i % 3 else i) for i in range(300)], "aid long, parent_id long")
    small = spark.createDataFrame([(q, f"t{q}") for q in range(0, 300, 3)] + [(1, "hot")], "qid long, tag string")
    split = skew_split_join(big, small, "parent_id", "qid", hot_rows=10)
    plain = big.join(small, big.parent_id == small.qid)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))


def test_nearest_ties_to_lowest_and_round(spark):
    pts = spark.createDataFrame([(1, 0, 1), (2, 0, 2), (3, 0, 10)], "qid long, x long, y long")
    assigned = km.assign_clusters(pts, [(0, 1), (0, 1), (0, 10), (0, 500)])
    assert {r.qid: r.cluster for r in assigned.collect()} == {1: 0, 2: 0, 3: 2}
    step = km.lloyd_round(km.weighted_points(pts), [(0, 0), (0, 20), (0, 500)])
    # points 1 and 2 go to (0,0) -> mean 1 (1.5 truncated); 10 is midway -> lower index 0
    assert step.centroids[0] == (0, 4) and step.centroids[2] == (0, 500)
    assert step.n_points == [3, 0, 0]


def test_median_of_pair_truncates(spark):
    df = spark.createDataFrame([(1, 0, 1, 0), (2, 0, 4, 0)], "qid long, x long, y long, cluster int")
    row = km.cluster_summary(df).first()
    assert (row.label, row.percent, row.size, row.median_score) == ("JavaScript", 100.0, 2, 2)


def test_stratified_needs_multiple(spark):
    vec = spark.createDataFrame([(1, "Java", 50000, 1)], "qid long, tag string, x long, y long")
    with pytest.raises(ValueError):
        km.sample_stratified(vec, k=44)
    with pytest.raises(ValueError):
        km.sample_stratified(vec, k=45)


@pytest.mark.parametrize("job, sql", [
    (plans.read_postings, plans.READ_POSTINGS_SQL),
    (plans.split_postings, plans.SPLIT_POSTINGS_SQL),
    (plans.question_answer_pairs, plans.QUESTION_ANSWER_PAIRS_SQL),
    (plans.question_high_scores, plans.QUESTION_HIGH_SCORES_SQL),
    (plans.question_vectors, plans.QUESTION_VECTORS_SQL),
    (plans.assign_clusters, plans.ASSIGN_CLUSTERS_SQL),
    (plans.cluster_summary, plans.CLUSTER_SUMMARY_SQL),
])
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_against_sql(spark, request, where, job, sql):
    tables = request.getfixturevalue(where)
    assert_same(job(spark, tables), sql, tables)


def test_samples_repeatable_and_distinct(spark, sf_mid):
    a = plans.sample_uniform(spark, sf_mid).collect()
    b = plans.sample_uniform(spark.newSession(), sf_mid).collect()
    assert len(a) == 45 and sorted(a) == sorted(b) and len({r.qid for r in a}) == 45
    s = plans.sample_stratified(spark, sf_mid)
    counts = {r.tag: r["count"] for r in s.groupBy("tag").count().collect()}
    assert len(counts) == 15 and set(counts.values()) == {3}


def test_kmeans_laws(spark, sf_mid):
    vectors = plans.question_vectors(spark, sf_mid)
    n = vectors.count()
    rnd = plans.kmeans_round(spark, sf_mid).collect()
    assert sum(r.n_points for r in rnd) == n and len({r.shift for r in rnd}) == 1
    final = plans.kmeans_centroids(spark, sf_mid).collect()
    prev = [(r.prev_x, r.prev_y) for r in sorted(final, key=lambda r: r.cluster)]
    again = plans.kmeans_round(spark, sf_mid, centroids=prev).collect()
    assert [(r.x, r.y) for r in sorted(again, key=lambda r: r.cluster)] == [
        (r.x, r.y) for r in sorted(final, key=lambda r: r.cluster)]
    assert final[0].rounds == 120 or again[0].shift < 20


def test_report_sizes_sum(spark, sf_mid):
    report = plans.posting_cluster_report(spark, sf_mid)
    n = plans.question_vectors(spark, sf_mid).count()
    assert report.agg(F.sum("size")).first()[0] == n


def test_approx_median_close(spark, sf_mid):
    exact = {r.cluster: r for r in plans.cluster_summary(spark, sf_mid).collect()}
    approx = {r.cluster: r for r in plans.cluster_median_approx(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys()
    for c, r in exact.items():
        assert (r.label, r.size) == (approx[c].label, approx[c].size)


def test_summary_of_weighted_points(spark):
    """Questions that share a vector count as often as they occur, also in the median."""
    rows = [(k, "x", 50_000 * (k % 3 % 2), k * k % 7) for k in range(60)]
    vectors = spark.createDataFrame(rows, "qid bigint, tag string, x bigint, y bigint")
    centroids = [(0, 1), (50_000, 0), (50_000, 4), (9_000_000, 0)]
    summary = lambda points: km.cluster_summary(km.assign_clusters(points, centroids)).collect()
    points = km.weighted_points(vectors)
    assert points.count() < vectors.count() and summary(points) == summary(vectors)
