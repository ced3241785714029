"""Q&A postings jobs: validation, threads, vectors, sampling and k-means."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clustering as km
from tessera.operators import threads
from tessera.operators.text import LANGUAGES
from tessera.session import output_dir, read_table, write_table
from tessera.sources.checked import Checked
from tessera.sources.postings import parse_postings

log = logging.getLogger("tessera.postings")

# Valid, de-duplicated postings and their derived tables, as SQL CTEs.
POSTINGS_CTES_SQL = """
valid AS (SELECT * FROM postings
          WHERE posting_type IN (1, 2) AND id IS NOT NULL AND score IS NOT NULL
            AND NOT (posting_type = 2 AND parent_id IS NULL)),
uniq AS (SELECT DISTINCT * FROM valid),
q AS (SELECT id AS qid, tag FROM uniq WHERE posting_type = 1),
a AS (SELECT id AS aid, parent_id, score AS answer_score FROM uniq WHERE posting_type = 2),
scored AS (SELECT q.qid, q.tag, greatest(max(a.answer_score), 0) AS high_score
           FROM q JOIN a ON a.parent_id = q.qid GROUP BY q.qid, q.tag),
langs AS (SELECT * FROM (VALUES ('JavaScript', 0), ('Java', 1), ('PHP', 2), ('Python', 3),
            ('C#', 4), ('C++', 5), ('Ruby', 6), ('CSS', 7), ('Objective-C', 8), ('Perl', 9),
            ('Scala', 10), ('Haskell', 11), ('MATLAB', 12), ('Clojure', 13), ('Groovy', 14)) t(tag, idx)),
vectors AS (SELECT s.qid, s.tag, (l.idx * 50000)::BIGINT AS x, s.high_score::BIGINT AS y
            FROM scored s JOIN langs l ON s.tag = l.tag),
seeds AS (SELECT (row_number() OVER (ORDER BY idx, qid) - 1)::INT AS cluster, x AS cx, y AS cy
          FROM (SELECT v.*, l.idx, row_number() OVER (PARTITION BY v.tag ORDER BY v.qid) AS r
                FROM vectors v JOIN langs l USING (tag)) WHERE r <= 3),
assigned AS (SELECT v.qid, v.x, v.y,
               arg_min(s.cluster, ((v.x - s.cx)::HUGEINT * (v.x - s.cx) + (v.y - s.cy)::HUGEINT * (v.y - s.cy), s.cluster)) AS cluster
             FROM vectors v, seeds s GROUP BY v.qid, v.x, v.y)"""

READ_POSTINGS_SQL = f"WITH {POSTINGS_CTES_SQL} SELECT * FROM valid"

SPLIT_POSTINGS_SQL = f"""WITH {POSTINGS_CTES_SQL}
SELECT id, CASE WHEN posting_type = 1 THEN 'question' ELSE 'answer' END AS role,
       CASE WHEN posting_type = 2 THEN parent_id END AS parent_id, score, tag FROM uniq"""

QUESTION_ANSWER_PAIRS_SQL = f"""WITH {POSTINGS_CTES_SQL}
SELECT q.qid, q.tag, a.aid, a.answer_score FROM q JOIN a ON a.parent_id = q.qid"""

QUESTION_HIGH_SCORES_SQL = f"WITH {POSTINGS_CTES_SQL} SELECT qid, tag, high_score FROM scored"

QUESTION_VECTORS_SQL = f"WITH {POSTINGS_CTES_SQL} SELECT qid, tag, x, y FROM vectors"

ASSIGN_CLUSTERS_SQL = f"WITH {POSTINGS_CTES_SQL} SELECT qid, x, y, cluster FROM assigned"

CLUSTER_SUMMARY_SQL = f"""WITH {POSTINGS_CTES_SQL},
per_lang AS (SELECT cluster, x, count(*) AS n FROM assigned GROUP BY cluster, x),
top AS (SELECT cluster, arg_max(x, (n, -x)) AS x, max(n) AS n FROM per_lang GROUP BY cluster),
sizes AS (SELECT cluster, count(*) AS size, trunc(quantile_cont(y, 0.5))::INT AS median_score
          FROM assigned GROUP BY cluster)
SELECT s.cluster, l.tag AS label, 100.0 * t.n / s.size AS percent, s.size::BIGINT AS size, s.median_score
FROM sizes s JOIN top t USING (cluster) JOIN langs l ON l.idx * 50000 = t.x"""


def postings(spark: SparkSession, tables_dir: str) -> Checked:
    return parse_postings(read_table(spark, tables_dir, "postings"))


def read_postings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid postings with the schema enforced; the rest quarantined with a reason."""
    checked = postings(spark, tables_dir)
    out = output_dir(spark, "read_postings", out_dir)
    checked.rejected.write.parquet(f"{out}/quarantine")
    return checked.valid


def split_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.split_postings(postings(spark, tables_dir).valid)


def question_answer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.question_answer_pairs(postings(spark, tables_dir).valid)


def question_high_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.question_high_scores(postings(spark, tables_dir).valid)


def question_vectors(
    spark: SparkSession, tables_dir: str, languages: Sequence[str] = tuple(LANGUAGES), spread: int = km.SPREAD
) -> DataFrame:
    return km.question_vectors(question_high_scores(spark, tables_dir), languages, spread)


def sample_uniform(spark: SparkSession, tables_dir: str, k: int = km.K, seed: int = km.SEED) -> DataFrame:
    return km.sample_uniform(question_vectors(spark, tables_dir), k, seed)


def sample_stratified(spark: SparkSession, tables_dir: str, k: int = km.K, seed: int = km.SEED) -> DataFrame:
    return km.sample_stratified(question_vectors(spark, tables_dir), k, LANGUAGES, seed)


def _weighted(vectors: DataFrame) -> DataFrame:
    """Distinct weighted vectors, checkpointed so every round reads stored rows."""
    return km.weighted_points(vectors).checkpoint(eager=True)


def kmeans_round(
    spark: SparkSession,
    tables_dir: str,
    centroids: Sequence[tuple[int, int]] | None = None,
    eta: int = km.ETA,
) -> DataFrame:
    """One Lloyd round from ``centroids`` (default: the stratified seeds)."""
    vectors = question_vectors(spark, tables_dir)
    if centroids is None:
        centroids = km.numbered_seeds(km.sample_stratified(vectors))
    step = km.lloyd_round(_weighted(vectors), centroids)
    rows = [
        (i, px, py, nx, ny, n, step.shift, step.shift < eta)
        for i, ((px, py), (nx, ny), n) in enumerate(zip(step.previous, step.centroids, step.n_points))
    ]
    return spark.createDataFrame(
        rows,
        "cluster int, prev_x bigint, prev_y bigint, x bigint, y bigint, n_points bigint, shift bigint, converged boolean",
    )


def kmeans_centroids(
    spark: SparkSession, tables_dir: str, eta: int = km.ETA, max_rounds: int = km.MAX_ROUNDS
) -> DataFrame:
    """Lloyd iterations from the stratified seeds until the shift is below ``eta``."""
    vectors = question_vectors(spark, tables_dir)
    seeds = km.numbered_seeds(km.sample_stratified(vectors))
    last, rounds, _ = km.kmeans(_weighted(vectors), seeds, eta, max_rounds)
    rows = [
        (i, x, y, px, py, rounds)
        for i, ((x, y), (px, py)) in enumerate(zip(last.centroids, last.previous))
    ]
    return spark.createDataFrame(
        rows, "cluster int, x bigint, y bigint, prev_x bigint, prev_y bigint, rounds int"
    )


def assign_clusters(
    spark: SparkSession, tables_dir: str, centroids: Sequence[tuple[int, int]] | None = None
) -> DataFrame:
    """Nearest centroid per question vector (default: three least-qid vectors per language)."""
    vectors = question_vectors(spark, tables_dir)
    if centroids is None:
        centroids = km.first_vectors(vectors)
    return km.assign_clusters(vectors, centroids)


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label, share, size and exact median score per non-empty cluster.

    Questions that share a vector are assigned and summed up as one point.
    """
    vectors = question_vectors(spark, tables_dir)
    return km.cluster_summary(km.assign_clusters(_weighted(vectors), km.first_vectors(vectors)))


def cluster_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`cluster_summary`, with a rank-bounded approximate median."""
    return km.cluster_summary(assign_clusters(spark, tables_dir), approximate=True)


def posting_cluster_report(
    spark: SparkSession,
    tables_dir: str,
    k: int = km.K,
    eta: int = km.ETA,
    max_rounds: int = km.MAX_ROUNDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Raw postings to a per-cluster report after k-means.

    Quarantines invalid postings, logs and stores each round's shift, and
    writes the report table.
    """
    checked = postings(spark, tables_dir)
    out = output_dir(spark, "posting_cluster_report", out_dir)
    checked.rejected.write.parquet(f"{out}/quarantine")
    vectors = km.question_vectors(threads.question_high_scores(checked.valid)).checkpoint(eager=True)
    seeds = km.numbered_seeds(km.sample_stratified(vectors, k))
    points = _weighted(vectors)
    last, rounds, shifts = km.kmeans(points, seeds, eta, max_rounds)
    spark.createDataFrame(list(enumerate(shifts, 1)), "round int, shift bigint").write.parquet(f"{out}/rounds")
    log.info("k-means finished after %d rounds, final shift %d", rounds, shifts[-1])
    final = last.centroids
    centres = spark.createDataFrame(
        [(i, x, y) for i, (x, y) in enumerate(final)], "cluster int, centroid_x bigint, centroid_y bigint"
    )
    summary = km.cluster_summary(km.assign_clusters(points, final))
    report = summary.join(F.broadcast(centres), "cluster").select(
        "cluster", "centroid_x", "centroid_y", "label", "percent", "size", "median_score"
    )
    return write_table(report, f"{out}/report").orderBy("median_score", "cluster")
