"""k-means over question vectors with integer centroids.

A vector is ``(x, y)`` = (language index * spread, high score).  Many
questions share a vector, so the Lloyd loop runs on the distinct vectors with
a weight (at most one row per language and score value), checkpointed once;
each round is one small aggregate whose k rows come back to the driver.
Distances are exact integers in DECIMAL(38,0), so ties break exactly.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.text import LANGUAGES

log = logging.getLogger("tessera.clustering")

SPREAD = 50_000
K = 45
ETA = 20
MAX_ROUNDS = 120
SEED = 42


def question_vectors(
    scored: DataFrame, languages: Sequence[str] = tuple(LANGUAGES), spread: int = SPREAD
) -> DataFrame:
    """``(qid, tag, x, y)`` for scored questions whose tag is listed exactly."""
    langs = F.array(*[F.lit(t) for t in languages])
    return scored.where(F.col("tag").isin(list(languages))).select(
        "qid",
        "tag",
        ((F.array_position(langs, F.col("tag")) - 1) * F.lit(spread)).cast("bigint").alias("x"),
        F.col("high_score").cast("bigint").alias("y"),
    )


def _draw(seed: int) -> Column:
    """A repeatable pseudo-random key per question, independent of partitioning."""
    return F.xxhash64(F.lit(seed), F.col("qid"))


def sample_uniform(vectors: DataFrame, k: int = K, seed: int = SEED) -> DataFrame:
    """``min(k, n)`` distinct vectors, each equally likely, repeatable per seed.

    A top-k by a seeded hash: each task keeps its k least, so only
    ``k * partitions`` rows meet in the final merge.
    """
    return vectors.orderBy(_draw(seed), F.col("qid")).limit(k).select("qid", "x", "y")


def sample_stratified(
    vectors: DataFrame,
    k: int = K,
    languages: Sequence[str] = tuple(LANGUAGES),
    seed: int = SEED,
) -> DataFrame:
    """``k / len(languages)`` vectors per language, by a seeded hash.

    The rank filter becomes a per-partition group limit before the shuffle,
    so a language with a third of all rows sends only ``k`` rows per task.
    Fails if ``k`` is not a multiple of the language count or a language has
    too few vectors.
    """
    if k % len(languages):
        raise ValueError(f"k={k} is not a multiple of {len(languages)} languages")
    per_lang = k // len(languages)
    w = Window.partitionBy("tag").orderBy(_draw(seed), F.col("qid"))
    sample = (
        vectors.where(F.col("tag").isin(list(languages)))
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= per_lang)
        .drop("_rank")
    )
    found = {r["tag"]: r["n"] for r in sample.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).collect()}
    short = [t for t in languages if found.get(t, 0) < per_lang]
    if short:
        raise ValueError(f"too few vectors to draw {per_lang} each for: {', '.join(short)}")
    return sample.select("qid", "tag", "x", "y")


def numbered_seeds(sample: DataFrame, languages: Sequence[str] = tuple(LANGUAGES), seed: int = SEED) -> list[tuple[int, int]]:
    """The sampled vectors as an ordered centroid list (by language, then draw)."""
    order = {t: i for i, t in enumerate(languages)}
    rows = sample.select("tag", "x", "y", _draw(seed).alias("_d"), "qid").collect()
    rows.sort(key=lambda r: (order[r["tag"]], r["_d"], r["qid"]))
    return [(int(r["x"]), int(r["y"])) for r in rows]


def first_vectors(vectors: DataFrame, per_language: int = 3, languages: Sequence[str] = tuple(LANGUAGES)) -> list[tuple[int, int]]:
    """Per language in list order, its ``per_language`` vectors of least qid."""
    w = Window.partitionBy("tag").orderBy("qid")
    rows = (
        vectors.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= per_language)
        .select("tag", "qid", "x", "y")
        .collect()
    )
    order = {t: i for i, t in enumerate(languages)}
    rows.sort(key=lambda r: (order[r["tag"]], r["qid"]))
    return [(int(r["x"]), int(r["y"])) for r in rows]


def _exact(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(38,0)")


def _squared(dx: int, dy: int) -> int:
    return dx * dx + dy * dy


def _squared_exact(x: Column, cx: int) -> Column:
    d = _exact(x) - F.lit(cx).cast("decimal(38,0)")
    return d * d


def nearest(centroids: Sequence[tuple[int, int]], x: str = "x", y: str = "y") -> Column:
    """Like :func:`nearest_centroid`, with exact DECIMAL products."""
    dists = [
        F.struct((_squared_exact(F.col(x), cx) + _squared_exact(F.col(y), cy)).alias("d"), F.lit(i).alias("i"))
        for i, (cx, cy) in enumerate(centroids)
    ]
    return F.array_min(F.array(*dists))["i"].cast("int")


def nearest_by_array(centroids: Sequence[tuple[int, int]], x: str = "x", y: str = "y") -> Column:
    """Like :func:`nearest`, with the centroids as one array value.

    The array folds to a single constant, so the generated code is the same
    whatever the centroids are: a loop of rounds compiles it once.
    """
    table = F.array(*[F.struct(F.lit(int(cx)).cast("bigint").alias("cx"), F.lit(int(cy)).cast("bigint").alias("cy"))
                      for cx, cy in centroids])
    px, py = _exact(x), _exact(y)

    def scored(c: Column, i: Column) -> Column:
        dx = px - c["cx"].cast("decimal(38,0)")
        dy = py - c["cy"].cast("decimal(38,0)")
        return F.struct((dx * dx + dy * dy).alias("d"), i.alias("i"))

    return F.array_min(F.transform(table, scored))["i"].cast("int")


def assign_clusters(vectors: DataFrame, centroids: Sequence[tuple[int, int]]) -> DataFrame:
    """``(qid, x, y, cluster)`` with the nearest centroid's number.

    Points of :func:`weighted_points` have ``w`` instead of ``qid``.
    """
    return vectors.select(*[c for c in ("qid", "x", "y", "w") if c in vectors.columns], nearest(centroids).alias("cluster"))


def weighted_points(vectors: DataFrame) -> DataFrame:
    """Distinct ``(x, y)`` with their multiplicity ``w``."""
    return vectors.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))


@dataclass
class Round:
    """One Lloyd round: new centroids, points per cluster and total shift."""

    previous: list[tuple[int, int]]
    centroids: list[tuple[int, int]]
    n_points: list[int]
    shift: int


def _trunc_div(a: int, b: int) -> int:
    q = abs(a) // b
    return q if a >= 0 else -q


def lloyd_round(points: DataFrame, centroids: Sequence[tuple[int, int]]) -> Round:
    """Move each centroid to the truncated mean of its points.

    ``points`` holds ``(x, y, w)``.  Sums are exact DECIMALs; empty clusters
    keep their centroid.
    """
    sums = (
        points.select("x", "y", "w", nearest_by_array(centroids).alias("cluster"))
        .groupBy("cluster")
        .agg(
            F.sum(_exact("x") * _exact("w")).alias("sx"),
            F.sum(_exact("y") * _exact("w")).alias("sy"),
            F.sum("w").alias("n"),
        )
        .collect()
    )
    by_cluster = {r["cluster"]: (int(r["sx"]), int(r["sy"]), int(r["n"])) for r in sums}
    new, counts = [], []
    for i, (cx, cy) in enumerate(centroids):
        sx, sy, n = by_cluster.get(i, (0, 0, 0))
        new.append((_trunc_div(sx, n), _trunc_div(sy, n)) if n else (cx, cy))
        counts.append(n)
    shift = sum(_squared(nx - ox, ny - oy) for (nx, ny), (ox, oy) in zip(new, centroids))
    return Round(list(centroids), new, counts, shift)


def kmeans(
    points: DataFrame,
    seeds: Sequence[tuple[int, int]],
    eta: int = ETA,
    max_rounds: int = MAX_ROUNDS,
) -> tuple[Round, int, list[int]]:
    """Lloyd rounds until the shift is below ``eta`` or ``max_rounds`` ran.

    Returns the last round, the number of rounds and every round's shift.
    """
    centroids = list(seeds)
    shifts: list[int] = []
    for n in range(1, max_rounds + 1):
        step = lloyd_round(points, centroids)
        shifts.append(step.shift)
        log.info("k-means round %d: shift %d", n, step.shift)
        if step.shift < eta or n == max_rounds:
            return step, n, shifts
        centroids = step.centroids
    raise ValueError("max_rounds must be at least 1")


def cluster_summary(
    assigned: DataFrame,
    languages: Sequence[str] = tuple(LANGUAGES),
    spread: int = SPREAD,
    approximate: bool = False,
) -> DataFrame:
    """``(cluster, label, percent, size, median_score)`` per non-empty cluster.

    The label is the most common language (ties to the lowest index); the
    median is exact (middle value, or the mean of the middle two truncated),
    or a rank-bounded approximation when ``approximate`` is set, which takes
    a row per vector.  Otherwise rows may have a multiplicity ``w``.
    """
    weight = F.col("w") if "w" in assigned.columns else F.lit(1)
    langs = F.array(*[F.lit(t) for t in languages])
    per_lang = (
        assigned.groupBy("cluster", "x")
        .agg(F.sum(weight).alias("n"))
        .groupBy("cluster")
        .agg(F.max(F.struct(F.col("n"), (-F.col("x")).alias("neg_x"))).alias("top"))
    )
    if approximate:
        median = F.percentile_approx("y", 0.5, 10_000)
    else:
        median = F.percentile("y", F.lit(0.5), weight)
    sizes = assigned.groupBy("cluster").agg(
        F.sum(weight).alias("size"), median.alias("_median")
    )
    return (
        sizes.join(per_lang, "cluster")
        .select(
            F.col("cluster").cast("int").alias("cluster"),
            F.element_at(langs, (-F.col("top.neg_x") / F.lit(spread)).cast("int") + 1).alias("label"),
            (F.lit(100.0) * F.col("top.n") / F.col("size")).alias("percent"),
            F.col("size").cast("bigint").alias("size"),
            F.col("_median").cast("double").cast("int").alias("median_score"),
        )
        .orderBy("median_score", "cluster")
    )
