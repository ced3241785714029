"""Inverse-distance interpolation, world grids, normals and bilinear resampling.

Interpolation is all-pairs by definition (every observation weighs in, no
distance cut-off), so the plan keeps the pairs out of any shuffle: the
observations of a year (bounded by the station registry) are broadcast, each
task streams its targets against them, and the weighted sums are aggregated
per target inside the task.  Only one row per target leaves the task.
Radians and cosines are computed once per observation and per target.

Where the same targets are estimated for many years, as on the world grid, a
pair of places has one distance however many years it counts in.  There each
distance is computed once, and the sums of all years are a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geo import haversine_from_parts, pairwise_haversine_m
from tessera.operators.climate import BROADCAST_ROWS, fits_broadcast

POWER = 3
GRID_CELLS = 180 * 360  # lat -89..90, lon -180..179
#: Observations that a task holds at once.
BLOCK_ROWS = 1 << 21
#: Places whose distances to as many others are computed at once, so that they stay in a core's cache.
BLOCK_PLACES = 256


def _prepared(obs: DataFrame) -> DataFrame:
    return obs.select(
        "year",
        F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"), F.col("temp_c").alias("o_temp"),
        F.radians("lat").alias("o_plat"), F.radians("lon").alias("o_plon"), F.cos(F.radians("lat")).alias("o_cos"),
    )


def pair_distances(targets: DataFrame, obs: DataFrame, max_broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Targets ``(year, t_lat, t_lon, ...)`` paired with every observation of
    their year, with ``distance_m``."""
    o = _prepared(obs)
    t = targets.withColumn("_tplat", F.radians("t_lat")).withColumn("_tplon", F.radians("t_lon")).withColumn(
        "_tcos", F.cos(F.radians("t_lat"))
    )
    if fits_broadcast(o, max_broadcast_rows):
        joined = t.join(F.broadcast(o), "year")
    else:
        # Too many observations to broadcast at once: send them out chunk by
        # chunk, so that the targets never move; sums are merged afterwards.
        n_obs = o.count()
        chunks = -(-n_obs // max_broadcast_rows)
        o = o.withColumn("_chunk", F.pmod(F.xxhash64("o_lat", "o_lon"), F.lit(chunks)))
        joined = reduce(DataFrame.unionByName, [t.join(F.broadcast(o.where(F.col("_chunk") == k).drop("_chunk")), "year") for k in range(chunks)])
    d = haversine_from_parts(
        F.col("o_plat") - F.col("_tplat"), F.col("o_plon") - F.col("_tplon"), F.col("_tcos"), F.col("o_cos")
    )
    return joined.withColumn("distance_m", d).drop("_tplat", "_tplon", "_tcos", "o_plat", "o_plon", "o_cos")


def exact_hits(targets: DataFrame, obs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Targets that coincide with an observation: ``(keys..., _hit)``.

    A distance is exactly 0 when both coordinates are equal in radians, which
    neighbouring degrees can be, so the hits are an equi-join on these.
    Targets without a ``year`` are looked up in every year.
    """
    year = ["year"] if "year" in targets.columns else []
    o = obs.select("year", F.radians("lat").alias("_plat"), F.radians("lon").alias("_plon"),
                   F.struct(F.col("lat"), F.col("lon"), F.col("temp_c")).alias("_obs"))
    return (
        targets.withColumns({"_plat": F.radians("t_lat"), "_plon": F.radians("t_lon")})
        .join(o, [*year, "_plat", "_plon"])
        .groupBy(*keys)
        .agg(F.min("_obs").alias("_hit"))
    )


def idw(
    targets: DataFrame,
    obs: DataFrame,
    keys: Sequence[str],
    power: int = POWER,
    max_broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Inverse-distance-weighted ``temp_c`` per target.

    ``targets`` has ``year``, ``t_lat``, ``t_lon`` and the grouping ``keys``;
    ``obs`` has ``year, lat, lon, temp_c``.  An observation at distance
    exactly 0 gives its own value (the least (lat, lon) if several); otherwise
    ``sum(v / d^p) / sum(1 / d^p)``.  Targets of a year without observations
    get no row.  The per-pair aggregate holds only two DOUBLE sums, so it runs
    as an in-place hash aggregate inside each task.
    """
    # The observations are an aggregate bounded by the station registry; store
    # them once so the size check, the pairs and the hits read the same rows.
    obs = obs.checkpoint(eager=True)
    pairs = pair_distances(targets, obs, max_broadcast_rows)
    d = F.col("distance_m")
    dp = d * d * d if power == 3 else F.pow(d, F.lit(float(power)))
    w = F.when(d > 0, F.lit(1.0) / dp)
    sums = pairs.groupBy(*keys).agg(
        F.sum(w * F.col("o_temp")).alias("_num"),
        F.sum(w).alias("_den"),
    )
    hits = exact_hits(targets, obs, keys)
    return sums.join(hits, list(keys), "left").select(
        *keys, F.coalesce(F.col("_hit.temp_c"), F.col("_num") / F.col("_den")).alias("temp_c")
    )


def _in_blocks(df: DataFrame, blocks: int, name: str) -> DataFrame:
    """The rows of ``df`` as arrays ``name``, dealt out by their place; all rows of a place share an array."""
    block = F.pmod(F.xxhash64(*[c for c in df.columns if c.endswith(("lat", "lon"))]), F.lit(blocks))
    return df.groupBy(block.alias("_block")).agg(F.collect_list(F.struct(*df.columns)).alias(name)).select(name)


def _raised(base: np.ndarray, power: float) -> np.ndarray:
    """``base ** power``; small whole powers are products, which take a fraction of the time."""
    return reduce(np.multiply, [base] * int(power)) if power in range(1, 9) else base**power


def sums_by_year(targets: DataFrame, obs: DataFrame, powers: Sequence[float] = (POWER,)) -> DataFrame:
    """``(year, t_lat, t_lon)`` for every target and year, with ``num_0``, ``den_0``, ``num_1`` ... by distance power.

    These are ``sum(v / d^p)`` and ``sum(1 / d^p)`` over the observations of the
    year at a distance above 0, so a target's own place is left out.
    ``targets`` has distinct ``t_lat, t_lon``; ``obs`` is a stored table.
    """
    spark = targets.sparkSession
    sums = [f"{name}_{k}" for k in range(len(powers)) for name in ("num", "den")]

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for here, seen in zip(batch["targets"], batch["seen"]):
                t_lat, t_lon = (c.to_numpy() for c in here.values.flatten())
                lat, lon, by_place = seen.values.flatten()
                lat, lon = (c.to_numpy(zero_copy_only=False) for c in (lat, lon))
                first_row = np.concatenate([[0], np.cumsum(by_place.value_lengths().to_numpy())])
                year, temp = (c.to_numpy(zero_copy_only=False) for c in by_place.flatten().flatten())
                at, years = pd.factorize(year, sort=True)
                found = np.zeros((len(powers), len(t_lat), 2 * len(years)))
                for j in range(0, len(lat), BLOCK_PLACES):
                    there = slice(j, j + BLOCK_PLACES)
                    starts = first_row[j : j + BLOCK_PLACES + 1]
                    rows = slice(starts[0], starts[-1])
                    # By place: the temperatures of each year, then how many there are.
                    places = len(starts) - 1
                    cell = np.repeat(np.arange(places), np.diff(starts)) * len(years) + at[rows]
                    values = np.hstack([np.bincount(cell, weights, places * len(years)).reshape(places, -1) for weights in (temp[rows], None)])
                    for k in range(0, len(t_lat), BLOCK_PLACES):
                        some = slice(k, k + BLOCK_PLACES)
                        distance = pairwise_haversine_m(t_lat[some], t_lon[some], lat[there], lon[there])
                        distance.flat[np.flatnonzero(distance == 0)] = np.inf
                        near = np.reciprocal(distance, out=distance)
                        for n, power in enumerate(powers):
                            found[n, some] += _raised(near, power) @ values
                found = found.reshape(len(powers), len(t_lat), 2, len(years))
                columns = [np.tile(years, len(t_lat)), np.repeat(t_lat, len(years)), np.repeat(t_lon, len(years))]
                columns += [found[n, :, part].ravel() for n in range(len(powers)) for part in (0, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["year", "t_lat", "t_lon", *sums])

    n_obs = obs.count()
    parts = -(-n_obs // BLOCK_ROWS) or 1
    # A place's years lie together, so that tasks needn't sort the observations.
    places = obs.groupBy("lat", "lon").agg(F.collect_list(F.struct("year", "temp_c")).alias("by_year"))
    seen = _in_blocks(places, parts, "seen")
    # Each block of targets is a task of its own, as it is compared with all observations.
    tasks = 4 * spark.sparkContext.defaultParallelism
    blocks = _in_blocks(targets.select("t_lat", "t_lon"), tasks, "targets").repartition(tasks)
    pairs = blocks.crossJoin(F.broadcast(seen) if n_obs <= BROADCAST_ROWS else seen)
    schema = "year int, t_lat double, t_lon double, " + ", ".join(f"{name} double" for name in sums)
    found = pairs.mapInArrow(partial_sums, schema)
    if parts == 1:  # nothing to add up
        return found
    return found.groupBy("year", "t_lat", "t_lon").agg(*[F.sum(name).alias(name) for name in sums])


def left_out_estimates(obs: DataFrame, powers: Sequence[int]) -> DataFrame:
    """``(year, lat, lon, temp_c, power, estimate)``: every observation estimated from all others of its year.

    Follows the rules of :func:`idw` for each distance power, with one pass
    over the pairs.  An observation that is alone in its year gets no row.
    """
    obs = obs.select("year", "lat", "lon", "temp_c").checkpoint(eager=True)
    powers = list(dict.fromkeys(powers))
    keys = ["year", "t_lat", "t_lon"]
    targets = obs.select("year", F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"), F.col("temp_c").alias("observed")).distinct()
    places = targets.select("t_lat", "t_lon").distinct().checkpoint(eager=True)
    sums = sums_by_year(places, obs, powers)
    # Few places have a neighbour at distance 0, so they are found before their years are looked up.
    radians = [F.radians("t_lat").alias("_plat"), F.radians("t_lon").alias("_plon")]
    others = places.select(F.col("t_lat").alias("lat"), F.col("t_lon").alias("lon"), *radians)
    same_spot = places.select("*", *radians).join(others, ["_plat", "_plon"]).where((F.col("lat") != F.col("t_lat")) | (F.col("lon") != F.col("t_lon")))
    hits = same_spot.join(obs, ["lat", "lon"]).groupBy(*keys).agg(F.min(F.struct("lat", "lon", "temp_c")).alias("_hit"))
    by_power = F.array(*(
        F.struct(F.lit(p).alias("power"), F.coalesce("_hit.temp_c", F.try_divide(f"num_{k}", f"den_{k}")).alias("estimate"))
        for k, p in enumerate(powers)
    ))
    estimates = targets.join(sums, keys).join(hits, keys, "left").select(*keys, "observed", F.inline(by_power))
    return estimates.where("estimate IS NOT NULL").select(
        "year", F.col("t_lat").alias("lat"), F.col("t_lon").alias("lon"), F.col("observed").alias("temp_c"), "power", "estimate"
    )


def grid_cells(spark, partitions: int | None = None) -> DataFrame:
    """The 64,800 whole-degree cells: lat 90 down to -89, lon -180 to 179."""
    n = partitions or spark.sparkContext.defaultParallelism
    cells = spark.range(0, GRID_CELLS, 1, n)
    return cells.select(
        F.expr("90 - CAST(id DIV 360 AS INT)").alias("lat"),
        (F.col("id") % 360 - 180).cast("int").alias("lon"),
    )


def yearly_grid(averages: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """``(year, lat, lon, temp_c)`` on every whole-degree cell for each year
    with observations (or the given years that have some)."""
    obs = averages.where(F.col("year").isin(list(years))) if years is not None else averages
    obs = obs.checkpoint(eager=True)
    cells = grid_cells(averages.sparkSession).select(F.col("lat").cast("double").alias("t_lat"), F.col("lon").cast("double").alias("t_lon"))
    keys = ["year", "t_lat", "t_lon"]
    estimates = sums_by_year(cells, obs).join(exact_hits(cells, obs, keys), keys, "left")
    return estimates.select(
        "year", F.col("t_lat").cast("int").alias("lat"), F.col("t_lon").cast("int").alias("lon"),
        F.coalesce("_hit.temp_c", F.try_divide("num_0", "den_0")).alias("temp_c"),
    )


def grid_normals(grids: DataFrame, first: int, last: int) -> DataFrame:
    """``(lat, lon, temp_c)``: per cell, the mean over the span's yearly grids."""
    return (
        grids.where(F.col("year").between(first, last))
        .groupBy("lat", "lon")
        .agg(F.avg("temp_c").alias("temp_c"))
    )


def grid_deviation(grids: DataFrame, normals: DataFrame, years: Sequence[int]) -> DataFrame:
    """``(year, lat, lon, deviation)``: each listed year's cells minus the normals.

    The normals are one row per cell (64,800 at most), so they are broadcast.
    """
    n = normals.select("lat", "lon", F.col("temp_c").alias("_normal"))
    return (
        grids.where(F.col("year").isin(list(years)))
        .join(F.broadcast(n), ["lat", "lon"])
        .select("year", "lat", "lon", (F.col("temp_c") - F.col("_normal")).alias("deviation"))
    )


def _wrap_lon(lon: Column) -> Column:
    return F.when(lon >= 180, lon - 360).otherwise(lon)


def bilinear(points: DataFrame, grid: DataFrame, value: str = "temp_c", keys: Sequence[str] = ()) -> DataFrame:
    """Blend the four whole-degree cells around each point ``(lat, lon)``.

    With ``x = lon - floor(lon)`` and ``y = ceil(lat) - lat``: ``d00`` is the
    cell (ceil lat, floor lon), ``d01`` (floor lat, floor lon), ``d10`` (ceil
    lat, ceil lon), ``d11`` (floor lat, ceil lon); longitude 180 reads -180.
    ``keys`` are extra equi-join keys shared by points and grid (e.g. year).
    The grid of one key has at most 64,800 cells, so it is broadcast.
    """
    g = grid.select(*keys, "lat", "lon", F.col(value).alias("_v"))
    pts = points.select(
        "*",
        F.ceil("lat").cast("int").alias("_clat"), F.floor("lat").cast("int").alias("_flat"),
        _wrap_lon(F.floor("lon").cast("int")).alias("_flon"), _wrap_lon(F.ceil("lon").cast("int")).alias("_clon"),
        (F.col("lon") - F.floor("lon")).alias("_x"), (F.ceil("lat") - F.col("lat")).alias("_y"),
    )
    for name, la, lo in (("_d00", "_clat", "_flon"), ("_d01", "_flat", "_flon"),
                         ("_d10", "_clat", "_clon"), ("_d11", "_flat", "_clon")):
        cell = F.broadcast(g.select(*keys, F.col("lat").alias(la), F.col("lon").alias(lo), F.col("_v").alias(name)))
        pts = pts.join(cell, [*keys, la, lo], "left")
    x, y = F.col("_x"), F.col("_y")
    blended = (
        F.col("_d00") * (1 - x) * (1 - y) + F.col("_d10") * x * (1 - y)
        + F.col("_d01") * (1 - x) * y + F.col("_d11") * x * y
    )
    drop = ["_clat", "_flat", "_flon", "_clon", "_x", "_y", "_d00", "_d01", "_d10", "_d11"]
    return pts.withColumn("value", blended).drop(*drop)
