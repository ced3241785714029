"""From readings to located yearly averages.

Stations are a registry of bounded size (tens of thousands of rows):
the join broadcasts them after checking their row count, so the station
holding a tenth of all readings adds no skew; beyond the bound the join splits
hot stations off (see :mod:`tessera.operators.joins`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import DEFAULT_HOT_ROWS, skew_split_join

BROADCAST_ROWS = 2_000_000


def latest_daily(readings: DataFrame) -> DataFrame:
    """One row per (station_key, reading_date): the latest ``received_at``,
    ties to the greater ``temp_c``.  A max over a struct combines map-side,
    so the result does not depend on row order or batching."""
    best = readings.groupBy("station_key", "reading_date").agg(
        F.max(F.struct("received_at", "temp_c")).alias("_v")
    )
    return best.select("station_key", "reading_date", "_v.temp_c", "_v.received_at")


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether ``df`` is small enough to broadcast (one counting job)."""
    return df.limit(max_rows + 1).count() <= max_rows


def locate(
    readings: DataFrame,
    stations: DataFrame,
    max_broadcast_rows: int = BROADCAST_ROWS,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """``(station_key, reading_date, lat, lon, temp_c)`` for readings of known
    stations; a key listed twice yields two rows."""
    st = stations.select(F.col("station_key").alias("_sk"), "lat", "lon")
    if fits_broadcast(st, max_broadcast_rows):
        joined = readings.join(F.broadcast(st), F.col("station_key") == F.col("_sk"))
    else:
        joined = skew_split_join(readings, st, "station_key", "_sk", hot_rows=hot_rows)
    return joined.select("station_key", "reading_date", "lat", "lon", "temp_c")


def location_yearly_average(located: DataFrame) -> DataFrame:
    """``(year, lat, lon, temp_c)``: mean per exact location and year."""
    return located.groupBy(F.year("reading_date").alias("year"), "lat", "lon").agg(
        F.avg("temp_c").alias("temp_c")
    )


def judge_daily(daily: DataFrame, limit: float = 3.5, least: int = 10) -> DataFrame:
    """Daily readings with the station's ``usual`` value for the month, a ``score`` and whether they are ``suspect``.

    ``usual`` is the median of the station's readings in that calendar month
    over all years, and the score is the distance from it in robust standard
    deviations.  Months with fewer than ``least`` readings or without any
    spread are not judged: their score is null and nothing in them is suspect.
    A station has one reading a day, so a group is bounded by the years covered.
    """
    month = Window.partitionBy("station_key", "_month")  # a column, so that both medians use one shuffle
    usual = daily.withColumn("_month", F.month("reading_date")).withColumns({"usual": F.median("temp_c").over(month), "_n": F.count("*").over(month)})
    spread = usual.withColumn("_spread", F.median(F.abs(F.col("temp_c") - F.col("usual"))).over(month))
    # 0.6745 is the median distance from the middle of a standard normal distribution.
    score = F.when((F.col("_n") >= least) & (F.col("_spread") > 0), 0.6745 * (F.col("temp_c") - F.col("usual")) / F.col("_spread"))
    judged = spread.withColumn("score", score).drop("_month", "_n", "_spread")
    return judged.withColumn("suspect", F.coalesce(F.abs("score") > limit, F.lit(False)))
