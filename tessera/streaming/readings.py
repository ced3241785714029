"""Streaming jobs over daily temperature readings."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import appended_rows, output_dir, read_table
from tessera.sources.climate import parse_readings, parse_stations
from tessera.streaming.common import append_into, read_stream, run_available, table_pattern

CLEAN = "station_key string, reading_date date, temp_c double, received_at timestamp"
LATEST_COLUMNS = ["station_key", "reading_date", "temp_c", "received_at"]


def _latest(df: DataFrame) -> DataFrame:
    """Latest reading per station: by received_at, then reading_date, then temp_c."""
    best = df.groupBy("station_key").agg(F.max(F.struct("received_at", "reading_date", "temp_c")).alias("_v"))
    return best.select("station_key", "_v.reading_date", "_v.temp_c", "_v.received_at")


def latest_batch(readings: DataFrame) -> DataFrame:
    """The batch form of :func:`live_station_readings`."""
    return _latest(parse_readings(readings).valid)


def live_station_readings(
    spark: SparkSession,
    source: str,
    schema,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the latest valid reading per station while readings arrive.

    The streaming aggregate holds one row per station in the checkpointed
    state store; each batch adds its updated rows to the table under ``root``,
    and the latest per station counts (late rows replace a value only when they
    arrived later).
    Restarting with the same ``root`` resumes from the checkpoint.
    """
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    latest = _latest(parse_readings(stream).valid)
    writer = latest.writeStream.outputMode("update").foreachBatch(append_into(f"{root}/table"))
    run_available(writer, f"{root}/checkpoint")
    return _latest(appended_rows(spark, f"{root}/table", f"{CLEAN}, batch bigint"))


COMMITS = "batch bigint, clean string, quarantine string, dropped string"


def _commits(spark: SparkSession, root: str) -> DataFrame:
    """The batches that are completely written, and where."""
    try:
        return spark.read.schema(COMMITS).parquet(f"{root}/commits").dropDuplicates(["batch"])
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMITS)


def _append_batch(root: str):
    """Writes each attempt at a batch to folders of its own and records it when all are complete.

    An attempt that fails leaves no record, so its files are never read and the
    batch is written anew; a batch with a record is skipped when it is replayed.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not _commits(spark, root).where(F.col("batch") == batch_id).isEmpty():
            return
        parsed, attempt = parse_readings(batch), f"batch-{batch_id}-{uuid.uuid4().hex}"
        paths = [f"{root}/{part}/{attempt}" for part in ("clean", "quarantine", "dropped")]
        parsed.valid.write.parquet(paths[0])
        parsed.bad_dates.write.parquet(paths[1])
        parsed.out_of_range.agg(F.count(F.lit(1)).alias("out_of_range")).write.parquet(paths[2])
        spark.createDataFrame([(batch_id, *paths)], COMMITS).coalesce(1).write.mode("append").parquet(f"{root}/commits")

    return run


def ingested(spark: SparkSession, root: str) -> DataFrame:
    """The clean readings of all complete batches."""
    paths = [row["clean"] for row in _commits(spark, root).select("clean").collect()]
    if not paths:
        return spark.createDataFrame([], CLEAN)
    return spark.read.parquet(*paths).select(*LATEST_COLUMNS)


def readings_ingest(
    spark: SparkSession, source: str, schema, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append clean readings and quarantined ones, exactly once across restarts."""
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(_append_batch(root)), f"{root}/checkpoint")
    return ingested(spark, root)


TOTALS = "year int, lat double, lon double, _sum double, _n bigint, batch bigint"


def yearly_average(
    spark: SparkSession, source: str, schema, stations: DataFrame, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-location yearly means kept up to date as readings arrive.

    Spark picks the join with the station table by its size; the state holds a
    sum and a count per (year, location), so late readings, however late, still
    count toward their year.
    """
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    st = stations.select(F.col("station_key").alias("_sk"), "lat", "lon")
    located = parse_readings(stream).valid.join(st, F.col("station_key") == F.col("_sk"))
    totals = located.groupBy(F.year("reading_date").alias("year"), "lat", "lon").agg(
        F.sum("temp_c").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(append_into(f"{root}/table"))
    run_available(writer, f"{root}/checkpoint")
    # Totals only grow, so the newest of a key is the one of its last batch.
    newest = F.max_by(F.col("_sum") / F.col("_n"), "batch").alias("temp_c")
    return appended_rows(spark, f"{root}/table", TOTALS).groupBy("year", "lat", "lon").agg(newest)


def live_station_readings_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ``readings`` table into the latest-reading-per-station table."""
    schema = read_table(spark, tables_dir, "readings").schema
    root = output_dir(spark, "live_station_readings", out_dir)
    return live_station_readings(spark, table_pattern(tables_dir, "readings"), schema, root)


def readings_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ``readings`` table into clean and quarantine tables."""
    schema = read_table(spark, tables_dir, "readings").schema
    root = output_dir(spark, "readings_ingest_stream", out_dir)
    return readings_ingest(spark, table_pattern(tables_dir, "readings"), schema, root)


def yearly_average_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ``readings`` table into per-location yearly means."""
    schema = read_table(spark, tables_dir, "readings").schema
    stations = parse_stations(read_table(spark, tables_dir, "stations")).valid
    root = output_dir(spark, "yearly_average_stream", out_dir)
    return yearly_average(spark, table_pattern(tables_dir, "readings"), schema, stations, root)


def _sql():
    from tessera.plans.climate import CLIMATE_CTES_SQL

    return f"""WITH {CLIMATE_CTES_SQL}
SELECT station_key, arg_max(reading_date, (received_at, reading_date, temp_c)) AS reading_date,
       arg_max(temp_c, (received_at, reading_date, temp_c)) AS temp_c, max(received_at) AS received_at
FROM rd GROUP BY station_key"""


# The final table of the live readings stream, in SQL over the raw tables.
LIVE_STATION_READINGS_SQL = _sql()
