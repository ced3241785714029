"""Stream sources and tables that grow by a batch at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import append_rows


def table_pattern(tables_dir: str, name: str) -> str:
    """A file-source path matching exactly the table file ``name.parquet``.

    The streaming file source lists a directory or a glob pattern, not a bare
    file; the bracketed dot is a pattern that matches only the literal name.
    """
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def append_into(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch, with its number ``batch``, to the table at ``path``.

    A batch can be written twice after a failure, so readers take the newest
    or best row of each key and never count rows.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        append_rows(batch.withColumn("batch", F.lit(batch_id).cast("long")), path)

    return run


def run_available(query_builder, checkpoint: str) -> None:
    """Start a stream with an ``availableNow`` trigger and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
