"""Session helpers: where jobs read their tables and write their outputs.

Outputs (ranking tables, quarantines, tiles, streaming checkpoints) go below the
shared folder named by the session's ``spark.checkpoint.dir``; on a cluster that
is storage every executor can reach.  A job takes a fresh sub-folder per run,
so reruns never clobber each other and nothing outside it is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the input folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from the running context (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``).  Jobs refuse to guess a local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to storage all executors can reach"
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name``."""
    return f"{shared_root(spark)}/tessera/{name}/{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """``out_dir`` when the caller gives one, else a fresh shared folder."""
    return out_dir.rstrip("/") if out_dir else new_output_dir(spark, name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading the written files back cuts the lineage, so later stages and
    recomputation after a lost executor start from the stored table.
    """
    writer = df.write  # a fresh path: never replaces existing files
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to the Parquet table at ``path``; what is stored already stays as it is."""
    df.write.mode("append").parquet(path)


def appended_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows added to the table at ``path`` so far; none before the first."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
