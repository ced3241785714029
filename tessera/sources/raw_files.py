"""Raw CSV files: postings, stations, readings by year and a survey with a header.

Every field is read as text, so that the tables' own readers decide which
values are valid.  Unquoted empty fields are null, quoted ones empty text; a
quote inside quotes is doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.postings import POSTING_COLUMNS

STATION_COLUMNS = ["stn", "wban", "lat", "lon"]
#: The year of a reading is not in the file but in its name or its folder's.
READING_COLUMNS = ["stn", "wban", "month", "day", "temp_f", "received_at"]

CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
#: What the CSV reader gives for quoted empty fields, as it would take empty text for null: a character for private use.
EMPTY = "\ue000"


def _with_empty_text(rows: DataFrame) -> DataFrame:
    columns = [F.col("`" + c.replace("`", "``") + "`") for c in rows.columns]
    return rows.select(*[F.when(c == EMPTY, "").otherwise(c).alias(name) for c, name in zip(columns, rows.columns)])


def _read(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue=EMPTY, recursiveFileLookup="true").csv(path)


def posting_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of posting files, which have no header."""
    return _with_empty_text(_read(spark, path, POSTING_COLUMNS))


def station_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of station files, which have no header."""
    return _with_empty_text(_read(spark, path, STATION_COLUMNS))


def reading_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of reading files below ``path``, with the ``year`` that is the first number after ``path``: ``1975.csv`` or ``year=1975/...``."""
    name = F.substring_index(F.col("_metadata.file_path"), "/" + path.rstrip("/").rpartition("/")[2] + "/", -1)
    rows = _read(spark, path, READING_COLUMNS).withColumn("year", F.regexp_extract(name, r"(-?\d+)", 1))
    rows = _with_empty_text(rows).withColumn("year", F.col("year").cast("int"))
    types = {"month": "int", "day": "int", "temp_f": "double", "received_at": "timestamp"}
    return rows.select("stn", "wban", "year", *[F.col(c).try_cast(t).alias(c) for c, t in types.items()])


def survey_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of survey files; the header names the columns."""
    return _with_empty_text(spark.read.options(**CSV_OPTIONS, emptyValue=EMPTY, header="true", inferSchema="false").csv(path))
