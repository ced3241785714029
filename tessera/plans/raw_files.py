"""Loading raw CSV files into typed tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.session import write_table
from tessera.sources import raw_files
from tessera.sources.checked import Checked
from tessera.sources.climate import Readings, parse_readings, parse_stations
from tessera.sources.postings import parse_postings
from tessera.sources.survey import parse_survey

LOAD_RAW_FILES_SQL = """
SELECT 'postings' AS source, count(*) AS n_rows, count(*) FILTER (WHERE posting_type IN (1, 2) AND id IS NOT NULL AND score IS NOT NULL
  AND (posting_type = 1 OR parent_id IS NOT NULL)) AS n_loaded FROM postings
UNION ALL SELECT 'stations', count(*), count(*) FILTER (WHERE lat <> 0 AND lon <> 0) FROM stations
UNION ALL SELECT 'survey', count(*), (SELECT count(*) FROM survey WHERE COLUMNS(*) IS NOT NULL) FROM survey
UNION ALL SELECT 'readings/' || year, count(*), count(*) FILTER (WHERE temp_f BETWEEN -500 AND 500
  AND try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NOT NULL) FROM readings GROUP BY year"""


def load_raw_files(spark: SparkSession, files_dir: str, out_dir: str) -> DataFrame:
    """Load the CSV files of ``files_dir`` into the tables ``postings``, ``stations``, ``readings`` and ``survey`` below ``out_dir``.

    The tables hold the valid rows by the rules of their readers; the others
    are set aside under ``quarantine``.  Returns the load report: ``source``
    (each year of readings is one), ``n_rows`` in its files and ``n_loaded``.
    """
    one = F.count(F.lit(1)).alias("n")

    def stored(raw: DataFrame, parse: Callable[[DataFrame], Checked | Readings], name: str) -> tuple[DataFrame, int, int]:
        """The table of valid rows, the number of rows in the files and the number loaded, counted while the rows are written."""
        found, loaded = Observation(), Observation()
        # Filters stay above the count, so each field of a row is parsed once and not for every mention in a rule.
        valid, rejected, *_ = parse(raw.observe(found, one))
        rejected.write.parquet(f"{out_dir}/quarantine/{name}")
        table = write_table(valid.observe(loaded, one), f"{out_dir}/{name}")
        return table, found.get["n"], loaded.get["n"]

    report = []
    for name, read, parse in (("postings", raw_files.posting_files, parse_postings), ("stations", raw_files.station_files, parse_stations),
                              ("survey", raw_files.survey_files, parse_survey)):
        report.append((name, *stored(read(spark, f"{files_dir}/{name}"), parse, name)[1:]))
    readings = raw_files.reading_files(spark, f"{files_dir}/readings")
    table, *_ = stored(readings, parse_readings, "readings")

    source = F.concat(F.lit("readings/"), F.col("year").cast("string")).alias("source")
    found = readings.groupBy("year").agg(one).select(source, F.col("n").alias("n_rows"))
    loaded = table.groupBy(F.year("reading_date").alias("year")).agg(one).select(source, F.col("n").alias("n_loaded"))
    by_year = found.join(loaded, "source", "left").na.fill(0, ["n_loaded"])
    return spark.createDataFrame(report, "source string, n_rows bigint, n_loaded bigint").unionByName(by_year)
