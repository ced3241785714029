"""Time-use survey jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import survey as ops
from tessera.session import output_dir, read_table, write_table
from tessera.sources.checked import Checked
from tessera.sources.survey import parse_survey

# Survey rows with every cell present, as a CTE named ``valid``.
VALID_SURVEY_SQL = "valid AS (SELECT * FROM survey WHERE COLUMNS(*) IS NOT NULL)"

# The three hour groups of the survey table's activity columns.
HOURS_SQL = """
  (t010101 + t010102 + t010201 + t010301 + t010399 + t030101 + t030201 + t030301
   + t110101 + t110201 + t180101 + t180301) / 60.0 AS primary_needs,
  (t050101 + t050102 + t050201 + t050301 + t050403 + t180501) / 60.0 AS work,
  (t020101 + t020201 + t020301 + t020902 + t040101 + t040301 + t060101 + t060301
   + t070101 + t070104 + t080101 + t080201 + t090101 + t100101 + t120101 + t120303
   + t120312 + t130101 + t130301 + t140101 + t150101 + t160101 + t180201 + t180601
   + t180801 + t181101 + t181201 + t189999) / 60.0 AS other"""

LABELS_SQL = """
  CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
  CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
  CASE WHEN teage >= 15 AND teage <= 22 THEN 'young'
       WHEN teage >= 23 AND teage <= 55 THEN 'active' ELSE 'elder' END AS age"""

READ_SURVEY_SQL = f"WITH {VALID_SURVEY_SQL} SELECT * FROM valid"

ACTIVITY_HOURS_SQL = f"WITH {VALID_SURVEY_SQL} SELECT case_id, {HOURS_SQL} FROM valid"

DEMOGRAPHIC_BUCKETS_SQL = f"WITH {VALID_SURVEY_SQL} SELECT case_id, {LABELS_SQL} FROM valid"

TIME_USAGE_SUMMARY_SQL = f"""WITH {VALID_SURVEY_SQL}
SELECT {LABELS_SQL}, {HOURS_SQL} FROM valid WHERE telfs <= 4"""

TIME_USAGE_GROUPED_SQL = f"""WITH {VALID_SURVEY_SQL},
summary AS (SELECT {LABELS_SQL}, {HOURS_SQL} FROM valid WHERE telfs <= 4),
micro AS (SELECT working, sex, age,
            CAST(round(primary_needs * 60000000.0) AS HUGEINT) AS p,
            CAST(round(work * 60000000.0) AS HUGEINT) AS w,
            CAST(round(other * 60000000.0) AS HUGEINT) AS o FROM summary),
sums AS (SELECT working, sex, age, sum(p) AS p, sum(w) AS w, sum(o) AS o,
                CAST(count(*) AS HUGEINT) * 6000000 AS d FROM micro GROUP BY ALL)
SELECT working, sex, age,
  sign(p) * ((2 * abs(p) + d) // (2 * d)) / 10.0 AS primary_needs,
  sign(w) * ((2 * abs(w) + d) // (2 * d)) / 10.0 AS work,
  sign(o) * ((2 * abs(o) + d) // (2 * d)) / 10.0 AS other
FROM sums ORDER BY working, sex, age"""


def survey(spark: SparkSession, tables_dir: str) -> Checked:
    return parse_survey(read_table(spark, tables_dir, "survey"))


def read_survey(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Survey rows with every number present; incomplete rows are quarantined."""
    checked = survey(spark, tables_dir)
    out = output_dir(spark, "read_survey", out_dir)
    checked.rejected.write.parquet(f"{out}/quarantine")
    return checked.valid


def activity_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.activity_hours(survey(spark, tables_dir).valid)


def demographic_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.demographic_buckets(survey(spark, tables_dir).valid)


def time_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.time_usage_summary(survey(spark, tables_dir).valid)


def time_usage_grouped(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean daily hours per work status, sex and age band.

    Quarantines incomplete rows and writes the summary table.
    """
    checked = survey(spark, tables_dir)
    out = output_dir(spark, "time_usage_grouped", out_dir)
    checked.rejected.write.parquet(f"{out}/quarantine")
    grouped = ops.time_usage_grouped(ops.time_usage_summary(checked.valid))
    return write_table(grouped.coalesce(1), f"{out}/summary").orderBy(*ops.GROUP_KEYS)


def time_usage_grouped_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours per group, computed by the Spark SQL form of the aggregate."""
    return ops.time_usage_grouped_sql(ops.time_usage_summary(survey(spark, tables_dir).valid))


def time_usage_grouped_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours per group over the summary bound to its fixed schema."""
    return ops.time_usage_grouped_typed(ops.time_usage_summary(survey(spark, tables_dir).valid))
