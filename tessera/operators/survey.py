"""Time-use survey summaries: activity groups by column prefix, demographics,
and mean hours per group.

Columns are classified once on the driver from the schema (names only); the
row work is one projection and one small aggregate.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# Activity-column prefixes of the three groups; the first matching prefix wins,
# tested in this order: primary needs, then work, then other activities.
PRIMARY_PREFIXES = ["t01", "t03", "t11", "t1801", "t1803"]
WORK_PREFIXES = ["t05", "t1805"]
OTHER_PREFIXES = ["t02", "t04", "t06", "t07", "t08", "t09", "t10", "t12", "t13", "t14",
                  "t15", "t16", "t18"]

ACTIVITY_COLUMN = re.compile(r"t\d{6}")
GROUP_KEYS = ["working", "sex", "age"]


def classify_columns(
    columns: Sequence[str],
) -> tuple[list[str], list[str], list[str]]:
    """Split activity columns into primary-needs, work and other groups."""
    groups: tuple[list[str], list[str], list[str]] = ([], [], [])
    tests = (PRIMARY_PREFIXES, WORK_PREFIXES, OTHER_PREFIXES)
    for name in columns:
        if not ACTIVITY_COLUMN.fullmatch(name):
            continue
        for bucket, prefixes in zip(groups, tests):
            if any(name.startswith(p) for p in prefixes):
                bucket.append(name)
                break
    return groups


def hours(columns: Sequence[str]) -> Column:
    """Sum of the given minute columns in hours; an empty group is 0."""
    if not columns:
        return F.lit(0.0)
    return reduce(lambda a, b: a + b, [F.col(c) for c in columns]) / F.lit(60.0)


def working_status(telfs: Column | str = "telfs") -> Column:
    t = F.col(telfs) if isinstance(telfs, str) else telfs
    return F.when((t >= 1) & (t < 3), "working").otherwise("not working")


def sex_label(tesex: Column | str = "tesex") -> Column:
    s = F.col(tesex) if isinstance(tesex, str) else tesex
    return F.when(s == 1, "male").otherwise("female")


def age_band(teage: Column | str = "teage") -> Column:
    a = F.col(teage) if isinstance(teage, str) else teage
    return (
        F.when((a >= 15) & (a <= 22), "young")
        .when((a >= 23) & (a <= 55), "active")
        .otherwise("elder")
    )


def activity_hours(survey: DataFrame) -> DataFrame:
    """``(case_id, primary_needs, work, other)`` hours per respondent row."""
    primary, work, other = classify_columns(survey.columns)
    key = survey.columns[0]
    return survey.select(
        F.col(key).alias("case_id"),
        hours(primary).alias("primary_needs"),
        hours(work).alias("work"),
        hours(other).alias("other"),
    )


def demographic_buckets(survey: DataFrame) -> DataFrame:
    """``(case_id, working, sex, age)`` labels per respondent row."""
    key = survey.columns[0]
    return survey.select(
        F.col(key).alias("case_id"),
        working_status().alias("working"),
        sex_label().alias("sex"),
        age_band().alias("age"),
    )


def time_usage_summary(survey: DataFrame) -> DataFrame:
    """Labour-force respondents (telfs <= 4): labels and the three hour groups."""
    primary, work, other = classify_columns(survey.columns)
    return survey.where(F.col("telfs") <= 4).select(
        working_status().alias("working"),
        sex_label().alias("sex"),
        age_band().alias("age"),
        hours(primary).alias("primary_needs"),
        hours(work).alias("work"),
        hours(other).alias("other"),
    )


def _rounded_mean_hours(total: str, n: str) -> Column:
    """Mean hours to one decimal, half away from zero, from an exact total.

    ``total`` is the group's sum in micro-minutes (an exact DECIMAL) and ``n``
    its row count; a tenth of an hour is 6,000,000 micro-minutes, so integer
    division rounds the exact mean without any floating-point summation error.
    """
    d = f"(CAST({n} AS DECIMAL(38,0)) * 6000000)"
    tenths = F.expr(f"(2 * abs({total}) + {d}) div (2 * {d})")
    return (F.signum(F.col(total)) * tenths / F.lit(10.0)).cast("double")


def time_usage_grouped(summary: DataFrame) -> DataFrame:
    """Mean hours per (working, sex, age), rounded to one decimal, half away
    from zero, sorted by the key.  At most 12 groups: a small final sort.

    Sums are exact decimals of micro-minutes, so the rounding acts on the
    true mean and does not depend on the order rows are added in.
    """
    measures = ["primary_needs", "work", "other"]
    micro = {m: F.round(F.col(m) * F.lit(60_000_000.0)).cast("decimal(38,0)") for m in measures}
    sums = summary.groupBy(*GROUP_KEYS).agg(
        *[F.sum(micro[m]).alias(f"_s_{m}") for m in measures], F.count(F.lit(1)).alias("_n")
    )
    return sums.select(
        *GROUP_KEYS, *[_rounded_mean_hours(f"_s_{m}", "_n").alias(m) for m in measures]
    ).orderBy(*GROUP_KEYS)


# The typed summary row: column names, order and types.
SUMMARY_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in GROUP_KEYS]
    + [StructField(c, DoubleType(), True) for c in ("primary_needs", "work", "other")]
)


def time_usage_summary_typed(summary: DataFrame) -> DataFrame:
    """The summary bound to :data:`SUMMARY_SCHEMA` (names, order and types
    are checked and cast by Spark's ``DataFrame.to``)."""
    return summary.to(SUMMARY_SCHEMA)


def time_usage_grouped_typed(summary: DataFrame) -> DataFrame:
    """:func:`time_usage_grouped` over the typed summary."""
    return time_usage_grouped(time_usage_summary_typed(summary))


GROUPED_SQL_TEXT = """
SELECT working, sex, age,
  signum(p) * ((2 * abs(p) + CAST(n AS DECIMAL(38,0)) * 6000000) div (2 * CAST(n AS DECIMAL(38,0)) * 6000000)) / 10.0 AS primary_needs,
  signum(w) * ((2 * abs(w) + CAST(n AS DECIMAL(38,0)) * 6000000) div (2 * CAST(n AS DECIMAL(38,0)) * 6000000)) / 10.0 AS work,
  signum(o) * ((2 * abs(o) + CAST(n AS DECIMAL(38,0)) * 6000000) div (2 * CAST(n AS DECIMAL(38,0)) * 6000000)) / 10.0 AS other
FROM (
  SELECT working, sex, age, count(*) AS n,
    sum(CAST(round(primary_needs * 60000000.0) AS DECIMAL(38,0))) AS p,
    sum(CAST(round(work * 60000000.0) AS DECIMAL(38,0))) AS w,
    sum(CAST(round(other * 60000000.0) AS DECIMAL(38,0))) AS o
  FROM {summary} GROUP BY working, sex, age)
ORDER BY working, sex, age"""


def time_usage_grouped_sql(summary: DataFrame) -> DataFrame:
    """:func:`time_usage_grouped` written as Spark SQL over the summary."""
    out = summary.sparkSession.sql(GROUPED_SQL_TEXT, summary=summary)
    return out.select(*GROUP_KEYS, *[F.col(c).cast("double").alias(c) for c in ("primary_needs", "work", "other")])
