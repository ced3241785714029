"""Named integer set jobs over the ``member_sets`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import sets as ops
from tessera.session import read_table

SET_UNION_SQL = """SELECT DISTINCT k FROM member_sets
WHERE set_name IN ('set_a', 'set_b') AND k IS NOT NULL"""

SET_INTERSECT_SQL = """SELECT k FROM member_sets WHERE set_name = 'set_a' AND k IS NOT NULL
INTERSECT SELECT k FROM member_sets WHERE set_name = 'set_b' AND k IS NOT NULL"""

SET_DIFF_SQL = """SELECT k FROM member_sets WHERE set_name = 'set_a' AND k IS NOT NULL
EXCEPT SELECT k FROM member_sets WHERE set_name = 'set_b' AND k IS NOT NULL"""

SET_QUANTIFIERS_SQL = """SELECT set_name,
  coalesce(bool_and(k % 2 = 0) FILTER (WHERE k IS NOT NULL), true) AS all_match,
  coalesce(bool_or(k % 2 = 0) FILTER (WHERE k IS NOT NULL), false) AS any_match
FROM member_sets GROUP BY set_name"""

SET_MAP_SQL = """SELECT DISTINCT k % 1000 AS value
FROM (SELECT DISTINCT k FROM member_sets WHERE set_name = 'set_a' AND k IS NOT NULL)"""

SMALLEST_K_SQL = """SELECT row_number() OVER (ORDER BY k) AS position, k AS value
FROM member_sets WHERE k IS NOT NULL ORDER BY k LIMIT 100"""


def _sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "member_sets")


def set_union(spark: SparkSession, tables_dir: str, a: str = "set_a", b: str = "set_b") -> DataFrame:
    return ops.set_union(_sets(spark, tables_dir), a, b)


def set_intersect(spark: SparkSession, tables_dir: str, a: str = "set_a", b: str = "set_b") -> DataFrame:
    return ops.set_intersect(_sets(spark, tables_dir), a, b)


def set_diff(spark: SparkSession, tables_dir: str, a: str = "set_a", b: str = "set_b") -> DataFrame:
    return ops.set_diff(_sets(spark, tables_dir), a, b)


def set_quantifiers(spark: SparkSession, tables_dir: str, predicate=ops.is_even) -> DataFrame:
    return ops.set_quantifiers(_sets(spark, tables_dir), predicate)


def set_map(spark: SparkSession, tables_dir: str, name: str = "set_a", f=ops.remainder_1000) -> DataFrame:
    return ops.set_map(_sets(spark, tables_dir), name, f)


def smallest_k(
    spark: SparkSession, tables_dir: str, n: int = 100, names: Sequence[str] | None = None
) -> DataFrame:
    return ops.smallest_k(_sets(spark, tables_dir), n, names)
