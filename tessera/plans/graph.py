"""State-search jobs over the ``moves`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import graph as ops
from tessera.session import read_table

EXPAND_FRONTIER_SQL = """SELECT dst AS state, min(move) AS move FROM moves
WHERE src = 0 AND dst <> 0 GROUP BY dst"""

REACHABLE_STATES_SQL = """WITH RECURSIVE walk(state, hops) AS (
  SELECT 0::BIGINT, 0
  UNION
  SELECT m.dst, w.hops + 1 FROM walk w JOIN moves m ON m.src = w.state WHERE w.hops < 200
)
SELECT state, min(hops)::INT AS hops FROM walk GROUP BY state"""


def _moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "moves")


def expand_frontier(
    spark: SparkSession,
    tables_dir: str,
    frontier: Sequence[int] = (0,),
    visited: Sequence[int] | None = None,
) -> DataFrame:
    """States one move from ``frontier`` (default state 0) that are not visited."""
    front = spark.createDataFrame([(s,) for s in frontier], "state bigint")
    seen = front if visited is None else spark.createDataFrame([(s,) for s in visited], "state bigint")
    return ops.expand_frontier(_moves(spark, tables_dir), front, seen)


def reachable_states(spark: SparkSession, tables_dir: str, start: int = 0) -> DataFrame:
    return ops.reachable_states(_moves(spark, tables_dir), start)


def shortest_paths(spark: SparkSession, tables_dir: str, start: int = 0) -> DataFrame:
    return ops.shortest_paths(_moves(spark, tables_dir), start)
