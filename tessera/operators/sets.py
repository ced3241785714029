"""Set algebra over named integer sets ``(set_name, k)``.

A set is the distinct non-null ``k`` of the rows with its name.  Union,
intersection and difference are Spark's own set operators (hash aggregates
and semi/anti joins); quantifiers are single aggregates per set name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import small_position


def members(sets: DataFrame, name: str) -> DataFrame:
    """Distinct non-null members of set ``name``."""
    return sets.where((F.col("set_name") == name) & F.col("k").isNotNull()).select("k").distinct()


def set_union(sets: DataFrame, a: str, b: str) -> DataFrame:
    return sets.where(F.col("set_name").isin(a, b) & F.col("k").isNotNull()).select("k").distinct()


def set_intersect(sets: DataFrame, a: str, b: str) -> DataFrame:
    return members(sets, a).intersect(members(sets, b))


def set_diff(sets: DataFrame, a: str, b: str) -> DataFrame:
    return members(sets, a).subtract(members(sets, b))


def is_even(k: Column) -> Column:
    return k % 2 == 0


def set_quantifiers(sets: DataFrame, predicate: Callable[[Column], Column] = is_even) -> DataFrame:
    """Per set name: whether every member, and whether any member, passes.

    Rows with a null ``k`` are not members, so a set of only such rows is
    empty: ``all_match`` true, ``any_match`` false.  No bound on values.
    """
    test = F.when(F.col("k").isNotNull(), predicate(F.col("k")))
    return sets.groupBy("set_name").agg(
        F.coalesce(F.bool_and(test), F.lit(True)).alias("all_match"),
        F.coalesce(F.bool_or(test), F.lit(False)).alias("any_match"),
    )


def remainder_1000(k: Column) -> Column:
    """``k - 1000 * trunc(k / 1000)``: the remainder taking the sign of ``k``."""
    return k % 1000


def set_map(sets: DataFrame, name: str, f: Callable[[Column], Column] = remainder_1000) -> DataFrame:
    """The distinct images ``f(k)`` of the members of ``name``."""
    return members(sets, name).select(f(F.col("k")).alias("value")).distinct()


def smallest_k(sets: DataFrame, n: int = 100, names: Sequence[str] | None = None) -> DataFrame:
    """The ``n`` least values of the merged bags, repeats kept, with positions.

    A top-``n``: each task keeps its ``n`` least before the merge.
    """
    bag = sets.where(F.col("k").isNotNull())
    if names is not None:
        bag = bag.where(F.col("set_name").isin(list(names)))
    least = bag.select(F.col("k").alias("value")).orderBy("value").limit(n)
    return small_position(least, F.asc("value")).select(F.col("position").cast("bigint"), "value")
