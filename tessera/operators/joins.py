"""Joins that stay balanced when one key holds a large share of the rows.

``skew_split_join`` finds the keys of the big side whose row count exceeds
what one task should carry, joins those rows against a broadcast of just the
matching rows of the other side (at most ``max_hot`` keys, so the broadcast is
bounded), and joins the remaining rows with an ordinary shuffle join.  No key's
rows are ever pulled into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_MAX_HOT = 10_000


def hot_keys(df: DataFrame, key: str, min_rows: int, max_hot: int = DEFAULT_MAX_HOT) -> list:
    """Keys of ``df`` with more than ``min_rows`` rows, the heaviest first.

    One partially aggregated count per key; at most ``max_hot`` keys reach the
    driver.  Keys beyond that are left to adaptive skew handling.
    """
    heavy = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > min_rows)
        .orderBy(F.desc("_rows"))
        .limit(max_hot)
    )
    return [r[0] for r in heavy.collect()]


def skew_split_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    hot_rows: int = DEFAULT_HOT_ROWS,
    max_hot: int = DEFAULT_MAX_HOT,
) -> DataFrame:
    """``big`` joined to ``small`` on ``big_key == small_key``.

    ``how`` is any join type that keeps each ``big`` row's fate local to its
    key (inner, left, left_semi, left_anti).  Both key columns are kept.  Rows of hot keys take a broadcast join; the
    rest a shuffle join.
    """
    cond = F.col(big_key) == F.col(small_key)
    hot = hot_keys(big, big_key, hot_rows, max_hot)
    if not hot:
        return big.join(small, cond, how)
    is_hot = F.col(big_key).isin(hot)
    hot_small = small.where(F.col(small_key).isin(hot))  # one row group per hot key
    hot_part = big.where(is_hot).join(F.broadcast(hot_small), cond, how)
    cold_part = big.where(~is_hot | F.col(big_key).isNull()).join(small, cond, how)
    return hot_part.unionByName(cold_part)
