"""Numbering rows in a total order.

``global_position`` numbers any number of rows without pulling them into one
task: a range exchange spreads the rows over partitions in key order, each
partition numbers its rows locally, and a tiny per-partition count turns the
local numbers into global ones.  The numbered rows are checkpointed to the
shared checkpoint folder, so the counts and the rows come from one stored copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def small_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Position 1.. over a result of bounded size (a term list, a histogram).

    A window without partitioning runs in one task, so use this only where the
    input size is fixed by a parameter or an alphabet, not by the data.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def global_position(
    df: DataFrame, *order: Column, name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Position 1.. in ``order`` (which must be total) for a result of any size."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _PARTITION_SHIFT))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT))
        # Stored once: the per-partition counts and the rows must see the
        # same range partitioning, and the range exchange then runs once.
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, ["_offset"])
    # offsets has one row per partition: bounded by the partition count.
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_mid", "_part", "_local", "_offset")
    )
