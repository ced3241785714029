"""Decoded images held as one packed ARGB integer per pixel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import DEFAULT_HOT_ROWS, skew_split_join
from tessera.sources.checked import Checked


def channel(argb: Column, shift: int) -> Column:
    """The 8-bit channel ``shift`` bits up in a signed 32-bit pixel."""
    return F.shiftrightunsigned(argb, shift).bitwiseAND(255)


def unpack_pixels(raw: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> Checked:
    """``(image_id, x, y, r, g, b, a)`` for pixels of complete images.

    An image is complete when it holds exactly one pixel for every ``(x, y)``
    in ``[0, w) x [0, h)``, with ``w``, ``h`` one more than its greatest x and y.
    The check is two aggregates (per pixel key, then per image), both combined
    map-side; pixels of incomplete images go to the quarantine.
    """
    argb = F.col("argb")
    pixels = raw.select(
        "image_id", "x", "y",
        channel(argb, 16).alias("r"), channel(argb, 8).alias("g"),
        channel(argb, 0).alias("b"), channel(argb, 24).alias("a"),
    )
    per_key = raw.groupBy("image_id", "x", "y").agg(F.count(F.lit(1)).alias("_copies"))
    per_image = per_key.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("_keys"),
        F.sum("_copies").alias("_rows"),
        F.min("x").alias("_min_x"), F.min("y").alias("_min_y"),
        F.max("x").alias("_max_x"), F.max("y").alias("_max_y"),
    )
    complete: Column = (
        (F.col("_min_x") >= 0) & (F.col("_min_y") >= 0)
        & (F.col("_rows") == F.col("_keys"))
        & (F.col("_keys") == (F.col("_max_x") + 1).cast("bigint") * (F.col("_max_y") + 1))
    )
    verdict = per_image.select(F.col("image_id").alias("_img"), complete.alias("_complete"))
    # One image may hold most pixels: hot images join a broadcast of their verdicts.
    judged = skew_split_join(pixels, verdict, "image_id", "_img", hot_rows=hot_rows)
    valid = judged.where("_complete").drop("_img", "_complete")
    rejected = judged.where(~F.col("_complete")).drop("_img", "_complete").withColumn(
        "reason", F.lit("incomplete raster")
    )
    return Checked(valid, rejected)
