"""Box blur over raster tables ``(image_id, x, y, r, g, b, a)``.

The square neighbourhood is separable into two range windows: first per image
row along x, then per image column along y, each carrying channel sums and the
pixel count, so the final division is one exact integer division per channel.
A window partition holds one row or one column of one image, never a whole
image, so a single very large image is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANNELS = ["r", "g", "b", "a"]


def box_blur(pixels: DataFrame, radius: int = 3) -> DataFrame:
    """Mean of each channel over the pixels within ``radius`` in x and in y,
    cut at the image edges, truncated toward zero."""
    if radius < 0:
        raise ValueError("radius must be non-negative")
    along_x = Window.partitionBy("image_id", "y").orderBy("x").rangeBetween(-radius, radius)
    along_y = Window.partitionBy("image_id", "x").orderBy("y").rangeBetween(-radius, radius)
    rows = pixels.select(
        "image_id", "x", "y",
        *[F.sum(F.col(c).cast("bigint")).over(along_x).alias(f"_{c}") for c in CHANNELS],
        F.count(F.lit(1)).over(along_x).alias("_n"),
    )
    squares = rows.select(
        "image_id", "x", "y",
        *[F.sum(f"_{c}").over(along_y).alias(f"_{c}") for c in CHANNELS],
        F.sum("_n").over(along_y).alias("_n"),
    )
    return squares.select(
        "image_id", "x", "y",
        *[F.expr(f"_{c} div _n").cast("int").alias(c) for c in CHANNELS],
    )
