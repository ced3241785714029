"""Piecewise-linear colour scales and packed pixels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Stop = tuple[float, tuple[int, int, int]]

# Colour stops of the two map layers, value -> (r, g, b).
TEMPERATURE_STOPS: list[Stop] = [
    (60, (255, 255, 255)), (32, (255, 0, 0)), (12, (255, 255, 0)), (0, (0, 255, 255)),
    (-15, (0, 0, 255)), (-27, (255, 0, 255)), (-50, (33, 0, 107)), (-60, (0, 0, 0)),
]
DEVIATION_STOPS: list[Stop] = [
    (7, (0, 0, 0)), (4, (255, 0, 0)), (2, (255, 255, 0)), (0, (255, 255, 255)),
    (-2, (0, 255, 255)), (-7, (0, 0, 255)),
]


def channel_scale(value: Column, stops: Sequence[Stop], channel: int) -> Column:
    """One colour channel of ``value`` on the scale ``stops``.

    Stops are sorted by value; at or beyond an end the end colour holds, NaN
    takes the lowest stop's colour, and between neighbours the channel is the
    linear blend rounded half up.  No stops gives 0.
    """
    ordered = sorted(stops, key=lambda s: s[0])
    if not ordered:
        return F.lit(0)
    lo, hi = ordered[0], ordered[-1]
    expr = F.when(F.isnan(value) | (value <= F.lit(float(lo[0]))), F.lit(lo[1][channel]))
    expr = expr.when(value >= F.lit(float(hi[0])), F.lit(hi[1][channel]))
    for (v0, c0), (v1, c1) in zip(ordered, ordered[1:]):
        a, b = c0[channel], c1[channel]
        blend = F.lit(float(a)) + F.lit(float(b - a)) * (value - F.lit(float(v0))) / F.lit(float(v1 - v0))
        expr = expr.when(value < F.lit(float(v1)), F.floor(blend + F.lit(0.5)))
    return expr.cast("int")


def rgb(value: Column, stops: Sequence[Stop]) -> list[Column]:
    """``[r, g, b]`` columns for ``value``."""
    return [channel_scale(value, stops, i) for i in range(3)]


def pack_rgba(r: Column, g: Column, b: Column, a: Column) -> Column:
    """``r * 2^24 + g * 2^16 + b * 2^8 + a`` read as a signed 32-bit integer."""
    packed = (
        F.shiftleft(r.cast("long"), 24) + F.shiftleft(g.cast("long"), 16)
        + F.shiftleft(b.cast("long"), 8) + a.cast("long")
    )
    return F.when(packed >= F.lit(2**31), packed - F.lit(2**32)).otherwise(packed).cast("int")
