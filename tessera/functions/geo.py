"""Great-circle distances and web-map tile coordinates."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius of the distance formula, in metres.
EARTH_RADIUS_M = 6372.8 * 1000


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between points given in degrees.

    ``a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)``, capped at 1, and
    ``d = 2 R atan2(sqrt(a), sqrt(1 - a))``.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    return haversine_from_parts(dlat, dlon, F.cos(p1), F.cos(p2))


def haversine_from_parts(dlat: Column, dlon: Column, cos1: Column, cos2: Column) -> Column:
    """The same distance from radian differences and precomputed cosines.

    Squares are plain products: bit-for-bit what ``pow(x, 2)`` returns, at a
    fraction of its cost in the per-pair loop.
    """
    half_lat, half_lon = F.sin(dlat / 2), F.sin(dlon / 2)
    a = half_lat * half_lat + cos1 * cos2 * (half_lon * half_lon)
    a = F.least(a, F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def pairwise_haversine_m(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """:func:`haversine_m` from each of the first places (rows) to each of the second ones.

    The products of unit vectors, a single matrix product, give ``a`` of all
    pairs.  That loses the distance of places close together; these few are
    computed again.
    """
    p1, l1, p2, l2 = map(np.radians, (lat1, lon1, lat2, lon2))
    first, second = (np.stack([np.cos(p) * np.cos(l), np.cos(p) * np.sin(l), np.sin(p), np.ones(len(p))]) for p, l in ((p1, l1), (p2, l2)))
    a = (first * [[-0.5], [-0.5], [-0.5], [0.5]]).T @ second
    close = np.flatnonzero(a < 1e-5)
    i, j = np.divmod(close, len(p2))
    a.flat[close] = np.sin((p2[j] - p1[i]) / 2) ** 2 + np.cos(p1[i]) * np.cos(p2[j]) * np.sin((l2[j] - l1[i]) / 2) ** 2
    np.minimum(a, 1.0, out=a)
    np.arcsin(np.sqrt(a, out=a), out=a)
    a *= 2 * EARTH_RADIUS_M
    return a


def tile_lon(zoom: Column, x: Column) -> Column:
    """Longitude of fractional tile column ``x`` at ``zoom`` (web Mercator)."""
    return F.lit(360.0) * x / F.pow(F.lit(2.0), zoom) - F.lit(180.0)


def tile_lat(zoom: Column, y: Column) -> Column:
    """Latitude of fractional tile row ``y`` at ``zoom`` (web Mercator)."""
    return F.degrees(F.atan(F.sinh(F.lit(math.pi) * (F.lit(1.0) - F.lit(2.0) * y / F.pow(F.lit(2.0), zoom)))))
