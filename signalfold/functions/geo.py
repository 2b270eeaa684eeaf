"""Geospatial cell expressions.

``geohash`` is computed natively: latitude and longitude are quantised to the bit counts a
geohash of the given length holds, the bits are interleaved (longitude first) and every 5 bits
become one base-32 character. That equals the usual interval-halving encoder.

``distance_km`` is the great-circle distance on a sphere (haversine formula).
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
EARTH_RADIUS_KM = 6371.0


def _quantise(v: Column, lo: float, span: float, bits: int) -> Column:
    cells = 1 << bits
    q = F.floor((v - F.lit(lo)) / F.lit(span) * F.lit(float(cells))).cast("long")
    return F.least(F.greatest(q, F.lit(0)), F.lit(cells - 1))


def geohash(lat, lon, precision: int = 7) -> Column:
    """Base-32 geohash of (lat, lon) with ``precision`` characters; null or NaN positions give null."""
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    total = 5 * precision
    lon_bits = (total + 1) // 2
    lat_bits = total // 2
    qlon = _quantise(lo, -180.0, 360.0, lon_bits)
    qlat = _quantise(la, -90.0, 180.0, lat_bits)
    # Bit b of the hash (from the most significant) comes from longitude when b is even.
    chars = []
    for c in range(precision):
        value = F.lit(0).cast("long")
        for j in range(5):
            b = 5 * c + j
            if b % 2 == 0:
                src, idx, width = qlon, b // 2, lon_bits
            else:
                src, idx, width = qlat, b // 2, lat_bits
            bit = F.shiftright(src, width - 1 - idx).bitwiseAND(F.lit(1))
            value = value + F.shiftleft(bit, 4 - j)
        chars.append(F.substring(F.lit(GEOHASH_ALPHABET), (value + 1).cast("int"), F.lit(1)))
    valid = la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
    return F.when(valid, F.concat(*chars))


def distance_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance between two positions in degrees, on a sphere with the Earth's mean radius."""
    a, b, c, d = (F.radians(v) for v in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((c - a) / 2), F.lit(2)) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), F.lit(2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def sphere_cell(lat, lon, km: float) -> Column:
    """The cube of space, a little over ``km`` wide, that holds a position on the Earth's surface.

    Positions at most ``km`` apart lie in the same cube or in touching ones, also across 180° longitude and at the poles.
    """
    a, b = F.radians(lat), F.radians(lon)
    scale = F.lit(EARTH_RADIUS_KM / (km * 1.001))
    x, y, z = F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)
    return F.struct(*[F.floor(v * scale).alias(n) for v, n in ((x, "x"), (y, "y"), (z, "z"))])


def neighbour_cells(cell: str) -> Column:
    """A cube of :func:`sphere_cell`, then the half of the 26 cubes around it that come after it in order of x, y and z."""
    steps = [s for s in itertools.product((-1, 0, 1), repeat=3) if s >= (0, 0, 0)]
    return F.array(*[F.struct(*[(F.col(f"{cell}.{n}") + d).alias(n) for n, d in zip("xyz", s, strict=True)]) for s in steps])
