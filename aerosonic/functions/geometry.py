"""Planar geometry as column arithmetic (coordinates in metres)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerosonic.functions.numeric import round_half_away


def horizontal_distance(x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    dx = x1 - x0
    dy = y1 - y0
    return F.sqrt(dx * dx + dy * dy)


def distance_3d(x0: Column, y0: Column, z0: Column, x1: Column, y1: Column, z1: Column) -> Column:
    dx = x1 - x0
    dy = y1 - y0
    dz = z1 - z0
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def compass_bearing(dx: Column, dy: Column, digits: int = 1) -> Column:
    """Bearing of travel clockwise from grid north (+y is 0, +x is 90).

    Rounded half away from zero and wrapped again, so 359.96 reads 0.0.
    Null when the horizontal step is zero.
    """
    raw = F.pmod(F.degrees(F.atan2(dx, dy)), F.lit(360.0))
    rounded = round_half_away(raw, digits)
    return F.when((dx != 0) | (dy != 0), F.pmod(rounded, F.lit(360.0)))


def clip_interval(
    ax: Column, ay: Column, bx: Column, by: Column, sx: Column, sy: Column, radius: Column
) -> tuple[Column, Column]:
    """Parameter range [lo, hi] of the segment A + u(B - A), u in [0, 1], inside a disc.

    Horizontal only.  A zero-length segment gives [0, 1] when A is inside the
    disc.  When the segment misses the disc, ``lo > hi`` or both are null.
    """
    dx = bx - ax
    dy = by - ay
    ex = ax - sx
    ey = ay - sy
    a = dx * dx + dy * dy
    b = ex * dx + ey * dy
    c = ex * ex + ey * ey - radius * radius
    disc = b * b - a * c
    root = F.sqrt(F.when(disc >= 0, disc))
    lo = (
        F.when(a == 0, F.when(c <= 0, F.lit(0.0)))
        .when(disc >= 0, F.greatest(F.lit(0.0), F.try_divide(-b - root, a)))
    )
    hi = (
        F.when(a == 0, F.when(c <= 0, F.lit(1.0)))
        .when(disc >= 0, F.least(F.lit(1.0), F.try_divide(-b + root, a)))
    )
    return lo, hi
