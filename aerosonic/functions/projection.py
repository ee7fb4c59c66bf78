"""Albers equal-area conic projection on an ellipsoid, as column arithmetic.

Formulas follow J. P. Snyder, *Map Projections: A Working Manual* (USGS
Professional Paper 1395, 1987), equations 14-1 to 14-21 and 3-16.  The
inverse latitude is found by a fixed number of Newton steps, unrolled into
one expression so the whole projection stays inside whole-stage codegen.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Albers:
    """Parameters of an Albers equal-area conic projection (degrees, metres)."""

    a: float = 6378206.4  # Clarke 1866 semi-major axis
    e2: float = 0.00676866  # Clarke 1866 eccentricity squared
    lat1: float = 55.0
    lat2: float = 65.0
    lat0: float = 50.0
    lon0: float = -154.0
    false_easting: float = 0.0
    false_northing: float = 0.0

    @property
    def e(self) -> float:
        return math.sqrt(self.e2)

    def _m(self, phi: float) -> float:
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - self.e2 * s * s)

    def _q(self, phi: float) -> float:
        s = math.sin(phi)
        e = self.e
        return (1 - self.e2) * (
            s / (1 - self.e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s))
        )

    @property
    def constants(self) -> tuple[float, float, float]:
        """(n, C, rho0) of the projection."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        q1, q2, q0 = self._q(p1), self._q(p2), self._q(p0)
        n = (m1 * m1 - m2 * m2) / (q2 - q1) if self.lat1 != self.lat2 else math.sin(p1)
        c = m1 * m1 + n * q1
        rho0 = self.a * math.sqrt(c - n * q0) / n
        return n, c, rho0


# Alaska Albers on Clarke 1866: parallels 55 and 65 N, origin 50 N 154 W.
ALASKA_ALBERS = Albers()


def _q_col(phi: Column, p: Albers) -> Column:
    s = F.sin(phi)
    e = p.e
    return F.lit(1 - p.e2) * (
        s / (1 - F.lit(p.e2) * s * s) - F.lit(1 / (2 * e)) * F.log((1 - F.lit(e) * s) / (1 + F.lit(e) * s))
    )


def albers_forward(lon: Column, lat: Column, p: Albers = ALASKA_ALBERS) -> tuple[Column, Column]:
    """Longitude and latitude in degrees to projected x and y in metres."""
    n, c, rho0 = p.constants
    q = _q_col(F.radians(lat), p)
    rho = F.lit(p.a / n) * F.sqrt(F.lit(c) - F.lit(n) * q)
    theta = F.lit(n) * F.radians(lon - F.lit(p.lon0))
    x = rho * F.sin(theta) + F.lit(p.false_easting)
    y = F.lit(rho0) - rho * F.cos(theta) + F.lit(p.false_northing)
    return x, y


def albers_inverse(
    df: DataFrame,
    x: str = "x",
    y: str = "y",
    p: Albers = ALASKA_ALBERS,
    lon: str = "lon",
    lat: str = "lat",
    steps: int = 6,
) -> DataFrame:
    """Add ``lon`` and ``lat`` in degrees computed from projected ``x`` and ``y``.

    Each Newton step is its own projection so that Spark keeps the latitude of
    the previous step as a column instead of inlining it three times over.
    """
    n, c, rho0 = p.constants
    sign = 1.0 if n > 0 else -1.0
    e = p.e
    xx = F.col(x) - F.lit(p.false_easting)
    dy = F.lit(rho0) - (F.col(y) - F.lit(p.false_northing))
    rho = F.sqrt(xx * xx + dy * dy)
    out = df.withColumn("_alb_q", (F.lit(c) - rho * rho * F.lit(n * n / (p.a * p.a))) / F.lit(n))
    out = out.withColumn(lon, F.lit(p.lon0) + F.degrees(F.atan2(F.lit(sign) * xx, F.lit(sign) * dy) / F.lit(n)))
    out = out.withColumn("_alb_phi", F.asin(F.col("_alb_q") / 2))
    for _ in range(steps):
        phi = F.col("_alb_phi")
        s = F.sin(phi)
        one_minus = 1 - F.lit(p.e2) * s * s
        out = out.withColumn(
            "_alb_phi",
            phi
            + one_minus * one_minus / (2 * F.cos(phi))
            * (
                F.col("_alb_q") / F.lit(1 - p.e2)
                - s / one_minus
                + F.lit(1 / (2 * e)) * F.log((1 - F.lit(e) * s) / (1 + F.lit(e) * s))
            ),
        )
    return out.withColumn(lat, F.degrees(F.col("_alb_phi"))).drop("_alb_q", "_alb_phi")


def reproject(
    df: DataFrame,
    to: str = "geographic",
    p: Albers = ALASKA_ALBERS,
    x: str = "x",
    y: str = "y",
    lon: str = "lon",
    lat: str = "lat",
) -> DataFrame:
    """Convert a table between projected Albers metres and geographic degrees.

    ``to="geographic"`` adds ``lon`` and ``lat`` from ``x`` and ``y``;
    ``to="albers"`` adds ``x`` and ``y`` from ``lon`` and ``lat``.
    """
    if to == "geographic":
        return albers_inverse(df, x, y, p, lon, lat)
    if to == "albers":
        px, py = albers_forward(F.col(lon), F.col(lat), p)
        return df.withColumn(x, px).withColumn(y, py)
    raise ValueError(f"unknown target {to!r}: use 'geographic' or 'albers'")
