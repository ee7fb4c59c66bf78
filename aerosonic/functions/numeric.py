"""Numeric helpers that behave the same in Spark and in DuckDB."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, digits: int = 0) -> Column:
    """Round half away from zero on the binary value, as Python 2 does.

    Spark's ``round`` rounds the shortest decimal text instead, which differs
    for values such as 0.145.  Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10**digits)
    return F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)
