"""Trips: one flight name, several flights.

Trackers whose name was never set, or is used again, put many trips under one
name.  A trip ends where the next fix of the same operator is over an hour away.
Fixes are first summed up per ten minutes, as no longer gap fits inside, so that
the windows that find trips run over a table bounded by time, not by fixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosonic.functions.timeparse import seconds_between
from aerosonic.operators.fixes import counted_fixes
from aerosonic.session import materialize, spread

TRIP_GAP_S = 3600


def split_trips(fixes: DataFrame, gap_s: int = TRIP_GAP_S) -> DataFrame:
    """Every counted fix with the number and the id of its trip.

    Trips belong to one ``flight_id`` and ``operator_code``; a step of more than
    ``gap_s`` seconds begins a new one.  ``trip_no`` numbers a flight's trips from 1 by
    first fix, then operator; ``trip_id`` is ``flight_id``, ``#`` and that number.
    """
    counted = counted_fixes(fixes, min(gap_s, 600)).select("fix_id", "flight_id", "operator_code", "ts", "bucket")
    counted = materialize(counted, "trip-fixes")
    keys = ["flight_id", "operator_code"]
    spans = counted.groupBy(*keys, "bucket").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    order = Window.partitionBy(*keys).orderBy("bucket")
    gap = seconds_between(F.lag("last").over(order), F.col("first"))
    spans = spans.withColumn("begins", F.coalesce(gap > gap_s, F.lit(True)).cast("int")).withColumn("trip", F.sum("begins").over(order))
    trips = spans.where("begins = 1").select(*keys, "trip", "first")
    trips = trips.withColumn("trip_no", F.row_number().over(Window.partitionBy("flight_id").orderBy("first", "operator_code")))
    known = spans.select(*keys, "bucket", "trip").join(trips.drop("first"), [*keys, "trip"])
    numbered = spread(counted, *keys, "bucket").join(known.drop("trip"), [*keys, "bucket"])
    return numbered.select(
        "fix_id", "flight_id", "operator_code", "ts", "trip_no", F.concat("flight_id", F.lit("#"), "trip_no").alias("trip_id")
    )


def fixes_by_trip(fixes: DataFrame, gap_s: int = TRIP_GAP_S) -> DataFrame:
    """The counted fixes as extraction reads them, with the trip id as flight name."""
    trips = split_trips(fixes, gap_s).select("fix_id", "trip_id")
    return fixes.join(trips, "fix_id").withColumn("flight_id", F.col("trip_id")).select(*fixes.columns)
