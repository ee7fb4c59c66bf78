"""Overflights computed from stored flight polylines.

Operators can upload flight lines drawn through their fixes instead of (or
as well as) the fixes.  Two extractions use them:

* :func:`extract_overflights_from_lines` finds the closest point on the
  polylines exactly as the fix-based extraction does, and takes times and
  altitudes from the fixes lying exactly on the winning segment's vertices.
* :func:`extract_overflights_compat` reproduces the arithmetic behind legacy
  event tables: closest point on the first line that enters the disc, then
  the two in-range fixes nearest that point (ranked against height 0, in
  distance order rather than time order), with its sentinels, its climb-rate
  sign and its quadrant-based bearing.  Use it to compare with event tables
  produced that way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosonic.functions.geometry import horizontal_distance
from aerosonic.functions.numeric import round_half_away
from aerosonic.functions.timeparse import seconds_between
from aerosonic.operators.fixes import parse_fix_times, reject_reason
from aerosonic.operators.overflights import number_events, overflight_measures
from aerosonic.operators.spatial import (
    DEFAULT_RADIUS_M,
    clip_segments,
    closest_approach,
    fixes_within_radius,
    nearest_fixes,
    require_min_fixes,
    usable_stations,
)
from aerosonic.plans.ingest import line_segments
from aerosonic.schemas import OVERFLIGHT_COLUMNS
from aerosonic.session import bounded_broadcast, materialize

LINE_TIE_ORDER = ("line_id", "part_no", "seg_no")

# Substitutes that legacy event tables carry for a zero distance or time step.
ZERO_DISTANCE_SENTINEL_M = 100000
ZERO_TIME_SENTINEL_S = 10000000


def complete_line_segments(lines: DataFrame) -> DataFrame:
    """Line segments whose six coordinates are all present."""
    segs = line_segments(lines)
    return segs.where(
        F.col("x0").isNotNull() & F.col("y0").isNotNull() & F.col("z0").isNotNull()
        & F.col("x1").isNotNull() & F.col("y1").isNotNull() & F.col("z1").isNotNull()
    )


def _vertex_fixes(fixes: DataFrame, keys: DataFrame) -> DataFrame:
    """For each (flight_id, x, y, z) key, the lowest-id valid fix lying exactly there."""
    valid = fixes.where(F.col("ts").isNotNull() & F.col("altitude").isNotNull())
    hits = valid.join(bounded_broadcast(keys), ["flight_id", "x", "y", "z"], "left_semi")
    return hits.groupBy("flight_id", "x", "y", "z").agg(
        F.min(F.struct("fix_id", "ts", "altitude")).alias("f")
    )


def extract_overflights_from_lines(
    lines: DataFrame,
    fixes: DataFrame,
    stations: DataFrame,
    radius: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Closest approaches on the stored polylines, timed by the fixes at their vertices.

    Segments of all lines of a flight are pooled; ties go to the lowest
    line, part, then vertex.  Times and altitudes come from the fix at the
    winning segment's start and end vertex (same flight, same x, y and z,
    valid time and altitude, lowest ``fix_id``); where either is missing the
    measures that need them are null.
    """
    usable = usable_stations(stations)
    segs = complete_line_segments(lines)
    # Written once: the winners feed the vertex lookup and both joins below.
    best = materialize(
        closest_approach(clip_segments(segs, usable, radius), tie_order=LINE_TIE_ORDER), "line-approaches"
    )
    ends = best.select("flight_id", F.col("x0").alias("x"), F.col("y0").alias("y"), F.col("z0").alias("z")).unionByName(
        best.select("flight_id", F.col("x1").alias("x"), F.col("y1").alias("y"), F.col("z1").alias("z"))
    ).distinct()
    at = _vertex_fixes(parse_fix_times(fixes), ends)
    start = at.select(
        "flight_id", F.col("x").alias("x0"), F.col("y").alias("y0"), F.col("z").alias("z0"),
        F.col("f.ts").alias("t0"), F.col("f.altitude").alias("alt0"),
    )
    end = at.select(
        "flight_id", F.col("x").alias("x1"), F.col("y").alias("y1"), F.col("z").alias("z1"),
        F.col("f.ts").alias("t1"), F.col("f.altitude").alias("alt1"),
    )
    timed = (
        best.join(start, ["flight_id", "x0", "y0", "z0"], "left")
        .join(end, ["flight_id", "x1", "y1", "z1"], "left")
    )
    return overflight_measures(number_events(timed)).select(*OVERFLIGHT_COLUMNS)


def extract_overflights_compat(
    lines: DataFrame,
    fixes: DataFrame,
    stations: DataFrame,
    radius: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Overflights with the legacy pairing, rounding and sentinels.

    * The closest point C lies on the lowest-``line_id`` line of the flight
      that enters the disc.
    * Events are numbered over every flight whose line enters the disc, then
      flights with fewer than two in-range fixes are dropped (numbers keep
      their gaps).
    * Fix 0 and fix 1 are the two in-range fixes nearest (Cx, Cy, 0) in 3-D;
      d0 and d1 their horizontal distances to C.  Re-sent copies of a fix
      count and pair like any other, which is where most zero steps come from.
    * L = round(d0 + d1), or 100000 with a note when 0; dt = t1 - t0 signed,
      or 10000000 with a note when 0, reported as |dt|; f = d0 / L.
    * Speed = |round(L / dt)| * 3.6; climb = round(-(alt1 - alt0) f / dt, 2);
      time = t0 + dt f (to the microsecond, then floored to the second).
    * Bearing: theta, the angle from fix 1 to C anticlockwise from east
      (plus 180 when negative), maps to 90 - theta (theta <= 90) or
      180 - theta, plus 180 when the step runs west in time order.
    """
    usable = usable_stations(stations)
    segs = complete_line_segments(lines)
    # The clipped lines and the in-range fixes each feed two branches, so
    # each is written once instead of being recomputed per branch.
    clipped = materialize(clip_segments(segs, usable, radius), "compat-clipped")
    first_line = clipped.groupBy("station_id", "flight_id").agg(F.min("line_id").alias("line_id"))
    on_first = clipped.join(first_line, ["station_id", "flight_id", "line_id"], "left_semi")
    approaches = number_events(closest_approach(on_first, tie_order=LINE_TIE_ORDER))

    timed = parse_fix_times(fixes).where(reject_reason().isNull())
    in_range = materialize(fixes_within_radius(timed, usable, radius), "compat-in-range")
    enough = require_min_fixes(in_range, 2).select("station_id", "flight_id")
    approaches = approaches.join(enough, ["station_id", "flight_id"], "left_semi")
    ranked = nearest_fixes(approaches, in_range, k=2, carry=("ts", "x", "y", "altitude"))
    f0 = ranked.where(F.col("rank") == 1).select(
        "station_id", "flight_id", F.col("ts").alias("t0"), F.col("x").alias("fx0"),
        F.col("y").alias("fy0"), F.col("altitude").alias("alt0"),
    )
    f1 = ranked.where(F.col("rank") == 2).select(
        "station_id", "flight_id", F.col("ts").alias("t1"), F.col("x").alias("fx1"),
        F.col("y").alias("fy1"), F.col("altitude").alias("alt1"),
    )
    base = approaches.select(
        "station_id", "flight_id", "event_id", "cx", "cy", "sx", "sy", "elevation"
    ).join(f0, ["station_id", "flight_id"]).join(f1, ["station_id", "flight_id"])

    d0 = horizontal_distance(F.col("fx0"), F.col("fy0"), F.col("cx"), F.col("cy"))
    d1 = horizontal_distance(F.col("fx1"), F.col("fy1"), F.col("cx"), F.col("cy"))
    length = round_half_away(d0 + d1)
    dt_raw = seconds_between(F.col("t0"), F.col("t1"))
    out = (
        base.withColumn("_d0", d0)
        .withColumn("_len0", length)
        .withColumn("_dt0", dt_raw)
        .withColumn("_len", F.when(F.col("_len0") == 0, F.lit(float(ZERO_DISTANCE_SENTINEL_M))).otherwise(F.col("_len0")))
        .withColumn("_dt", F.when(F.col("_dt0") == 0, F.lit(ZERO_TIME_SENTINEL_S)).otherwise(F.col("_dt0")))
        .withColumn("_f", F.col("_d0") / F.col("_len"))
    )
    theta0 = F.degrees(F.atan2(F.col("cy") - F.col("fy1"), F.col("cx") - F.col("fx1")))
    theta = F.when(theta0 < 0, theta0 + 180).otherwise(theta0)
    quadrant = F.when(theta <= 90, 90 - theta).otherwise(180 - theta)
    west = ((F.col("_dt") > 0) & (F.col("fx0") > F.col("fx1"))) | (
        (F.col("_dt") < 0) & (F.col("fx0") < F.col("fx1"))
    )
    bearing = quadrant + F.when(west, F.lit(180.0)).otherwise(F.lit(0.0))
    altitude = F.col("alt0") + (F.col("alt1") - F.col("alt0")) * F.col("_f")
    offset = F.floor(round_half_away(F.col("_dt") * F.col("_f"), 6))
    h = horizontal_distance(F.col("cx"), F.col("cy"), F.col("sx"), F.col("sy"))
    note = F.concat(
        F.when(F.col("_len0") == 0, F.lit("Zero distance - duplicate points; ")).otherwise(F.lit("")),
        F.when(F.col("_dt0") == 0, F.lit("Zero time change; ")).otherwise(F.lit("")),
    )
    return out.withColumn("altitude_m", altitude.cast("double")).select(
        "station_id",
        "flight_id",
        F.col("event_id").cast("int"),
        round_half_away(F.sqrt(h * h + (F.col("altitude_m") - F.col("elevation")) ** 2)).alias("slant_m"),
        F.timestamp_add("SECOND", offset, F.col("t0")).alias("approach_ts"),
        round_half_away(F.abs(round_half_away(F.col("_len") / F.col("_dt"))) * 3.6, 1).alias("speed_kph"),
        F.abs(F.col("_dt")).cast("double").alias("interval_s"),
        F.col("_len").cast("double").alias("interval_m"),
        round_half_away(-(F.col("alt1") - F.col("alt0")) * F.col("_f") / F.col("_dt"), 2).alias("climb_mps"),
        round_half_away(bearing, 1).alias("bearing_deg"),
        note.alias("note"),
        F.col("cx").alias("x"),
        F.col("cy").alias("y"),
        "altitude_m",
    )
