"""Tracks: fixes without glitches, joined trip by trip, the visits they pay to stations and the traffic they make.

Everything here may meet a flight name that holds a large share of all fixes.
Windows therefore run within ten-minute buckets, and what they need from beyond a
bucket comes from tables with one row per flight and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosonic.functions.geometry import horizontal_distance
from aerosonic.functions.numeric import round_half_away
from aerosonic.functions.timeparse import epoch_seconds, seconds_between
from aerosonic.operators.fixes import DEFAULT_BUCKET_S, counted_fixes
from aerosonic.operators.segments import build_segments, with_interval
from aerosonic.operators.spatial import DEFAULT_RADIUS_M, clip_segments, usable_stations, with_closest_point
from aerosonic.operators.trips import split_trips
from aerosonic.session import materialize, spread, task_count, write_table

MAX_SPEED_MPS = 340.0
CELL_M = 1000.0
# A segment counts in a cell only where it runs farther than this.
_TOUCH_M = 0.001


def flag_glitches(fixes: DataFrame, max_speed_mps: float = MAX_SPEED_MPS) -> DataFrame:
    """The counted fixes with ``glitch``: true where the aircraft could not have been.

    The fixes of one flight name and tracker file are judged in order of time.  A fix
    is a glitch if both the step to it and the step from it are faster than
    ``max_speed_mps``, while a step past it is not.  All are judged on the full
    sequence at once, so a sequence's first and last fix always stay.
    """
    counted = materialize(counted_fixes(fixes), "counted-fixes")
    keys = ["flight_id", "tracker_file"]
    place = F.struct("ts", "fix_id", "x", "y")
    dealt = spread(counted, *keys, "bucket")
    edges = dealt.groupBy(*keys, "bucket").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    buckets = Window.partitionBy(*keys).orderBy("bucket")
    edges = edges.select(*keys, "bucket", F.lag("last").over(buckets).alias("_past"), F.lead("first").over(buckets).alias("_coming"))
    order = Window.partitionBy(*keys, "bucket").orderBy("ts", "fix_id")
    # Neighbours are found first, as the join can then use their order and sorts nothing again.
    beside = dealt.select(
        "*", place.alias("_here"), F.lag(place).over(order).alias("_lag"), F.lead(place).over(order).alias("_lead")
    )
    near = beside.join(edges, [*keys, "bucket"]).select(
        *counted.columns,
        "_here",
        F.coalesce("_lag", "_past").alias("_before"),
        F.coalesce("_lead", "_coming").alias("_after"),
    )

    def impossible(a: str, b: str) -> Column:
        length = horizontal_distance(F.col(f"{a}.x"), F.col(f"{a}.y"), F.col(f"{b}.x"), F.col(f"{b}.y"))
        return length > max_speed_mps * seconds_between(F.col(f"{a}.ts"), F.col(f"{b}.ts"))

    glitch = impossible("_before", "_here") & impossible("_here", "_after") & ~impossible("_before", "_after")
    return near.select(*counted.columns, F.coalesce(glitch, F.lit(False)).alias("glitch"))


def remove_glitches(fixes: DataFrame, out_root: str) -> dict[str, DataFrame]:
    """Write the fixes that stay (``fixes``) and the removed ones (``glitches``) into a new folder.

    Both keep the columns of the upload, so that extraction reads ``fixes`` as it reads
    an upload, and add ``ts``, the parsed local time.
    """
    flagged = materialize(flag_glitches(fixes).select(*fixes.columns, "ts", "glitch"), "flagged-fixes")
    return {
        "fixes": write_table(flagged.where("NOT glitch").drop("glitch"), out_root, "fixes"),
        "glitches": write_table(flagged.where("glitch").drop("glitch"), out_root, "glitches"),
    }


def trip_segments(fixes: DataFrame, extent: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Segments between the consecutive fixes of each trip, glitches left out; ``flight_id`` is the trip's id.

    Trips are told apart before glitches go, so removals never join or part them.
    Segments outside ``extent`` may be left out, see :func:`aerosonic.operators.segments.build_segments`.
    """
    # Both shuffles hold every fix, so their tasks grow in number with the fixes and not in size.
    tasks = task_count(fixes)
    trips = split_trips(fixes).select("fix_id", "trip_id")
    kept = flag_glitches(fixes).where("NOT glitch").repartition(tasks, "fix_id").join(trips, "fix_id")
    by_trip = kept.withColumn("flight_id", F.col("trip_id")).repartition(tasks, "flight_id", "bucket")
    return build_segments(by_trip, extent=extent)


def _crossing(start: Column, step: Column, cell: Column, size: float) -> tuple[Column, Column]:
    """The range of u in which start + u * step lies in a row or column of cells."""
    enter, leave = (F.try_divide(edge * size - start, step) for edge in (cell, cell + 1))
    return F.coalesce(F.least(enter, leave), F.lit(0.0)), F.coalesce(F.greatest(enter, leave), F.lit(1.0))


def map_air_traffic(segments: DataFrame, cell_m: float = CELL_M) -> DataFrame:
    """Trips, metres and seconds flown in every square cell that a track crosses.

    ``segments`` come from :func:`trip_segments`.  Each is cut at the columns of the
    grid, then each part at its rows, so a cell is met once per segment however long
    that is.  Time is spread evenly over a segment's length; a segment that does not
    move gives all its time to the cell it stands in.
    """
    seg = with_interval(segments).withColumn("still", F.col("length_m") <= _TOUCH_M)
    dx, dy = F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")

    def cells(a: Column, b: Column) -> Column:
        end = F.when(F.col("still"), a).otherwise(b)
        return F.sequence(F.floor(F.least(a, end) / cell_m), F.floor(F.greatest(a, end) / cell_m))

    seg = seg.select("*", F.explode(cells(F.col("x0"), F.col("x1"))).alias("cell_x"))
    enter, leave = _crossing(F.col("x0"), dx, F.col("cell_x"), cell_m)
    seg = seg.withColumn("ua", F.greatest(enter, F.lit(0.0))).withColumn("ub", F.least(leave, F.lit(1.0)))
    # Widened by far less than a segment must run in a cell, lest rounding miss a row.
    low, high = (F.col("y0") + F.col(u) * dy for u in ("ua", "ub"))
    slack = F.when(dy == 0, 0.0).otherwise(_TOUCH_M / 100) * F.when(dy < 0, -1).otherwise(1)
    rows = F.when(F.col("still"), cells(F.col("y0"), F.col("y0"))).otherwise(cells(low - slack, high + slack))
    seg = seg.select("*", F.explode(rows).alias("cell_y"))
    enter, leave = _crossing(F.col("y0"), dy, F.col("cell_y"), cell_m)
    share = F.when(F.col("still"), 1.0).otherwise(F.least("ub", leave) - F.greatest("ua", enter))
    parts = seg.withColumn("share", share).where(F.col("still") | (F.col("share") * F.col("length_m") > _TOUCH_M))
    by_trip = parts.groupBy("cell_x", "cell_y", "flight_id").agg(
        F.sum(F.col("share") * F.col("length_m")).alias("flown_m"), F.sum(F.col("share") * F.col("dt_s")).alias("flown_s")
    )
    return by_trip.groupBy("cell_x", "cell_y").agg(
        F.count("*").alias("trips"), F.sum("flown_m").alias("flown_m"), F.sum("flown_s").alias("flown_s")
    )


def list_visits(segments: DataFrame, stations: DataFrame, radius: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Every unbroken stretch of a trip's track inside a station's disc, with its closest approach.

    ``segments`` come from :func:`trip_segments`.  A clipped segment that starts inside
    the disc carries on the stretch before it; any other begins a visit.  Times are
    interpolated along the segments; ``stay_s`` is taken before they are floored.
    """
    clipped = materialize(clip_segments(segments, usable_stations(stations), radius), "visits")
    clipped = clipped.withColumn("bucket", F.floor(epoch_seconds(F.col("t0")) / DEFAULT_BUCKET_S))
    clipped = clipped.withColumn("enters", (F.col("lo") > 0).cast("int"))
    keys = ["station_id", "flight_id"]
    order = Window.partitionBy(*keys, "bucket").orderBy("t0", "fix_id0")
    buckets = Window.partitionBy(*keys).orderBy("bucket")
    totals = clipped.groupBy(*keys, "bucket").agg(
        F.sum("enters").alias("n"), F.min(F.struct("t0", "fix_id0", "enters")).alias("first")
    )
    # A track that starts inside the disc begins its first visit without entering.
    earlier = F.sum("n").over(buckets) - F.col("n") + 1 - F.first("first.enters").over(buckets)
    visits = spread(clipped, *keys, "bucket").join(totals.select(*keys, "bucket", earlier.alias("earlier")), [*keys, "bucket"])
    visits = visits.withColumn("visit_no", (F.sum("enters").over(order) + F.col("earlier")).cast("int"))

    dt = seconds_between(F.col("t0"), F.col("t1"))
    near = with_closest_point(visits).withColumn("altitude_m", F.col("alt0") + (F.col("alt1") - F.col("alt0")) * F.col("u"))
    across = horizontal_distance(F.col("cx"), F.col("cy"), F.col("sx"), F.col("sy"))
    slant = F.sqrt(across * across + (F.col("altitude_m") - F.col("elevation")) ** 2).alias("slant")
    found = near.groupBy(*keys, "visit_no").agg(
        F.min(F.struct("t0", "fix_id0", (F.col("lo") * dt).alias("after"))).alias("enter"),
        F.max(F.struct("t0", "fix_id0", (F.col("hi") * dt).alias("after"))).alias("exit"),
        F.min(F.struct("dist3d_m", "t0", "fix_id0", (F.col("u") * dt).alias("after"), slant)).alias("best"),
    )

    def moment(point: str) -> Column:
        return F.timestamp_add("SECOND", F.floor(f"{point}.after"), F.col(f"{point}.t0"))

    stay = seconds_between(F.col("enter.t0"), F.col("exit.t0")) + F.col("exit.after") - F.col("enter.after")
    return found.select(
        "station_id",
        F.col("flight_id").alias("trip_id"),
        "visit_no",
        moment("enter").alias("enter_ts"),
        moment("exit").alias("exit_ts"),
        stay.alias("stay_s"),
        moment("best").alias("approach_ts"),
        round_half_away(F.col("best.slant")).alias("slant_m"),
    )
