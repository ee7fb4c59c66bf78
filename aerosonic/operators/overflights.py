"""Overflight events: one closest approach per station and flight, with its measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosonic.functions.geometry import clip_interval, compass_bearing, horizontal_distance
from aerosonic.functions.numeric import round_half_away
from aerosonic.functions.timeparse import seconds_between
from aerosonic.operators.fixes import COUNTED_FIXES_SQL, DEFAULT_BUCKET_S, counted_fixes
from aerosonic.operators.numbering import number_within_groups
from aerosonic.operators.segments import SEGMENTS_SQL, build_segments, climb_mps, segment_note, speed_kph
from aerosonic.operators.spatial import (
    DEFAULT_RADIUS_M,
    USABLE_STATIONS_SQL,
    clip_segments,
    closest_approach,
    clipped_sql,
    search_extent,
    usable_stations,
)
from aerosonic.schemas import OVERFLIGHT_COLUMNS
from aerosonic.session import materialize


def number_events(approaches: DataFrame) -> DataFrame:
    """Number each station's flights from 1 in flight-id order (binary string order)."""
    keyed = approaches.withColumn("_order", F.col("flight_id").cast("binary"))
    numbered = number_within_groups(keyed, "station_id", ["_order"], "event_id")
    return numbered.withColumn("event_id", F.col("event_id").cast("int")).drop("_order")


def overflight_measures(approaches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 14 overflight columns from numbered closest approaches.

    Expects the winning segment (``t0``, ``t1``, ``x0`` .. ``alt1``), the
    closest point (``cx``, ``cy``, ``u``) and the station's ``sx``, ``sy`` and
    ``elevation``.  Rounding is half away from zero.
    """
    dt = seconds_between(F.col("t0"), F.col("t1"))
    length = horizontal_distance(F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"))
    altitude = F.col("alt0") + (F.col("alt1") - F.col("alt0")) * F.col("u")
    h = horizontal_distance(F.col("cx"), F.col("cy"), F.col("sx"), F.col("sy"))
    out = approaches.withColumn("_dt", dt).withColumn("_len", length).withColumn("altitude_m", altitude)
    slant = F.sqrt(h * h + (F.col("altitude_m") - F.col("elevation")) ** 2)
    return out.select(
        "station_id",
        "flight_id",
        F.col("event_id").cast("int"),
        round_half_away(slant).alias("slant_m"),
        F.timestamp_add("SECOND", F.floor(F.col("u") * F.col("_dt")), F.col("t0")).alias("approach_ts"),
        speed_kph(F.col("_len"), F.col("_dt")).alias("speed_kph"),
        F.col("_dt").cast("double").alias("interval_s"),
        round_half_away(F.col("_len")).alias("interval_m"),
        climb_mps(F.col("alt0"), F.col("alt1"), F.col("_dt")).alias("climb_mps"),
        compass_bearing(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")).alias("bearing_deg"),
        segment_note(F.col("_len"), F.col("_dt")).alias("note"),
        F.col("cx").alias("x"),
        F.col("cy").alias("y"),
        F.col("altitude_m").cast("double"),
        *keep,
    )


def approaches_from_fixes(
    fixes: DataFrame,
    stations: DataFrame,
    radius: float = DEFAULT_RADIUS_M,
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Closest approach per (station, flight) from raw fixes and raw stations."""
    usable = usable_stations(stations)
    segments = build_segments(counted_fixes(fixes, bucket_s), extent=search_extent(usable, radius))
    clipped = clip_segments(segments, usable, radius)
    return closest_approach(clipped)


def extract_overflights(
    fixes: DataFrame,
    stations: DataFrame,
    radius: float = DEFAULT_RADIUS_M,
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Overflight events for every station and every flight that enters its disc.

    Fixes are validated and de-duplicated, joined into segments, clipped to
    each station's horizontal disc of ``radius`` metres, and the clipped point
    nearest the station in 3-D is interpolated for time and altitude.
    """
    approaches = approaches_from_fixes(fixes, stations, radius, bucket_s)
    return overflight_measures(number_events(approaches))


def to_overflight_records(overflights: DataFrame) -> DataFrame:
    """Exactly the 14 overflight columns, in file order."""
    return overflights.select(*OVERFLIGHT_COLUMNS)


def flights_in_range(clipped: DataFrame, stations: DataFrame) -> DataFrame:
    """Per usable station, the number of distinct flights reaching its disc (zeros kept)."""
    counts = clipped.groupBy("station_id").agg(F.count_distinct("flight_id").alias("flights"))
    return (
        stations.select("station_id")
        .join(counts, "station_id", "left")
        .select("station_id", F.coalesce(F.col("flights"), F.lit(0)).cast("long").alias("flights"))
    )


def flag_slow(overflights: DataFrame, min_kph: float = 50.0) -> DataFrame:
    """Flag events slower than ``min_kph``; every row is kept, null speed gives null."""
    return overflights.select(
        "station_id", "event_id", "speed_kph", (F.col("speed_kph") < min_kph).alias("slow")
    )


def stations_with_events(overflights: DataFrame) -> DataFrame:
    """Distinct stations of an overflight table with their number of distinct events."""
    return overflights.groupBy("station_id").agg(
        F.count_distinct("event_id").cast("long").alias("events")
    )


def lower_median(df: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """Per group, the lower median of the non-null ``value``: the middle value, or the
    smaller of the two middle values; groups with no value are absent.

    Exact, and without holding a group's values in one task: values are first
    counted per (group, value), partially on the map side, so the windows that
    find the middle rank run over a histogram whose size is bounded by the
    number of distinct values (whole metres, tenths of km/h), not by the rows.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    ranked = hist.withColumn("_cum", F.sum("_c").over(upto)).withColumn("_n", F.sum("_c").over(whole))
    return ranked.where(F.col("_cum") >= F.ceil(F.col("_n") / 2)).groupBy(*group).agg(
        F.min(value).cast("double").alias(out)
    )


def radius_sweep(
    fixes: DataFrame,
    stations: DataFrame,
    radii: tuple[float, ...] = (2000.0, 5000.0, 10000.0, 20000.0),
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Per station and radius: flights reaching the disc and their lower-median slant range.

    A segment that reaches a small disc also reaches the largest one, so the
    spatial join runs once, at the largest radius; each radius then recomputes
    the clipped range of the joined pairs by column arithmetic, and one
    aggregate per (station, flight, radius) finds every closest approach.  These are
    written, as counts and medians both read them.
    """
    usable = usable_stations(stations)
    segments = build_segments(counted_fixes(fixes, bucket_s), extent=search_extent(usable, max(radii)))
    widest = clip_segments(segments, usable, max(radii)).drop("lo", "hi")
    per_radius = widest.withColumn("radius_m", F.explode(F.array(*[F.lit(float(r)) for r in radii])))
    lo, hi = clip_interval(
        F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"), F.col("sx"), F.col("sy"), F.col("radius_m")
    )
    per_radius = per_radius.withColumn("lo", lo).withColumn("hi", hi).where(F.col("lo") <= F.col("hi"))
    near = closest_approach(per_radius, keys=("station_id", "flight_id", "radius_m"))
    h = horizontal_distance(F.col("cx"), F.col("cy"), F.col("sx"), F.col("sy"))
    altitude = F.col("alt0") + (F.col("alt1") - F.col("alt0")) * F.col("u")
    slants = near.withColumn("slant_m", round_half_away(F.sqrt(h * h + (altitude - F.col("elevation")) ** 2)))
    slants = materialize(slants.select("station_id", "radius_m", "slant_m"), "sweep-slants")
    counts = slants.groupBy("station_id", "radius_m").agg(F.count(F.lit(1)).alias("events"))
    medians = lower_median(slants, ["station_id", "radius_m"], "slant_m", "median_slant_m")
    grid = usable.select("station_id", F.explode(F.array(*[F.lit(float(r)) for r in radii])).alias("radius_m"))
    return (
        grid.join(counts, ["station_id", "radius_m"], "left")
        .join(medians, ["station_id", "radius_m"], "left")
        .select(
            "station_id",
            F.col("radius_m").cast("int").alias("radius_m"),
            F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
            F.col("median_slant_m").cast("double"),
        )
    )


def station_daily_exposure(overflights: DataFrame, low_m: float = 1000.0) -> DataFrame:
    """Per station and local date: events, nearest slant, lower-median speed, low passes."""
    daily = overflights.withColumn("day", F.to_date("approach_ts"))
    counts = daily.groupBy("station_id", "day").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.min("slant_m").alias("min_slant_m"),
        F.count_if(F.col("slant_m") < low_m).cast("long").alias("low_passes"),
    )
    medians = lower_median(daily, ["station_id", "day"], "speed_kph", "median_speed_kph")
    return counts.join(medians, ["station_id", "day"], "left").select(
        "station_id", "day", "events", "min_slant_m", "median_speed_kph", "low_passes"
    )


def hourly_profile(overflights: DataFrame, low_m: float = 1000.0) -> DataFrame:
    """Per station and local hour of day (0-23): events, nearest and lower-median slant, low passes.

    The diurnal shape of a station's exposure, e.g. to compare early-morning
    and midday traffic.
    """
    hourly = overflights.withColumn("hour", F.hour("approach_ts").cast("int"))
    counts = hourly.groupBy("station_id", "hour").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.min("slant_m").alias("min_slant_m"),
        F.count_if(F.col("slant_m") < low_m).cast("long").alias("low_passes"),
    )
    medians = lower_median(hourly, ["station_id", "hour"], "slant_m", "median_slant_m")
    return counts.join(medians, ["station_id", "hour"], "left").select(
        "station_id", "hour", "events", "min_slant_m", "median_slant_m", "low_passes"
    )


def operator_exposure(overflights: DataFrame, fixes: DataFrame, low_m: float = 1000.0) -> DataFrame:
    """Per station and aircraft operator: events, nearest slant range and low passes.

    ``overflights`` must carry ``fix_id0``, the start fix of the winning
    segment; the operator is the one that uploaded that fix.
    """
    operators = fixes.select(F.col("fix_id").alias("fix_id0"), "operator_code")
    return (
        overflights.join(operators, "fix_id0")
        .groupBy("station_id", "operator_code")
        .agg(
            F.count(F.lit(1)).cast("long").alias("events"),
            F.min("slant_m").alias("min_slant_m"),
            F.count_if(F.col("slant_m") < low_m).cast("long").alias("low_passes"),
        )
    )


def _round_sql(expr: str, digits: int = 0) -> str:
    scale = 10**digits
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5) / {scale} + 0.0)"


def overflight_measures_sql(source: str) -> str:
    """Reference SQL (DuckDB): the 14 overflight columns of numbered closest approaches in ``source``."""
    dt = "CAST(date_diff('second', t0, t1) AS BIGINT)"
    length = "sqrt((x1-x0)*(x1-x0) + (y1-y0)*(y1-y0))"
    alt = "(alt0 + (alt1 - alt0) * u)"
    h2 = "((cx-sx)*(cx-sx) + (cy-sy)*(cy-sy))"
    bearing = f"((({_round_sql('(((degrees(atan2(x1-x0, y1-y0)) % 360) + 360) % 360)', 1)}) % 360 + 360) % 360)"
    return f"""
SELECT station_id, flight_id, CAST(event_id AS INTEGER) AS event_id,
  {_round_sql(f"sqrt({h2} + ({alt} - elevation)*({alt} - elevation))")} AS slant_m,
  t0 + to_seconds(CAST(floor(u * dts) AS BIGINT)) AS approach_ts,
  CASE WHEN dts <> 0 THEN {_round_sql("3.6 * len / dts", 1)} END AS speed_kph,
  CAST(dts AS DOUBLE) AS interval_s,
  {_round_sql("len")} AS interval_m,
  CASE WHEN dts <> 0 THEN {_round_sql("(alt1 - alt0) / dts", 2)} END AS climb_mps,
  CASE WHEN len <> 0 THEN {bearing} END AS bearing_deg,
  (CASE WHEN len = 0 THEN 'Zero distance - duplicate points; ' ELSE '' END) ||
  (CASE WHEN dts = 0 THEN 'Zero time change; ' ELSE '' END) AS note,
  cx AS x, cy AS y, CAST({alt} AS DOUBLE) AS altitude_m
FROM (SELECT *, {dt} AS dts, {length} AS len FROM {source})"""


def extract_overflights_sql(radius: float = DEFAULT_RADIUS_M) -> str:
    """Reference SQL (DuckDB) of :func:`extract_overflights`, by brute force."""
    return f"""WITH {COUNTED_FIXES_SQL}, {SEGMENTS_SQL}, {USABLE_STATIONS_SQL}, {clipped_sql(radius)},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY flight_id) AS event_id FROM best
)
{overflight_measures_sql("numbered")}"""
