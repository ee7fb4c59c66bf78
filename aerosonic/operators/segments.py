"""Straight flight segments between consecutive fixes, and their kinematics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosonic.functions.geometry import compass_bearing, horizontal_distance
from aerosonic.functions.numeric import round_half_away
from aerosonic.functions.timeparse import seconds_between
from aerosonic.session import materialize

_POINT = ["fix_id", "ts", "x", "y", "z", "altitude"]

SEGMENT_COLUMNS = [
    "fix_id0", "fix_id1", "flight_id", "t0", "t1",
    "x0", "y0", "z0", "alt0", "x1", "y1", "z1", "alt1",
]


def _flatten(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.select(
        F.col(f"{start}.fix_id").alias("fix_id0"),
        F.col(f"{end}.fix_id").alias("fix_id1"),
        "flight_id",
        F.col(f"{start}.ts").alias("t0"),
        F.col(f"{end}.ts").alias("t1"),
        F.col(f"{start}.x").alias("x0"),
        F.col(f"{start}.y").alias("y0"),
        F.col(f"{start}.z").alias("z0"),
        F.col(f"{start}.altitude").alias("alt0"),
        F.col(f"{end}.x").alias("x1"),
        F.col(f"{end}.y").alias("y1"),
        F.col(f"{end}.z").alias("z1"),
        F.col(f"{end}.altitude").alias("alt1"),
    )


def _meets(extent: tuple[float, float, float, float]) -> Column:
    """Whether the box around a step from ``p`` to ``n`` touches (xmin, xmax, ymin, ymax)."""
    inside = [
        (F.least(f"p.{axis}", f"n.{axis}") <= high) & (F.greatest(f"p.{axis}", f"n.{axis}") >= low)
        for axis, low, high in (("x", *extent[:2]), ("y", *extent[2:]))
    ]
    return inside[0] & inside[1]


def build_segments(
    counted: DataFrame, keep_walk: bool = True, extent: tuple[float, float, float, float] | None = None
) -> DataFrame:
    """Join each flight's consecutive counted fixes, ordered by (time, fix_id).

    ``counted`` comes from :func:`aerosonic.operators.fixes.counted_fixes` and
    carries a time ``bucket``.  The walk runs per ``(flight_id, bucket)``, so a
    flight name shared by many trips is spread over many tasks.  The last fix
    of a bucket is then joined to the first fix of the flight's next non-empty
    bucket through two small tables with one row per flight-bucket.

    With ``keep_walk`` the per-bucket walk is written once under the
    checkpoint root, so its three consumers scan it instead of re-sorting the
    fixes, and a lost executor does not repeat the shuffle.

    ``extent`` (xmin, xmax, ymin, ymax) leaves out segments that stay outside it before
    anything is written.  Steps at the ends of a bucket may remain, as they stitch it.
    """
    walk = Window.partitionBy("flight_id", "bucket").orderBy("ts", "fix_id")
    point = F.struct(*_POINT)
    walked = counted.select(
        "flight_id",
        "bucket",
        point.alias("p"),
        F.lead(point).over(walk).alias("n"),
        (F.row_number().over(walk) == 1).alias("is_head"),
    )
    if extent:
        walked = walked.where(F.col("is_head") | F.col("n").isNull() | _meets(extent))
    if keep_walk:
        walked = materialize(walked, "fix-walk")
    inner = walked.where(F.col("n").isNotNull()).select("flight_id", "p", "n")
    heads = walked.where(F.col("is_head")).select("flight_id", "bucket", F.col("p").alias("head"))
    tails = walked.where(F.col("n").isNull()).select("flight_id", "bucket", F.col("p").alias("tail"))
    following = heads.select(
        "flight_id",
        "bucket",
        F.lead("head").over(Window.partitionBy("flight_id").orderBy("bucket")).alias("next_head"),
    ).where(F.col("next_head").isNotNull())
    across = tails.join(following, ["flight_id", "bucket"]).select(
        "flight_id", F.col("tail").alias("p"), F.col("next_head").alias("n")
    )
    return _flatten(inner.unionByName(across), "p", "n")


def with_interval(segments: DataFrame) -> DataFrame:
    """Add ``length_m`` (horizontal, unrounded) and ``dt_s`` (whole seconds)."""
    return segments.withColumn(
        "length_m", horizontal_distance(F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"))
    ).withColumn("dt_s", seconds_between(F.col("t0"), F.col("t1")))


def speed_kph(length_m: F.Column, dt_s: F.Column) -> F.Column:
    """Ground speed in km/h to one decimal; null for a zero time step."""
    return F.when(dt_s != 0, round_half_away(F.lit(3.6) * length_m / dt_s, 1))


def climb_mps(alt0: F.Column, alt1: F.Column, dt_s: F.Column) -> F.Column:
    """Climb rate in m/s to two decimals, positive when climbing; null for dt 0."""
    return F.when(dt_s != 0, round_half_away((alt1 - alt0).cast("double") / dt_s, 2))


def segment_note(length_m: F.Column, dt_s: F.Column) -> F.Column:
    """The zero-distance and zero-time messages, in that order, or ''."""
    return F.concat(
        F.when(length_m == 0, F.lit("Zero distance - duplicate points; ")).otherwise(F.lit("")),
        F.when(dt_s == 0, F.lit("Zero time change; ")).otherwise(F.lit("")),
    )


def with_kinematics(segments: DataFrame) -> DataFrame:
    """Add length, time step, speed, climb, bearing and the degenerate-step note."""
    seg = with_interval(segments)
    return (
        seg.withColumn("speed_kph", speed_kph(F.col("length_m"), F.col("dt_s")))
        .withColumn("climb_mps", climb_mps(F.col("alt0"), F.col("alt1"), F.col("dt_s")))
        .withColumn(
            "bearing_deg",
            compass_bearing(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")),
        )
        .withColumn("note", segment_note(F.col("length_m"), F.col("dt_s")))
    )


def flag_degenerate(segments: DataFrame) -> DataFrame:
    """Segments with zero horizontal length or zero time step, with flags and note."""
    seg = with_interval(segments)
    return seg.where((F.col("length_m") == 0) | (F.col("dt_s") == 0)).select(
        "fix_id0",
        "fix_id1",
        "flight_id",
        (F.col("length_m") == 0).alias("zero_distance"),
        (F.col("dt_s") == 0).alias("zero_time"),
        segment_note(F.col("length_m"), F.col("dt_s")).alias("note"),
    )


def flight_gaps(segments: DataFrame, counted: DataFrame, gap_s: int = 3600) -> DataFrame:
    """Flight names whose consecutive fixes are more than ``gap_s`` apart.

    Such gaps suggest one name covers several trips.  Both aggregates are
    partial on the map side, so a heavily reused name does not overload a task.
    """
    seg = with_interval(segments)
    gaps = (
        seg.where(F.col("dt_s") > gap_s)
        .groupBy("flight_id")
        .agg(F.count(F.lit(1)).alias("gaps"), F.max("dt_s").alias("max_gap_s"))
    )
    spans = counted.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("fixes"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return gaps.join(spans, "flight_id").select(
        "flight_id",
        F.col("gaps").cast("long"),
        F.col("max_gap_s").cast("long"),
        F.col("fixes").cast("long"),
        "first_ts",
        "last_ts",
    )


# Reference SQL (DuckDB): segments over a plain per-flight window, as a CTE
# that follows the counted fixes.
SEGMENTS_SQL = r"""
walk AS (
  SELECT flight_id, fix_id AS fix_id0, ts AS t0, x AS x0, y AS y0, z AS z0, altitude AS alt0,
    lead(fix_id) OVER w AS fix_id1, lead(ts) OVER w AS t1, lead(x) OVER w AS x1,
    lead(y) OVER w AS y1, lead(z) OVER w AS z1, lead(altitude) OVER w AS alt1
  FROM counted WINDOW w AS (PARTITION BY flight_id ORDER BY ts, fix_id)
),
segments AS (SELECT * FROM walk WHERE fix_id1 IS NOT NULL)"""

# Reference SQL (DuckDB): the segments with their kinematics.
SEGMENT_KINEMATICS_SQL = r"""
kin AS (
  SELECT *, sqrt((x1-x0)*(x1-x0) + (y1-y0)*(y1-y0)) AS length_m,
    CAST(date_diff('second', t0, t1) AS BIGINT) AS dt_s
  FROM segments
)"""
