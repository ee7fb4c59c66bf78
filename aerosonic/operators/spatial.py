"""Spatial joins between flights and sound stations.

Spark has no spatial join, and a bare distance predicate plans as a nested
loop.  Every join here therefore goes through an equi-join on square grid
cells: each station is listed once per cell its search disc's bounding box
touches, each segment (or fix) once per cell its own box touches, and a pair
is kept only in the cell holding the lower-left corner of the two boxes'
overlap, so no pair is produced twice and no de-duplication shuffle is needed.
Long segments, such as GPS glitches hundreds of kilometres long, are first cut
into pieces no longer than a cell, so each piece touches at most four cells.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerosonic.functions.geometry import clip_interval, distance_3d, horizontal_distance
from aerosonic.session import BROADCAST_MAX_ROWS, bounded_broadcast, materialize

DEFAULT_RADIUS_M = 5000.0

# Margin added to every box so that rounding never separates touching boxes.
_EPS = 1e-3


def usable_stations(stations: DataFrame) -> DataFrame:
    """Stations whose code occurs once and that have both z and elevation."""
    counts = stations.groupBy("station_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        stations.join(counts, "station_id")
        .where((F.col("_n") == 1) & F.col("z").isNotNull() & F.col("elevation").isNotNull())
        .drop("_n")
    )


def _cells(lo: F.Column, hi: F.Column, cell: float) -> F.Column:
    return F.sequence(F.floor(lo / cell).cast("long"), F.floor(hi / cell).cast("long"))


def station_cells(stations: DataFrame, radius: float, cell: float) -> DataFrame:
    """One row per station and grid cell touched by its disc's bounding box."""
    r = radius + _EPS
    return (
        stations.select(
            F.col("station_id"),
            F.col("x").alias("sx"),
            F.col("y").alias("sy"),
            F.col("z").alias("sz"),
            F.col("elevation"),
            (F.col("x") - r).alias("s_minx"),
            (F.col("x") + r).alias("s_maxx"),
            (F.col("y") - r).alias("s_miny"),
            (F.col("y") + r).alias("s_maxy"),
        )
        .withColumn("cx", F.explode(_cells(F.col("s_minx"), F.col("s_maxx"), cell)))
        .withColumn("cy", F.explode(_cells(F.col("s_miny"), F.col("s_maxy"), cell)))
    )


def _keep_reference_cell(cell: float) -> F.Column:
    rx = F.greatest(F.col("p_minx"), F.col("s_minx"))
    ry = F.greatest(F.col("p_miny"), F.col("s_miny"))
    return (
        (rx <= F.least(F.col("p_maxx"), F.col("s_maxx")))
        & (ry <= F.least(F.col("p_maxy"), F.col("s_maxy")))
        & (F.floor(rx / cell) == F.col("cx"))
        & (F.floor(ry / cell) == F.col("cy"))
    )


def _broadcast_cells(stations: DataFrame, radius: float, cell: float) -> DataFrame:
    # Every station appears in at most four cells when cell >= 2 * radius.
    return bounded_broadcast(station_cells(stations, radius, cell), 4 * BROADCAST_MAX_ROWS)


def station_extent(stations: DataFrame, margin: float) -> tuple[float, float, float, float]:
    """(xmin, xmax, ymin, ymax) of all stations, widened by ``margin``; empty when there are none.

    One small aggregate over the station table, returning four numbers.
    """
    row = stations.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if row is None or row[0] is None:
        return (math.inf, -math.inf, math.inf, -math.inf)
    return (row[0] - margin, row[1] + margin, row[2] - margin, row[3] + margin)


def search_extent(stations: DataFrame, radius: float) -> tuple[float, float, float, float]:
    """The box outside which no track can reach a station's disc."""
    return station_extent(stations, radius + 1.0)


def _axis_range(a: F.Column, d: F.Column, lo: float, hi: float) -> tuple[F.Column, F.Column]:
    """The u range for which a + u*d lies in [lo, hi] (Liang-Barsky, one axis)."""
    t1 = F.try_divide(F.lit(lo) - a, d)
    t2 = F.try_divide(F.lit(hi) - a, d)
    inside = (a >= lo) & (a <= hi)
    inf = F.lit(math.inf)
    u_lo = F.when(d == 0, F.when(inside, -inf).otherwise(inf)).otherwise(F.least(t1, t2))
    u_hi = F.when(d == 0, F.when(inside, inf).otherwise(-inf)).otherwise(F.greatest(t1, t2))
    return u_lo, u_hi


def clip_segments(
    segments: DataFrame,
    stations: DataFrame,
    radius: float = DEFAULT_RADIUS_M,
    cell: float | None = None,
) -> DataFrame:
    """Pairs of station and segment whose horizontal track enters the search disc.

    Adds ``lo`` and ``hi``, the range of u in [0, 1] for which A + u(B - A)
    lies within ``radius`` of the station horizontally, plus the station's
    position and elevation (``sx``, ``sy``, ``sz``, ``elevation``).

    Each segment is first cut to the part inside the stations' overall extent
    (widened by the radius): segments far from every station drop out before
    any explode, and a corrupt fix millions of kilometres away cannot turn one
    segment into an unbounded number of grid pieces.
    """
    cell = float(cell or 2 * radius)
    xmin, xmax, ymin, ymax = search_extent(stations, radius)
    dx = F.col("x1") - F.col("x0")
    dy = F.col("y1") - F.col("y0")
    ux_lo, ux_hi = _axis_range(F.col("x0"), dx, xmin, xmax)
    uy_lo, uy_hi = _axis_range(F.col("y0"), dy, ymin, ymax)
    length = horizontal_distance(F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"))
    pieces = (
        segments.withColumn("_ua", F.greatest(F.lit(0.0), ux_lo, uy_lo))
        .withColumn("_ub", F.least(F.lit(1.0), ux_hi, uy_hi))
        .where(F.col("_ua") <= F.col("_ub"))
        .withColumn(
            "_n", F.greatest(F.lit(1), F.ceil(length * (F.col("_ub") - F.col("_ua")) / cell)).cast("int")
        )
        .withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
        .withColumn("_w", (F.col("_ub") - F.col("_ua")) / F.col("_n"))
        .withColumn("_u0", F.col("_ua") + F.col("_k") * F.col("_w"))
        .withColumn("_u1", F.col("_ua") + (F.col("_k") + 1) * F.col("_w"))
    )
    px0 = F.col("x0") + F.col("_u0") * dx
    px1 = F.col("x0") + F.col("_u1") * dx
    py0 = F.col("y0") + F.col("_u0") * dy
    py1 = F.col("y0") + F.col("_u1") * dy
    pieces = (
        pieces.withColumn("p_minx", F.least(px0, px1) - _EPS)
        .withColumn("p_maxx", F.greatest(px0, px1) + _EPS)
        .withColumn("p_miny", F.least(py0, py1) - _EPS)
        .withColumn("p_maxy", F.greatest(py0, py1) + _EPS)
        .withColumn("cx", F.explode(_cells(F.col("p_minx"), F.col("p_maxx"), cell)))
        .withColumn("cy", F.explode(_cells(F.col("p_miny"), F.col("p_maxy"), cell)))
    )
    joined = pieces.join(_broadcast_cells(stations, radius, cell), ["cx", "cy"]).where(
        _keep_reference_cell(cell)
    )
    lo, hi = clip_interval(
        F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"), F.col("sx"), F.col("sy"), F.lit(radius)
    )
    # Keep each (station, segment) pair once: in the piece holding the disc entry point.
    offset = F.try_divide(F.col("lo") - F.col("_ua"), F.col("_w"))
    entry_piece = F.least(F.col("_n") - 1, F.greatest(F.lit(0), F.coalesce(F.floor(offset), F.lit(0))))
    return (
        joined.withColumn("lo", lo)
        .withColumn("hi", hi)
        .where((F.col("lo") <= F.col("hi")) & (F.col("_k") == entry_piece))
        .drop("cx", "cy", "_ua", "_ub", "_n", "_k", "_w", "_u0", "_u1", "p_minx", "p_maxx", "p_miny",
              "p_maxy", "s_minx", "s_maxx", "s_miny", "s_maxy")
    )


def with_closest_point(clipped: DataFrame) -> DataFrame:
    """Add the point C of each clipped segment nearest its station in 3-D.

    u is the unconstrained 3-D projection of the station onto the segment,
    clamped to [lo, hi]; a zero-length segment takes u = lo.
    """
    dx = F.col("x1") - F.col("x0")
    dy = F.col("y1") - F.col("y0")
    dz = F.col("z1") - F.col("z0")
    dd = dx * dx + dy * dy + dz * dz
    proj = F.try_divide(
        (F.col("sx") - F.col("x0")) * dx + (F.col("sy") - F.col("y0")) * dy
        + (F.col("sz") - F.col("z0")) * dz,
        dd,
    )
    u = F.when(dd == 0, F.col("lo")).otherwise(F.least(F.greatest(proj, F.col("lo")), F.col("hi")))
    out = clipped.withColumn("u", u)
    out = (
        out.withColumn("cx", F.col("x0") + F.col("u") * dx)
        .withColumn("cy", F.col("y0") + F.col("u") * dy)
        .withColumn("cz", F.col("z0") + F.col("u") * dz)
    )
    return out.withColumn(
        "dist3d_m",
        distance_3d(F.col("cx"), F.col("cy"), F.col("cz"), F.col("sx"), F.col("sy"), F.col("sz")),
    )


def closest_approach(
    clipped: DataFrame,
    tie_order: tuple[str, ...] = ("t0", "fix_id0"),
    keys: tuple[str, ...] = ("station_id", "flight_id"),
) -> DataFrame:
    """The clipped segment nearest each station, one row per (station, flight).

    Ties in 3-D distance go to the earliest segment (``tie_order``).  The
    aggregate keeps one struct per group and is partial on the map side, so a
    flight name with a very large number of segments near one station is
    combined before the shuffle.
    """
    near = with_closest_point(clipped)
    rest = [c for c in near.columns if c not in (*keys, "dist3d_m", *tie_order)]
    best = near.groupBy(*keys).agg(F.min(F.struct("dist3d_m", *tie_order, *rest)).alias("w"))
    return best.select(*keys, "w.*")


def fixes_within_radius(
    fixes: DataFrame,
    stations: DataFrame,
    radius: float = DEFAULT_RADIUS_M,
    cell: float | None = None,
) -> DataFrame:
    """Every (station, fix) pair whose horizontal distance is at most ``radius``.

    Adds ``h_m`` and the station's ``sx``, ``sy``, ``sz`` and ``elevation``.
    """
    cell = float(cell or 2 * radius)
    xmin, xmax, ymin, ymax = station_extent(stations, radius + 1.0)
    # A plain range filter on x and y: pushed to the scan, it skips row
    # groups far from every station.
    pts = (
        fixes.where(F.col("x").between(xmin, xmax) & F.col("y").between(ymin, ymax))
        .withColumn("p_minx", F.col("x") - _EPS)
        .withColumn("p_maxx", F.col("x") + _EPS)
        .withColumn("p_miny", F.col("y") - _EPS)
        .withColumn("p_maxy", F.col("y") + _EPS)
        .withColumn("cx", F.explode(_cells(F.col("p_minx"), F.col("p_maxx"), cell)))
        .withColumn("cy", F.explode(_cells(F.col("p_miny"), F.col("p_maxy"), cell)))
    )
    joined = pts.join(_broadcast_cells(stations, radius, cell), ["cx", "cy"]).where(
        _keep_reference_cell(cell)
    )
    return (
        joined.withColumn("h_m", horizontal_distance(F.col("x"), F.col("y"), F.col("sx"), F.col("sy")))
        .where(F.col("h_m") <= radius)
        .drop("cx", "cy", "p_minx", "p_maxx", "p_miny", "p_maxy",
              "s_minx", "s_maxx", "s_miny", "s_maxy")
    )


def require_min_fixes(in_range: DataFrame, n: int = 2) -> DataFrame:
    """(station, flight) pairs with at least ``n`` fixes inside the disc, with the count."""
    return (
        in_range.groupBy("station_id", "flight_id")
        .agg(F.count(F.lit(1)).alias("fixes_in_range"))
        .where(F.col("fixes_in_range") >= n)
    )


def _station_struct() -> F.Column:
    return F.struct(
        F.col("station_id").alias("id"), F.col("x").alias("x"), F.col("y").alias("y"), F.col("z").alias("z")
    )


def _nearest_of(stations_array: F.Column) -> F.Column:
    """The station of ``stations_array`` nearest the row's (x, y, z); ties to the smallest id.

    The array must be sorted by id, so a strict comparison keeps the first of
    equally near stations.  An empty or null array gives a null distance.
    """

    def dist(s):
        dx = s["x"] - F.col("x")
        dy = s["y"] - F.col("y")
        dz = s["z"] - F.col("z")
        return F.sqrt(dx * dx + dy * dy + dz * dz)

    init = F.struct(
        F.lit(None).cast("double").alias("d"),
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("double").alias("x"),
        F.lit(None).cast("double").alias("y"),
        F.lit(None).cast("double").alias("z"),
    )
    return F.aggregate(
        F.coalesce(stations_array, F.array().cast(T.ArrayType(_station_struct_type()))),
        init,
        lambda acc, s: F.when(
            acc["d"].isNull() | (dist(s) < acc["d"]),
            F.struct(dist(s).alias("d"), s["id"].alias("id"), s["x"].alias("x"),
                     s["y"].alias("y"), s["z"].alias("z")),
        ).otherwise(acc),
    )


def _station_struct_type() -> T.StructType:
    return T.StructType([
        T.StructField("id", T.StringType()), T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()), T.StructField("z", T.DoubleType()),
    ])


def _nearest_columns(best: str) -> list[F.Column]:
    return [
        "fix_id",
        F.col(f"{best}.id").alias("station_id"),
        F.col(f"{best}.d").alias("dist3d_m"),
        F.col(f"{best}.x").alias("station_x"),
        F.col(f"{best}.y").alias("station_y"),
        F.col(f"{best}.z").alias("station_z"),
    ]


# The station tree splits every square into so many columns and rows.
TREE_SPLIT = 8


def _box(prefix: str) -> list[F.Column]:
    ends = (("lo", F.min), ("hi", F.max))
    return [end(axis).alias(f"{prefix}_{name}_{axis}") for axis in "xyz" for name, end in ends]


def _possible(pairs: DataFrame) -> DataFrame:
    """Drop, per cell, the boxes ``n_*`` that lie beyond the far end of a nearer one."""
    near, far = F.lit(0.0), F.lit(0.0)
    for axis in "xyz":
        after = F.col(f"n_lo_{axis}") - F.col(f"c_hi_{axis}"), F.col(f"c_lo_{axis}") - F.col(f"n_hi_{axis}")
        across = F.col(f"n_hi_{axis}") - F.col(f"c_lo_{axis}"), F.col(f"c_hi_{axis}") - F.col(f"n_lo_{axis}")
        near += F.pow(F.greatest(*after, F.lit(0.0)), 2.0)
        far += F.pow(F.greatest(*across), 2.0)
    bound = F.min(far).over(Window.partitionBy("_cx", "_cy", "_cz"))
    # The margin keeps equally near stations apart from rounding.
    kept = pairs.withColumn("_near", near).withColumn("_bound", bound).where("_near <= _bound * (1 + 1e-9) + 1e-6")
    return kept.drop("_near", "_bound")


def nearest_station(fixes: DataFrame, stations: DataFrame, cell: float = 5000.0) -> DataFrame:
    """For every fix, the station nearest in 3-D (ties to the smallest station_id).

    Fixes are grouped into 3-D cells, and each occupied cell finds the few
    stations that can be nearest to any fix in it by descending a tree of
    squares over the stations, in which only squares near enough are opened.
    Fixes then meet the short list of their own cell.  Fixes without a position
    and all fixes of an empty station table have no row.
    """
    stations = stations.dropna(subset=["x", "y", "z"])
    low_x, low_y, wide, high, n = stations.agg(
        F.min("x"), F.min("y"), F.max("x") - F.min("x"), F.max("y") - F.min("y"), F.count("*")
    ).first()
    depth = max(1, math.ceil(math.log(max(n, 1), TREE_SPLIT**2)))
    size = max(wide or 0.0, high or 0.0, 1.0)

    def square(level: int) -> F.Column:
        parts = TREE_SPLIT**level
        column, row = (F.floor((F.col(c) - F.lit(low or 0.0)) / (size / parts)) for c, low in (("x", low_x), ("y", low_y)))
        return column * (2 * parts) + row

    place = [F.floor(F.col(c) / cell).alias(f"_c{c}") for c in "xyz"]
    cells = fixes.groupBy(*place).agg(*_box("c"))
    # The top level has at most (TREE_SPLIT + 1) squared squares, whatever the number of stations.
    squares = stations.groupBy(square(1).alias("node")).agg(*_box("n"))
    top = [F.struct(*(F.lit(v).alias(c) for c, v in r.asDict().items())) for r in squares.collect()]
    if not top:
        none = F.struct(*(F.lit(None).cast(t).alias(c) for c, t in zip(("d", "id", "x", "y", "z"), ("double", "string", *["double"] * 3), strict=True)))
        return fixes.where(F.lit(False)).withColumn("_b", none).select(*_nearest_columns("_b"))
    found = _possible(cells.select("*", F.inline(F.array(*top))))
    boxes = [c for c in found.columns if c.startswith("c_") or c in ("_cx", "_cy", "_cz")]
    for level in range(2, depth + 1):
        squares = stations.groupBy(square(level - 1).alias("above"), square(level).alias("below")).agg(*_box("n"))
        found = _possible(found.select(*boxes, F.col("node").alias("above")).join(squares, "above").withColumnRenamed("below", "node"))
    own = [F.col(axis).alias(f"n_{end}_{axis}") for axis in "xyz" for end in ("lo", "hi")]
    leaves = stations.select(square(depth).alias("node"), _station_struct().alias("s"), *own)
    lists = _possible(found.select(*boxes, "node").join(leaves, "node")).groupBy("_cx", "_cy", "_cz")
    lists = materialize(lists.agg(F.sort_array(F.collect_list("s")).alias("near")), "nearest-stations")
    met = fixes.select("fix_id", "x", "y", "z", *place).join(lists, ["_cx", "_cy", "_cz"])
    return met.withColumn("_b", _nearest_of(F.col("near"))).select(*_nearest_columns("_b"))


#: Join keys over which the fixes of one (station, flight) are spread.
SALTS = 32


def _beside_closest(approaches: DataFrame, in_range: DataFrame) -> DataFrame:
    """In-range fixes with their flight's closest point, dealt to ``SALTS`` tasks per (station, flight).

    The one row of each pair is repeated per salt, so that a flight name with very
    many fixes in range never meets it in a single task.
    """
    dealt = in_range.withColumn("_salt", F.pmod(F.xxhash64("fix_id"), F.lit(SALTS)).cast("int"))
    each = approaches.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return dealt.join(each, ["station_id", "flight_id", "_salt"])


def match_fixes(approaches: DataFrame, in_range: DataFrame) -> DataFrame:
    """Pair each closest point with its flight's in-range fixes.

    Adds ``h_m`` (horizontal, fix to C), ``d3_m`` (3-D, fix to C) and
    ``angle_deg``, the direction from the fix to C anticlockwise from east
    in (-180, 180], null when ``h_m`` is 0.
    """
    ap = approaches.select("station_id", "flight_id", "cx", "cy", "cz")
    fx = in_range.select("station_id", "flight_id", "fix_id", "x", "y", "z")
    joined = _beside_closest(ap, fx)
    h = horizontal_distance(F.col("x"), F.col("y"), F.col("cx"), F.col("cy"))
    return joined.select(
        "station_id",
        "flight_id",
        "fix_id",
        h.alias("h_m"),
        distance_3d(F.col("x"), F.col("y"), F.col("z"), F.col("cx"), F.col("cy"), F.col("cz")).alias("d3_m"),
        F.when(h != 0, F.degrees(F.atan2(F.col("cy") - F.col("y"), F.col("cx") - F.col("x")))).alias("angle_deg"),
    )


def nearest_fixes(
    approaches: DataFrame, in_range: DataFrame, k: int = 2, carry: tuple[str, ...] = ()
) -> DataFrame:
    """The ``k`` in-range fixes of each (station, flight) nearest (cx, cy, 0) in 3-D.

    Ranks by distance then ``fix_id``.  The fixes of a pair are ranked in
    SALTS parts first, so a flight name with very many fixes in range is
    spread over as many tasks and only ``k`` fixes of each part meet.  The fix
    columns named in ``carry`` are returned as well.
    """
    ap = approaches.select("station_id", "flight_id", "cx", "cy")
    own = [c for c in carry if c not in ("x", "y", "z")]
    fx = in_range.select("station_id", "flight_id", "fix_id", "x", "y", "z", *own)
    d = distance_3d(F.col("x"), F.col("y"), F.col("z"), F.col("cx"), F.col("cy"), F.lit(0.0))
    salted = _beside_closest(ap, fx).withColumn("dist_m", d)
    pair, order = ["station_id", "flight_id"], ["dist_m", "fix_id"]
    part = Window.partitionBy(*pair, "_salt").orderBy(*order)
    best = salted.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    return (
        best.withColumn("rank", F.row_number().over(Window.partitionBy(*pair).orderBy(*order)))
        .where(F.col("rank") <= k)
        .select("station_id", "flight_id", "fix_id", F.col("rank").cast("int"), "dist_m", *carry)
    )


# Reference SQL (DuckDB): usable stations, as a CTE.
USABLE_STATIONS_SQL = r"""
st AS (
  SELECT * FROM sound_stations
  WHERE z IS NOT NULL AND elevation IS NOT NULL
    AND station_id IN (SELECT station_id FROM sound_stations GROUP BY station_id HAVING count(*) = 1)
)"""


def clipped_sql(radius: float = DEFAULT_RADIUS_M, tie_order: str = "t0, fix_id0") -> str:
    """Reference SQL (DuckDB): every station against every segment, clipped, as CTEs."""
    return f"""
pairs AS (
  SELECT st.station_id, st.x AS sx, st.y AS sy, st.z AS sz, st.elevation, s.*,
    (s.x1-s.x0)*(s.x1-s.x0) + (s.y1-s.y0)*(s.y1-s.y0) AS qa,
    (s.x0-st.x)*(s.x1-s.x0) + (s.y0-st.y)*(s.y1-s.y0) AS qb,
    (s.x0-st.x)*(s.x0-st.x) + (s.y0-st.y)*(s.y0-st.y) - {radius}*{radius} AS qc
  FROM segments s CROSS JOIN st
),
clipped AS (
  SELECT * FROM (
    SELECT *,
      CASE WHEN qa = 0 THEN CASE WHEN qc <= 0 THEN 0.0 END
           WHEN qb*qb - qa*qc >= 0 THEN greatest(0.0, (-qb - sqrt(qb*qb - qa*qc)) / qa) END AS lo,
      CASE WHEN qa = 0 THEN CASE WHEN qc <= 0 THEN 1.0 END
           WHEN qb*qb - qa*qc >= 0 THEN least(1.0, (-qb + sqrt(qb*qb - qa*qc)) / qa) END AS hi
    FROM pairs) WHERE lo <= hi
),
near AS (
  SELECT *, x0 + u*(x1-x0) AS cx, y0 + u*(y1-y0) AS cy, z0 + u*(z1-z0) AS cz FROM (
    SELECT *, CASE WHEN dd = 0 THEN lo ELSE least(greatest(proj, lo), hi) END AS u FROM (
      SELECT *, (x1-x0)*(x1-x0) + (y1-y0)*(y1-y0) + (z1-z0)*(z1-z0) AS dd,
        ((sx-x0)*(x1-x0) + (sy-y0)*(y1-y0) + (sz-z0)*(z1-z0))
          / nullif((x1-x0)*(x1-x0) + (y1-y0)*(y1-y0) + (z1-z0)*(z1-z0), 0) AS proj
      FROM clipped))
),
best AS (
  SELECT * FROM (
    SELECT *, sqrt((cx-sx)*(cx-sx) + (cy-sy)*(cy-sy) + (cz-sz)*(cz-sz)) AS dist3d_m FROM near)
  QUALIFY row_number() OVER (PARTITION BY station_id, flight_id ORDER BY dist3d_m, {tie_order}) = 1
)"""
