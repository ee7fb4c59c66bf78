"""Data-quality checks on the inputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosonic.functions.timeparse import parse_local_time


def _unpivot(row: DataFrame, name: str, checks: list[str]) -> DataFrame:
    return row.select(
        F.lit(name).alias("input"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("failing_rows")) for c in checks])
        ).alias("r"),
    ).select("input", "r.check", "r.failing_rows")


def validate_inputs(fixes: DataFrame, lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Per input and check, the number of failing rows (zero counts listed).

    Each input is scanned once with one aggregate; repeated fixes and
    duplicate codes need one grouped count each, which is partial on the map
    side.
    """
    ts = parse_local_time(F.col("ltime"))
    fix_counts = fixes.agg(
        F.count_if(F.col("ltime").isNull()).alias("null_time"),
        F.count_if(F.col("ltime").isNotNull() & ts.isNull()).alias("bad_time"),
        F.count_if(F.col("altitude").isNull()).alias("null_altitude"),
        F.count_if(F.col("x").isNull() | F.col("y").isNull()).alias("null_xy"),
        F.count_if(F.col("z").isNull()).alias("null_z"),
    )
    repeated = (
        fixes.groupBy("flight_id", "ltime", "x", "y", "z", "altitude")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated"))
    )

    null_vertex = F.exists(
        F.col("parts"),
        lambda p: F.coalesce(
            F.exists(p, lambda v: v.isNull() | v["x"].isNull() | v["y"].isNull() | v["z"].isNull()),
            F.lit(False),
        ),
    )
    short_part = F.exists(F.col("parts"), lambda p: p.isNull() | (F.size(p) < 2))
    fix_flights = fixes.select("flight_id").distinct()
    no_fixes = lines.join(fix_flights, "flight_id", "left_anti").agg(F.count(F.lit(1)).alias("no_fixes"))
    line_row = lines.agg(
        F.count_if(F.coalesce(null_vertex, F.lit(False))).alias("null_vertex"),
        F.count_if(F.coalesce(short_part, F.lit(False))).alias("short_part"),
    )

    codes = stations.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    dup = codes.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("duplicate_code"))
    station_row = stations.agg(
        F.count_if(F.col("z").isNull()).alias("null_z"),
        F.count_if(F.col("elevation").isNull()).alias("null_elevation"),
    )

    # Each one-row aggregate is unpivoted on its own and the rows are unioned.
    parts = [
        _unpivot(fix_counts, "gps_fixes", ["null_time", "bad_time", "null_altitude", "null_xy", "null_z"]),
        _unpivot(repeated, "gps_fixes", ["repeated"]),
        _unpivot(line_row, "flight_lines", ["null_vertex", "short_part"]),
        _unpivot(no_fixes, "flight_lines", ["no_fixes"]),
        _unpivot(dup, "sound_stations", ["duplicate_code"]),
        _unpivot(station_row, "sound_stations", ["null_z", "null_elevation"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def select_stations(stations: DataFrame, codes: DataFrame | Iterable[str]) -> DataFrame:
    """Per requested code: rows with exactly that code, and whether it is usable.

    ``ok`` is true when exactly one row matches and it has a z value; only ok
    codes should be passed on to extraction.
    """
    if not isinstance(codes, DataFrame):
        codes = stations.sparkSession.createDataFrame([(c,) for c in codes], "station_id string")
    requested = codes.select("station_id").distinct()
    per_code = stations.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("z").isNotNull()).alias("_with_z")
    )
    matches = F.coalesce(F.col("matches"), F.lit(0))
    with_z = F.coalesce(F.col("_with_z"), F.lit(0))
    return requested.join(per_code, "station_id", "left").select(
        "station_id",
        matches.cast("long").alias("matches"),
        ((matches == 1) & (with_z == 1)).alias("ok"),
    )


def line_fix_agreement(lines: DataFrame, fixes: DataFrame, counted: DataFrame) -> DataFrame:
    """Per flight name: how well its stored lines and its GPS fixes agree.

    ``lines`` and ``vertices`` count line rows and non-null vertices;
    ``vertices_on_fix`` counts vertices lying exactly (x, y, z) on a fix of the
    flight with a valid time and altitude, the fixes that time line-based
    extraction; ``fixes`` counts the counted fixes and ``fixes_on_line`` those
    lying on a vertex.  Flights present in only one source get zeros for the
    other.  Every count is a map-side partial aggregate; the joins are keyed
    on the coordinates, so a busy flight name is spread over many tasks.
    """
    parts = lines.select("line_id", "flight_id", F.explode("parts").alias("part"))
    vertices = parts.select("flight_id", F.explode("part").alias("v")).where(
        F.col("v").isNotNull() & F.col("v.x").isNotNull() & F.col("v.y").isNotNull() & F.col("v.z").isNotNull()
    ).select("flight_id", F.col("v.x").alias("x"), F.col("v.y").alias("y"), F.col("v.z").alias("z"))
    key = ["flight_id", "x", "y", "z"]
    timed = fixes.where(F.col("ts").isNotNull() & F.col("altitude").isNotNull()).select(*key).distinct()
    per_line = lines.groupBy("flight_id").agg(F.count(F.lit(1)).alias("lines"))
    per_vertex = vertices.groupBy("flight_id").agg(F.count(F.lit(1)).alias("vertices"))
    on_fix = vertices.join(timed, key, "left_semi").groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("vertices_on_fix")
    )
    per_fix = counted.groupBy("flight_id").agg(F.count(F.lit(1)).alias("fixes"))
    on_line = counted.select(*key).join(vertices.distinct(), key, "left_semi").groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("fixes_on_line")
    )
    out = per_line.join(per_fix, "flight_id", "full")
    for part in (per_vertex, on_fix, on_line):
        out = out.join(part, "flight_id", "left")
    counts = ["lines", "vertices", "vertices_on_fix", "fixes", "fixes_on_line"]
    return out.select("flight_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
