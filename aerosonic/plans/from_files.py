"""Overflights straight from the point files that users hold: stations and GPS tracks as shapefiles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosonic.operators.overflights import extract_overflights
from aerosonic.operators.quality import select_stations
from aerosonic.operators.spatial import DEFAULT_RADIUS_M
from aerosonic.session import materialize
from aerosonic.sources.shapefile import PLACE, point_file_problems, read_points

#: The files' fields for the columns that extraction reads.
STATION_FIELDS = {"station_id": "code", "elevation": "elevation"}
FIX_FIELDS = {"flight_id": "desc_", "ltime": "ltime", "altitude": "altitude"}

_STATION_SCHEMA = "station_id string, elevation double, x double, y double, z double"
_FIX_SCHEMA = f"{PLACE} bigint, flight_id string, ltime string, altitude int, x double, y double, z double"


def extract_from_files(
    spark: SparkSession,
    station_files: str,
    fix_files: str,
    codes: DataFrame | Iterable[str],
    radius: float = DEFAULT_RADIUS_M,
    station_fields: dict[str, str] = STATION_FIELDS,
    fix_fields: dict[str, str] = FIX_FIELDS,
) -> DataFrame:
    """Overflights of the stations named by ``codes`` from shapefiles of stations and GPS points.

    Both paths name a file, a folder or a glob.  GPS points must lie in the order in
    which they arrived, as their place decides between equal times.  Text is read
    in each file's own encoding and loses trailing blanks, which the format pads with.

    Raises ``ValueError`` that names every missing field and wrong geometry of either
    input, or every code that does not match exactly one station with a height.
    """
    problems = [f"station files: {p}" for p in point_file_problems(spark, station_files, [*station_fields.values()], True)]
    problems += [f"GPS files: {p}" for p in point_file_problems(spark, fix_files, [*fix_fields.values()], False)]
    if problems:
        raise ValueError("; ".join(problems))
    stations = read_points(spark, station_files, _STATION_SCHEMA, station_fields)
    chosen = select_stations(stations, codes)
    refused = chosen.where(~F.col("ok")).orderBy("station_id").collect()
    if refused:
        named = ", ".join(f"{r.station_id} ({r.matches} stations)" for r in refused)
        raise ValueError(f"codes that do not match exactly one station with a height: {named}")
    fixes = read_points(spark, fix_files, _FIX_SCHEMA, fix_fields)
    fixes = fixes.withColumnRenamed(PLACE, "fix_id").withColumn("flight_id", F.coalesce("flight_id", F.lit("")))
    # Extraction counts the fixes before it deals them out; a table spares reading the files twice.
    fixes = materialize(fixes, "file-fixes")
    return extract_overflights(fixes, stations.join(chosen, "station_id", "left_semi"), radius)
