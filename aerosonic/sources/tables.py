"""Parquet tables of the data set, read with explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aerosonic import schemas

TABLE_SCHEMAS = {
    "sound_stations": schemas.STATIONS,
    "gps_fixes": schemas.GPS_FIXES,
    "flight_lines": schemas.FLIGHT_LINES,
    "overflight_log": schemas.OVERFLIGHT_LOG,
    "recording_hours": schemas.RECORDINGS,
    "srcid_annotations": schemas.ANNOTATIONS,
    "seeding_log": schemas.SEEDING_LOG,
    "annotation_returns": schemas.ANNOTATION_RETURNS,
    "sound_levels": schemas.SOUND_LEVELS,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sound_stations")


def gps_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "gps_fixes")


def flight_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flight_lines")


def overflight_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "overflight_log")


def recording_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "recording_hours")


def srcid_annotations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "srcid_annotations")


def seeding_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "seeding_log")


def sound_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sound_levels")


def stream_path(base_dir: str, name: str) -> str:
    """A path the streaming file source can watch for table ``name``.

    The file source watches folders or globs.  A table stored as a folder of
    parquet files is watched as is; a table stored as one file is named by a
    glob that matches just that file.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return path if os.path.isdir(path) else f"{path[:-1]}[{path[-1]}]"
