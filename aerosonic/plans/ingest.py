"""Bulk ingest jobs: raw uploads to clean, typed tables plus quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosonic.operators.fixes import DEFAULT_BUCKET_S, tag_fixes
from aerosonic.session import write_table

CLEAN_FIX_COLUMNS = [
    "fix_id", "flight_id", "ts", "altitude", "x", "y", "z", "operator_code", "received_at",
]
SEGMENT_COLUMNS = ["line_id", "flight_id", "part_no", "seg_no", "x0", "y0", "z0", "x1", "y1", "z1"]


def clean_fixes(fixes: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) views of raw fixes; the quarantine carries ``reason``."""
    tagged = tag_fixes(fixes, bucket_s)
    clean = tagged.where(F.col("reason").isNull()).select(*CLEAN_FIX_COLUMNS)
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*fixes.columns, "ts", "reason")
    return clean, quarantine


def ingest_gps_fixes(fixes: DataFrame, out_root: str, bucket_s: int = DEFAULT_BUCKET_S) -> dict[str, DataFrame]:
    """Validate raw fixes and write the clean table, the quarantine and per-check counts.

    The tagged fixes are written once (with their reason) and both outputs
    are split from that table, so the input is parsed and shuffled once.
    The clean table is partitioned by local day for time-pruned reads.
    ``out_root`` is a new folder for this run.
    """
    tagged = write_table(tag_fixes(fixes, bucket_s).drop("bucket"), out_root, "fixes_tagged")
    clean = write_table(
        tagged.where(F.col("reason").isNull())
        .select(*CLEAN_FIX_COLUMNS)
        .withColumn("day", F.to_date("ts"))
        .hint("rebalance", "day"),  # files follow the data's size, not tasks times days
        out_root, "fixes_clean", partition_by=("day",),
    ).select(*CLEAN_FIX_COLUMNS)
    quarantine = write_table(
        tagged.where(F.col("reason").isNotNull()).select(*fixes.columns, "ts", "reason"),
        out_root, "fixes_quarantine",
    )
    counts = quarantine.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("failing_rows"))
    return {"clean": clean, "quarantine": quarantine, "counts": counts}


def line_segments(lines: DataFrame) -> DataFrame:
    """One row per adjacent vertex pair of every part of every line, values as stored.

    Parts with fewer than two vertices give no rows; several rows of one
    flight stay separate lines.  Pure column expressions: each line row is
    exploded where it is read, with no shuffle.
    """
    parts = lines.select("line_id", "flight_id", F.posexplode("parts").alias("part_no", "part"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.size("part") - 2),
        lambda i: F.struct(F.element_at("part", i + 1).alias("a"), F.element_at("part", i + 2).alias("b")),
    )
    segs = parts.where(F.size("part") >= 2).select(
        "line_id", "flight_id", "part_no", F.posexplode(pairs).alias("seg_no", "s")
    )
    return segs.select(
        "line_id",
        "flight_id",
        F.col("part_no").cast("int"),
        F.col("seg_no").cast("int"),
        F.col("s.a.x").alias("x0"), F.col("s.a.y").alias("y0"), F.col("s.a.z").alias("z0"),
        F.col("s.b.x").alias("x1"), F.col("s.b.y").alias("y1"), F.col("s.b.z").alias("z1"),
    )


def has_null_coordinate() -> F.Column:
    return F.greatest(*[F.col(c).isNull() for c in ("x0", "y0", "z0", "x1", "y1", "z1")])


def ingest_flight_lines(lines: DataFrame, out_root: str) -> dict[str, DataFrame]:
    """Write the segment table and a quarantine of segments with a null coordinate.

    Segments with a null coordinate stay in the segment table (values are
    kept as stored) and are also listed in the quarantine.
    """
    segments = write_table(line_segments(lines), out_root, "line_segments")
    quarantine = write_table(
        segments.where(has_null_coordinate()).withColumn("reason", F.lit("null_coordinate")),
        out_root, "line_segments_quarantine",
    )
    return {"segments": segments.select(*SEGMENT_COLUMNS), "quarantine": quarantine}


def station_rejects(stations: DataFrame) -> DataFrame:
    """Every station row with ``reason`` (null when usable): duplicate code, missing z or elevation."""
    counts = stations.groupBy("station_id").agg(F.count(F.lit(1)).alias("_n"))
    return stations.join(counts, "station_id").withColumn(
        "reason",
        F.when(F.col("_n") > 1, F.lit("duplicate_code"))
        .when(F.col("z").isNull(), F.lit("missing_z"))
        .when(F.col("elevation").isNull(), F.lit("missing_elevation")),
    ).drop("_n")


def ingest_sound_stations(stations: DataFrame, out_root: str) -> dict[str, DataFrame]:
    """Write the usable stations and the rejected rows with their reason."""
    tagged = station_rejects(stations)
    cols = ["station_id", "x", "y", "z", "elevation", "site_name"]
    usable = write_table(tagged.where(F.col("reason").isNull()).select(*cols), out_root, "stations")
    rejects = write_table(tagged.where(F.col("reason").isNotNull()).select(*cols, "reason"), out_root, "stations_rejected")
    return {"stations": usable, "rejects": rejects}
