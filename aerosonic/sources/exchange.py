"""The workflow's text exchange files.

* ``<station>_overflights.csv``: extracted events, 14 columns, comma-separated.
* ``<station>.csv``: a multi-station event table split per station.
* ``SRCID_<unit><station>.txt``: tab-separated annotation boxes under a
  version banner, read and written by the spectrogram annotation tool.
* ``<unit><station>.txt``: reconciled annotations with their overflight rows.

Writers return one row per written file, computed by reading the files back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosonic import schemas
from aerosonic.functions.timeparse import parse_iso_local_time
from aerosonic.sources.keyed_text import _local, file_line_counts, write_keyed_text

log = logging.getLogger(__name__)

DEFAULT_UNIT = "XKNP"


def _station_from(pattern: str) -> F.Column:
    return F.regexp_extract(F.col("file_name"), pattern, 1)


#: Stands for an unquoted empty field while reading, so that quoted empty text stays text.
_NOTHING = "\x00"


def _padded_event(c: str) -> F.Column:
    return F.format_string("%03d", F.col(c))


# ------------------------------------------------------------------ overflights


def write_overflights(overflights: DataFrame, path: str) -> DataFrame:
    """One ``<station_id>_overflights.csv`` per station with the 14-column header.

    EventID is written with at least three digits, the approach time as
    ``yyyy-MM-dd HH:mm:ss``, nulls as empty fields; the note keeps its
    trailing space.
    """
    cols = schemas.OVERFLIGHT_COLUMNS
    text = overflights.select(
        *[
            _padded_event(c).alias(c) if c == "event_id"
            else F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss").alias(c) if c == "approach_ts"
            else F.col(c)
            for c in cols
        ]
    )
    write_keyed_text(
        text, path, "station_id", "{key}_overflights.csv", cols,
        header=schemas.OVERFLIGHT_FILE_HEADER, sort=["event_id"],
    )
    counts = file_line_counts(overflights.sparkSession, path, 1)
    return counts.select(
        _station_from(r"^(.*)_overflights\.csv$").alias("station_id"), "file_name", "rows"
    ).where(F.col("station_id") != "")


def read_overflights(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Overflight rows with a fixed schema and ``approach_ts`` parsed (null if unparseable).

    Reads the parquet overflight table (engine column names, approach time as
    text) or the per-station CSV files (file header names).  An input without
    an event number column is rejected as a whole.
    """
    if fmt == "parquet":
        found = spark.read.parquet(path).columns
        if "event_id" not in found:
            raise ValueError(f"{path}: no event number column (event_id); columns are {found}")
        raw = spark.read.schema(schemas.OVERFLIGHT_LOG).parquet(path)
    elif fmt == "csv":
        header = spark.read.option("header", True).csv(_local(path)).columns
        if "EventID" not in header:
            raise ValueError(f"{path}: no event number column (EventID); header is {header}")
        file_schema = schemas.OVERFLIGHT_LOG.fieldNames()
        typed = ", ".join(
            f"{h} {schemas.OVERFLIGHT_LOG[e].dataType.simpleString()}"
            for h, e in zip(schemas.OVERFLIGHT_FILE_HEADER, file_schema)
        )
        csv = (
            spark.read.option("header", True)
            .option("enforceSchema", False)
            .option("escape", '"')
            .option("nullValue", _NOTHING)
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .schema(typed)
            .csv(_local(path))
        )
        raw = csv.select(
            *[F.col(h).alias(e) for h, e in zip(schemas.OVERFLIGHT_FILE_HEADER, file_schema)]
        )
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return raw.select(
        *[
            parse_iso_local_time(F.col("approach_time")).alias("approach_ts") if c == "approach_ts"
            else F.col(c)
            for c in schemas.OVERFLIGHT_COLUMNS
        ]
    )


def export_by_station(table: DataFrame, path: str) -> DataFrame:
    """Split a multi-station table into one ``<station_id>.csv`` per station (all columns)."""
    cols = table.columns
    write_keyed_text(table, path, "station_id", "{key}.csv", cols, header=cols)
    counts = file_line_counts(table.sparkSession, path, 1)
    return counts.select(_station_from(r"^(.*)\.csv$").alias("station_id"), "file_name", "rows")


def write_annotated(reconciled: DataFrame, path: str, unit: str = DEFAULT_UNIT) -> DataFrame:
    """One comma-separated ``<unit><station_id>.txt`` of reconciled annotations per station.

    Columns: the 13 annotation columns, ``audible``, ``trueID`` (the event
    number) and the 14 overflight columns; there is no index column.
    """
    ann = schemas.ANNOTATION_COLUMNS
    log_cols = schemas.OVERFLIGHT_LOG.fieldNames()
    text = reconciled.select(
        "station_id",
        *[
            F.date_format("rec_date", "yyyy-MM-dd").alias("_a_rec_date") if c == "rec_date"
            else F.col(c).alias(f"_a_{c}")
            for c in ann
        ],
        F.when(F.col("audible"), F.lit("True")).otherwise(F.lit("False")).alias("_audible"),
        F.col("event_id").alias("_true_id"),
        *[F.col(c).alias(f"_o_{c}") for c in log_cols],
    )
    columns = [f"_a_{c}" for c in ann] + ["_audible", "_true_id"] + [f"_o_{c}" for c in log_cols]
    header = schemas.ANNOTATION_FILE_HEADER + ["audible", "trueID"] + schemas.OVERFLIGHT_FILE_HEADER
    write_keyed_text(
        text, path, "station_id", unit + "{key}.txt", columns, header=header,
        sort=["_true_id", "_a_rec_date", "_a_hr", "_a_secs", "_a_src_id"],
    )
    counts = file_line_counts(reconciled.sparkSession, path, 1)
    return counts.select(
        _station_from("^" + unit + r"(.*)\.txt$").alias("station_id"), "file_name", "rows"
    )


# ------------------------------------------------------------------ annotations


def write_annotations(placeholders: DataFrame, path: str, unit: str = DEFAULT_UNIT) -> DataFrame:
    """One tab-separated ``SRCID_<unit><station_id>.txt`` per station.

    Line 1 is the version banner, line 2 the header, then one line per box
    sorted by date, hour, second and source id.  ``src_id`` is written as text.
    Returns one row per file with its row count and whether any event number
    exceeds 999 (three digits), which the annotation tool may not keep.
    """
    cols = schemas.ANNOTATION_COLUMNS
    text = placeholders.select(
        "station_id",
        *[
            F.date_format("rec_date", "yyyy-MM-dd").alias(c) if c == "rec_date" else F.col(c)
            for c in cols
        ],
    )
    write_keyed_text(
        text, path, "station_id", "SRCID_" + unit + "{key}.txt", cols,
        header=schemas.ANNOTATION_FILE_HEADER, sep="\t", banner=schemas.ANNOTATION_FILE_BANNER,
        sort=["rec_date", "hr", "secs", "src_id"],
    )
    spark = placeholders.sparkSession
    lines = spark.read.text(_local(path)).select(
        F.col("_metadata.file_name").alias("file_name"), "value"
    )
    data = lines.where(~F.col("value").startswith("%%") & ~F.col("value").startswith("nvsplDate\t"))
    digits = F.regexp_extract(F.split(F.col("value"), "\t").getItem(4), r"^\s*[0-9]+\.([0-9]+)\s*$", 1)
    out = data.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.max(F.length(digits) > 3).alias("over_999"),
    ).select(
        _station_from("^SRCID_" + unit + r"(.*)\.txt$").alias("station_id"), "file_name", "rows", "over_999"
    )
    # One row per station file: a bounded list, named in full in the warning.
    wide = out.where(F.col("over_999")).select("station_id").collect()
    if wide:
        log.warning(
            "event numbers above 999 written for stations %s; the annotation tool may rewrite them",
            ", ".join(r.station_id for r in wide),
        )
    return out


def read_annotations(spark: SparkSession, path: str, unit: str = DEFAULT_UNIT) -> DataFrame:
    """Read annotation files, skipping banner and header; station from the file name.

    ``src_id`` stays text exactly as written; empty fields read as null and
    quoted ones as the text inside the quotes.
    """
    files = (
        spark.read.option("sep", "\t")
        .option("escape", '"')
            .option("nullValue", _NOTHING)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(", ".join(f"{name} string" for name in schemas.ANNOTATION_COLUMNS))
        .csv(_local(path))
        .select("*", F.col("_metadata.file_name").alias("file_name"))
    )
    first = F.coalesce(F.col(schemas.ANNOTATION_COLUMNS[0]), F.lit(""))
    data = files.where(~first.startswith("%%") & (first != schemas.ANNOTATION_FILE_HEADER[0]))
    fields = []
    for name in schemas.ANNOTATION_COLUMNS:
        raw = F.col(name)
        dtype = schemas.ANNOTATIONS[name].dataType.simpleString()
        fields.append((raw if dtype == "string" else raw.cast(dtype)).alias(name))
    return data.select(
        _station_from("^SRCID_" + unit + r"(.*)\.txt$").alias("station_id"), *fields
    )
