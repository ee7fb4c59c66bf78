"""Placeholder annotations and the reconciliation of analysts' annotations.

Seeding turns each overflight event into a 60-second placeholder box for the
station hour it falls in, kept only where a sound recording exists.
Reconciliation splits the returned annotation files into placeholders (author
``EXTRACTOR``) and the analysts' manual boxes, decodes each box's source id to
an event number, keeps manual boxes whose number matches a placeholder of the
same station, and joins them to the saved overflight rows.

Joins always include ``station_id``: event numbers restart at 1 per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosonic.functions.source_id import (
    decode_source_id,
    decode_source_id_compat_key,
    encode_source_id,
)
from aerosonic.functions.timeparse import parse_iso_local_time, recording_slot
from aerosonic.operators.numbering import number_within_groups
from aerosonic.schemas import ANNOTATIONS, OVERFLIGHT_LOG
from aerosonic.session import ship_package

PLACEHOLDER_USER = "EXTRACTOR"
PLACEHOLDER_LENGTH_S = 60
PLACEHOLDER_HZ = (12.5, 2000.0)
PLACEHOLDER_TAG_DATE = "1000-01-01 00:00:01"

ANNOTATION_COLUMNS = ANNOTATIONS.fieldNames()
LOG_COLUMNS = OVERFLIGHT_LOG.fieldNames()


# ---------------------------------------------------------------- seeding


_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def as_event_log(events: DataFrame) -> DataFrame:
    """An event table with ``approach_time`` as text, whether it was extracted just now or saved earlier."""
    if "approach_time" in events.columns or "approach_ts" not in events.columns:
        return events
    return events.withColumn("approach_time", F.date_format("approach_ts", "yyyy-MM-dd HH:mm:ss"))


def overflight_events(log: DataFrame) -> DataFrame:
    """Distinct (station_id, event_id) of an overflight table with its earliest approach time.

    Adds ``approach_ts`` and the recording slot ``rec_date``, ``hr``, ``secs``.
    The aggregate is partial on the map side, so repeated rows and busy
    stations are combined before the shuffle.
    """
    events = log.groupBy("station_id", "event_id").agg(
        F.min(parse_iso_local_time(F.col("approach_time"))).alias("approach_ts")
    )
    slot = recording_slot(F.col("approach_ts"))
    return events.select("station_id", "event_id", "approach_ts", *[v.alias(k) for k, v in slot.items()])


def with_recording_slot(log: DataFrame) -> DataFrame:
    """Recording date, hour and second of the hour of every overflight row."""
    slot = recording_slot(parse_iso_local_time(F.col("approach_time")))
    return log.select("station_id", "event_id", *[v.alias(k) for k, v in slot.items()])


def encoded_source_ids(log: DataFrame) -> DataFrame:
    """Distinct (station_id, event_id) with the source id that names the event."""
    return (
        log.select("station_id", "event_id")
        .distinct()
        .withColumn("src_id", encode_source_id(F.col("event_id")))
    )


def to_placeholders(events: DataFrame) -> DataFrame:
    """One placeholder annotation per event: 60 s from the approach second, 12.5-2000 Hz.

    The box starts at the second of closest approach (it is not centred on it).
    """
    return events.select(
        "station_id",
        "event_id",
        "rec_date",
        "hr",
        "secs",
        F.lit(PLACEHOLDER_LENGTH_S).alias("len_s"),
        encode_source_id(F.col("event_id")).alias("src_id"),
        F.lit(PLACEHOLDER_HZ[0]).alias("hz_low"),
        F.lit(PLACEHOLDER_HZ[1]).alias("hz_high"),
        F.lit(0.0).alias("max_spl"),
        F.lit(0.0).alias("sel"),
        F.lit(0.0).alias("max_spl_t"),
        F.lit(0.0).alias("sel_t"),
        F.lit(PLACEHOLDER_USER).alias("user_name"),
        F.lit(PLACEHOLDER_TAG_DATE).alias("tag_date"),
    )


def recorded_hours(recordings: DataFrame) -> DataFrame:
    """Distinct station hours of the recording catalogue."""
    return recordings.select("station_id", "rec_date", "hr").distinct()


def with_recording(events: DataFrame, recordings: DataFrame) -> DataFrame:
    """Events whose station, date and hour have at least one sound file (semi join)."""
    return events.join(recorded_hours(recordings), ["station_id", "rec_date", "hr"], "left_semi")


def seed_annotations(log: DataFrame, recordings: DataFrame) -> DataFrame:
    """Placeholders for the overflight events that fall in a recorded hour."""
    return to_placeholders(with_recording(overflight_events(log), recordings))


def sort_annotations(placeholders: DataFrame) -> DataFrame:
    """Add ``position``, the 1-based place within the station by date, hour, second, src_id."""
    return number_within_groups(
        placeholders, "station_id", ["rec_date", "hr", "secs", "src_id"], "position"
    )


def coverage_report(events: DataFrame, recordings: DataFrame) -> DataFrame:
    """Per station: events, events in a recorded hour, and their share."""
    hours = recorded_hours(recordings).withColumn("_rec", F.lit(True))
    flagged = events.join(hours, ["station_id", "rec_date", "hr"], "left")
    return (
        flagged.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("_rec").isNotNull()).alias("covered"))
        .select(
            "station_id",
            F.col("events").cast("long"),
            F.col("covered").cast("long"),
            (F.col("covered") / F.col("events")).alias("share"),
        )
    )


# ---------------------------------------------------------- reconciliation


def is_placeholder() -> F.Column:
    """True for boxes written by the extractor; a null author counts as manual."""
    return F.col("user_name").eqNullSafe(PLACEHOLDER_USER)


def split_annotations(annotations: DataFrame) -> DataFrame:
    """Every annotation with ``kind`` 'placeholder' or 'manual'."""
    return annotations.withColumn(
        "kind", F.when(is_placeholder(), F.lit("placeholder")).otherwise(F.lit("manual"))
    )


def manual_rows(annotations: DataFrame) -> DataFrame:
    return annotations.where(~is_placeholder())


def placeholder_rows(annotations: DataFrame) -> DataFrame:
    return annotations.where(is_placeholder())


def flag_audible(manual: DataFrame) -> DataFrame:
    """Add ``audible``: the trimmed source id is a decimal number above 1 (``NaN`` or ``1.5d`` is none)."""
    text = F.trim(F.col("src_id"))
    value = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return manual.withColumn("audible", F.coalesce(value > 1, F.lit(False)))


def decode_source_ids(annotations: DataFrame) -> DataFrame:
    """Add ``event_id`` and ``audible`` decoded exactly from ``src_id``."""
    dec = decode_source_id(F.col("src_id"))
    return annotations.withColumn("event_id", dec["event_id"]).withColumn("audible", dec["audible"])


def decode_source_ids_compat(annotations: DataFrame) -> DataFrame:
    """Add ``key``, ``event_id`` and ``audible`` through the float round trip."""
    ship_package(annotations.sparkSession)
    dec = decode_source_id_compat_key(F.col("src_id"))
    return (
        annotations.withColumn("key", dec["key"])
        .withColumn("event_id", dec["event_id"])
        .withColumn("audible", dec["audible"])
    )


def placeholder_keys(annotations: DataFrame, key: str = "event_id") -> DataFrame:
    """Distinct (station_id, key) of the decoded placeholders."""
    return (
        placeholder_rows(annotations)
        .where(F.col(key).isNotNull())
        .select("station_id", key)
        .distinct()
    )


def valid_annotations(annotations: DataFrame, key: str = "event_id") -> DataFrame:
    """Every manual row (repeats kept) with ``valid``: a placeholder of its station shares its key.

    ``annotations`` must already carry the decoded ``key`` column.
    """
    keys = placeholder_keys(annotations, key).withColumn("valid", F.lit(True))
    return manual_rows(annotations).join(keys, ["station_id", key], "left").withColumn(
        "valid", F.coalesce(F.col("valid"), F.lit(False))
    )


def pair_annotations(annotations: DataFrame) -> DataFrame:
    """Every (manual, placeholder) pair of one station with equal decoded event numbers."""
    dec = decode_source_ids(annotations)
    man = manual_rows(dec).where(F.col("event_id").isNotNull()).select(
        "station_id", "event_id",
        F.col("src_id").alias("manual_src_id"), F.col("user_name").alias("manual_user"),
    )
    ph = placeholder_rows(dec).where(F.col("event_id").isNotNull()).select(
        "station_id", "event_id", F.col("src_id").alias("placeholder_src_id")
    )
    return man.join(ph, ["station_id", "event_id"])


def distinct_overflights(log: DataFrame) -> DataFrame:
    """The overflight table with exact repeated rows counted once."""
    return log.select(*LOG_COLUMNS).distinct()


def reconcile_annotations(annotations: DataFrame, log: DataFrame) -> DataFrame:
    """Valid manual annotations joined to the saved overflight rows of their event."""
    return with_overflights(valid_annotations(decode_source_ids(annotations)), log)


def with_overflights(checked: DataFrame, log: DataFrame) -> DataFrame:
    """The valid rows of :func:`valid_annotations` joined to the saved overflight rows of their event."""
    joined = checked.where(F.col("valid")).join(distinct_overflights(log).drop("approach_ts"), ["station_id", "event_id"])
    return joined.select(
        "station_id",
        "event_id",
        *ANNOTATION_COLUMNS[1:],
        "audible",
        *[c for c in LOG_COLUMNS if c not in ("station_id", "event_id")],
    )


def reconcile_annotations_compat(annotations: DataFrame, log: DataFrame) -> DataFrame:
    """Reconciliation with the legacy float decoding of source ids."""
    dec = decode_source_ids_compat(annotations)
    valid = valid_annotations(dec, key="key").where(F.col("valid"))
    valid = valid.withColumn("_key_value", F.col("key").try_cast("long"))
    ov = distinct_overflights(log).withColumn("_key_value", F.col("event_id").cast("long"))
    joined = valid.drop("event_id").join(ov, ["station_id", "_key_value"])
    return joined.select(
        "station_id", "event_id", "src_id", "user_name", "audible", "rec_date", "hr", "secs",
        "len_s", "flight_id", "approach_time", "slant_m",
    )


def reconciliation_report(annotations: DataFrame) -> DataFrame:
    """Per station with manual rows: how many match a placeholder and how many do not."""
    return matching_counts(valid_annotations(decode_source_ids(annotations)))


def matching_counts(checked: DataFrame) -> DataFrame:
    """Per station, how many rows of :func:`valid_annotations` are valid and how many are not."""
    return checked.groupBy("station_id").agg(
        F.count_if(F.col("valid")).cast("long").alias("matching"),
        F.count_if(~F.col("valid")).cast("long").alias("non_matching"),
    )


def attach_overflights(annotations: DataFrame, log: DataFrame) -> DataFrame:
    """Valid manual rows with the flight, approach time and slant range of their event."""
    rec = reconcile_annotations(annotations, log)
    return rec.select(
        "station_id", "event_id", "src_id", "user_name", "secs", "flight_id", "approach_time", "slant_m"
    )
