"""Parsing of zone-less local times.

All times stay ``TIMESTAMP_NTZ`` so that neither the session time zone nor
daylight saving ever shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# GPS local time: year/month/day hour:minute:second, four-digit year and one or
# two digits for every other field, nothing before or after.
GPS_TIME_PATTERN = r"^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"

# Approach time in the overflight table: yyyy-MM-dd HH:mm:ss.
ISO_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def _parse_fields(c: Column, pattern: str, separators: str) -> Column:
    # One regex checks the whole shape; the fields are then cut with a split,
    # which costs a third of extracting six regex groups.
    parts = F.split(c, separators)
    year, month, day, hour, minute, second = [parts.getItem(i).cast("int") for i in range(6)]
    ok = c.rlike(pattern) & (hour < 24) & (minute < 60) & (second < 60)
    # try_make_timestamp_ntz rejects impossible dates such as 2023/02/30.
    return F.when(
        ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(16,6)"))
    )


def parse_local_time(c: Column) -> Column:
    """GPS ``ltime`` text to TIMESTAMP_NTZ; null when absent, malformed or impossible."""
    return _parse_fields(c, GPS_TIME_PATTERN, "[/ :]")


def parse_iso_local_time(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ; null when it does not parse."""
    return _parse_fields(c, ISO_TIME_PATTERN, "[- :]")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return (ts - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("long")


def seconds_between(t0: Column, t1: Column) -> Column:
    """Signed whole seconds from ``t0`` to ``t1`` without any zone arithmetic."""
    return (t1 - t0).cast("long")


def recording_slot(ts: Column) -> dict[str, Column]:
    """Recording date, hour and second of the hour of a local timestamp."""
    return {
        "rec_date": F.to_date(ts),
        "hr": F.hour(ts).cast("int"),
        "secs": (F.minute(ts) * 60 + F.second(ts)).cast("int"),
    }
