"""Keeping the saved overflight table current without renumbering its events.

Analysts' annotations name events by number, and a fresh extraction numbers
a station's flights from 1 again, so a new flight or a changed radius would
shift every later number.  The merge therefore keys on (station, flight):

* pairs in both tables keep every saved event number and take the new
  measures (``status`` ``updated``);
* pairs only in the saved table stay as saved (``kept``);
* pairs only in the new extraction get numbers after the station's highest
  saved number, in flight-id order (``added``).

Exact repeated saved rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosonic.operators.numbering import number_within_groups
from aerosonic.schemas import OVERFLIGHT_LOG
from aerosonic.session import materialize

LOG_COLUMNS = OVERFLIGHT_LOG.fieldNames()
_PAIR = ["station_id", "flight_id"]


def as_log_rows(overflights: DataFrame) -> DataFrame:
    """Extracted overflights in the saved table's layout (approach time as text)."""
    return overflights.select(
        *[
            F.date_format("approach_ts", "yyyy-MM-dd HH:mm:ss").alias(c) if c == "approach_time"
            else F.col(c)
            for c in LOG_COLUMNS
        ]
    )


def merge_overflight_log(saved: DataFrame, extracted: DataFrame) -> DataFrame:
    """The saved table with ``extracted`` upserted; adds ``status``."""
    saved = saved.select(*LOG_COLUMNS).distinct()
    fresh = as_log_rows(extracted)
    saved_numbers = saved.select(*_PAIR, "event_id").distinct()
    updated = saved_numbers.join(fresh.drop("event_id"), _PAIR).select(
        *LOG_COLUMNS, F.lit("updated").alias("status")
    )
    kept = saved.join(fresh.select(*_PAIR), _PAIR, "left_anti").select(
        *LOG_COLUMNS, F.lit("kept").alias("status")
    )
    new = fresh.join(saved_numbers.select(*_PAIR).distinct(), _PAIR, "left_anti")
    highest = saved.groupBy("station_id").agg(F.max("event_id").alias("_base"))
    numbered = number_within_groups(
        new.drop("event_id").withColumn("_order", F.col("flight_id").cast("binary")),
        "station_id", ["_order"], "_n",
    )
    added = numbered.join(highest, "station_id", "left").withColumn(
        "event_id", (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_n")).cast("int")
    ).select(*LOG_COLUMNS, F.lit("added").alias("status"))
    return updated.unionByName(kept).unionByName(added)


def keep_event_numbers(overflights: DataFrame, saved: DataFrame) -> DataFrame:
    """Extracted overflights numbered as in the saved table, new flights after the station's highest number.

    A (station, flight) saved under several numbers keeps the lowest.  New flights
    follow in flight-id order, so adding the result to the saved table and
    extracting again changes no number.
    """
    known = saved.groupBy(*_PAIR).agg(F.min("event_id").alias("_known"))
    highest = saved.groupBy("station_id").agg(F.max("event_id").alias("_base"))
    found = materialize(overflights.drop("event_id").join(known, _PAIR, "left"), "known-numbers")
    new = found.where("_known IS NULL").withColumn("_order", F.col("flight_id").cast("binary"))
    new = number_within_groups(new, "station_id", ["_order"], "_n").join(highest, "station_id", "left")
    new = new.withColumn("event_id", (F.coalesce("_base", F.lit(0)) + F.col("_n")).cast("int"))
    old = found.where("_known IS NOT NULL").withColumn("event_id", F.col("_known"))
    return old.select(*overflights.columns).unionByName(new.select(*overflights.columns))


def lost_events(saved: DataFrame, overflights: DataFrame) -> DataFrame:
    """The saved events (distinct) whose station and flight an extraction no longer has."""
    return saved.select(*_PAIR, "event_id").distinct().join(overflights.select(*_PAIR), _PAIR, "left_anti")
