"""The season's workflow as one job: extract, number, seed and reconcile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosonic.operators import annotations as ann
from aerosonic.operators.event_log import keep_event_numbers, lost_events
from aerosonic.operators.overflights import extract_overflights
from aerosonic.sources import exchange


def run_season(
    fixes: DataFrame,
    stations: DataFrame,
    saved: DataFrame,
    recordings: DataFrame,
    annotations: DataFrame,
    out: str,
    radius: float = 5000.0,
    unit: str = exchange.DEFAULT_UNIT,
) -> dict[str, DataFrame]:
    """Run every step over its predecessor's files and sum up what became of each overflight.

    Overflights keep the event numbers of the ``saved`` table.  ``out`` is a new
    folder; it receives ``overflights``, ``placeholders`` and ``annotated``, each with
    one file per station.  Seeding and reconciliation read the overflight files, as
    they would those of an earlier season.

    Returns ``season`` (one row per overflight: whether it was seeded, and its valid
    and its audible annotations), ``coverage`` and ``unmatched`` (per station, events in
    recorded hours and annotations with and without a placeholder) and ``lost`` (saved
    events that this extraction lacks).
    """
    spark = fixes.sparkSession
    folder = out.rstrip("/")
    numbered = keep_event_numbers(extract_overflights(fixes, stations, radius), saved)
    exchange.write_overflights(numbered, f"{folder}/overflights")
    overflights = exchange.read_overflights(spark, f"{folder}/overflights", "csv")

    table = ann.as_event_log(overflights)
    events = ann.overflight_events(table)
    recorded = ann.with_recording(events, recordings)
    exchange.write_annotations(ann.to_placeholders(recorded), f"{folder}/placeholders", unit)
    exchange.write_annotated(ann.reconcile_annotations(annotations, table), f"{folder}/annotated", unit)

    keys = ["station_id", "event_id"]
    valid = ann.valid_annotations(ann.decode_source_ids(annotations)).where("valid")
    counts = valid.groupBy(*keys).agg(F.count("*").alias("annotations"), F.count_if("audible").alias("audible"))
    season = overflights.select(*keys, "flight_id", "approach_ts", "slant_m")
    season = season.join(recorded.select(*keys, F.lit(True).alias("seeded")), keys, "left").join(counts, keys, "left")
    return {
        "season": season.select(
            "station_id", "flight_id", "event_id", "approach_ts", "slant_m",
            F.coalesce("seeded", F.lit(False)).alias("seeded"),
            *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("annotations", "audible")),
        ),
        "coverage": ann.coverage_report(events, recordings),
        "unmatched": ann.reconciliation_report(annotations),
        "lost": lost_events(saved, overflights),
    }
