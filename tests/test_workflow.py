"""The three workflow stages chained, runs kept apart, and text that needs quoting.  All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerosonic import schemas
from aerosonic.operators.annotations import flag_audible
from aerosonic.plans.pipelines import run_extraction, run_reconciliation, run_seeding
from aerosonic.sources import exchange, tables


def _extract(spark, folder, root, radius=5000.0):
    return run_extraction(
        tables.gps_fixes(spark, folder), tables.stations(spark, folder), tables.flight_lines(spark, folder), root, radius
    )["overflights"]


def test_extraction_feeds_seeding_and_reconciliation(spark, sf001, out_dir):
    events = _extract(spark, sf001, f"{out_dir}/a")
    seeded = run_seeding(events, tables.recording_hours(spark, sf001), f"{out_dir}/b")["placeholders"]
    assert seeded.count() > 0
    boxes = seeded.withColumn("user_name", F.lit("J. Kim")).unionByName(seeded)
    done = run_reconciliation(boxes, events, f"{out_dir}/c")["annotated"]
    assert done.select("station_id", "event_id").distinct().count() == seeded.select("station_id", "src_id").distinct().count()


def test_each_run_computes_its_own_tables(spark, sf001, out_dir):
    near, far = (_extract(spark, sf001, f"{out_dir}/{r}", r).count() for r in (2000.0, 20000.0))
    assert near < far
    assert _extract(spark, sf001, f"{out_dir}/again", 2000.0).count() == near
    log = tables.overflight_log(spark, sf001)
    late = F.udf(lambda s: None if s is None else "X" + s)
    for number, change in enumerate((F.udf(lambda s: s), late)):
        changed = log.withColumn("station_id", change("station_id"))
        seeded = run_seeding(changed, tables.recording_hours(spark, sf001), f"{out_dir}/function-{number}")["placeholders"]
        assert (seeded.count() > 0) == (number == 0)


def test_overflight_files_keep_quotes_separators_and_empty_text(spark, out_dir):
    base = {"event_id": 7, "approach_ts": dt.datetime(2023, 6, 1, 9, 5, 7)}
    names = ['N"1"', "a,b", "", None, '"', "x\ny"]
    rows = [{**{c: None for c in schemas.OVERFLIGHT_COLUMNS}, **base, "station_id": f"S{i}", "flight_id": n, "note": n} for i, n in enumerate(names)]
    types = {"event_id": "int", "approach_ts": "timestamp_ntz", "station_id": "string", "flight_id": "string", "note": "string"}
    ddl = ", ".join(f"{c} {types.get(c, 'double')}" for c in schemas.OVERFLIGHT_COLUMNS)
    table = spark.createDataFrame([tuple(r[c] for c in schemas.OVERFLIGHT_COLUMNS) for r in rows], ddl)
    exchange.write_overflights(table, f"{out_dir}/files")
    back = exchange.read_overflights(spark, f"{out_dir}/files", "csv")
    assert {(r.station_id, r.flight_id, r.note) for r in back.collect()} == {(f"S{i}", n, n) for i, n in enumerate(names)}


def test_audible_needs_a_decimal_number(spark):
    ids = ["1.007", " 1.5 ", "NaN", "1.5d", "Infinity", "0.9", "", None, "2"]
    got = {r.src_id: r.audible for r in flag_audible(spark.createDataFrame([(i,) for i in ids], "src_id string")).collect()}
    assert [i for i in ids if got[i]] == ["1.007", " 1.5 ", "2"]
