"""Ingest jobs: every row is either clean or quarantined with a reason, and every run writes its own tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from aerosonic.plans import ingest
from aerosonic.sources import tables as tb


def test_fix_ingest_accounts_for_every_row_and_reruns_elsewhere(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw = tb.gps_fixes(spark, folder)
    out = tempfile.mkdtemp(prefix="run-")
    first = ingest.ingest_gps_fixes(raw, out)
    clean, quarantine = first["clean"], first["quarantine"]
    assert clean.count() + quarantine.count() == raw.count()
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_time", "bad_time", "null_altitude", "null_xy", "null_z", "repeated"}
    assert "repeated" in reasons and "bad_time" in reasons
    ids = {r.fix_id for r in clean.select("fix_id").collect()}
    assert not ids & {r.fix_id for r in quarantine.select("fix_id").collect()}
    # Another run names another folder; an existing table is neither overwritten nor taken for its result.
    with pytest.raises(AnalysisException, match="already exists"):
        ingest.ingest_gps_fixes(raw, out)
    again = ingest.ingest_gps_fixes(raw, tempfile.mkdtemp(prefix="run-"))
    assert {r.fix_id for r in again["clean"].select("fix_id").collect()} == ids
    counts = {r.reason: r.failing_rows for r in first["counts"].collect()}
    assert sum(counts.values()) == quarantine.count()


def test_line_ingest_quarantines_null_coordinates(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="run-")
    res = ingest.ingest_flight_lines(tb.flight_lines(spark, folder), out)
    nulls = res["segments"].where(ingest.has_null_coordinate()).count()
    assert res["quarantine"].count() == nulls
    assert res["quarantine"].where(F.col("reason") != "null_coordinate").count() == 0


def test_station_ingest_rejects_with_reasons(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw = tb.stations(spark, folder)
    out = tempfile.mkdtemp(prefix="run-")
    res = ingest.ingest_sound_stations(raw, out)
    assert res["stations"].count() + res["rejects"].count() == raw.count()
    reasons = {r.reason for r in res["rejects"].select("reason").collect()}
    assert reasons <= {"duplicate_code", "missing_z", "missing_elevation"} and reasons
