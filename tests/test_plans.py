"""Physical plans: the main jobs stay in the JVM, join by keys, and prune columns at the scan."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from aerosonic.operators import annotations as ann
from aerosonic.operators.fixes import counted_fixes
from aerosonic.operators.overflights import extract_overflights, radius_sweep
from aerosonic.operators.segments import build_segments
from aerosonic.operators.spatial import clip_segments, closest_approach, match_fixes, nearest_fixes, usable_stations
from aerosonic.sources import tables as tb

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
NESTED_LOOPS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, sf001):
    fixes, stations = tb.gps_fixes(spark, sf001), tb.stations(spark, sf001)
    log, rec, notes = tb.overflight_log(spark, sf001), tb.recording_hours(spark, sf001), tb.srcid_annotations(spark, sf001)
    return {
        "extract": _plan(extract_overflights(fixes, stations)),
        "sweep": _plan(radius_sweep(fixes, stations)),
        "seed": _plan(ann.seed_annotations(log, rec)),
        "reconcile": _plan(ann.reconcile_annotations(notes, log)),
    }


@pytest.mark.parametrize("job", ["extract", "sweep", "seed", "reconcile"])
def test_no_python_and_no_nested_loops(plans, job):
    plan = plans[job]
    for node in PYTHON_NODES + NESTED_LOOPS:
        assert node not in plan, (job, node)


@pytest.mark.parametrize("job", ["extract", "sweep"])
def test_every_window_is_partitioned(plans, job):
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plans[job]):
        assert spec.strip(), plans[job]


def test_the_sweep_finds_its_approaches_once(plans):
    # Counts and medians read the written approaches; neither joins the segments again.
    assert "fix-walk" not in plans["sweep"] and "cx#" not in plans["sweep"]


@pytest.fixture(scope="module")
def approach_plan(spark, sf001):
    # The same operators as the extraction, without writing the fix walk, so
    # the scan and the spatial join appear in one plan.
    segments = build_segments(counted_fixes(tb.gps_fixes(spark, sf001)), keep_walk=False)
    return _plan(closest_approach(clip_segments(segments, usable_stations(tb.stations(spark, sf001)))))


def test_spatial_join_is_a_broadcast_hash_join_on_cells(approach_plan):
    assert re.search(r"BroadcastHashJoin \[cx#\d+L?, cy#\d+L?\]", approach_plan)
    for node in PYTHON_NODES + NESTED_LOOPS:
        assert node not in approach_plan


def test_fix_scan_reads_only_needed_columns(approach_plan):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", approach_plan)
    fix_scans = [s for s in schemas if "ltime" in s]
    assert fix_scans
    for s in fix_scans:
        assert "tracker_file" not in s and "operator_code" not in s and "received_at" not in s


def test_a_hot_flight_meets_its_closest_point_in_many_tasks(spark):
    # Made up: every fix in range belongs to one station and one flight.
    near = spark.range(5000).selectExpr("'S' AS station_id", "'TRK' AS flight_id", "id AS fix_id", "double(id) AS x", "0d AS y", "0d AS z")
    closest = spark.createDataFrame([("S", "TRK", 7.2, 0.0, 0.0)], "station_id string, flight_id string, cx double, cy double, cz double")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        tasks = match_fixes(closest, near).groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 4 and max(t["count"] for t in tasks) < 2500
        assert [r.fix_id for r in nearest_fixes(closest, near).orderBy("rank").collect()] == [7, 8]
    finally:
        for name in settings:
            spark.conf.unset(name)
