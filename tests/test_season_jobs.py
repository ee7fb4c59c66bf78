"""Hand-worked cases of sound levels, audible time, trips, annotation checks, returns and point files.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from aerosonic import schemas
from aerosonic.operators import audibility, event_log, sound, trips
from aerosonic.streaming import annotation_returns as returns

DAY = dt.date(2023, 6, 1)
NIGHT = dt.datetime(2023, 6, 1, 23, 59, 50)


def _log(spark, *events):
    """Saved overflights (station, event, approach, slant range); the other measures do not matter."""
    rows = [(s, f"F{e}", e, slant, str(at), *([0.0] * 5), None, 0.0, 0.0, 0.0) for s, e, at, slant in events]
    return spark.createDataFrame(rows, schemas.OVERFLIGHT_LOG)


def _boxes(spark, *boxes):
    """Annotations (station, date, hour, second, length, code, author)."""
    rows = [(*b[:6], 1.0, 2.0, 0.0, 0.0, 0.0, 0.0, b[6], "2023-09-01 00:00:00") for b in boxes]
    return spark.createDataFrame(rows, schemas.ANNOTATIONS)


def test_a_box_across_midnight_sums_both_days_and_newer_readings_win(spark):
    evening, night = [20.0] * 3600, [40.0] * 3600
    evening[3599] = 60.0
    levels = spark.createDataFrame(
        [(1, "S", DAY, 23, evening), (2, "S", DAY + dt.timedelta(1), 0, night), (3, "S", DAY, 23, [30.0, None, math.nan])],
        schemas.SOUND_LEVELS,
    )
    log = _log(spark, ("S", 1, NIGHT, 100.0), ("S", 2, dt.datetime(2023, 7, 1), 100.0))
    measured = sound.measure_overflights(log, levels)
    (row,) = measured.collect()
    # 40 seconds before midnight (one of them loud) and 20 after it.
    energy = 39 * 10**2 + 10**6 + 20 * 10**4
    assert (row.event_id, row.measured_s, row.max_spl, row.hour_db) == (1, 60, 60.0, 20.0)
    assert row.max_ts == dt.datetime(2023, 6, 1, 23, 59, 59) and math.isclose(row.sel, 10 * math.log10(energy))
    assert [r.event_id for r in sound.unmeasured_events(log, measured).collect()] == [2]
    newest = {r.hour_no % 24: r.spl for r in sound.latest_levels(levels).collect()}[23]
    assert newest[:3] == [30.0, 20.0, 20.0] and len(newest) == 3600


def test_level_fit_needs_three_events_at_two_distances(spark):
    at = [dt.datetime(2023, 6, 1, 10, 5 * i + 1) for i in range(4)]
    spl = [None] * 3600
    for i, level in enumerate((80.0, 60.0, 40.0, 70.0)):
        spl[(5 * i + 1) * 60] = level
    levels = spark.createDataFrame([(1, s, DAY, 10, spl) for s in "AB"], schemas.SOUND_LEVELS)
    slants = (10.0, 100.0, 1000.0)
    log = _log(spark, *[("A", i, at[i], s) for i, s in enumerate(slants)], ("A", 3, at[3], 0.0), *[("B", i, at[i], 10.0) for i in range(4)])
    (fit,) = sound.fit_level_by_distance(log, levels).collect()
    assert fit.station_id == "A" and fit.events == 3
    assert all(map(math.isclose, (fit.slope_db, fit.intercept_db, fit.r2), (-20.0, 100.0, 1.0)))


def test_audible_time_counts_overlaps_once_and_runs_stop_at_unrecorded_hours(spark):
    boxes = _boxes(
        spark, ("S", DAY, 0, 3000, 900, "1.001", "ann"), ("S", DAY, 0, 3100, 10, "1.001", None), ("S", DAY, 0, 3000, 900, "1.001", "ann"),
        ("S", DAY, 1, 0, 50, "0.001", "ann"), ("S", DAY, 1, 0, 3600, "1.001", "EXTRACTOR"), ("S", DAY, 3, 10, 0, "1.001", "ann"),
    )
    hours = [("S", DAY, h, f"{h}") for h in (0, 1, 3, 4)] + [("S", DAY, 0, "again"), ("T", DAY, 5, "t")]
    days = {r.station_id: r for r in audibility.audible_time(boxes, spark.createDataFrame(hours, schemas.RECORDINGS)).collect()}
    assert (days["S"].recorded_s, days["S"].audible_s, days["S"].longest_free_s) == (4 * 3600, 900, 7200)
    assert (days["T"].audible_s, days["T"].longest_free_s) == (0, 3600)


def test_ambient_level_leaves_marked_seconds_out(spark):
    levels = spark.createDataFrame([(1, "S", DAY, 7, [30.0] * 100 + [70.0] * 200), (2, "S", DAY, 8, [50.0])], schemas.SOUND_LEVELS)
    boxes = _boxes(spark, ("S", DAY, 7, 100, 200, "1.001", "ann"), ("S", DAY, 7, 120, 5, "1.001", "ann"), ("S", DAY, 8, 0, 9, "1.002", "ann"))
    rows = {r.hr: tuple(r)[2:] for r in sound.natural_ambient(levels, boxes).collect()}
    assert rows == {7: (300, 100, 70.0, 30.0), 8: (1, 0, 50.0, None)}


def test_trips_split_at_gaps_and_operators(spark):
    def fix(i, operator, time):
        return (i, "N", f"2023/6/1 {time}", 1, float(i), 0.0, 0.0, operator, "f", None)

    fixes = [fix(1, "B", "8:00:00"), fix(2, "B", "9:00:00"), fix(3, "B", "10:00:01"), fix(4, "A", "8:00:00"), fix(5, "A", "23:00:00")]
    table = spark.createDataFrame(fixes, schemas.GPS_FIXES)
    assert {r.fix_id: r.trip_id for r in trips.split_trips(table).collect()} == {1: "N#2", 2: "N#2", 3: "N#3", 4: "N#1", 5: "N#4"}
    named = trips.fixes_by_trip(table)
    assert named.columns == table.columns and {r.flight_id for r in named.collect()} == {"N#1", "N#2", "N#3", "N#4"}
    assert trips.split_trips(table.limit(0)).count() == 0


def test_a_hot_flight_name_is_numbered_over_many_tasks(spark):
    fixes = spark.range(20_000).selectExpr(
        "id AS fix_id", "'TRK' AS flight_id", "date_format(timestamp_ntz'2023-06-01' + make_dt_interval(0, 0, 0, id * 60), 'yyyy/MM/dd HH:mm:ss') AS ltime",
        "1 AS altitude", "double(id) AS x", "0d AS y", "0d AS z", "'A' AS operator_code", "'f' AS tracker_file", "now() AS received_at",
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small partitions would be put together again
    tasks = trips.counted_fixes(fixes).selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(tasks) > 1 and max(t["count"] for t in tasks) < 10_000
    assert {r.trip_id for r in trips.split_trips(fixes).select("trip_id").distinct().collect()} == {"TRK#1"}


def test_late_and_empty_returns_over_a_restart(spark, out_dir):
    box = (DAY, 1, 2, 3, "1.010", *([0.0] * 6), "ann", "2023-09-01 00:00:00")
    sent = dt.datetime(2023, 9, 1)
    files = [
        [(1, 7, "S", sent, [box, box]), (2, 8, "S", sent + dt.timedelta(9), [])],
        [(3, 7, "S", sent + dt.timedelta(1), [box]), (4, 8, "S", sent, [box]), (5, 7, "S", sent + dt.timedelta(1), [box, box, box])],
    ]
    for rows in files:
        spark.createDataFrame(rows, schemas.ANNOTATION_RETURNS).coalesce(1).write.mode("append").parquet(f"{out_dir}/in")
        for _ in range(2):
            stream = returns.read_returns(spark, f"{out_dir}/in", files_per_batch=1)
            returns.start_returns_stream(stream, f"{out_dir}/table", f"{out_dir}/checkpoint").awaitTermination()
        current = returns.current_annotations(spark, f"{out_dir}/table")
        if rows is files[0]:
            assert sorted((r.return_id, r.box_no) for r in current.collect()) == [(1, 0), (1, 1)]
    assert sorted((r.return_id, r.box_no, r.event_id) for r in current.collect()) == [(5, 0, 10), (5, 1, 10), (5, 2, 10)]
    assert returns.undecodable_boxes(current).count() == 0


def test_known_flights_keep_their_numbers_when_extracted_again(spark):
    saved = _log(spark, ("S", 5, NIGHT, 1.0), ("S", 3, NIGHT, 1.0)).withColumn("flight_id", sound.F.lit("B"))
    found = spark.createDataFrame([("S", "C", 1), ("S", "B", 2), ("S", "A", 3), ("T", "A", 1)], "station_id string, flight_id string, event_id int")
    numbered = event_log.keep_event_numbers(found, saved)
    numbers = {(r.station_id, r.flight_id): r.event_id for r in numbered.collect()}
    assert numbers == {("S", "B"): 3, ("S", "A"): 6, ("S", "C"): 7, ("T", "A"): 1}
    again = saved.select(*found.columns).union(numbered.select(*found.columns))
    assert {(r.station_id, r.flight_id): r.event_id for r in event_log.keep_event_numbers(found, again).collect()} == numbers
