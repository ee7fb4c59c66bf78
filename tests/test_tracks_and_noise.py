"""Hand-worked cases of glitches, traffic, visits, noise events, recorder clocks and audibility.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict

from aerosonic import schemas
from aerosonic.operators import noise, sound, tracks
from aerosonic.operators.fixes import counted_fixes
from aerosonic.operators.segments import build_segments
from aerosonic.operators.spatial import clip_segments, search_extent
from aerosonic.plans import jobs
from aerosonic.sources import tables

START = dt.datetime(2023, 6, 1, 23, 59, 0)
DAY = START.date()


def _fixes(spark, places, flight="F"):
    """One fix a step: (seconds from the start, x, y)."""
    rows = [
        {"fix_id": i, "flight_id": flight, "ltime": f"{START + dt.timedelta(seconds=s):%Y/%m/%d %H:%M:%S}", "altitude": 100,
         "x": float(x), "y": float(y), "z": 100.0, "operator_code": "O", "tracker_file": "t", "received_at": START}
        for i, (s, x, y) in enumerate(places)
    ]
    names = schemas.GPS_FIXES.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.GPS_FIXES)


def _station(spark, x, y):
    row = {"station_id": "S", "x": float(x), "y": float(y), "z": 100.0, "elevation": 100.0}
    return spark.createDataFrame([tuple(row.get(n) for n in schemas.STATIONS.fieldNames())], schemas.STATIONS)


def test_only_single_leaps_are_glitches_also_where_ten_minutes_meet(spark):
    # The leap at 60 s stands alone in its ten minutes; two far fixes in a row both stay, as does a far last fix.
    near = [(s, 10 * s, 0) for s in (0, 50, 70, 80, 110, 120)]
    places = sorted([*near, *((s, 90000, 0) for s in (60, 90, 100, 130))])
    flagged = {r.fix_id: r.glitch for r in tracks.flag_glitches(_fixes(spark, places)).collect()}
    assert [i for i, glitch in flagged.items() if glitch] == [2] and len(flagged) == 10


def test_removed_glitches_are_listed_and_the_rest_reads_as_an_upload(spark, out_dir):
    fixes = _fixes(spark, [(0, 0, 0), (10, 90000, 0), (20, 200, 0)])
    out = tracks.remove_glitches(fixes, f"{out_dir}/new")
    assert [r.fix_id for r in out["glitches"].collect()] == [1]
    assert sorted(r.fix_id for r in tracks.flag_glitches(out["fixes"]).collect()) == [0, 2]


def test_traffic_counts_every_crossed_cell_and_keeps_length_and_time(spark):
    # 3 km east along a grid line, then standing still, then back south-west across cells without a fix.
    segments = tracks.trip_segments(_fixes(spark, [(0, 500, 1000), (30, 3500, 1000), (40, 3500, 1000), (60, 500, -2000)]))
    cells = {(r.cell_x, r.cell_y): r for r in tracks.map_air_traffic(segments).collect()}
    assert {(0, 1), (1, 1), (2, 1), (3, 1)} <= set(cells)
    assert math.isclose(cells[3, 1].flown_s, 5 + 10) and math.isclose(cells[3, 1].flown_m, 500)
    assert all(r.trips == 1 for r in cells.values())
    assert math.isclose(sum(r.flown_m for r in cells.values()), 3000 + 3000 * math.sqrt(2))
    assert math.isclose(sum(r.flown_s for r in cells.values()), 60)


def test_a_trip_that_starts_inside_leaves_and_returns_makes_two_visits(spark):
    fixes = _fixes(spark, [(0, 0, 0), (50, 10000, 0), (100, 0, 0), (130, 0, 0)])
    visits = tracks.list_visits(tracks.trip_segments(fixes), _station(spark, 0, 0), 5000.0).orderBy("visit_no").collect()
    assert [(r.trip_id, r.visit_no, r.stay_s) for r in visits] == [("F#1", 1, 25.0), ("F#1", 2, 55.0)]
    seconds = [[(t - START).seconds for t in (r.enter_ts, r.exit_ts, r.approach_ts)] for r in visits]
    assert seconds == [[0, 25, 0], [75, 130, 100]] and visits[1].slant_m == 0


def test_segments_far_from_every_station_are_not_written(spark):
    # One fix a second in a single bucket, passing the station from far west to far east.
    fixes = counted_fixes(_fixes(spark, [(s, 1000 * (s - 25), 0) for s in range(50)]))
    near = search_extent(_station(spark, 0, 0), 5000.0)
    starts = sorted(r.x0 for r in build_segments(fixes, extent=near).collect())
    # The first step remains, as it would stitch this bucket to the one before.
    assert starts == [-25000.0, *(1000.0 * k for k in range(-6, 6))]
    whole, cut = (clip_segments(build_segments(fixes, extent=e), _station(spark, 0, 0), 5000.0) for e in (None, near))
    assert sorted(whole.collect()) == sorted(cut.collect())


def test_fixes_and_visits_go_to_many_tasks_whatever_the_session_says(spark):
    # 40 ten-minute stretches of one flight name.
    fixes = _fixes(spark, [(300 * k, 100 * k, 0) for k in range(80)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert counted_fixes(fixes).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        segments = tracks.trip_segments(fixes)
        assert len(set(segments.inputFiles())) > 1
        visits = tracks.list_visits(segments, _station(spark, 0, 0), 5000.0)
        plan = visits._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"hashpartitioning\(station_id#\d+, flight_id#\d+, bucket#\d+L?, \d+\), REPARTITION_BY_NUM", plan)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _log(spark, *events):
    rows = [("S", f"F{e}", e, slant, str(at), *([0.0] * 5), None, 0.0, 0.0, 0.0) for e, at, slant in events]
    return spark.createDataFrame(rows, schemas.OVERFLIGHT_LOG)


def test_noise_goes_on_across_midnight_and_finds_its_overflight(spark):
    evening, night = [20.0] * 3600, [20.0] * 3600
    evening[3595], night[3], night[20] = 30.0, 40.0, 26.0  # 8 seconds apart, then 17
    levels = spark.createDataFrame([(1, "S", DAY, 23, evening), (2, "S", DAY + dt.timedelta(1), 0, night)], schemas.SOUND_LEVELS)
    midnight = dt.datetime(2023, 6, 2)
    log = _log(spark, (1, midnight - dt.timedelta(seconds=65), 1.0), (2, midnight - dt.timedelta(seconds=66), 1.0))
    box = ("S", DAY, 23, 3590, 7, "1.001", 1.0, 2.0, 0.0, 0.0, 0.0, 0.0, "analyst", "2023-09-01 00:00:00")
    events = noise.trace_noise_events(levels, log, spark.createDataFrame([box], schemas.ANNOTATIONS)).orderBy("start_ts").collect()
    first, second = events
    assert (first.loud_s, first.max_spl, first.event_id, first.marked) == (2, 40.0, 1, True)
    assert first.start_ts == midnight - dt.timedelta(seconds=5) and first.max_ts == first.end_ts == midnight + dt.timedelta(seconds=3)
    assert (second.loud_s, second.event_id, second.marked) == (1, None, False)


def test_clock_shift_is_where_most_events_are_loud(spark):
    spl = [20.0] * 3600
    spl[107] = spl[507] = 50.0
    levels = spark.createDataFrame([(1, "S", DAY, 10, spl)], schemas.SOUND_LEVELS)
    at = [dt.datetime(2023, 6, 1, 10) + dt.timedelta(seconds=s) for s in (100, 500)]
    (row,) = noise.check_station_clocks(_log(spark, (1, at[0], 1.0), (2, at[1], 1.0)), levels).collect()
    assert (row.events, row.shift_s, row.measured, row.score_db, row.unshifted_db) == (2, 7, 2, 50.0, 20.0)
    (row,) = noise.check_station_clocks(_log(spark, (1, START + dt.timedelta(90), 1.0)), levels).collect()
    assert (row.events, row.shift_s, row.measured, row.score_db) == (1, None, 0, None)


def test_audibility_fits_are_the_likeliest_and_separable_stations_stay_out(spark, data_root):
    """The likelihood has one peak, so a fit is right where both of its slopes are zero."""
    for name in ("sf0.1", "odd"):
        folder = os.path.join(data_root, name)
        slants = {(r.station_id, r.event_id): r.slant_m for r in sound._event_slants(tables.overflight_log(spark, folder)).collect()}
        heard = defaultdict(bool)
        for r in jobs.reconcile_annotations(spark, folder).collect():
            heard[r.station_id, r.event_id] |= r.audible
        groups = defaultdict(list)
        for key, audible in heard.items():
            for station in (key[0], "*"):
                groups[station].append((slants[key] / 1000, audible))
        fits = {r.station_id: r for r in jobs.fit_audibility(spark, folder).collect()}
        for station, events in groups.items():
            yes, no = [x for x, a in events if a], [x for x, a in events if not a]
            assert (station in fits) == bool(yes and no and max(yes) > min(no) and min(yes) < max(no))
            if station in fits:
                fit = fits[station]
                off = [(a - 1 / (1 + math.exp(-(fit.intercept + fit.slope_km * x))), x) for x, a in events]
                assert (fit.events, fit.audible) == (len(events), len(yes))
                assert abs(sum(e for e, _ in off)) < 1e-8 and abs(sum(e * x for e, x in off)) < 1e-8
        assert "*" in fits
