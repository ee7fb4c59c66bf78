"""Worked geometry cases: one station at the origin and twelve hand-made flights.

All tracks are made up for the test.  Each fix is (x, y, z, seconds after
2017-06-01 10:00:00) with altitude equal to z; the line of a flight joins its
fixes in order.  Expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerosonic.operators.line_overflights import extract_overflights_compat
from aerosonic.operators.overflights import extract_overflights

FLIGHTS = {
    "G01": [(-1400, -200, 2900, 0), (400, 2200, 2900, 60)],
    "G02": [(200, 1400, 2900, 0), (2000, -1000, 2900, 60)],
    "G03": [(400, 2200, 2900, 0), (-1400, -200, 2900, 60)],
    "G04": [(2000, -1000, 2900, 0), (200, 1400, 2900, 60)],
    "G05": [(1000, 1000, 2900, 0), (1000, -2000, 2900, 60)],
    "G06": [(-1520, -360, 2400, 0), (280, 2040, 2700, 60)],
    "G07": [(-1400, -200, 2900, 0), (5200, 8600, 2900, 220)],
    "G08": [(-6800, -7400, 2900, 0), (5200, 8600, 2900, 400)],
    "G09": [(-1400, -200, 2900, 0), (400, 2200, 2900, 0)],
    "G10": [(-2600, -1800, 2900, 0), (-500, 1000, 2900, 70), (-200, 1400, 2900, 80)],
    "G11": [(-1400, -200, 2900, 0), (400, 2200, 2900, 240)],
    "G12": [(9000, 9000, 2900, 0), (12000, 9000, 2900, 60)],
}

# flight: (event_id, slant_m, t, speed_kph, interval_s, interval_m, climb_mps, bearing_deg)
EXACT = {
    "G01": (1, 2600, 20, 180, 60, 3000, 0, 36.9),
    "G02": (2, 2600, 20, 180, 60, 3000, 0, 143.1),
    "G03": (3, 2600, 40, 180, 60, 3000, 0, 216.9),
    "G04": (4, 2600, 40, 180, 60, 3000, 0, 323.1),
    "G05": (5, 2600, 20, 180, 60, 3000, 0, 180),
    "G06": (6, 2245, 20, 180, 60, 3000, 5, 36.9),
    "G07": (7, 2600, 20, 180, 220, 11000, 0, 36.9),
    "G08": (8, 2600, 200, 180, 400, 20000, 0, 36.9),
    "G09": (9, 2600, 0, None, 0, 3000, None, 36.9),
    "G10": (10, 2600, 60, 180, 70, 3500, 0, 36.9),
    "G11": (11, 2600, 80, 45, 240, 3000, 0, 36.9),
}
COMPAT = {
    "G01": (1, 2600, 20, 180, 60, 3000, 0, 36.9),
    "G02": (2, 2600, 20, 180, 60, 3000, 0, 53.1),
    "G03": (3, 2600, 40, 180, 60, 3000, 0, 216.9),
    "G04": (4, 2600, 40, 180, 60, 3000, 0, 233.1),
    "G05": (5, 2600, 20, 180, 60, 3000, 0, 0),
    "G06": (6, 2245, 20, 180, 60, 3000, -1.67, 36.9),
    "G09": (9, 2600, 3333333, 0, 10000000, 3000, 0, 36.9),
    "G10": (10, 2600, 73, 540, 10, 1500, 0, 36.9),
    "G11": (11, 2600, 80, 46.8, 240, 3000, 0, 36.9),
}

T0 = dt.datetime(2017, 6, 1, 10, 0, 0)


@pytest.fixture(scope="module")
def inputs(spark):
    fixes, lines = [], []
    fix_id = 0
    for line_id, (flight, pts) in enumerate(FLIGHTS.items(), start=1):
        for x, y, z, s in pts:
            fix_id += 1
            ltime = (T0 + dt.timedelta(seconds=s)).strftime("%Y/%m/%d %H:%M:%S")
            fixes.append((fix_id, flight, ltime, z, float(x), float(y), float(z), "OPR", "f.gpx", None))
        lines.append((line_id, flight, [[(float(x), float(y), float(z)) for x, y, z, _ in pts]]))
    fx = spark.createDataFrame(
        fixes,
        "fix_id bigint, flight_id string, ltime string, altitude int, x double, y double, z double,"
        " operator_code string, tracker_file string, received_at timestamp",
    )
    ln = spark.createDataFrame(
        lines, "line_id bigint, flight_id string, parts array<array<struct<x:double,y:double,z:double>>>"
    )
    st = spark.createDataFrame(
        [("ALFA", 0.0, 0.0, 500.0, 500.0, "golden")],
        "station_id string, x double, y double, z double, elevation double, site_name string",
    )
    return fx, ln, st


def _check(rows, expected):
    got = {r.flight_id: r for r in rows}
    assert sorted(got) == sorted(expected)
    for flight, (ev, slant, t, speed, dts, dist, climb, bearing) in expected.items():
        r = got[flight]
        assert r.event_id == ev, flight
        assert r.slant_m == slant, (flight, r.slant_m)
        assert r.approach_ts == T0 + dt.timedelta(seconds=t), (flight, r.approach_ts)
        assert (r.speed_kph is None) == (speed is None) and (speed is None or r.speed_kph == pytest.approx(speed)), (flight, r.speed_kph)
        assert r.interval_s == dts, (flight, r.interval_s)
        assert r.interval_m == dist, (flight, r.interval_m)
        assert (r.climb_mps is None) == (climb is None) and (climb is None or r.climb_mps == pytest.approx(climb)), (flight, r.climb_mps)
        assert r.bearing_deg == pytest.approx(bearing), (flight, r.bearing_deg)


def test_exact_mode(inputs):
    fx, _, st = inputs
    rows = extract_overflights(fx, st, 5000.0).collect()
    _check(rows, EXACT)
    notes = {r.flight_id: r.note for r in rows}
    assert notes["G09"] == "Zero time change; "
    assert notes["G01"] == ""


def test_compat_mode(inputs):
    fx, ln, st = inputs
    rows = extract_overflights_compat(ln, fx, st, 5000.0).collect()
    _check(rows, COMPAT)
    assert {r.flight_id: r.note for r in rows}["G09"] == "Zero time change; "


def test_compat_mode_pairs_a_resent_fix_with_its_copy(inputs):
    fx, ln, st = inputs
    resent = fx.where("fix_id = 1").withColumn("fix_id", F.lit(900).cast("bigint"))
    rows = {r.flight_id: r for r in extract_overflights_compat(ln, fx.union(resent), st, 5000.0).collect()}
    # Both copies lie 1000 m from the closest point, the flight's other fix 2000 m.
    assert rows["G01"].note == "Zero time change; "
    assert (rows["G01"].interval_m, rows["G01"].interval_s) == (2000, 10000000)
    assert rows["G02"].note == ""
