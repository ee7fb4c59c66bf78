"""Properties checked against brute force: grid join, closest point, codes, projection, partitioning."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerosonic.functions.geometry import clip_interval
from aerosonic.functions.projection import ALASKA_ALBERS, albers_forward, albers_inverse
from aerosonic.functions.source_id import decode_source_id, encode_source_id
from aerosonic.operators.overflights import extract_overflights
from aerosonic.operators.spatial import clip_segments, closest_approach, fixes_within_radius
from aerosonic.sources import tables as tb
from compare import assert_same_rows

RADIUS = 5000.0


@pytest.fixture(scope="module")
def random_segments(spark):
    """Made-up segments around made-up stations: short hops, zero-length steps and glitches."""
    rng = np.random.default_rng(7)
    n = 3000
    x0 = rng.uniform(-60000, 60000, n)
    y0 = rng.uniform(-60000, 60000, n)
    kind = rng.integers(0, 10, n)
    # Zero-length steps, 400 km glitches, corrupt 1e13 m jumps, and ordinary 3 km hops.
    step = np.where(kind == 0, 0.0, np.where(kind == 1, 400000.0, np.where(kind == 2, 1e13, 3000.0)))
    ang = rng.uniform(0, 2 * math.pi, n)
    x1 = x0 + step * np.cos(ang)
    y1 = y0 + step * np.sin(ang)
    z0 = rng.uniform(0, 4000, n)
    z1 = z0 + rng.uniform(-300, 300, n)
    seg = pd.DataFrame({
        "fix_id0": np.arange(n, dtype="int64"), "fix_id1": np.arange(n, dtype="int64") + n,
        "flight_id": [f"F{i % 40:02d}" for i in range(n)],
        "t0": pd.Timestamp("2023-06-01 10:00:00") + pd.to_timedelta(np.arange(n), unit="s"),
        "x0": x0, "y0": y0, "z0": z0, "x1": x1, "y1": y1, "z1": z1,
    })
    seg["t1"] = seg["t0"] + pd.Timedelta(seconds=30)
    # Stations on a 10 km lattice (cell corners) and at random places.
    sx = np.concatenate([np.arange(-40000, 40001, 20000.0), rng.uniform(-50000, 50000, 10)])
    sy = np.concatenate([np.arange(-40000, 40001, 20000.0), rng.uniform(-50000, 50000, 10)])
    stations = pd.DataFrame({
        "station_id": [f"S{i:02d}" for i in range(len(sx))], "x": sx, "y": sy,
        "z": rng.uniform(0, 500, len(sx)), "elevation": rng.uniform(0, 500, len(sx)),
    })
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    segs = spark.createDataFrame(seg).withColumn("t0", F.col("t0").cast("timestamp_ntz")).withColumn(
        "t1", F.col("t1").cast("timestamp_ntz"))
    return segs, spark.createDataFrame(stations)


def test_grid_clip_equals_cross_join(random_segments):
    segs, stations = random_segments
    got = clip_segments(segs, stations, RADIUS).select("station_id", "fix_id0", "lo", "hi")
    s = stations.select("station_id", F.col("x").alias("sx"), F.col("y").alias("sy"))
    pairs = segs.crossJoin(s)
    lo, hi = clip_interval(F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"), F.col("sx"), F.col("sy"), F.lit(RADIUS))
    brute = pairs.select("station_id", "fix_id0", lo.alias("lo"), hi.alias("hi")).where(F.col("lo") <= F.col("hi"))
    expected = brute.toPandas()
    assert len(expected) > 100
    assert_same_rows(got.toPandas(), expected)


def test_no_sampled_point_is_closer_than_the_closest_point(random_segments):
    segs, stations = random_segments
    best = closest_approach(clip_segments(segs, stations, RADIUS)).toPandas()
    clipped = clip_segments(segs, stations, RADIUS).toPandas()
    u = np.linspace(0.0, 1.0, 201)
    for (sid, fid), grp in clipped.groupby(["station_id", "flight_id"]):
        d = best[(best.station_id == sid) & (best.flight_id == fid)].dist3d_m.iloc[0]
        for r in grp.itertuples():
            uu = r.lo + (r.hi - r.lo) * u
            px = r.x0 + uu * (r.x1 - r.x0)
            py = r.y0 + uu * (r.y1 - r.y0)
            pz = r.z0 + uu * (r.z1 - r.z0)
            dist = np.sqrt((px - r.sx) ** 2 + (py - r.sy) ** 2 + (pz - r.sz) ** 2)
            assert dist.min() >= d - 1e-6
    # The winner lies in its segment's clipped range and in time between its fixes.
    assert ((best.u >= best.lo - 1e-12) & (best.u <= best.hi + 1e-12)).all()


def test_grid_fix_join_equals_cross_join(random_segments, spark):
    segs, stations = random_segments
    fixes = segs.select(F.col("fix_id0").alias("fix_id"), "flight_id", F.col("x0").alias("x"),
                        F.col("y0").alias("y"), F.col("z0").alias("z"))
    got = fixes_within_radius(fixes, stations, RADIUS).select("station_id", "fix_id", "h_m")
    s = stations.select("station_id", F.col("x").alias("sx"), F.col("y").alias("sy"))
    h = F.sqrt((F.col("sx") - F.col("x")) ** 2 + (F.col("sy") - F.col("y")) ** 2)
    brute = fixes.crossJoin(s).select("station_id", "fix_id", h.alias("h_m")).where(F.col("h_m") <= RADIUS)
    assert_same_rows(got.toPandas(), brute.toPandas())


def test_decoding_inverts_encoding(spark):
    ids = spark.range(0, 120000).select(F.col("id").cast("int").alias("event_id"))
    coded = ids.withColumn("src_id", encode_source_id(F.col("event_id")))
    dec = decode_source_id(F.col("src_id"))
    bad = coded.where(~dec["event_id"].eqNullSafe(F.col("event_id")) | ~dec["audible"])
    assert bad.count() == 0


def _float_round_trip_key(value: float) -> str | None:
    # Round half to even on the binary value, add 1 below 1, print the
    # shortest text that reads back to the same double, keep what follows the dot.
    r = round(value, 3)
    r = r + 1 if r < 1 else r
    text = repr(r)
    return text.split(".", 1)[1] if "." in text and "e" not in text else None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(
    st.from_regex(r"[01]\.[0-9]{1,4}", fullmatch=True),
    st.from_regex(r" ?[0-2]\.[0-9]{0,3} ?", fullmatch=True),
    st.text(alphabet="0123456789. -e", max_size=6),
), min_size=1, max_size=40))
def test_compat_key_matches_a_float_round_trip(spark, codes):
    from aerosonic.functions.source_id import decode_source_id_compat_key
    from aerosonic.session import ship_package

    ship_package(spark)
    dec = decode_source_id_compat_key(F.col("src_id"))
    df = spark.createDataFrame([(c,) for c in codes], "src_id string")
    rows = df.select("src_id", dec["value"].alias("value"), dec["key"].alias("key")).collect()
    for r in rows:
        if r.value is None or not math.isfinite(r.value):
            assert r.key is None, r
        else:
            assert r.key == _float_round_trip_key(r.value), r
        try:
            py = float(r.src_id)
        except ValueError:
            py = None
        if py is not None and r.value is not None and "e" not in r.src_id:
            assert py == r.value, r


def test_known_compat_keys(spark):
    from aerosonic.functions.source_id import decode_source_id_compat_key

    codes = ["1.010", "1.100", "0.118", "1.005", "2.005", "1.1234", "abc"]
    dec = decode_source_id_compat_key(F.col("src_id"))
    got = {r.src_id: r.key for r in spark.createDataFrame([(c,) for c in codes], "src_id string")
           .select("src_id", dec["key"].alias("key")).collect()}
    assert got == {"1.010": "01", "1.100": "1", "0.118": "1179999999999999", "1.005": "005",
                   "2.005": "005", "1.1234": "123", "abc": None}


def test_inverse_projection_round_trips(spark, sf001):
    fixes = tb.gps_fixes(spark, sf001).select("fix_id", "x", "y")
    geo = albers_inverse(fixes)
    fx, fy = albers_forward(F.col("lon"), F.col("lat"))
    err = geo.select(F.max(F.greatest(F.abs(fx - F.col("x")), F.abs(fy - F.col("y")))).alias("e")).first().e
    assert err < 1e-3
    origin = spark.createDataFrame([(0.0, 0.0)], "x double, y double")
    o = albers_inverse(origin).first()
    assert o.lon == pytest.approx(ALASKA_ALBERS.lon0) and o.lat == pytest.approx(ALASKA_ALBERS.lat0)


def test_partitioning_does_not_change_overflights(spark, sf001):
    fixes = tb.gps_fixes(spark, sf001)
    stations = tb.stations(spark, sf001)
    one = extract_overflights(fixes.repartition(1), stations).toPandas()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        many = extract_overflights(fixes.repartition(13, "fix_id"), stations).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(one) > 0
    assert_same_rows(many, one)


def test_nearest_station_of_a_dense_network_equals_brute_force(spark):
    from aerosonic.operators import spatial

    # A made-up network of 600 stations and fixes around and far outside it.
    rng = np.random.default_rng(3)
    st = pd.DataFrame({"station_id": [f"S{i:04d}" for i in range(600)], "x": rng.uniform(0, 3e5, 600),
                       "y": rng.uniform(0, 3e5, 600), "z": rng.uniform(0, 500, 600)})
    fx = pd.DataFrame({"fix_id": np.arange(4000), "x": rng.uniform(-2e5, 5e5, 4000),
                       "y": rng.uniform(-2e5, 5e5, 4000), "z": rng.uniform(0, 4000, 4000)})
    stations, fixes = spark.createDataFrame(st), spark.createDataFrame(fx)
    found = spatial.nearest_station(fixes, stations).toPandas().sort_values("fix_id")
    apart = fx[["x", "y", "z"]].to_numpy()[:, None] - st[["x", "y", "z"]].to_numpy()[None]
    distance = np.sqrt((apart**2).sum(axis=2))
    assert found["fix_id"].tolist() == fx["fix_id"].tolist()
    assert found["station_id"].tolist() == st["station_id"].to_numpy()[distance.argmin(axis=1)].tolist()
    assert np.allclose(found["dist3d_m"], distance.min(axis=1))
    assert spatial.nearest_station(fixes, stations.limit(0)).count() == 0
