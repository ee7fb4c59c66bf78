"""Edge cases on small made-up rows: station selection and source-id decoding."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerosonic import schemas
from aerosonic.functions.source_id import decode_source_id
from aerosonic.operators.quality import select_stations

# Made-up stations: a re-surveyed code (twice), a station without z, a code
# differing only by case, and a normal one.
STATIONS = [
    ("ALFA", 0.0, 0.0, 10.0, 10.0, None),
    ("ALFA", 5.0, 5.0, 11.0, 11.0, "resurvey"),
    ("BRAV", 1.0, 1.0, None, 12.0, None),
    ("alfa", 2.0, 2.0, 13.0, 13.0, None),
    ("CHAR", 3.0, 3.0, 14.0, 14.0, "ok"),
]


def test_select_stations_counts_exact_codes(spark):
    stations = spark.createDataFrame(STATIONS, schemas.STATIONS)
    got = {r.station_id: (r.matches, r.ok) for r in select_stations(stations, ["ALFA", "BRAV", "alfa", "CHAR", "DELT", " CHAR"]).collect()}
    assert got == {
        "ALFA": (2, False), "BRAV": (1, False), "alfa": (1, True), "CHAR": (1, True),
        "DELT": (0, False), " CHAR": (0, False),
    }


def test_decoding_odd_source_ids(spark):
    codes = ["1.007", "0.01", "1.1", "1.1234", "2.005", " 1.005", "1.005 ", "1.", ".5", "01.005", "1.0a5",
             "0.000", "1.99999999999", None, "abc", "1.2.3"]
    df = spark.createDataFrame([(c,) for c in codes], "src_id string")
    dec = decode_source_id(F.col("src_id"))
    got = {r.src_id: (r.event_id, r.audible) for r in df.select("src_id", dec["event_id"].alias("event_id"),
                                                                 dec["audible"].alias("audible")).collect()}
    assert got == {
        "1.007": (7, True), "0.01": (10, False), "1.1": (100, True),
        "1.1234": (1234, True), "2.005": (None, None), " 1.005": (None, None), "1.005 ": (None, None),
        "1.": (None, None), ".5": (None, None), "01.005": (None, None), "1.0a5": (None, None),
        "0.000": (0, False), "1.99999999999": (None, True), None: (None, None), "abc": (None, None),
        "1.2.3": (None, None),
    }


def test_merge_keeps_saved_numbers_and_appends_new_flights(spark):
    import datetime as dt

    from aerosonic.operators.event_log import merge_overflight_log

    log_cols = schemas.OVERFLIGHT_LOG
    # Made-up saved events: station ALFA numbers N1 as 5 and N3 as 9 (twice, an exact repeat).
    saved = spark.createDataFrame([
        ("ALFA", "N1", 5, 900.0, "2023-06-01 10:00:00", 200.0, 60.0, 3000.0, 0.0, 90.0, None, 1.0, 2.0, 950.0),
        ("ALFA", "N3", 9, 800.0, "2023-06-02 10:00:00", 210.0, 60.0, 3100.0, 0.0, 80.0, None, 1.0, 2.0, 850.0),
        ("ALFA", "N3", 9, 800.0, "2023-06-02 10:00:00", 210.0, 60.0, 3100.0, 0.0, 80.0, None, 1.0, 2.0, 850.0),
    ], log_cols)
    t = dt.datetime(2023, 6, 1, 10, 0, 1)
    # Made-up fresh extraction: N1 again (new measures), N2 and N0 new at ALFA, N7 new at BRAV.
    fresh = spark.createDataFrame([
        ("ALFA", "N1", 1, 901.0, t, 201.0, 61.0, 3001.0, 0.1, 91.0, "", 1.5, 2.5, 951.0),
        ("ALFA", "N2", 2, 700.0, t, 150.0, 30.0, 1250.0, 0.0, 10.0, "", 3.0, 4.0, 750.0),
        ("ALFA", "N0", 3, 600.0, t, 150.0, 30.0, 1250.0, 0.0, 10.0, "", 3.0, 4.0, 650.0),
        ("BRAV", "N7", 1, 500.0, t, 150.0, 30.0, 1250.0, 0.0, 10.0, "", 3.0, 4.0, 550.0),
    ], schemas.OVERFLIGHTS)
    got = {(r.station_id, r.flight_id): (r.event_id, r.status, r.slant_m)
           for r in merge_overflight_log(saved, fresh).collect()}
    assert got == {
        ("ALFA", "N1"): (5, "updated", 901.0),
        ("ALFA", "N3"): (9, "kept", 800.0),
        ("ALFA", "N0"): (10, "added", 600.0),
        ("ALFA", "N2"): (11, "added", 700.0),
        ("BRAV", "N7"): (1, "added", 500.0),
    }
