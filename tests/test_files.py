"""Exchange files: exact names, banner and header lines, round trips, rejected inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from aerosonic import schemas
from aerosonic.plans import pipelines
from aerosonic.sources import exchange
from compare import assert_same_tuples

# Made-up overflight rows; the odd ones carry a null speed, notes with their
# trailing space, and an event number above 999.
OVERFLIGHTS = [
    ("ALFA", "N123", 7, 2600.0, dt.datetime(2023, 6, 1, 10, 0, 20), 180.0, 60.0, 3000.0, 0.0, 36.9, "", 10.5, -3.25, 2900.0),
    ("ALFA", "N456", 1234, 801.0, dt.datetime(2023, 6, 1, 23, 59, 59), None, 0.0, 0.0, None, None,
     "Zero distance - duplicate points; Zero time change; ", 1.0, 2.0, 700.0),
    ("BRAV", "TRK-UNSET", 1, 4999.0, dt.datetime(2023, 7, 4, 0, 0, 0), 46.8, 240.0, 3000.0, -1.67, 0.0,
     "Zero time change; ", 0.0, 0.0, 100.5),
]

# Made-up annotation boxes: placeholders, manual boxes with a null author and
# a code with surrounding spaces, and an event number above 999.
ANNOTATIONS = [
    ("ALFA", dt.date(2023, 6, 1), 10, 20, 60, "1.007", 12.5, 2000.0, 0.0, 0.0, 0.0, 0.0, "EXTRACTOR", "1000-01-01 00:00:01"),
    ("ALFA", dt.date(2023, 6, 1), 10, 25, 12, "0.007", 40.0, 900.0, 61.2, 70.1, 3.0, 4.5, None, "2023-08-01 09:00:00"),
    ("ALFA", dt.date(2023, 6, 1), 9, 5, 60, "1.1234", 12.5, 2000.0, 0.0, 0.0, 0.0, 0.0, "EXTRACTOR", "1000-01-01 00:00:01"),
    ("BRAV", dt.date(2023, 7, 4), 0, 0, 30, " 1.001 ", 100.0, 1500.0, 55.0, 60.0, 1.0, 1.5, "kim", "2023-08-02 10:00:00"),
]


@pytest.fixture()
def overflights(spark):
    return spark.createDataFrame(OVERFLIGHTS, schemas.OVERFLIGHTS)


@pytest.fixture()
def annotations(spark):
    return spark.createDataFrame(ANNOTATIONS, schemas.ANNOTATIONS)


def _lines(path: str) -> list[str]:
    with open(path, encoding="utf-8") as fh:
        return fh.read().split("\n")


def test_overflight_files_round_trip(spark, overflights):
    out = tempfile.mkdtemp(prefix="run-")
    counts = {r.file_name: r.rows for r in exchange.write_overflights(overflights, out).collect()}
    assert counts == {"ALFA_overflights.csv": 2, "BRAV_overflights.csv": 1}
    lines = _lines(os.path.join(out, "ALFA_overflights.csv"))
    assert lines[0] == (
        "StationID,FlightID,EventID,ClosestDist3d,ClosestApch,AveSpeedKPH,TimeChange,TotalDist,"
        "ClimbRate,Vector,Note,xcoord,ycoord,altmclosedist"
    )
    assert lines[1].startswith("ALFA,N123,007,2600.0,2023-06-01 10:00:20,180.0,")
    assert ",Zero distance - duplicate points; Zero time change; ," in lines[2]
    back = exchange.read_overflights(spark, out, fmt="csv")
    cols = schemas.OVERFLIGHT_COLUMNS
    assert_same_tuples([tuple(r) for r in back.collect()], [tuple(r) for r in overflights.collect()], cols)


def test_annotation_files_have_banner_header_and_order(spark, annotations):
    out = tempfile.mkdtemp(prefix="run-")
    result = {r.file_name: (r.rows, r.over_999) for r in exchange.write_annotations(annotations, out).collect()}
    assert result == {"SRCID_XKNPALFA.txt": (3, True), "SRCID_XKNPBRAV.txt": (1, False)}
    lines = _lines(os.path.join(out, "SRCID_XKNPALFA.txt"))
    assert lines[0] == "%% SRCID file v20111005"
    assert lines[1] == "nvsplDate\thr\tsecs\tlen\tsrcID\tHz_L\tHz_U\tMaxSPL\tSEL\tMaxSPLt\tSELt\tuserName\ttagDate"
    assert [ln.split("\t")[4] for ln in lines[2:5]] == ["1.1234", "1.007", "0.007"]
    assert _lines(os.path.join(out, "SRCID_XKNPBRAV.txt"))[2].split("\t")[4] == " 1.001 "
    back = exchange.read_annotations(spark, out)
    cols = schemas.ANNOTATIONS.fieldNames()
    assert_same_tuples([tuple(r) for r in back.select(*cols).collect()], ANNOTATIONS, cols)


def test_export_by_station_keeps_every_column(spark, overflights):
    out = tempfile.mkdtemp(prefix="run-")
    table = overflights.drop("approach_ts")
    counts = {r.station_id: r.rows for r in exchange.export_by_station(table, out).collect()}
    assert counts == {"ALFA": 2, "BRAV": 1}
    assert _lines(os.path.join(out, "BRAV.csv"))[0] == ",".join(table.columns)


def test_annotated_file_header(spark, annotations, overflights):
    from aerosonic.operators.annotations import reconcile_annotations
    from aerosonic.operators.event_log import as_log_rows

    out = tempfile.mkdtemp(prefix="run-")
    rec = reconcile_annotations(annotations, as_log_rows(overflights))
    assert {r.file_name: r.rows for r in exchange.write_annotated(rec, out).collect()} == {"XKNPALFA.txt": 1}
    header = _lines(os.path.join(out, "XKNPALFA.txt"))[0].split(",")
    assert header == schemas.ANNOTATION_FILE_HEADER + ["audible", "trueID"] + schemas.OVERFLIGHT_FILE_HEADER


def test_event_tables_without_event_numbers_are_rejected(spark, overflights, annotations):
    from aerosonic.operators.event_log import as_log_rows

    out = tempfile.mkdtemp(prefix="run-")
    no_numbers = as_log_rows(overflights).drop("event_id")
    no_numbers.write.parquet(os.path.join(out, "log"))
    with pytest.raises(ValueError, match="event number"):
        exchange.read_overflights(spark, os.path.join(out, "log"))
    with pytest.raises(ValueError, match="event number"):
        pipelines.run_seeding(no_numbers, spark.createDataFrame([], schemas.RECORDINGS), out)
    with pytest.raises(ValueError, match="event number"):
        pipelines.run_reconciliation(annotations, no_numbers, out)


def test_keys_that_need_escaping_keep_their_file_names(spark):
    from aerosonic.sources.keyed_text import write_keyed_text

    # Made-up keys with a space, a percent sign and an equals sign.
    df = spark.createDataFrame([("AB C", 1), ("X%Y", 2), ("K=V", 3), ("AB C", 4)], "k string, v int")
    out = tempfile.mkdtemp(prefix="run-")
    write_keyed_text(df, out, "k", "{key}.txt", ["k", "v"], header=["k", "v"], sort=["v"])
    assert sorted(n for n in os.listdir(out) if not n.startswith((".", "_"))) == ["AB C.txt", "K=V.txt", "X%Y.txt"]
    assert _lines(os.path.join(out, "AB C.txt"))[:3] == ["k,v", "AB C,1", "AB C,4"]
