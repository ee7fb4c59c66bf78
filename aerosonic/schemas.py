"""Explicit schemas of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

_D = T.DoubleType()
_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STATIONS = _struct(
    ("station_id", _S), ("x", _D), ("y", _D), ("z", _D), ("elevation", _D), ("site_name", _S)
)

GPS_FIXES = _struct(
    ("fix_id", _L),
    ("flight_id", _S),
    ("ltime", _S),
    ("altitude", _I),
    ("x", _D),
    ("y", _D),
    ("z", _D),
    ("operator_code", _S),
    ("tracker_file", _S),
    ("received_at", T.TimestampType()),
)

VERTEX = _struct(("x", _D), ("y", _D), ("z", _D))

FLIGHT_LINES = _struct(
    ("line_id", _L), ("flight_id", _S), ("parts", T.ArrayType(T.ArrayType(VERTEX)))
)

# The saved overflight table as stored (approach time kept as text).
OVERFLIGHT_LOG = _struct(
    ("station_id", _S),
    ("flight_id", _S),
    ("event_id", _I),
    ("slant_m", _D),
    ("approach_time", _S),
    ("speed_kph", _D),
    ("interval_s", _D),
    ("interval_m", _D),
    ("climb_mps", _D),
    ("bearing_deg", _D),
    ("note", _S),
    ("x", _D),
    ("y", _D),
    ("altitude_m", _D),
)

# The 14 overflight columns in file order, with the approach time parsed.
OVERFLIGHTS = _struct(
    ("station_id", _S),
    ("flight_id", _S),
    ("event_id", _I),
    ("slant_m", _D),
    ("approach_ts", T.TimestampNTZType()),
    ("speed_kph", _D),
    ("interval_s", _D),
    ("interval_m", _D),
    ("climb_mps", _D),
    ("bearing_deg", _D),
    ("note", _S),
    ("x", _D),
    ("y", _D),
    ("altitude_m", _D),
)
OVERFLIGHT_COLUMNS = OVERFLIGHTS.fieldNames()

# Header of the per-station overflight file, in column order.
OVERFLIGHT_FILE_HEADER = [
    "StationID", "FlightID", "EventID", "ClosestDist3d", "ClosestApch", "AveSpeedKPH",
    "TimeChange", "TotalDist", "ClimbRate", "Vector", "Note", "xcoord", "ycoord",
    "altmclosedist",
]

RECORDINGS = _struct(("station_id", _S), ("rec_date", T.DateType()), ("hr", _I), ("path", _S))

ANNOTATIONS = _struct(
    ("station_id", _S),
    ("rec_date", T.DateType()),
    ("hr", _I),
    ("secs", _I),
    ("len_s", _I),
    ("src_id", _S),
    ("hz_low", _D),
    ("hz_high", _D),
    ("max_spl", _D),
    ("sel", _D),
    ("max_spl_t", _D),
    ("sel_t", _D),
    ("user_name", _S),
    ("tag_date", _S),
)
# The 13 annotation columns as they appear in a file (no station column).
ANNOTATION_COLUMNS = ANNOTATIONS.fieldNames()[1:]

# Header of the annotation (SRCID) file, in column order.
ANNOTATION_FILE_HEADER = [
    "nvsplDate", "hr", "secs", "len", "srcID", "Hz_L", "Hz_U", "MaxSPL", "SEL", "MaxSPLt",
    "SELt", "userName", "tagDate",
]
# First line of every annotation file.
ANNOTATION_FILE_BANNER = "%% SRCID file v20111005"

# Placeholders as handed to the analysts, one row per placeholder and seeding.
SEEDING_LOG = _struct(
    ("seed_id", _L), ("batch_id", _L), ("station_id", _S), ("src_id", _S), ("seeded_at", T.TimestampNTZType())
)

# Annotation files as the analysts returned them, each a full copy of its batch.
ANNOTATION_RETURNS = _struct(
    ("return_id", _L),
    ("batch_id", _L),
    ("station_id", _S),
    ("returned_at", T.TimestampNTZType()),
    ("boxes", T.ArrayType(T.StructType(ANNOTATIONS.fields[1:]))),
)

# Hourly sound levels: item i of ``spl`` is the level in dB of second i of the hour.
SOUND_LEVELS = _struct(
    ("level_id", _L), ("station_id", _S), ("rec_date", T.DateType()), ("hr", _I), ("spl", T.ArrayType(_D))
)
