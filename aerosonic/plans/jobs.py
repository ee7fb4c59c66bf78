"""Runnable jobs over a data folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the tables as ``<name>.parquet`` (see
:mod:`aerosonic.sources.tables`).  Jobs that write files put them in a fresh
folder under the session's checkpoint root and return one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosonic.functions.projection import reproject as reproject_table
from aerosonic.operators import annotation_checks as checks
from aerosonic.operators import annotations as ann
from aerosonic.operators import audibility, event_log
from aerosonic.operators import fixes as fx
from aerosonic.operators import line_overflights
from aerosonic.operators import overflights as ov
from aerosonic.operators import quality as qa
from aerosonic.operators import segments as sg
from aerosonic.operators import noise, sound, tracks, trips
from aerosonic.operators import spatial as sp
from aerosonic.plans import ingest, pipelines, season
from aerosonic.session import scratch_path
from aerosonic.sources import exchange
from aerosonic.sources import tables as tb
from aerosonic.streaming import annotation_returns as stream_returns
from aerosonic.streaming import fixes as stream_fixes
from aerosonic.streaming import overflights as stream_overflights

RADIUS_M = 5000.0


# ----------------------------------------------------------------- shared inputs


def _stations(spark, d):
    return sp.usable_stations(tb.stations(spark, d))


def _counted(spark, d):
    return fx.counted_fixes(tb.gps_fixes(spark, d))


def _segments(spark, d):
    return sg.build_segments(_counted(spark, d))


def _clipped(spark, d, radius=RADIUS_M):
    stations = _stations(spark, d)
    return sp.clip_segments(sg.build_segments(_counted(spark, d), extent=sp.search_extent(stations, radius)), stations, radius)


def _approaches(spark, d, radius=RADIUS_M):
    return sp.closest_approach(_clipped(spark, d, radius))


def _in_range(spark, d, radius=RADIUS_M):
    return sp.fixes_within_radius(_counted(spark, d), _stations(spark, d), radius)


def _overflights(spark, d):
    return ov.extract_overflights(tb.gps_fixes(spark, d), tb.stations(spark, d), RADIUS_M)


def _seed_rows(spark, d):
    return ann.seed_annotations(tb.overflight_log(spark, d), tb.recording_hours(spark, d))


# ----------------------------------------------------------------- fixes and segments


def parse_fix_times(spark: SparkSession, d: str) -> DataFrame:
    """Every fix with ``ts``, its local time parsed without any zone shift (null when not a real time)."""
    return fx.parse_fix_times(tb.gps_fixes(spark, d)).select("fix_id", "ltime", "ts")


def dedupe_fixes(spark: SparkSession, d: str) -> DataFrame:
    """One row per distinct raw fix (text compared exactly), the lowest ``fix_id`` copy plus ``copies``."""
    return fx.dedupe_fixes(tb.gps_fixes(spark, d))


def lift_to_3d(spark: SparkSession, d: str) -> DataFrame:
    """Every fix as a 3-D point whose height is the altitude attribute (0 when missing)."""
    return fx.lift_to_3d(tb.gps_fixes(spark, d))


def reproject(spark: SparkSession, d: str) -> DataFrame:
    """Every fix's longitude and latitude, inverting the equal-area projection of its x and y."""
    fixes = tb.gps_fixes(spark, d).select("fix_id", "x", "y")
    return reproject_table(fixes, to="geographic").select("fix_id", "lon", "lat")


def build_segments(spark: SparkSession, d: str) -> DataFrame:
    """Straight segments between each flight's consecutive counted fixes, keyed by start fix."""
    return _segments(spark, d).select(*sg.SEGMENT_COLUMNS)


def with_interval(spark: SparkSession, d: str) -> DataFrame:
    """Per segment, its horizontal length and whole-second time step."""
    return sg.with_interval(_segments(spark, d)).select("fix_id0", "flight_id", "length_m", "dt_s")


def with_speed(spark: SparkSession, d: str) -> DataFrame:
    """Per segment, its ground speed in km/h (null for a zero time step)."""
    return sg.with_kinematics(_segments(spark, d)).select("fix_id0", "flight_id", "speed_kph")


def with_climb_rate(spark: SparkSession, d: str) -> DataFrame:
    """Per segment, its climb rate in m/s (null for a zero time step)."""
    return sg.with_kinematics(_segments(spark, d)).select("fix_id0", "flight_id", "climb_mps")


def with_bearing(spark: SparkSession, d: str) -> DataFrame:
    """Per segment, its compass bearing of travel (null for a zero-length step)."""
    return sg.with_kinematics(_segments(spark, d)).select("fix_id0", "flight_id", "bearing_deg")


def flag_degenerate(spark: SparkSession, d: str) -> DataFrame:
    """Segments with zero length or zero time step, with flags and the note text."""
    return sg.flag_degenerate(_segments(spark, d))


def flight_id_reuse_check(spark: SparkSession, d: str) -> DataFrame:
    """Flight names whose fixes have gaps over an hour: one name probably covers several trips."""
    counted = _counted(spark, d)
    return sg.flight_gaps(sg.build_segments(counted), counted)


def validate_inputs(spark: SparkSession, d: str) -> DataFrame:
    """The input-quality table: failing rows per input and check, zeros listed."""
    return qa.validate_inputs(tb.gps_fixes(spark, d), tb.flight_lines(spark, d), tb.stations(spark, d))


def line_fix_agreement(spark: SparkSession, d: str) -> DataFrame:
    """Per flight name, how many line vertices lie on its fixes and how many fixes on its lines."""
    fixes = tb.gps_fixes(spark, d)
    return qa.line_fix_agreement(tb.flight_lines(spark, d), fx.parse_fix_times(fixes), fx.counted_fixes(fixes))


def select_stations(spark: SparkSession, d: str) -> DataFrame:
    """Per station code, how many rows carry it and whether it is usable for extraction."""
    stations = tb.stations(spark, d)
    return qa.select_stations(stations, stations.select("station_id"))


# ----------------------------------------------------------------- spatial


def fixes_within_radius(spark: SparkSession, d: str) -> DataFrame:
    """Every (station, counted fix) within 5 km horizontally, with the distance."""
    return _in_range(spark, d).select("station_id", "fix_id", "flight_id", "h_m")


def require_min_fixes(spark: SparkSession, d: str) -> DataFrame:
    """(station, flight) pairs with at least two counted fixes within 5 km."""
    return sp.require_min_fixes(_in_range(spark, d), 2)


def clip_segments(spark: SparkSession, d: str) -> DataFrame:
    """Every (station, segment) whose track enters the 5 km disc, with the entry and exit fractions."""
    return _clipped(spark, d).select("station_id", "fix_id0", "flight_id", "lo", "hi")


def flights_in_range(spark: SparkSession, d: str) -> DataFrame:
    """Per usable station, how many flights enter its 5 km disc."""
    return ov.flights_in_range(_clipped(spark, d), _stations(spark, d))


def closest_approach(spark: SparkSession, d: str) -> DataFrame:
    """Per station and flight, the point of the clipped track nearest the station in 3-D."""
    return _approaches(spark, d).select(
        "station_id", "flight_id", "cx", "cy", "cz", "u", "fix_id0", "fix_id1", "dist3d_m"
    )


def nearest_station(spark: SparkSession, d: str) -> DataFrame:
    """Per counted fix, the nearest station in 3-D with its distance and position."""
    return sp.nearest_station(_counted(spark, d), _stations(spark, d))


def match_fixes(spark: SparkSession, d: str) -> DataFrame:
    """Each closest point paired with its flight's in-range fixes, with distances and direction."""
    return sp.match_fixes(_approaches(spark, d), _in_range(spark, d))


def nearest_fixes(spark: SparkSession, d: str) -> DataFrame:
    """The two in-range fixes of each flight nearest its closest point (ranked at height 0)."""
    return sp.nearest_fixes(_approaches(spark, d), _in_range(spark, d), k=2)


def number_events(spark: SparkSession, d: str) -> DataFrame:
    """Event numbers: each station's flights numbered from 1 in flight-id order."""
    return ov.number_events(_approaches(spark, d).select("station_id", "flight_id")).select(
        "station_id", "flight_id", "event_id"
    )


# ----------------------------------------------------------------- overflight measures


def _measured(spark, d):
    approaches = _approaches(spark, d)
    return ov.overflight_measures(approaches.withColumn("event_id", F.lit(0)))


def with_altitude(spark: SparkSession, d: str) -> DataFrame:
    """Per station and flight, the altitude interpolated at the closest point."""
    return _measured(spark, d).select("station_id", "flight_id", "altitude_m")


def with_approach_time(spark: SparkSession, d: str) -> DataFrame:
    """Per station and flight, the time of closest approach, floored to the second."""
    return _measured(spark, d).select("station_id", "flight_id", "approach_ts")


def with_slant_range(spark: SparkSession, d: str) -> DataFrame:
    """Per station and flight, the 3-D distance from the station's ground to the closest point."""
    return _measured(spark, d).select("station_id", "flight_id", "slant_m")


def extract_overflights(spark: SparkSession, d: str) -> DataFrame:
    """The extraction job: checks inputs, writes the overflight table and one file per station, returns the table."""
    out = pipelines.run_extraction(
        tb.gps_fixes(spark, d), tb.stations(spark, d), tb.flight_lines(spark, d),
        scratch_path(spark, "extract-overflights"), RADIUS_M,
    )
    return out["overflights"]


def to_overflight_records(spark: SparkSession, d: str) -> DataFrame:
    """The overflight events as exactly the 14 columns of the exchange file, in file order."""
    return ov.to_overflight_records(_overflights(spark, d))


def write_overflights(spark: SparkSession, d: str) -> DataFrame:
    """Writes one overflight file per station; returns each file with its row count."""
    return exchange.write_overflights(_overflights(spark, d), scratch_path(spark, "overflight-files"))


def radius_sweep(spark: SparkSession, d: str) -> DataFrame:
    """Per station and radius (2, 5, 10, 20 km): flights entering the disc and their median slant range."""
    return ov.radius_sweep(tb.gps_fixes(spark, d), tb.stations(spark, d))


def hourly_overflight_profile(spark: SparkSession, d: str) -> DataFrame:
    """Per station and hour of day: overflights, nearest and median slant range, passes under 1 km."""
    return ov.hourly_profile(_overflights(spark, d))


def operator_overflights(spark: SparkSession, d: str) -> DataFrame:
    """Per station and aircraft operator: overflights, nearest slant range and passes under 1 km."""
    approaches = ov.number_events(_approaches(spark, d))
    events = ov.overflight_measures(approaches, keep=("fix_id0",))
    return ov.operator_exposure(events, tb.gps_fixes(spark, d))


def station_daily_exposure(spark: SparkSession, d: str) -> DataFrame:
    """Per station and local day: overflights, nearest and median-speed passes, passes under 1 km."""
    return ov.station_daily_exposure(_overflights(spark, d))


# ----------------------------------------------------------------- saved overflight table


def read_overflights(spark: SparkSession, d: str) -> DataFrame:
    """The saved overflight table with its approach time parsed; rejects a table without event numbers."""
    return exchange.read_overflights(spark, f"{d.rstrip('/')}/overflight_log.parquet")


def merge_overflight_log(spark: SparkSession, d: str) -> DataFrame:
    """The saved overflight table with a fresh extraction upserted, keeping analysts' event numbers."""
    return event_log.merge_overflight_log(tb.overflight_log(spark, d), _overflights(spark, d))


def flag_slow(spark: SparkSession, d: str) -> DataFrame:
    """Every saved overflight row flagged when slower than 50 km/h."""
    return ov.flag_slow(tb.overflight_log(spark, d))


def stations_with_events(spark: SparkSession, d: str) -> DataFrame:
    """The stations present in the saved overflight table, with their event counts."""
    return ov.stations_with_events(tb.overflight_log(spark, d))


def export_by_station(spark: SparkSession, d: str) -> DataFrame:
    """Writes the saved overflight table as one file per station; returns the files and row counts."""
    return exchange.export_by_station(tb.overflight_log(spark, d), scratch_path(spark, "by-station"))


def with_recording_slot(spark: SparkSession, d: str) -> DataFrame:
    """Every saved overflight row's recording date, hour and second of the hour."""
    return ann.with_recording_slot(tb.overflight_log(spark, d))


def encode_source_id(spark: SparkSession, d: str) -> DataFrame:
    """Every saved event's annotation source id."""
    return ann.encoded_source_ids(tb.overflight_log(spark, d))


def to_placeholders(spark: SparkSession, d: str) -> DataFrame:
    """One placeholder annotation per saved event, recorded or not."""
    return ann.to_placeholders(ann.overflight_events(tb.overflight_log(spark, d)))


def with_recording(spark: SparkSession, d: str) -> DataFrame:
    """The saved events whose station hour has a sound file."""
    events = ann.overflight_events(tb.overflight_log(spark, d))
    return ann.with_recording(events, tb.recording_hours(spark, d)).select(
        "station_id", "event_id", "rec_date", "hr"
    )


def coverage_report(spark: SparkSession, d: str) -> DataFrame:
    """Per station, how many saved events fall in a recorded hour, out of how many."""
    events = ann.overflight_events(tb.overflight_log(spark, d))
    return ann.coverage_report(events, tb.recording_hours(spark, d))


def seed_annotations(spark: SparkSession, d: str) -> DataFrame:
    """The seeding job: placeholders for recorded hours, written as one annotation file per station."""
    out = pipelines.run_seeding(
        tb.overflight_log(spark, d), tb.recording_hours(spark, d), scratch_path(spark, "seed")
    )
    return out["placeholders"]


def sort_annotations(spark: SparkSession, d: str) -> DataFrame:
    """Seeded placeholders with their position in their station's file."""
    return ann.sort_annotations(_seed_rows(spark, d)).select(
        "station_id", "src_id", "rec_date", "hr", "secs", "position"
    )


def write_annotations(spark: SparkSession, d: str) -> DataFrame:
    """Writes seeded placeholders as one annotation file per station; returns the files."""
    return exchange.write_annotations(_seed_rows(spark, d), scratch_path(spark, "srcid-files"))


# ----------------------------------------------------------------- annotations


def split_annotations(spark: SparkSession, d: str) -> DataFrame:
    """Every returned annotation marked placeholder or manual by its author."""
    return ann.split_annotations(tb.srcid_annotations(spark, d)).select(
        "station_id", "rec_date", "hr", "secs", "len_s", "src_id", "user_name", "kind"
    )


def flag_audible(spark: SparkSession, d: str) -> DataFrame:
    """Every manual annotation marked audible or not from its source id."""
    return ann.flag_audible(ann.manual_rows(tb.srcid_annotations(spark, d))).select(
        "station_id", "rec_date", "hr", "secs", "len_s", "src_id", "user_name", "audible"
    )


def decode_source_id(spark: SparkSession, d: str) -> DataFrame:
    """Every annotation's source id decoded into event number and audibility."""
    return ann.decode_source_ids(tb.srcid_annotations(spark, d)).select(
        "station_id", "src_id", "event_id", "audible"
    )


def decode_source_id_compat(spark: SparkSession, d: str) -> DataFrame:
    """Every annotation's source id decoded through a rounded float, as legacy event tables were keyed."""
    return ann.decode_source_ids_compat(tb.srcid_annotations(spark, d)).select(
        "station_id", "src_id", "key", "event_id"
    )


def valid_annotations(spark: SparkSession, d: str) -> DataFrame:
    """Every manual annotation marked valid when a placeholder of its station has its event number."""
    decoded = ann.decode_source_ids(tb.srcid_annotations(spark, d))
    return ann.valid_annotations(decoded).select(
        "station_id", "src_id", "user_name", "event_id", "valid", "rec_date", "hr", "secs"
    )


def pair_annotations(spark: SparkSession, d: str) -> DataFrame:
    """Every pair of a manual annotation and a placeholder of one station with one event number."""
    return ann.pair_annotations(tb.srcid_annotations(spark, d))


def attach_overflights(spark: SparkSession, d: str) -> DataFrame:
    """Valid manual annotations with the flight, time and slant range of their event."""
    return ann.attach_overflights(tb.srcid_annotations(spark, d), tb.overflight_log(spark, d))


def reconciliation_report(spark: SparkSession, d: str) -> DataFrame:
    """Per station, how many manual annotations match a placeholder and how many do not."""
    return ann.reconciliation_report(tb.srcid_annotations(spark, d))


def reconcile_annotations(spark: SparkSession, d: str) -> DataFrame:
    """The reconciliation job: valid manual annotations joined to their saved events, written per station."""
    out = pipelines.run_reconciliation(
        tb.srcid_annotations(spark, d), tb.overflight_log(spark, d), scratch_path(spark, "reconcile")
    )
    return out["annotated"]


def reconcile_annotations_compat(spark: SparkSession, d: str) -> DataFrame:
    """Reconciliation with the legacy float decoding of source ids."""
    return ann.reconcile_annotations_compat(tb.srcid_annotations(spark, d), tb.overflight_log(spark, d))


def write_annotated(spark: SparkSession, d: str) -> DataFrame:
    """Writes reconciled annotations as one file per station; returns the files."""
    rec = ann.reconcile_annotations(tb.srcid_annotations(spark, d), tb.overflight_log(spark, d))
    return exchange.write_annotated(rec, scratch_path(spark, "annotated-files"))


# ----------------------------------------------------------------- ingest


def ingest_gps_fixes(spark: SparkSession, d: str) -> DataFrame:
    """Bulk ingest: the clean fix table, written once, with rejected rows quarantined."""
    return ingest.ingest_gps_fixes(tb.gps_fixes(spark, d), scratch_path(spark, "ingest-fixes"))["clean"]


def ingest_flight_lines(spark: SparkSession, d: str) -> DataFrame:
    """Bulk ingest: one row per segment of every flight line part, written once."""
    return ingest.ingest_flight_lines(tb.flight_lines(spark, d), scratch_path(spark, "ingest-lines"))["segments"]


def ingest_sound_stations(spark: SparkSession, d: str) -> DataFrame:
    """Bulk ingest: the usable stations, written once, with rejects and reasons."""
    return ingest.ingest_sound_stations(tb.stations(spark, d), scratch_path(spark, "ingest-stations"))["stations"]


# ----------------------------------------------------------------- from flight lines


def extract_overflights_from_lines(spark: SparkSession, d: str) -> DataFrame:
    """Overflights from the stored flight lines, timed by the fixes at their vertices."""
    return line_overflights.extract_overflights_from_lines(
        tb.flight_lines(spark, d), tb.gps_fixes(spark, d), tb.stations(spark, d), RADIUS_M
    )


def extract_overflights_compat(spark: SparkSession, d: str) -> DataFrame:
    """Overflights with the legacy pairing, rounding and sentinels."""
    return line_overflights.extract_overflights_compat(
        tb.flight_lines(spark, d), tb.gps_fixes(spark, d), tb.stations(spark, d), RADIUS_M
    )


# ----------------------------------------------------------------- streaming


def stream_ingest_fixes(spark: SparkSession, d: str) -> DataFrame:
    """The clean fix table maintained by a checkpointed stream over the fix uploads."""
    store = stream_fixes.FixStore(scratch_path(spark, "stream-fixes"))
    uploads = stream_fixes.read_uploads(spark, tb.stream_path(d, "gps_fixes"))
    stream_fixes.start_fix_ingest(uploads, store, store.path("_checkpoint")).awaitTermination()
    return stream_fixes.clean_fixes(spark, store)


def stream_extract_overflights(spark: SparkSession, d: str) -> DataFrame:
    """The overflight table maintained by a checkpointed stream over the fix uploads."""
    store = stream_fixes.FixStore(scratch_path(spark, "stream-overflights"))
    uploads = stream_fixes.read_uploads(spark, tb.stream_path(d, "gps_fixes"))
    stream_overflights.start_overflight_stream(
        uploads, store, _stations(spark, d), store.path("_checkpoint"), RADIUS_M
    ).awaitTermination()
    return stream_overflights.current_overflights(spark, store)


def stream_annotation_returns(spark: SparkSession, d: str) -> DataFrame:
    """The current annotations, kept by a checkpointed stream over the analysts' returned files."""
    store = scratch_path(spark, "annotation-returns")
    returns = stream_returns.read_returns(spark, tb.stream_path(d, "annotation_returns"))
    stream_returns.start_returns_stream(returns, f"{store}/returns", f"{store}/checkpoint").awaitTermination()
    return stream_returns.current_annotations(spark, f"{store}/returns")


# ----------------------------------------------------------------- sound and audibility


def measure_overflights(spark: SparkSession, d: str) -> DataFrame:
    """How loud every saved overflight was at its station, in the minute around its approach."""
    return sound.measure_overflights(tb.overflight_log(spark, d), tb.sound_levels(spark, d))


def fit_level_by_distance(spark: SparkSession, d: str) -> DataFrame:
    """Per station, how the peak level of overflights falls with their distance."""
    return sound.fit_level_by_distance(tb.overflight_log(spark, d), tb.sound_levels(spark, d))


def fit_audibility(spark: SparkSession, d: str) -> DataFrame:
    """Per station and over all, how the chance of hearing an aircraft falls with its distance."""
    return sound.fit_audibility(tb.srcid_annotations(spark, d), tb.overflight_log(spark, d))


def natural_ambient(spark: SparkSession, d: str) -> DataFrame:
    """Per station and hour of day, the median sound level with and without audible aircraft."""
    return sound.natural_ambient(tb.sound_levels(spark, d), tb.srcid_annotations(spark, d))


def audible_time(spark: SparkSession, d: str) -> DataFrame:
    """Per station and date, how long aircraft were audible and the longest stretch without them."""
    return audibility.audible_time(tb.srcid_annotations(spark, d), tb.recording_hours(spark, d))


def trace_noise_events(spark: SparkSession, d: str) -> DataFrame:
    """Every loud period at a station and the saved overflight behind it, if any."""
    return noise.trace_noise_events(tb.sound_levels(spark, d), tb.overflight_log(spark, d), tb.srcid_annotations(spark, d))


def check_station_clocks(spark: SparkSession, d: str) -> DataFrame:
    """Per station, the seconds by which its recorder's clock is off the GPS clock."""
    return noise.check_station_clocks(tb.overflight_log(spark, d), tb.sound_levels(spark, d))


# ----------------------------------------------------------------- tracks


def remove_gps_glitches(spark: SparkSession, d: str) -> DataFrame:
    """The fixes without those at places the aircraft could not have reached; the removed ones are written beside them."""
    clean = tracks.remove_glitches(tb.gps_fixes(spark, d), scratch_path(spark, "clean-tracks"))["fixes"]
    return clean.select("fix_id", "flight_id", "ts", "altitude", "x", "y", "z", "operator_code", "tracker_file", "received_at")


def map_air_traffic(spark: SparkSession, d: str) -> DataFrame:
    """Trips, distance and time flown in every square kilometre."""
    return tracks.map_air_traffic(tracks.trip_segments(tb.gps_fixes(spark, d)))


def list_visits(spark: SparkSession, d: str) -> DataFrame:
    """Every separate stay of an aircraft within reach of a station."""
    near = sp.search_extent(_stations(spark, d), RADIUS_M)
    return tracks.list_visits(tracks.trip_segments(tb.gps_fixes(spark, d), near), tb.stations(spark, d), RADIUS_M)


# ----------------------------------------------------------------- checks and the whole season


def split_trips(spark: SparkSession, d: str) -> DataFrame:
    """Every counted fix with the id of its trip, since one flight name may cover many."""
    return trips.split_trips(tb.gps_fixes(spark, d))


def repair_event_numbers(spark: SparkSession, d: str) -> DataFrame:
    """Annotations whose event number does not fit the time of their box, with a suggestion."""
    return checks.repair_event_numbers(tb.srcid_annotations(spark, d), tb.overflight_log(spark, d))


def annotation_turnaround(spark: SparkSession, d: str) -> DataFrame:
    """Per station, the share of seeded events that are annotated and how long that took."""
    return checks.annotation_turnaround(tb.seeding_log(spark, d), tb.srcid_annotations(spark, d))


def run_season(spark: SparkSession, d: str) -> DataFrame:
    """The whole workflow: every overflight with its lasting number, whether it was seeded, and its annotations."""
    tables = (tb.gps_fixes, tb.stations, tb.overflight_log, tb.recording_hours, tb.srcid_annotations)
    return season.run_season(*(table(spark, d) for table in tables), scratch_path(spark, "season"), RADIUS_M)["season"]
