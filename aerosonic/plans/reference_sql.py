"""Reference SQL (DuckDB) for the jobs of :mod:`aerosonic.plans.jobs`.

Each constant states, by brute force over the raw tables (registered as
views under their own names), what one job returns: spatial joins are plain
cross joins with a distance test, numbering is ``row_number`` over a whole
station, and so on.  The tests run both sides on the same tables and compare
the rows.  ``REFERENCE_SQL`` maps job names to their SQL.
"""

from __future__ import annotations

from aerosonic.functions.projection import ALASKA_ALBERS
from aerosonic.operators.fixes import COUNTED_FIXES_SQL
from aerosonic.operators.overflights import extract_overflights_sql, overflight_measures_sql
from aerosonic.operators.segments import SEGMENT_KINEMATICS_SQL, SEGMENTS_SQL
from aerosonic.operators.spatial import USABLE_STATIONS_SQL, clipped_sql

RADIUS_M = 5000.0


def _round(expr: str, digits: int = 0) -> str:
    """Half away from zero, written so that DuckDB and Spark agree bit for bit."""
    scale = 10**digits
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5) / {scale} + 0.0)"


_BEARING = f"((({_round('(((degrees(atan2(x1-x0, y1-y0)) % 360) + 360) % 360)', 1)}) % 360 + 360) % 360)"
_NOTE = (
    "(CASE WHEN length_m = 0 THEN 'Zero distance - duplicate points; ' ELSE '' END) || "
    "(CASE WHEN dt_s = 0 THEN 'Zero time change; ' ELSE '' END)"
)
_FIX_SEGMENTS = f"WITH {COUNTED_FIXES_SQL}, {SEGMENTS_SQL}, {SEGMENT_KINEMATICS_SQL}"
_CLIPPED = f"WITH {COUNTED_FIXES_SQL}, {SEGMENTS_SQL}, {USABLE_STATIONS_SQL}, {clipped_sql(RADIUS_M)}"
_IN_RANGE = f"""
in_range AS (
  SELECT st.station_id, c.fix_id, c.flight_id, c.x, c.y, c.z,
    sqrt((st.x - c.x)*(st.x - c.x) + (st.y - c.y)*(st.y - c.y)) AS h_m
  FROM counted c CROSS JOIN st
  WHERE sqrt((st.x - c.x)*(st.x - c.x) + (st.y - c.y)*(st.y - c.y)) <= {RADIUS_M}
)"""
_ISO = r"""CASE WHEN regexp_full_match(approach_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  THEN try_strptime(approach_time, '%Y-%m-%d %H:%M:%S') END"""
_SLOT = """CAST(ts AS DATE) AS rec_date, CAST(hour(ts) AS INTEGER) AS hr,
  CAST(minute(ts) * 60 + second(ts) AS INTEGER) AS secs"""
_EVENTS = f"""
events AS (
  SELECT station_id, event_id, min({_ISO}) AS ts FROM overflight_log GROUP BY station_id, event_id
),
slotted AS (SELECT station_id, event_id, {_SLOT} FROM events),
hours AS (SELECT DISTINCT station_id, rec_date, hr FROM recording_hours)"""
_PLACEHOLDER_COLUMNS = """station_id, event_id, rec_date, hr, secs, 60 AS len_s,
  printf('1.%03d', event_id) AS src_id, 12.5 AS hz_low, 2000.0 AS hz_high, 0.0 AS max_spl,
  0.0 AS sel, 0.0 AS max_spl_t, 0.0 AS sel_t, 'EXTRACTOR' AS user_name,
  '1000-01-01 00:00:01' AS tag_date"""
_SEEDED = f"""{_EVENTS},
seeded AS (
  SELECT {_PLACEHOLDER_COLUMNS} FROM slotted
  WHERE (station_id, rec_date, hr) IN (SELECT (station_id, rec_date, hr) FROM hours)
)"""
_DECODED = r"""
decoded AS (
  SELECT *,
    CASE WHEN ok THEN TRY_CAST(CASE WHEN length(digits) < 3 THEN rpad(digits, 3, '0') ELSE digits END AS INTEGER) END AS event_id,
    CASE WHEN ok THEN prefix = '1' END AS audible,
    user_name IS NOT DISTINCT FROM 'EXTRACTOR' AS is_placeholder
  FROM (
    SELECT *, strpos(src_id, '.') > 0 AND prefix IN ('0', '1') AND regexp_full_match(digits, '[0-9]+') AS ok
    FROM (
      SELECT *, split_part(src_id, '.', 1) AS prefix, substr(src_id, strpos(src_id, '.') + 1) AS digits
      FROM srcid_annotations))
),
ph_keys AS (SELECT DISTINCT station_id, event_id FROM decoded WHERE is_placeholder AND event_id IS NOT NULL),
checked AS (
  SELECT d.*, k.event_id IS NOT NULL AS valid
  FROM (SELECT * FROM decoded WHERE NOT is_placeholder) d
  LEFT JOIN ph_keys k ON d.station_id = k.station_id AND d.event_id = k.event_id
),
log_rows AS (SELECT DISTINCT * FROM overflight_log)"""
_ANNOTATION_COLUMNS = (
    "rec_date, hr, secs, len_s, src_id, hz_low, hz_high, max_spl, sel, max_spl_t, sel_t, user_name, tag_date"
)
_LOG_MEASURES = (
    "flight_id, slant_m, approach_time, speed_kph, interval_s, interval_m, climb_mps, bearing_deg, "
    "note, x, y, altitude_m"
)
_RECONCILED = f"""{_DECODED},
reconciled AS (
  SELECT c.station_id, c.event_id, {', '.join('c.' + x for x in _ANNOTATION_COLUMNS.split(', '))},
    c.audible, {', '.join('o.' + x for x in _LOG_MEASURES.split(', '))}
  FROM checked c JOIN log_rows o ON c.station_id = o.station_id AND c.event_id = o.event_id
  WHERE c.valid
)"""

EXTRACT_OVERFLIGHTS_SQL = extract_overflights_sql(RADIUS_M)

PARSED_FIX_TIMES_SQL = f"WITH {COUNTED_FIXES_SQL} SELECT fix_id, ltime, ts FROM parsed"

DEDUPED_FIXES_SQL = """
SELECT fix_id, flight_id, ltime, altitude, x, y, z, operator_code, tracker_file, received_at, copies
FROM (
  SELECT *, count(*) OVER w AS copies, row_number() OVER (w ORDER BY fix_id) AS rn
  FROM gps_fixes WINDOW w AS (PARTITION BY flight_id, ltime, x, y, z, altitude))
WHERE rn = 1"""

FIXES_IN_3D_SQL = "SELECT fix_id, x, y, coalesce(CAST(altitude AS DOUBLE), 0.0) AS z3 FROM gps_fixes"

CLEAN_FIXES_SQL = f"""WITH {COUNTED_FIXES_SQL}
SELECT fix_id, flight_id, ts, altitude, x, y, z, operator_code, received_at FROM counted"""

SEGMENTS_OF_FIXES_SQL = f"""{_FIX_SEGMENTS}
SELECT fix_id0, fix_id1, flight_id, t0, t1, x0, y0, z0, alt0, x1, y1, z1, alt1 FROM segments"""

SEGMENT_INTERVALS_SQL = f"{_FIX_SEGMENTS} SELECT fix_id0, flight_id, length_m, dt_s FROM kin"

SEGMENT_SPEEDS_SQL = f"""{_FIX_SEGMENTS}
SELECT fix_id0, flight_id, CASE WHEN dt_s <> 0 THEN {_round('3.6 * length_m / dt_s', 1)} END AS speed_kph
FROM kin"""

SEGMENT_CLIMB_RATES_SQL = f"""{_FIX_SEGMENTS}
SELECT fix_id0, flight_id,
  CASE WHEN dt_s <> 0 THEN {_round('CAST(alt1 - alt0 AS DOUBLE) / dt_s', 2)} END AS climb_mps
FROM kin"""

SEGMENT_BEARINGS_SQL = f"""{_FIX_SEGMENTS}
SELECT fix_id0, flight_id, CASE WHEN length_m <> 0 THEN {_BEARING} END AS bearing_deg FROM kin"""

DEGENERATE_SEGMENTS_SQL = f"""{_FIX_SEGMENTS}
SELECT fix_id0, fix_id1, flight_id, length_m = 0 AS zero_distance, dt_s = 0 AS zero_time, {_NOTE} AS note
FROM kin WHERE length_m = 0 OR dt_s = 0"""

REUSED_FLIGHT_IDS_SQL = f"""{_FIX_SEGMENTS},
gaps AS (
  SELECT flight_id, count(*) AS gaps, max(dt_s) AS max_gap_s FROM kin WHERE dt_s > 3600 GROUP BY flight_id
),
spans AS (
  SELECT flight_id, count(*) AS fixes, min(ts) AS first_ts, max(ts) AS last_ts FROM counted GROUP BY flight_id
)
SELECT g.flight_id, CAST(gaps AS BIGINT) AS gaps, CAST(max_gap_s AS BIGINT) AS max_gap_s,
  CAST(fixes AS BIGINT) AS fixes, first_ts, last_ts
FROM gaps g JOIN spans s ON g.flight_id = s.flight_id"""

INPUT_CHECKS_SQL = rf"""
WITH fx AS (
  SELECT *, CASE WHEN regexp_full_match(ltime, '(\d{{4}})/(\d{{1,2}})/(\d{{1,2}}) (\d{{1,2}}):(\d{{1,2}}):(\d{{1,2}})')
    THEN try_strptime(ltime, '%Y/%m/%d %H:%M:%S') END AS ts FROM gps_fixes
),
groups AS (SELECT count(*) AS n FROM gps_fixes GROUP BY flight_id, ltime, x, y, z, altitude),
codes AS (SELECT count(*) AS n FROM sound_stations GROUP BY station_id),
line_flags AS (
  SELECT
    coalesce(list_bool_or(list_transform(parts, lambda p: coalesce(list_bool_or(list_transform(p,
      lambda v: v IS NULL OR v.x IS NULL OR v.y IS NULL OR v.z IS NULL)), false))), false) AS null_vertex,
    coalesce(list_bool_or(list_transform(parts, lambda p: p IS NULL OR len(p) < 2)), false) AS short_part,
    flight_id NOT IN (SELECT DISTINCT flight_id FROM gps_fixes) AS no_fixes
  FROM flight_lines
)
SELECT 'gps_fixes' AS input, 'null_time' AS "check", count(*) FILTER (WHERE ltime IS NULL) AS failing_rows FROM fx
UNION ALL SELECT 'gps_fixes', 'bad_time', count(*) FILTER (WHERE ltime IS NOT NULL AND ts IS NULL) FROM fx
UNION ALL SELECT 'gps_fixes', 'null_altitude', count(*) FILTER (WHERE altitude IS NULL) FROM fx
UNION ALL SELECT 'gps_fixes', 'null_xy', count(*) FILTER (WHERE x IS NULL OR y IS NULL) FROM fx
UNION ALL SELECT 'gps_fixes', 'null_z', count(*) FILTER (WHERE z IS NULL) FROM fx
UNION ALL SELECT 'gps_fixes', 'repeated', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM groups
UNION ALL SELECT 'flight_lines', 'null_vertex', count(*) FILTER (WHERE null_vertex) FROM line_flags
UNION ALL SELECT 'flight_lines', 'short_part', count(*) FILTER (WHERE short_part) FROM line_flags
UNION ALL SELECT 'flight_lines', 'no_fixes', count(*) FILTER (WHERE no_fixes) FROM line_flags
UNION ALL SELECT 'sound_stations', 'duplicate_code', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM codes
UNION ALL SELECT 'sound_stations', 'null_z', count(*) FILTER (WHERE z IS NULL) FROM sound_stations
UNION ALL SELECT 'sound_stations', 'null_elevation', count(*) FILTER (WHERE elevation IS NULL) FROM sound_stations"""

STATION_SELECTION_SQL = """
SELECT station_id, count(*) AS matches, count(*) = 1 AND count(z) = 1 AS ok
FROM sound_stations GROUP BY station_id"""

USABLE_STATIONS_TABLE_SQL = f"""WITH {USABLE_STATIONS_SQL}
SELECT station_id, x, y, z, elevation, site_name FROM st"""

FIXES_IN_RADIUS_SQL = f"""WITH {COUNTED_FIXES_SQL}, {USABLE_STATIONS_SQL}, {_IN_RANGE}
SELECT station_id, fix_id, flight_id, h_m FROM in_range"""

FLIGHTS_WITH_TWO_FIXES_IN_RADIUS_SQL = f"""WITH {COUNTED_FIXES_SQL}, {USABLE_STATIONS_SQL}, {_IN_RANGE}
SELECT station_id, flight_id, count(*) AS fixes_in_range FROM in_range
GROUP BY station_id, flight_id HAVING count(*) >= 2"""

CLIPPED_SEGMENTS_SQL = f"{_CLIPPED} SELECT station_id, fix_id0, flight_id, lo, hi FROM clipped"

FLIGHTS_PER_STATION_SQL = f"""{_CLIPPED}
SELECT st.station_id, CAST(count(DISTINCT c.flight_id) AS BIGINT) AS flights
FROM st LEFT JOIN clipped c ON st.station_id = c.station_id GROUP BY st.station_id"""

CLOSEST_APPROACHES_SQL = f"""{_CLIPPED}
SELECT station_id, flight_id, cx, cy, cz, u, fix_id0, fix_id1, dist3d_m FROM best"""

NEAREST_STATIONS_SQL = f"""WITH {COUNTED_FIXES_SQL}, {USABLE_STATIONS_SQL}
SELECT fix_id, station_id, dist3d_m, station_x, station_y, station_z FROM (
  SELECT c.fix_id, st.station_id, st.x AS station_x, st.y AS station_y, st.z AS station_z,
    sqrt((st.x-c.x)*(st.x-c.x) + (st.y-c.y)*(st.y-c.y) + (st.z-c.z)*(st.z-c.z)) AS dist3d_m
  FROM counted c CROSS JOIN st)
QUALIFY row_number() OVER (PARTITION BY fix_id ORDER BY dist3d_m, station_id) = 1"""

FIXES_MATCHED_TO_APPROACHES_SQL = f"""{_CLIPPED}, {_IN_RANGE}
SELECT r.station_id, r.flight_id, r.fix_id,
  sqrt((r.x-b.cx)*(r.x-b.cx) + (r.y-b.cy)*(r.y-b.cy)) AS h_m,
  sqrt((r.x-b.cx)*(r.x-b.cx) + (r.y-b.cy)*(r.y-b.cy) + (r.z-b.cz)*(r.z-b.cz)) AS d3_m,
  CASE WHEN (r.x-b.cx)*(r.x-b.cx) + (r.y-b.cy)*(r.y-b.cy) <> 0
    THEN degrees(atan2(b.cy - r.y, b.cx - r.x)) END AS angle_deg
FROM in_range r JOIN best b ON r.station_id = b.station_id AND r.flight_id = b.flight_id"""

NEAREST_TWO_FIXES_SQL = f"""{_CLIPPED}, {_IN_RANGE}
SELECT station_id, flight_id, fix_id, CAST(rk AS INTEGER) AS rank, dist_m FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, flight_id ORDER BY dist_m, fix_id) AS rk FROM (
    SELECT r.station_id, r.flight_id, r.fix_id,
      sqrt((r.x-b.cx)*(r.x-b.cx) + (r.y-b.cy)*(r.y-b.cy) + r.z*r.z) AS dist_m
    FROM in_range r JOIN best b ON r.station_id = b.station_id AND r.flight_id = b.flight_id))
WHERE rk <= 2"""

EVENT_NUMBERS_SQL = f"""{_CLIPPED}
SELECT station_id, flight_id,
  CAST(row_number() OVER (PARTITION BY station_id ORDER BY flight_id) AS INTEGER) AS event_id
FROM best"""

_EXTRACTED = f"extracted AS ({EXTRACT_OVERFLIGHTS_SQL})"

APPROACH_ALTITUDES_SQL = f"WITH {_EXTRACTED} SELECT station_id, flight_id, altitude_m FROM extracted"
APPROACH_TIMES_SQL = f"WITH {_EXTRACTED} SELECT station_id, flight_id, approach_ts FROM extracted"
SLANT_RANGES_SQL = f"WITH {_EXTRACTED} SELECT station_id, flight_id, slant_m FROM extracted"

OVERFLIGHT_FILES_SQL = f"""WITH {_EXTRACTED}
SELECT station_id, station_id || '_overflights.csv' AS file_name, count(*) AS rows
FROM extracted GROUP BY station_id"""

DAILY_EXPOSURE_SQL = f"""WITH {_EXTRACTED}
SELECT station_id, CAST(approach_ts AS DATE) AS day, count(*) AS events, min(slant_m) AS min_slant_m,
  list_sort(list(speed_kph) FILTER (WHERE speed_kph IS NOT NULL))[
    CAST(ceil(count(speed_kph) / 2.0) AS INTEGER)] AS median_speed_kph,
  count(*) FILTER (WHERE slant_m < 1000) AS low_passes
FROM extracted GROUP BY station_id, CAST(approach_ts AS DATE)"""


def _sweep_part(radius: float) -> str:
    alt = "(alt0 + (alt1 - alt0) * u)"
    slant = _round(f"sqrt((cx-sx)*(cx-sx) + (cy-sy)*(cy-sy) + ({alt} - elevation)*({alt} - elevation))")
    return f"""
SELECT st.station_id, {int(radius)} AS radius_m, count(b.flight_id) AS events,
  list_sort(list(b.slant_m) FILTER (WHERE b.slant_m IS NOT NULL))[
    CAST(ceil(count(b.slant_m) / 2.0) AS INTEGER)] AS median_slant_m
FROM st LEFT JOIN (
  WITH {clipped_sql(radius)} SELECT station_id, flight_id, {slant} AS slant_m FROM best
) b ON st.station_id = b.station_id
GROUP BY st.station_id"""


RADIUS_SWEEP_SQL = f"WITH {COUNTED_FIXES_SQL}, {SEGMENTS_SQL}, {USABLE_STATIONS_SQL} " + " UNION ALL ".join(
    f"({_sweep_part(r)})" for r in (2000.0, 5000.0, 10000.0, 20000.0)
)

SAVED_OVERFLIGHTS_SQL = f"""
SELECT station_id, flight_id, event_id, slant_m, {_ISO} AS approach_ts, speed_kph, interval_s,
  interval_m, climb_mps, bearing_deg, note, x, y, altitude_m
FROM overflight_log"""

SLOW_EVENTS_SQL = "SELECT station_id, event_id, speed_kph, speed_kph < 50 AS slow FROM overflight_log"

STATIONS_WITH_EVENTS_SQL = """
SELECT station_id, count(DISTINCT event_id) AS events FROM overflight_log GROUP BY station_id"""

STATION_FILES_SQL = """
SELECT station_id, station_id || '.csv' AS file_name, count(*) AS rows FROM overflight_log GROUP BY station_id"""

RECORDING_SLOTS_SQL = f"""
SELECT station_id, event_id, {_SLOT} FROM (SELECT station_id, event_id, {_ISO} AS ts FROM overflight_log)"""

ENCODED_SOURCE_IDS_SQL = """
SELECT DISTINCT station_id, event_id, printf('1.%03d', event_id) AS src_id FROM overflight_log"""

PLACEHOLDERS_SQL = f"WITH {_EVENTS} SELECT {_PLACEHOLDER_COLUMNS} FROM slotted"

RECORDED_EVENTS_SQL = f"""WITH {_EVENTS}
SELECT station_id, event_id, rec_date, hr FROM slotted
WHERE (station_id, rec_date, hr) IN (SELECT (station_id, rec_date, hr) FROM hours)"""

RECORDING_COVERAGE_SQL = f"""WITH {_EVENTS}
SELECT s.station_id, count(*) AS events, count(h.station_id) AS covered,
  count(h.station_id) / count(*) AS share
FROM slotted s LEFT JOIN hours h ON s.station_id = h.station_id AND s.rec_date = h.rec_date AND s.hr = h.hr
GROUP BY s.station_id"""

SEEDED_PLACEHOLDERS_SQL = f"WITH {_SEEDED} SELECT * FROM seeded"

SORTED_PLACEHOLDERS_SQL = f"""WITH {_SEEDED}
SELECT station_id, src_id, rec_date, hr, secs,
  row_number() OVER (PARTITION BY station_id ORDER BY rec_date, hr, secs, src_id) AS position
FROM seeded"""

ANNOTATION_FILES_SQL = f"""WITH {_SEEDED}
SELECT station_id, 'SRCID_XKNP' || station_id || '.txt' AS file_name, count(*) AS rows,
  max(event_id) > 999 AS over_999
FROM seeded GROUP BY station_id"""

ANNOTATION_KINDS_SQL = """
SELECT station_id, rec_date, hr, secs, len_s, src_id, user_name,
  CASE WHEN user_name IS NOT DISTINCT FROM 'EXTRACTOR' THEN 'placeholder' ELSE 'manual' END AS kind
FROM srcid_annotations"""

AUDIBLE_FLAGS_SQL = """
SELECT station_id, rec_date, hr, secs, len_s, src_id, user_name,
  coalesce(TRY_CAST(trim(src_id) AS DOUBLE) > 1, false) AS audible
FROM srcid_annotations WHERE user_name IS DISTINCT FROM 'EXTRACTOR'"""

DECODED_SOURCE_IDS_SQL = f"WITH {_DECODED} SELECT station_id, src_id, event_id, audible FROM decoded"

VALIDATED_ANNOTATIONS_SQL = f"""WITH {_DECODED}
SELECT station_id, src_id, user_name, event_id, valid, rec_date, hr, secs FROM checked"""

ANNOTATION_PAIRS_SQL = f"""WITH {_DECODED}
SELECT m.station_id, m.event_id, m.src_id AS manual_src_id, m.user_name AS manual_user,
  p.src_id AS placeholder_src_id
FROM decoded m JOIN decoded p ON m.station_id = p.station_id AND m.event_id = p.event_id
WHERE NOT m.is_placeholder AND p.is_placeholder"""

RECONCILED_ANNOTATIONS_SQL = f"WITH {_RECONCILED} SELECT * FROM reconciled"

ATTACHED_OVERFLIGHTS_SQL = f"""WITH {_RECONCILED}
SELECT station_id, event_id, src_id, user_name, secs, flight_id, approach_time, slant_m FROM reconciled"""

RECONCILIATION_COUNTS_SQL = f"""WITH {_DECODED}
SELECT station_id, count(*) FILTER (WHERE valid) AS matching, count(*) FILTER (WHERE NOT valid) AS non_matching
FROM checked GROUP BY station_id"""

ANNOTATED_FILES_SQL = f"""WITH {_RECONCILED}
SELECT station_id, 'XKNP' || station_id || '.txt' AS file_name, count(*) AS rows
FROM reconciled GROUP BY station_id"""

_LINE_SEGMENT_CTES = """
parts AS (
  SELECT line_id, flight_id, CAST(i - 1 AS INTEGER) AS part_no, parts[i] AS part
  FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM flight_lines)
),
segs AS (
  SELECT line_id, flight_id, part_no, CAST(k AS INTEGER) AS seg_no, part[k + 1] AS a, part[k + 2] AS b
  FROM (SELECT *, unnest(range(0, len(part) - 1)) AS k FROM parts WHERE len(part) >= 2)
)"""
_LINE_SEGMENT_COLUMNS = "line_id, flight_id, part_no, seg_no, a.x AS x0, a.y AS y0, a.z AS z0, b.x AS x1, b.y AS y1, b.z AS z1"

LINE_SEGMENTS_SQL = f"WITH {_LINE_SEGMENT_CTES} SELECT {_LINE_SEGMENT_COLUMNS} FROM segs"

_LOG_COLUMNS = f"station_id, flight_id, event_id, slant_m, approach_time, {_LOG_MEASURES.split(', ', 3)[3]}"

MERGED_OVERFLIGHT_LOG_SQL = f"""WITH {_EXTRACTED},
fresh AS (
  SELECT station_id, flight_id, event_id, slant_m, strftime(approach_ts, '%Y-%m-%d %H:%M:%S') AS approach_time,
    speed_kph, interval_s, interval_m, climb_mps, bearing_deg, note, x, y, altitude_m
  FROM extracted
),
saved AS (SELECT DISTINCT {_LOG_COLUMNS} FROM overflight_log),
nums AS (SELECT DISTINCT station_id, flight_id, event_id FROM saved),
highest AS (SELECT station_id, max(event_id) AS base FROM saved GROUP BY station_id)
SELECT n.station_id, n.flight_id, n.event_id, f.slant_m, f.approach_time, f.speed_kph, f.interval_s,
  f.interval_m, f.climb_mps, f.bearing_deg, f.note, f.x, f.y, f.altitude_m, 'updated' AS status
FROM nums n JOIN fresh f ON n.station_id = f.station_id AND n.flight_id = f.flight_id
UNION ALL
SELECT {_LOG_COLUMNS}, 'kept' FROM saved
WHERE (station_id, flight_id) NOT IN (SELECT (station_id, flight_id) FROM fresh)
UNION ALL
SELECT f.station_id, f.flight_id,
  CAST(coalesce(h.base, 0) + row_number() OVER (PARTITION BY f.station_id ORDER BY f.flight_id) AS INTEGER),
  f.slant_m, f.approach_time, f.speed_kph, f.interval_s, f.interval_m, f.climb_mps, f.bearing_deg, f.note,
  f.x, f.y, f.altitude_m, 'added'
FROM fresh f LEFT JOIN highest h ON f.station_id = h.station_id
WHERE (f.station_id, f.flight_id) NOT IN (SELECT (station_id, flight_id) FROM nums)"""

HOURLY_PROFILE_SQL = f"""WITH {_EXTRACTED}
SELECT station_id, CAST(hour(approach_ts) AS INTEGER) AS hour, count(*) AS events, min(slant_m) AS min_slant_m,
  list_sort(list(slant_m))[CAST(ceil(count(slant_m) / 2.0) AS INTEGER)] AS median_slant_m,
  count(*) FILTER (WHERE slant_m < 1000) AS low_passes
FROM extracted GROUP BY station_id, hour(approach_ts)"""

_SLANT = _round(
    "sqrt((cx-sx)*(cx-sx) + (cy-sy)*(cy-sy) + ((alt0 + (alt1 - alt0) * u) - elevation)*((alt0 + (alt1 - alt0) * u) - elevation))"
)

OPERATOR_EXPOSURE_SQL = f"""{_CLIPPED}
SELECT b.station_id, f.operator_code, count(*) AS events, min({_SLANT}) AS min_slant_m,
  count(*) FILTER (WHERE {_SLANT} < 1000) AS low_passes
FROM best b JOIN gps_fixes f ON f.fix_id = b.fix_id0
GROUP BY b.station_id, f.operator_code"""

OVERFLIGHTS_FROM_LINES_SQL = f"""WITH {COUNTED_FIXES_SQL}, {USABLE_STATIONS_SQL}, {_LINE_SEGMENT_CTES},
segments AS (
  SELECT {_LINE_SEGMENT_COLUMNS} FROM segs
  WHERE a.x IS NOT NULL AND a.y IS NOT NULL AND a.z IS NOT NULL
    AND b.x IS NOT NULL AND b.y IS NOT NULL AND b.z IS NOT NULL
),
{clipped_sql(RADIUS_M, "line_id, part_no, seg_no")},
at_vertex AS (
  SELECT flight_id, x, y, z, ts, altitude FROM parsed WHERE ts IS NOT NULL AND altitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_id, x, y, z ORDER BY fix_id) = 1
),
numbered AS (
  SELECT b.*, s.ts AS t0, s.altitude AS alt0, e.ts AS t1, e.altitude AS alt1,
    row_number() OVER (PARTITION BY b.station_id ORDER BY b.flight_id) AS event_id
  FROM best b
  LEFT JOIN at_vertex s ON s.flight_id = b.flight_id AND s.x = b.x0 AND s.y = b.y0 AND s.z = b.z0
  LEFT JOIN at_vertex e ON e.flight_id = b.flight_id AND e.x = b.x1 AND e.y = b.y1 AND e.z = b.z1
)
{overflight_measures_sql("numbered")}"""

LINE_FIX_AGREEMENT_SQL = f"""WITH {COUNTED_FIXES_SQL},
vertices AS (
  SELECT flight_id, v.x AS x, v.y AS y, v.z AS z
  FROM (SELECT flight_id, unnest(flatten(parts)) AS v FROM flight_lines)
  WHERE v IS NOT NULL AND v.x IS NOT NULL AND v.y IS NOT NULL AND v.z IS NOT NULL
),
timed AS (SELECT DISTINCT flight_id, x, y, z FROM parsed WHERE ts IS NOT NULL AND altitude IS NOT NULL),
flights AS (SELECT flight_id FROM flight_lines UNION SELECT flight_id FROM counted)
SELECT f.flight_id,
  (SELECT count(*) FROM flight_lines l WHERE l.flight_id = f.flight_id) AS lines,
  (SELECT count(*) FROM vertices v WHERE v.flight_id = f.flight_id) AS vertices,
  (SELECT count(*) FROM vertices v WHERE v.flight_id = f.flight_id
     AND EXISTS (SELECT 1 FROM timed t WHERE t.flight_id = v.flight_id AND t.x = v.x AND t.y = v.y AND t.z = v.z))
    AS vertices_on_fix,
  (SELECT count(*) FROM counted c WHERE c.flight_id = f.flight_id) AS fixes,
  (SELECT count(*) FROM counted c WHERE c.flight_id = f.flight_id
     AND EXISTS (SELECT 1 FROM vertices v WHERE v.flight_id = c.flight_id AND v.x = c.x AND v.y = c.y AND v.z = c.z))
    AS fixes_on_line
FROM flights f"""

def _compat_overflights_sql(radius: float) -> str:
    r = _round
    return f"""WITH {COUNTED_FIXES_SQL}, {USABLE_STATIONS_SQL}, {_LINE_SEGMENT_CTES},
segments AS (
  SELECT {_LINE_SEGMENT_COLUMNS} FROM segs
  WHERE a.x IS NOT NULL AND a.y IS NOT NULL AND a.z IS NOT NULL
    AND b.x IS NOT NULL AND b.y IS NOT NULL AND b.z IS NOT NULL
),
{clipped_sql(radius, "line_id, part_no, seg_no").replace(
    "near AS (", "first_clipped AS (SELECT * FROM clipped QUALIFY line_id = min(line_id) OVER "
    "(PARTITION BY station_id, flight_id)),\nnear AS (").replace("FROM clipped))", "FROM first_clipped))")},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY flight_id) AS event_id FROM best
),
in_range AS (
  SELECT st.station_id, c.fix_id, c.flight_id, c.x, c.y, c.z, c.ts, c.altitude
  FROM parsed c CROSS JOIN st
  WHERE c.ts IS NOT NULL AND c.altitude IS NOT NULL AND c.z IS NOT NULL AND sqrt((st.x - c.x)*(st.x - c.x) + (st.y - c.y)*(st.y - c.y)) <= {radius}
),
ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.station_id, r.flight_id
    ORDER BY sqrt((r.x-n.cx)*(r.x-n.cx) + (r.y-n.cy)*(r.y-n.cy) + r.z*r.z), r.fix_id) AS rk,
    count(*) OVER (PARTITION BY r.station_id, r.flight_id) AS n_in
  FROM in_range r JOIN numbered n ON r.station_id = n.station_id AND r.flight_id = n.flight_id
),
paired AS (
  SELECT n.station_id, n.flight_id, n.event_id, n.cx, n.cy, n.sx, n.sy, n.elevation,
    f0.ts AS t0, f0.x AS fx0, f0.y AS fy0, f0.altitude AS alt0,
    f1.ts AS t1, f1.x AS fx1, f1.y AS fy1, f1.altitude AS alt1,
    sqrt((f0.x-n.cx)*(f0.x-n.cx) + (f0.y-n.cy)*(f0.y-n.cy)) AS d0,
    sqrt((f1.x-n.cx)*(f1.x-n.cx) + (f1.y-n.cy)*(f1.y-n.cy)) AS d1
  FROM numbered n
  JOIN ranked f0 ON f0.station_id = n.station_id AND f0.flight_id = n.flight_id AND f0.rk = 1 AND f0.n_in >= 2
  JOIN ranked f1 ON f1.station_id = n.station_id AND f1.flight_id = n.flight_id AND f1.rk = 2
),
steps AS (
  SELECT *, CASE WHEN len0 = 0 THEN 100000.0 ELSE len0 END AS len,
    CASE WHEN dt0 = 0 THEN 10000000 ELSE dt0 END AS dt
  FROM (SELECT *, {r("d0 + d1")} AS len0, CAST(epoch(t1) - epoch(t0) AS BIGINT) AS dt0 FROM paired)
),
measured AS (
  SELECT *, d0 / len AS f,
    CASE WHEN degrees(atan2(cy - fy1, cx - fx1)) < 0 THEN degrees(atan2(cy - fy1, cx - fx1)) + 180
         ELSE degrees(atan2(cy - fy1, cx - fx1)) END AS theta
  FROM steps
)
SELECT station_id, flight_id, CAST(event_id AS INTEGER) AS event_id,
  {r("sqrt((cx-sx)*(cx-sx) + (cy-sy)*(cy-sy) + ((alt0 + (alt1 - alt0) * f) - elevation)*((alt0 + (alt1 - alt0) * f) - elevation))")} AS slant_m,
  t0 + to_seconds(CAST(floor({r("dt * f", 6)}) AS BIGINT)) AS approach_ts,
  {r(f"abs({r('len / dt')}) * 3.6", 1)} AS speed_kph,
  CAST(abs(dt) AS DOUBLE) AS interval_s,
  CAST(len AS DOUBLE) AS interval_m,
  {r("-(alt1 - alt0) * f / dt", 2)} AS climb_mps,
  {r("(CASE WHEN theta <= 90 THEN 90 - theta ELSE 180 - theta END) + CASE WHEN (dt > 0 AND fx0 > fx1) OR (dt < 0 AND fx0 < fx1) THEN 180.0 ELSE 0.0 END", 1)} AS bearing_deg,
  (CASE WHEN len0 = 0 THEN 'Zero distance - duplicate points; ' ELSE '' END) ||
  (CASE WHEN dt0 = 0 THEN 'Zero time change; ' ELSE '' END) AS note,
  cx AS x, cy AS y, CAST(alt0 + (alt1 - alt0) * f AS DOUBLE) AS altitude_m
FROM measured"""


COMPAT_OVERFLIGHTS_SQL = _compat_overflights_sql(RADIUS_M)

def _inverse_albers_sql(steps: int = 6) -> str:
    """Longitude and latitude of every fix by Snyder's inverse Albers formulas, iterated in CTEs."""
    p = ALASKA_ALBERS
    n, c, rho0 = p.constants
    e = p.e
    sign = 1.0 if n > 0 else -1.0
    ctes = [f"""s0 AS (
  SELECT fix_id, lon, q, asin(q / 2) AS phi FROM (
    SELECT fix_id,
      {p.lon0} + degrees(atan2({sign} * (x - {p.false_easting}), {sign} * ({rho0} - (y - {p.false_northing})))) / {n}
        AS lon,
      ({c} - ((x - {p.false_easting}) * (x - {p.false_easting})
        + ({rho0} - (y - {p.false_northing})) * ({rho0} - (y - {p.false_northing}))) * {n * n / (p.a * p.a)}) / {n} AS q
    FROM gps_fixes))"""]
    for k in range(steps):
        sin = "sin(phi)"
        one = f"(1 - {p.e2} * {sin} * {sin})"
        ctes.append(f"""s{k + 1} AS (
  SELECT fix_id, lon, q, phi + {one} * {one} / (2 * cos(phi)) * (q / {1 - p.e2} - {sin} / {one}
    + {1 / (2 * e)} * ln((1 - {e} * {sin}) / (1 + {e} * {sin}))) AS phi
  FROM s{k})""")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT fix_id, lon, degrees(phi) AS lat FROM s{steps}"


GEOGRAPHIC_FIXES_SQL = _inverse_albers_sql()

# Job name -> reference SQL.
_DECODED = """
  CASE WHEN regexp_full_match(src_id, '[01]\\.[0-9]+')
       THEN TRY_CAST(rpad(split_part(src_id, '.', 2), CAST(greatest(3, length(split_part(src_id, '.', 2))) AS INTEGER), '0') AS INTEGER) END AS event_id,
  CASE WHEN regexp_full_match(src_id, '[01]\\.[0-9]+') THEN src_id[1] = '1' END AS audible"""
_MANUAL = f"manual AS (SELECT *, {_DECODED} FROM srcid_annotations WHERE user_name IS DISTINCT FROM 'EXTRACTOR')"
_EVENTS = """
events AS (
  SELECT station_id, event_id, min(CAST(approach_time AS TIMESTAMP)) AS moment FROM overflight_log GROUP BY ALL
)"""
_SECONDS = """
items AS (
  SELECT station_id, rec_date + to_seconds(hr * 3600 + unnest(generate_series(0, len(spl) - 1))) AS moment, level_id, unnest(spl) AS level
  FROM sound_levels
),
seconds AS (
  SELECT station_id, moment, arg_max(level, level_id) AS level FROM items WHERE level IS NOT NULL AND NOT isnan(level) GROUP BY ALL
)"""
_MARKED = """
marked AS (
  SELECT DISTINCT station_id, rec_date + to_seconds(hr * 3600 + secs + unnest(generate_series(0, len_s - 1))) AS moment
  FROM manual WHERE audible AND len_s > 0
)"""
_LOWER_MEDIAN = "list_sort(list({0}) FILTER ({0} IS NOT NULL))[(count({0}) + 1) // 2]"

_MEASURED = f"""{_EVENTS}, {_SECONDS},
hours AS (SELECT station_id, date_trunc('hour', moment) AS hour, {_LOWER_MEDIAN.format("level")} AS hour_db FROM seconds GROUP BY ALL),
measured AS (
  SELECT e.station_id, event_id, count(*) AS measured_s, max(level) AS max_spl,
    arg_min(s.moment, (-level, s.moment)) AS max_ts, 10 * log10(sum(pow(10, level / 10))) AS sel
  FROM events e JOIN seconds s ON s.station_id = e.station_id AND s.moment >= e.moment - INTERVAL 30 SECOND AND s.moment < e.moment + INTERVAL 30 SECOND
  GROUP BY ALL
),
overflights_measured AS (
  SELECT m.*, hour_db, max_spl - hour_db AS rise_db
  FROM measured m JOIN events e USING (station_id, event_id)
  LEFT JOIN hours h ON h.station_id = e.station_id AND h.hour = date_trunc('hour', e.moment)
)"""

MEASURED_OVERFLIGHTS_SQL = f"WITH {_MEASURED} SELECT * FROM overflights_measured"

LEVEL_BY_DISTANCE_SQL = f"""WITH {_MEASURED},
slants AS (
  SELECT station_id, event_id, arg_min(slant_m, (CAST(approach_time AS TIMESTAMP), slant_m)) AS slant_m FROM overflight_log GROUP BY ALL
)
SELECT station_id, count(*) AS events, regr_slope(max_spl, log10(slant_m)) AS slope_db,
  regr_intercept(max_spl, log10(slant_m)) AS intercept_db,
  CASE WHEN min(max_spl) < max(max_spl) THEN pow(corr(max_spl, log10(slant_m)), 2) END AS r2
FROM overflights_measured JOIN slants USING (station_id, event_id) WHERE slant_m > 0
GROUP BY station_id HAVING count(*) >= 3 AND count(DISTINCT slant_m) >= 2"""

NATURAL_AMBIENT_SQL = f"""WITH {_MANUAL}, {_SECONDS}, {_MARKED},
heard AS (
  SELECT s.station_id, CAST(hour(s.moment) AS INTEGER) AS hr, level, CASE WHEN m.moment IS NULL THEN level END AS free
  FROM seconds s LEFT JOIN marked m ON m.station_id = s.station_id AND m.moment = s.moment
)
SELECT station_id, hr, count(*) AS measured_s, count(free) AS free_s,
  {_LOWER_MEDIAN.format("level")} AS all_db, {_LOWER_MEDIAN.format("free")} AS free_db
FROM heard GROUP BY station_id, hr"""

AUDIBLE_TIME_SQL = f"""WITH {_MANUAL}, {_MARKED},
recorded AS (
  SELECT station_id, rec_date, rec_date + to_seconds(hr * 3600 + unnest(generate_series(0, 3599))) AS moment
  FROM (SELECT DISTINCT station_id, rec_date, hr FROM recording_hours)
),
flagged AS (SELECT r.*, m.moment IS NOT NULL AS mark FROM recorded r LEFT JOIN marked m ON m.station_id = r.station_id AND m.moment = r.moment),
runs AS (
  SELECT station_id, rec_date, count(*) AS n FROM (
    SELECT *, epoch(moment) - row_number() OVER (PARTITION BY station_id, rec_date ORDER BY moment) AS run FROM flagged WHERE NOT mark
  ) GROUP BY station_id, rec_date, run
)
SELECT f.station_id, f.rec_date, count(*) AS recorded_s, count(*) FILTER (mark) AS audible_s,
  100.0 * count(*) FILTER (mark) / count(*) AS audible_pct,
  coalesce((SELECT max(n) FROM runs r WHERE r.station_id = f.station_id AND r.rec_date = f.rec_date), 0) AS longest_free_s
FROM flagged f GROUP BY f.station_id, f.rec_date"""

TRIPS_OF_FIXES_SQL = f"""WITH {COUNTED_FIXES_SQL},
steps AS (
  SELECT *, coalesce(date_diff('second', lag(ts) OVER w, ts) > 3600, true) AS begins
  FROM counted WINDOW w AS (PARTITION BY flight_id, operator_code ORDER BY ts, fix_id)
),
trips AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY flight_id, operator_code ORDER BY ts, fix_id) AS trip FROM steps
),
numbers AS (
  SELECT flight_id, operator_code, trip, row_number() OVER (PARTITION BY flight_id ORDER BY min(ts), operator_code) AS trip_no
  FROM trips GROUP BY flight_id, operator_code, trip
)
SELECT fix_id, flight_id, operator_code, ts, CAST(trip_no AS INTEGER) AS trip_no, flight_id || '#' || trip_no AS trip_id
FROM trips JOIN numbers USING (flight_id, operator_code, trip)"""

MISNUMBERED_ANNOTATIONS_SQL = f"""WITH {_MANUAL}, {_EVENTS},
boxes AS (SELECT row_number() OVER () AS box, *, rec_date + to_seconds(hr * 3600 + secs) AS begins FROM manual),
met AS (
  SELECT box, e.event_id AS passed, abs(2 * date_diff('second', begins, e.moment) - len_s) AS away
  FROM boxes b JOIN events e ON e.station_id = b.station_id
    AND e.moment BETWEEN begins - INTERVAL 60 SECOND AND begins + to_seconds(len_s + 60)
)
SELECT station_id, rec_date, hr, secs, len_s, src_id, user_name, event_id,
  (SELECT count(*) FROM met m WHERE m.box = b.box) AS candidates,
  (SELECT arg_min(passed, (away, passed)) FROM met m WHERE m.box = b.box) AS suggested_event
FROM boxes b
WHERE event_id IS NULL OR event_id NOT IN (SELECT passed FROM met m WHERE m.box = b.box)"""

ANNOTATION_BACKLOG_SQL = f"""WITH {_MANUAL},
seeded AS (
  SELECT station_id, event_id, min(seeded_at) AS seeded_at
  FROM (SELECT *, {_DECODED} FROM seeding_log) WHERE event_id IS NOT NULL GROUP BY ALL
),
tags AS (SELECT station_id, event_id, try_strptime(tag_date, '%Y-%m-%d %H:%M:%S') AS tagged_at FROM manual),
waits AS (
  SELECT s.station_id, s.event_id, seeded_at, count(t.station_id) > 0 AS done,
    date_diff('second', seeded_at, min(tagged_at) FILTER (tagged_at >= seeded_at)) / 86400.0 AS days
  FROM seeded s LEFT JOIN tags t ON t.station_id = s.station_id AND t.event_id = s.event_id
  GROUP BY s.station_id, s.event_id, seeded_at
)
SELECT station_id, count(*) AS events, count(*) FILTER (done) AS annotated, count(*) FILTER (done) / count(*) AS share,
  {_LOWER_MEDIAN.format("days")} AS median_days, max(days) AS max_days, min(seeded_at) FILTER (NOT done) AS oldest_open
FROM waits GROUP BY station_id"""

CURRENT_ANNOTATIONS_SQL = f"""
WITH latest AS (SELECT * FROM annotation_returns QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY returned_at DESC, return_id DESC) = 1),
boxes AS (
  SELECT return_id, CAST(unnest(generate_series(0, len(boxes) - 1)) AS INTEGER) AS box_no, batch_id, station_id, unnest(boxes) AS box FROM latest
)
SELECT *, {_DECODED} FROM (SELECT return_id, box_no, batch_id, station_id, unnest(box) FROM boxes)"""

SEASON_SQL = f"""WITH extracted AS ({extract_overflights_sql(RADIUS_M)}),
known AS (SELECT station_id, flight_id, min(event_id) AS known FROM overflight_log GROUP BY ALL),
highest AS (SELECT station_id, max(event_id) AS base FROM overflight_log GROUP BY ALL),
numbered AS (
  SELECT e.station_id, e.flight_id, approach_ts, slant_m, CAST(coalesce(known, coalesce(base, 0)
    + row_number() OVER (PARTITION BY e.station_id, known IS NULL ORDER BY e.flight_id)) AS INTEGER) AS event_id
  FROM extracted e LEFT JOIN known k ON k.station_id = e.station_id AND k.flight_id = e.flight_id
  LEFT JOIN highest h ON h.station_id = e.station_id
),
decoded AS (SELECT *, {_DECODED} FROM srcid_annotations),
valid AS (
  SELECT * FROM decoded m WHERE user_name IS DISTINCT FROM 'EXTRACTOR'
    AND EXISTS (FROM decoded p WHERE p.user_name = 'EXTRACTOR' AND p.station_id = m.station_id AND p.event_id = m.event_id)
)
SELECT station_id, flight_id, event_id, approach_ts, slant_m,
  EXISTS (FROM recording_hours r WHERE r.station_id = n.station_id AND r.rec_date = CAST(approach_ts AS DATE) AND r.hr = hour(approach_ts)) AS seeded,
  (SELECT count(*) FROM valid v WHERE v.station_id = n.station_id AND v.event_id = n.event_id) AS annotations,
  (SELECT count(*) FROM valid v WHERE v.station_id = n.station_id AND v.event_id = n.event_id AND audible) AS audible
FROM numbered n"""


NOISE_EVENTS_SQL = f"""WITH {_MANUAL}, {_MARKED}, {_MEASURED},
loud AS (
  SELECT s.station_id, s.moment, level, m.moment IS NOT NULL AS mark
  FROM seconds s JOIN hours h ON h.station_id = s.station_id AND h.hour = date_trunc('hour', s.moment)
  LEFT JOIN marked m ON m.station_id = s.station_id AND m.moment = s.moment
  WHERE {_round("(level - hour_db)", 3)} >= 6
),
steps AS (
  SELECT *, coalesce(date_diff('second', lag(moment) OVER w, moment) > 10, true) AS begins
  FROM loud WINDOW w AS (PARTITION BY station_id ORDER BY moment)
),
noise AS (
  SELECT station_id, min(moment) AS start_ts, max(moment) AS end_ts, count(*) AS loud_s, max(level) AS max_spl,
    arg_min(moment, (-level, moment)) AS max_ts, bool_or(mark) AS marked
  FROM (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY station_id ORDER BY moment) AS n FROM steps)
  GROUP BY station_id, n
)
SELECT *, (
  SELECT arg_min(e.event_id, (abs(date_diff('second', max_ts, e.moment)), e.event_id)) FROM events e
  WHERE e.station_id = n.station_id AND e.moment BETWEEN start_ts - INTERVAL 60 SECOND AND end_ts + INTERVAL 60 SECOND
) AS event_id
FROM noise n"""

CLOCK_SHIFTS_SQL = f"""WITH {_EVENTS}, {_SECONDS},
totals AS (SELECT station_id, count(*) AS events FROM events GROUP BY station_id),
scores AS (
  SELECT e.station_id, CAST(date_diff('second', e.moment, s.moment) AS INTEGER) AS shift_s, count(*) AS measured, avg(level) AS score_db
  FROM events e JOIN seconds s ON s.station_id = e.station_id
    AND s.moment BETWEEN e.moment - INTERVAL 3900 SECOND AND e.moment + INTERVAL 3900 SECOND
  GROUP BY ALL
),
counting AS (SELECT s.* FROM scores s JOIN totals t USING (station_id) WHERE 2 * measured >= events),
best AS (
  SELECT * FROM counting c WHERE score_db > (SELECT max(score_db) FROM counting o WHERE o.station_id = c.station_id) - 0.000001
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY abs(shift_s), shift_s) = 1
)
SELECT t.station_id, events, b.shift_s, coalesce(b.measured, 0) AS measured, b.score_db, z.score_db AS unshifted_db
FROM totals t LEFT JOIN best b USING (station_id) LEFT JOIN counting z ON z.station_id = t.station_id AND z.shift_s = 0"""

_WITHOUT_GLITCHES = f"""{COUNTED_FIXES_SQL},
around AS (
  SELECT *, lag(ts) OVER w AS ta, lag(x) OVER w AS xa, lag(y) OVER w AS ya, lead(ts) OVER w AS tb, lead(x) OVER w AS xb, lead(y) OVER w AS yb
  FROM counted WINDOW w AS (PARTITION BY flight_id, tracker_file ORDER BY ts, fix_id)
),
clean AS (
  SELECT * FROM around WHERE NOT coalesce(
    sqrt((x-xa)*(x-xa) + (y-ya)*(y-ya)) > 340 * date_diff('second', ta, ts)
    AND sqrt((xb-x)*(xb-x) + (yb-y)*(yb-y)) > 340 * date_diff('second', ts, tb)
    AND NOT sqrt((xb-xa)*(xb-xa) + (yb-ya)*(yb-ya)) > 340 * date_diff('second', ta, tb), false)
)"""

FIXES_WITHOUT_GLITCHES_SQL = f"""WITH {_WITHOUT_GLITCHES}
SELECT fix_id, flight_id, ts, altitude, x, y, z, operator_code, tracker_file, received_at FROM clean"""

_TRIP_SEGMENTS = f"""trip_ids AS ({TRIPS_OF_FIXES_SQL}),
{_WITHOUT_GLITCHES.replace("counted AS (", "counted_raw AS (").replace("FROM counted WINDOW", "FROM counted_raw WINDOW")},
counted AS (SELECT c.* REPLACE (t.trip_id AS flight_id) FROM clean c JOIN trip_ids t USING (fix_id)),
{SEGMENTS_SQL}"""

# Cuts every segment wherever it crosses a grid line and places each part by its middle.
AIR_TRAFFIC_SQL = f"""WITH {_TRIP_SEGMENTS}, {SEGMENT_KINEMATICS_SQL},
cuts AS (
  SELECT fix_id0, 0.0 AS u FROM kin UNION SELECT fix_id0, 1.0 FROM kin
  UNION SELECT fix_id0, (1000.0 * k - x0) / (x1 - x0) FROM (
    SELECT *, unnest(generate_series(CAST(ceil(least(x0, x1) / 1000) AS BIGINT), CAST(floor(greatest(x0, x1) / 1000) AS BIGINT))) AS k FROM kin WHERE x0 <> x1)
  UNION SELECT fix_id0, (1000.0 * k - y0) / (y1 - y0) FROM (
    SELECT *, unnest(generate_series(CAST(ceil(least(y0, y1) / 1000) AS BIGINT), CAST(floor(greatest(y0, y1) / 1000) AS BIGINT))) AS k FROM kin WHERE y0 <> y1)
),
parts AS (SELECT fix_id0, u AS ua, lead(u) OVER (PARTITION BY fix_id0 ORDER BY u) AS ub FROM cuts),
placed AS (
  SELECT flight_id, x0 + (x1 - x0) * (ua + ub) / 2 AS px, y0 + (y1 - y0) * (ua + ub) / 2 AS py, (ub - ua) * length_m AS m, (ub - ua) * dt_s AS s
  FROM kin JOIN parts USING (fix_id0) WHERE length_m > 0.001 AND (ub - ua) * length_m > 0.001
  UNION ALL SELECT flight_id, x0, y0, length_m, dt_s FROM kin WHERE length_m <= 0.001
)
SELECT CAST(floor(px / 1000) AS BIGINT) AS cell_x, CAST(floor(py / 1000) AS BIGINT) AS cell_y,
  count(DISTINCT flight_id) AS trips, sum(m) AS flown_m, sum(s) AS flown_s
FROM placed GROUP BY ALL"""

VISITS_SQL = f"""WITH {_TRIP_SEGMENTS}, {USABLE_STATIONS_SQL}, {clipped_sql(RADIUS_M)},
stretches AS (
  SELECT *, date_diff('second', t0, t1) AS dt,
    coalesce(lag(fix_id1) OVER w = fix_id0 AND lag(hi) OVER w = 1 AND lo = 0, false) AS goes_on,
    sqrt((cx-sx)*(cx-sx) + (cy-sy)*(cy-sy) + (cz-sz)*(cz-sz)) AS away,
    sqrt((cx-sx)*(cx-sx) + (cy-sy)*(cy-sy) + pow(alt0 + (alt1 - alt0) * u - elevation, 2)) AS slant
  FROM near WINDOW w AS (PARTITION BY station_id, flight_id ORDER BY t0, fix_id0)
),
numbered AS (SELECT *, sum(CAST(NOT goes_on AS INTEGER)) OVER (PARTITION BY station_id, flight_id ORDER BY t0, fix_id0) AS visit_no FROM stretches),
ends AS (
  SELECT station_id, flight_id AS trip_id, CAST(visit_no AS INTEGER) AS visit_no,
    arg_min(struct_pack(t := t0, s := lo * dt), (t0, fix_id0)) AS a, arg_max(struct_pack(t := t0, s := hi * dt), (t0, fix_id0)) AS b,
    arg_min(struct_pack(t := t0, s := u * dt, slant := slant), (away, t0, fix_id0)) AS c
  FROM numbered GROUP BY ALL
)
SELECT station_id, trip_id, visit_no, a.t + to_seconds(CAST(floor(a.s) AS BIGINT)) AS enter_ts, b.t + to_seconds(CAST(floor(b.s) AS BIGINT)) AS exit_ts,
  date_diff('second', a.t, b.t) + b.s - a.s AS stay_s, c.t + to_seconds(CAST(floor(c.s) AS BIGINT)) AS approach_ts, {_round("c.slant")} AS slant_m
FROM ends"""


REFERENCE_SQL = {
    "trace_noise_events": NOISE_EVENTS_SQL,
    "check_station_clocks": CLOCK_SHIFTS_SQL,
    "remove_gps_glitches": FIXES_WITHOUT_GLITCHES_SQL,
    "map_air_traffic": AIR_TRAFFIC_SQL,
    "list_visits": VISITS_SQL,
    "measure_overflights": MEASURED_OVERFLIGHTS_SQL,
    "fit_level_by_distance": LEVEL_BY_DISTANCE_SQL,
    "natural_ambient": NATURAL_AMBIENT_SQL,
    "audible_time": AUDIBLE_TIME_SQL,
    "split_trips": TRIPS_OF_FIXES_SQL,
    "repair_event_numbers": MISNUMBERED_ANNOTATIONS_SQL,
    "annotation_turnaround": ANNOTATION_BACKLOG_SQL,
    "stream_annotation_returns": CURRENT_ANNOTATIONS_SQL,
    "run_season": SEASON_SQL,
    "select_stations": STATION_SELECTION_SQL,
    "require_min_fixes": FLIGHTS_WITH_TWO_FIXES_IN_RADIUS_SQL,
    "flag_degenerate": DEGENERATE_SEGMENTS_SQL,
    "flag_slow": SLOW_EVENTS_SQL,
    "to_overflight_records": EXTRACT_OVERFLIGHTS_SQL,
    "to_placeholders": PLACEHOLDERS_SQL,
    "split_annotations": ANNOTATION_KINDS_SQL,
    "flag_audible": AUDIBLE_FLAGS_SQL,
    "fixes_within_radius": FIXES_IN_RADIUS_SQL,
    "clip_segments": CLIPPED_SEGMENTS_SQL,
    "nearest_station": NEAREST_STATIONS_SQL,
    "closest_approach": CLOSEST_APPROACHES_SQL,
    "match_fixes": FIXES_MATCHED_TO_APPROACHES_SQL,
    "with_recording": RECORDED_EVENTS_SQL,
    "pair_annotations": ANNOTATION_PAIRS_SQL,
    "valid_annotations": VALIDATED_ANNOTATIONS_SQL,
    "attach_overflights": ATTACHED_OVERFLIGHTS_SQL,
    "flights_in_range": FLIGHTS_PER_STATION_SQL,
    "stations_with_events": STATIONS_WITH_EVENTS_SQL,
    "coverage_report": RECORDING_COVERAGE_SQL,
    "ingest_gps_fixes": CLEAN_FIXES_SQL,
    "ingest_flight_lines": LINE_SEGMENTS_SQL,
    "ingest_sound_stations": USABLE_STATIONS_TABLE_SQL,
    "extract_overflights": EXTRACT_OVERFLIGHTS_SQL,
    "seed_annotations": SEEDED_PLACEHOLDERS_SQL,
    "reconcile_annotations": RECONCILED_ANNOTATIONS_SQL,
    "stream_ingest_fixes": CLEAN_FIXES_SQL,
    "stream_extract_overflights": EXTRACT_OVERFLIGHTS_SQL,
    "radius_sweep": RADIUS_SWEEP_SQL,
    "station_daily_exposure": DAILY_EXPOSURE_SQL,
    "dedupe_fixes": DEDUPED_FIXES_SQL,
    "flight_id_reuse_check": REUSED_FLIGHT_IDS_SQL,
    "validate_inputs": INPUT_CHECKS_SQL,
    "write_overflights": OVERFLIGHT_FILES_SQL,
    "read_overflights": SAVED_OVERFLIGHTS_SQL,
    "export_by_station": STATION_FILES_SQL,
    "write_annotations": ANNOTATION_FILES_SQL,
    "write_annotated": ANNOTATED_FILES_SQL,
    "reconciliation_report": RECONCILIATION_COUNTS_SQL,
    "number_events": EVENT_NUMBERS_SQL,
    "build_segments": SEGMENTS_OF_FIXES_SQL,
    "nearest_fixes": NEAREST_TWO_FIXES_SQL,
    "sort_annotations": SORTED_PLACEHOLDERS_SQL,
    "parse_fix_times": PARSED_FIX_TIMES_SQL,
    "with_interval": SEGMENT_INTERVALS_SQL,
    "with_altitude": APPROACH_ALTITUDES_SQL,
    "with_approach_time": APPROACH_TIMES_SQL,
    "with_speed": SEGMENT_SPEEDS_SQL,
    "with_slant_range": SLANT_RANGES_SQL,
    "with_climb_rate": SEGMENT_CLIMB_RATES_SQL,
    "with_bearing": SEGMENT_BEARINGS_SQL,
    "lift_to_3d": FIXES_IN_3D_SQL,
    "with_recording_slot": RECORDING_SLOTS_SQL,
    "encode_source_id": ENCODED_SOURCE_IDS_SQL,
    "decode_source_id": DECODED_SOURCE_IDS_SQL,
    "merge_overflight_log": MERGED_OVERFLIGHT_LOG_SQL,
    "extract_overflights_from_lines": OVERFLIGHTS_FROM_LINES_SQL,
    "hourly_overflight_profile": HOURLY_PROFILE_SQL,
    "operator_overflights": OPERATOR_EXPOSURE_SQL,
    "line_fix_agreement": LINE_FIX_AGREEMENT_SQL,
    "extract_overflights_compat": COMPAT_OVERFLIGHTS_SQL,
    "reproject": GEOGRAPHIC_FIXES_SQL,
}
