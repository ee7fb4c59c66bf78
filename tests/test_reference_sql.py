"""Every job with reference SQL returns the rows its brute-force DuckDB statement returns.

Both sides read the same tables: a scale-factor folder and the small copy
with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from aerosonic.plans import jobs
from aerosonic.plans.reference_sql import REFERENCE_SQL
from compare import assert_same_tuples

TABLES = [
    "sound_stations", "gps_fixes", "flight_lines", "overflight_log", "recording_hours", "srcid_annotations",
    "seeding_log", "annotation_returns", "sound_levels",
]
DATA_SETS = ["sf0.01", "odd"]


def _duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, name, data_set):
    folder = os.path.join(data_root, data_set)
    if not os.path.isdir(folder):
        pytest.skip(f"no {data_set} tables")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = getattr(jobs, name)(spark, folder)
    columns = df.columns
    con = _duckdb(folder)
    cur = con.execute(REFERENCE_SQL[name])
    sql_columns = [d[0] for d in cur.description]
    assert sorted(sql_columns) == sorted(columns), (sql_columns, columns)
    expected = [tuple(r[sql_columns.index(c)] for c in columns) for r in cur.fetchall()]
    actual = [tuple(r) for r in df.collect()]
    assert_same_tuples(actual, expected, columns)
