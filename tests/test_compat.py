"""Compatibility reconciliation against a pandas brute force of the float-decoding rule."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from aerosonic.plans import jobs
from compare import assert_same_tuples


def _number(text):
    try:
        v = float(text)
    except (TypeError, ValueError):
        return None
    return v if math.isfinite(v) else None


def _key(v):
    # Round half to even on the binary value, add 1 below 1, shortest text, after the dot.
    if v is None:
        return None
    r = round(v, 3)
    r = r + 1 if r < 1 else r
    text = repr(r)
    return text.split(".", 1)[1] if "." in text and "e" not in text else None


def _expected(folder: str) -> list[tuple]:
    notes = pd.read_parquet(os.path.join(folder, "srcid_annotations.parquet"))
    log = pd.read_parquet(os.path.join(folder, "overflight_log.parquet")).drop_duplicates()
    notes["value"] = notes["src_id"].map(_number)
    notes["key"] = notes["value"].map(lambda v: _key(None if v is None or pd.isna(v) else v))
    placeholder = notes["user_name"].eq("EXTRACTOR").fillna(False)
    keys = {(s, k) for s, k in zip(notes.loc[placeholder, "station_id"], notes.loc[placeholder, "key"]) if k is not None}
    manual = notes[~placeholder]
    by_event = {}
    for row in log.itertuples(index=False):
        by_event.setdefault((row.station_id, row.event_id), []).append(row)
    out = []
    for m in manual.itertuples(index=False):
        if m.key is None or (m.station_id, m.key) not in keys:
            continue
        for o in by_event.get((m.station_id, int(m.key)), []):
            audible = m.value is not None and not pd.isna(m.value) and m.value > 1
            out.append((m.station_id, o.event_id, m.src_id, m.user_name, audible, m.rec_date, m.hr, m.secs,
                        m.len_s, o.flight_id, o.approach_time, o.slant_m))
    return out


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_compat_reconciliation_matches_brute_force(spark, data_root, data_set):
    folder = os.path.join(data_root, data_set)
    df = jobs.reconcile_annotations_compat(spark, folder)
    expected = _expected(folder)
    assert len(expected) > 0
    assert_same_tuples([tuple(r) for r in df.collect()], expected, df.columns)
