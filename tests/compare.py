"""Frame comparison used by the tests: same rows as a multiset, floats within tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 3)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-6):
    """Assert two frames hold the same rows (any order); floats compared approximately."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    a = sorted(_rows(actual, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(cols, ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_), (c, ra, re_)
            else:
                assert va == ve, (c, ra, re_)


def _plain(v):
    import datetime as dt
    from decimal import Decimal

    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple(
        (v is None, type(v).__name__ if not isinstance(v, (int, float)) or isinstance(v, bool) else "num",
         round(float(v), 4) if isinstance(v, (int, float)) and not isinstance(v, bool) else v)
        for v in row
    )


def assert_same_tuples(actual: list[tuple], expected: list[tuple], columns: list[str],
                       rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Assert two lists of rows are equal as multisets; numbers compared approximately."""
    a = sorted((tuple(_plain(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_plain(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(columns, ra, re_):
            num = (int, float)
            if isinstance(va, num) and isinstance(ve, num) and not isinstance(va, bool) and not isinstance(ve, bool):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_), (c, ra, re_)
            else:
                assert va == ve, (c, ra, re_)
