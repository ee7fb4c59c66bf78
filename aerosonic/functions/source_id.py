"""Annotation source ids: ``<audibility>.<event number>``.

An annotation's ``src_id`` carries the audibility prefix (``1`` audible, ``0``
inaudible) and the event number padded to three digits, so event 7 is
``1.007``.  Analysts' tools sometimes drop trailing zeros (``1.01``), which is
why decoding right-pads the digits back to three.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_DIGITS = r"^[0-9]+\z"


def encode_source_id(event_id: Column) -> Column:
    """``1.`` followed by the event number, zero-padded to at least three digits."""
    return F.format_string("1.%03d", event_id)


def decode_source_id(src_id: Column) -> dict[str, Column]:
    """Exact decoding: prefix ``0`` or ``1``, a dot, then one or more ASCII digits.

    Returns ``event_id`` (digits right-padded with zeros to three characters,
    read as an integer) and ``audible`` (prefix ``1``); both null otherwise.
    No trimming is applied.
    """
    prefix = F.substring_index(src_id, ".", 1)
    digits = F.substr(src_id, F.length(prefix) + 2)
    ok = src_id.contains(".") & prefix.isin("0", "1") & digits.rlike(_DIGITS)
    padded = F.when(F.length(digits) < 3, F.rpad(digits, 3, "0")).otherwise(digits)
    return {
        "event_id": F.when(ok, padded.try_cast("int")),
        "audible": F.when(ok, prefix == "1"),
    }


def _compat_key(value: float | None) -> str | None:
    """The legacy float round trip, on one value."""
    if value is None or not math.isfinite(value):
        return None
    rounded = round(value, 3)
    if rounded < 1:
        rounded = rounded + 1
    text = repr(rounded)
    if "." not in text or "e" in text:
        return None
    return text.split(".", 1)[1]


@F.pandas_udf(StringType())
def _compat_key_udf(values: pd.Series) -> pd.Series:
    return pd.Series([_compat_key(None if pd.isna(v) else float(v)) for v in values], dtype=object)


def decode_source_id_compat_key(src_id: Column) -> dict[str, Column]:
    """Decoding through a rounded float, as legacy annotation tables were keyed.

    The id is read as a double, rounded to three decimals (half to even), 1 is
    added when it is below 1, and the key is the text after the dot of the
    shortest decimal form.  This loses trailing zeros (``1.010`` keys as
    ``01``, event 1) and adds float noise (``0.118`` keys as
    ``1179999999999999``).  The shortest-repr step runs as a vectorised pandas
    UDF because Spark has no shortest round-trip formatter.
    """
    value = src_id.try_cast("double")
    key = _compat_key_udf(value)
    return {
        "value": value,
        "key": key,
        "event_id": key.try_cast("int"),
        "audible": F.coalesce(value > 1, F.lit(False)),
    }
