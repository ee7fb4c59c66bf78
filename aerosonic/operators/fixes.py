"""GPS fixes: parsing, validation, de-duplication and per-flight checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosonic.functions.timeparse import epoch_seconds, parse_local_time
from aerosonic.session import task_count

# Width of the time buckets that split a flight's fixes across tasks.  A
# tracker that never sets its flight name puts many trips under one id (about
# a tenth of all fixes), so a plain per-flight window would send that share to
# one task.  Ten-minute buckets spread such a name over every ten minutes of
# the season, while the tables that stitch buckets together keep one row per
# (flight, non-empty bucket), bounded by the time range rather than the rows.
DEFAULT_BUCKET_S = 600

# Number of spreading buckets given to rejected rows, which have no time.
_REJECT_SPREAD = 1024

# The six values that make two fixes "the same fix".
FIX_IDENTITY = ["flight_id", "ts", "x", "y", "z", "altitude"]


def parse_fix_times(fixes: DataFrame) -> DataFrame:
    """Add ``ts``, the zone-less parse of ``ltime``; null when it is not a real time."""
    return fixes.withColumn("ts", parse_local_time(F.col("ltime")))


def reject_reason() -> F.Column:
    """Why a parsed fix cannot be used, or null when it can (before de-duplication)."""
    return (
        F.when(F.col("ltime").isNull(), F.lit("null_time"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
        .when(F.col("altitude").isNull(), F.lit("null_altitude"))
        .when(F.col("x").isNull() | F.col("y").isNull(), F.lit("null_xy"))
        .when(F.col("z").isNull(), F.lit("null_z"))
    )


def tag_fixes(fixes: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Every raw fix with ``ts``, a time ``bucket`` and a ``reason`` (null when counted).

    A fix counts when its time parses and altitude, x, y and z are present.
    Fixes equal in flight, time, position and altitude count once: the copy
    with the lowest ``fix_id`` is kept and the others get reason ``repeated``.

    The result is hash-partitioned by ``(flight_id, bucket)``, into more tasks for
    a larger table, so that no task sorts more as fixes grow in number.  Equal fixes
    share a bucket, so de-duplication and the segment walk of
    :func:`aerosonic.operators.segments.build_segments` reuse this one shuffle.
    """
    tagged = parse_fix_times(fixes).withColumn("reason", reject_reason())
    bucket = F.when(
        F.col("reason").isNull(), F.floor(epoch_seconds(F.col("ts")) / F.lit(bucket_s))
    ).otherwise(F.lit(-1) - F.pmod(F.col("fix_id"), F.lit(_REJECT_SPREAD)))
    tagged = tagged.withColumn("bucket", bucket.cast("long"))
    tagged = tagged.repartition(task_count(fixes), "flight_id", "bucket")
    same_fix = Window.partitionBy("flight_id", "bucket", *FIX_IDENTITY[1:]).orderBy("fix_id")
    return tagged.withColumn(
        "reason",
        F.when(
            F.col("reason").isNull() & (F.row_number().over(same_fix) > 1), F.lit("repeated")
        ).otherwise(F.col("reason")),
    )


def counted_fixes(fixes: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """The fixes that enter extraction: valid, with repeated copies removed."""
    return tag_fixes(fixes, bucket_s).where(F.col("reason").isNull()).drop("reason")


def dedupe_fixes(fixes: DataFrame) -> DataFrame:
    """One row per distinct raw fix, comparing ``ltime`` as text and nulls as equal.

    Keeps the columns of the lowest ``fix_id`` of each group and adds
    ``copies``, the group size.  The aggregate is partial on the map side, so
    a group holding a large share of all rows is combined before the shuffle.
    """
    keys = ["flight_id", "ltime", "x", "y", "z", "altitude"]
    kept = F.min(F.struct("fix_id", "operator_code", "tracker_file", "received_at"))
    out = fixes.groupBy(*keys).agg(kept.alias("k"), F.count(F.lit(1)).alias("copies"))
    return out.select(
        F.col("k.fix_id").alias("fix_id"),
        "flight_id",
        "ltime",
        "altitude",
        "x",
        "y",
        "z",
        F.col("k.operator_code").alias("operator_code"),
        F.col("k.tracker_file").alias("tracker_file"),
        F.col("k.received_at").alias("received_at"),
        "copies",
    )


def lift_to_3d(fixes: DataFrame, height: str = "altitude") -> DataFrame:
    """3-D points from x, y and a height attribute; a missing height reads 0."""
    return fixes.select(
        "fix_id", "x", "y", F.coalesce(F.col(height).cast("double"), F.lit(0.0)).alias("z3")
    )


# Reference SQL (DuckDB): the counted fixes, as a common table expression.
COUNTED_FIXES_SQL = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(ltime, '(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})')
         THEN try_strptime(ltime, '%Y/%m/%d %H:%M:%S') END AS ts
  FROM gps_fixes
),
counted AS (
  SELECT * FROM parsed
  WHERE ts IS NOT NULL AND altitude IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_id, ts, x, y, z, altitude ORDER BY fix_id) = 1
)"""
