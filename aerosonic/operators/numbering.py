"""Skew-proof 1-based numbering of rows within groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosonic.session import bounded_broadcast, materialize


def number_within_groups(
    df: DataFrame,
    group: str,
    order: list[str],
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``, each row's 1-based position within ``group`` ordered by ``order``.

    ``order`` must be unique within a group.  A plain
    ``row_number().over(partitionBy(group))`` sends a whole group to one task;
    here the rows are range-partitioned on ``(group, *order)`` so a large group
    spans several tasks.  Each task numbers its rows in sorted order, a small
    summary (one row per task and group) gives the count of the group's rows
    in earlier tasks, and that offset is added back.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Written once: the summary and the final numbering must see the same
    # range boundaries and row order.
    ranged = materialize(ranged, "numbering")
    summary = ranged.groupBy("_pid", group).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.withColumn("_prior", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    numbered = ranged.join(bounded_broadcast(offsets.drop("_cnt")), ["_pid", group])
    return numbered.withColumn(
        out, F.col("_mid") - F.col("_first") + F.col("_prior") + F.lit(1)
    ).drop("_pid", "_mid", "_first", "_prior")
