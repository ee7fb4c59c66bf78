"""Annotation files taken in as analysts return them; a newer return replaces the older ones of its batch.

Each micro-batch keeps the latest return of every annotation batch it holds and
writes them to a partition of its own, overwritten when the micro-batch is
repeated after a stop.  The current annotations are those of the latest return
per batch over all partitions, so the order of arrival never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerosonic import schemas
from aerosonic.operators.annotations import decode_source_ids


def latest_returns(returns: DataFrame) -> DataFrame:
    """Per ``batch_id`` the return sent last, the highest ``return_id`` where times tie.

    An empty return counts: it replaces what came before it.
    """
    columns = [c for c in schemas.ANNOTATION_RETURNS.fieldNames() if c != "batch_id"]
    latest = returns.groupBy("batch_id").agg(F.max_by(F.struct(*columns), F.struct("returned_at", "return_id")).alias("latest"))
    return latest.select("batch_id", "latest.*")


def read_returns(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """The returned files under ``path`` as a stream."""
    stream = spark.readStream.schema(schemas.ANNOTATION_RETURNS).option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(path)


def start_returns_stream(
    returns: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``table`` current with a stream of returns; a restart goes on from ``checkpoint``."""

    def store(micro_batch: DataFrame, number: int) -> None:
        kept = latest_returns(micro_batch).withColumn("micro_batch", F.lit(number))
        writer = kept.write.partitionBy("micro_batch").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(table)

    writer = returns.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_annotations(spark: SparkSession, table: str) -> DataFrame:
    """One row per box of every batch's latest return, with its decoded event number.

    ``box_no`` is the box's place in its file; equal boxes are all kept.
    """
    stored = spark.read.schema(schemas.ANNOTATION_RETURNS).parquet(table)
    boxes = latest_returns(stored).select("return_id", F.posexplode("boxes").alias("box_no", "box"), "batch_id", "station_id")
    return decode_source_ids(boxes.select("return_id", "box_no", "batch_id", "station_id", "box.*"))


def undecodable_boxes(current: DataFrame) -> DataFrame:
    """Current boxes whose code names no event."""
    return current.where("event_id IS NULL")
