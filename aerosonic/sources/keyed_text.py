"""Writing one delimited text file per key, with an exact file name.

Spark's CSV sink names its files itself, cannot write a banner line above the
header, and drops the partition column from the files.  The exchange formats
need all three, so the write is composed from built-in parts:

* every row becomes one text line, its fields quoted as CSV does (only fields
  holding the separator, a quote or a line break), all with column
  expressions;
* the banner and header become lines of their own for every key, ordered
  before the key's rows;
* the lines are hash-partitioned by the key and sorted within partitions, so
  each key's lines reach one task in order, and Spark's text writer writes
  one file per key value (``partitionBy``) into a staging folder;
* the driver then renames each key's file to its final name: metadata
  operations through the Hadoop file system API, no data passes the driver.
  The staging folder, created by this write, is removed afterwards.

Everything runs in the JVM, and the output may be local, HDFS or an object
store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosonic.sources.paths import local_path


def _local(path: str) -> str:
    return local_path(path)


def csv_field(c: Column, sep: str) -> Column:
    """A value as a CSV field: null as nothing, empty text as ``""``.

    Other text is quoted (quotes doubled) only when it holds ``sep``, a quote or a line break.
    """
    text = c.cast("string")
    needs = text.contains(sep) | text.contains('"') | text.contains("\n") | text.contains("\r") | (text == "")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def write_keyed_text(
    df: DataFrame,
    path: str,
    key: str,
    file_pattern: str,
    columns: list[str],
    header: list[str] | None = None,
    sep: str = ",",
    banner: str = "",
    sort: list[str] | None = None,
) -> None:
    """Write one file per distinct ``key`` under ``path``, named ``file_pattern.format(key=...)``.

    ``columns`` are written in order under an optional ``banner`` line and
    ``header`` line; rows within a file follow ``sort``.  ``path`` must be a
    new folder.
    """
    spark = df.sparkSession
    sort = sort or []
    line = F.concat_ws(sep, *[csv_field(F.col(c), sep) for c in columns])
    body = df.select(
        F.col(key).alias("_key"), F.lit(2).alias("_part"),
        *[F.col(c).alias(f"_s{i}") for i, c in enumerate(sort)], line.alias("value"),
    )
    keys = df.select(F.col(key).alias("_key")).distinct()
    lines = body
    if header:
        lines = lines.unionByName(
            keys.select("_key", F.lit(1).alias("_part"), F.lit(sep.join(header)).alias("value")),
            allowMissingColumns=True,
        )
    if banner:
        lines = lines.unionByName(
            keys.select("_key", F.lit(0).alias("_part"), F.lit(banner).alias("value")),
            allowMissingColumns=True,
        )
    root = path.rstrip("/")
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    (
        lines.repartition("_key")
        .sortWithinPartitions("_key", "_part", *[f"_s{i}" for i in range(len(sort))])
        .select("_key", "value")
        .write.partitionBy("_key")
        .text(staging)
    )
    fs, staging_path, jvm = _hadoop(spark, staging)
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    for folder in fs.listStatus(staging_path):
        name = folder.getPath().getName()
        if not folder.isDirectory() or not name.startswith("_key="):
            continue
        raw = unescape(name[len("_key="):])
        value = None if raw == "__HIVE_DEFAULT_PARTITION__" else raw
        parts = [f for f in fs.listStatus(folder.getPath()) if not f.getPath().getName().startswith(("_", "."))]
        if len(parts) != 1:
            raise RuntimeError(f"key {value!r} was written as {len(parts)} files; expected one")
        target = jvm.org.apache.hadoop.fs.Path(f"{root}/{file_pattern.format(key=value)}")
        if not fs.rename(parts[0].getPath(), target):
            raise OSError(f"could not move {parts[0].getPath()} to {target}")
    fs.delete(staging_path, True)


def file_line_counts(spark: SparkSession, path: str, header_lines: int) -> DataFrame:
    """Per written file under ``path``: its name and number of data lines."""
    lines = spark.read.text(_local(path)).select(F.col("_metadata.file_name").alias("file_name"))
    return lines.groupBy("file_name").agg(
        (F.count(F.lit(1)) - F.lit(header_lines)).cast("long").alias("rows")
    )
