"""Session helpers: shared scratch folders, materialisation and size-checked broadcast."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Largest number of rows a dimension table may have before the library stops
# broadcasting it and falls back to a shuffled join.
BROADCAST_MAX_ROWS = 200_000

# Rows that a task sorts at once where tables are dealt by their size.
TASK_ROWS = 500_000

# Settings under which tables are written.  What was shuffled for a table is not
# needed once it is written, and would else fill the disks until the driver collects
# its garbage.  The Java runtime only compiles methods of up to 8,000 bytes and
# interprets longer ones, many times slower; beyond that Spark uses smaller methods.
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def local_session(app: str = "aerosonic", cores: int = 8) -> SparkSession:
    """A local session configured the way the library expects for small runs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent (a bare local session) a private folder is
    created and registered, so local runs behave like cluster runs.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        root = tempfile.mkdtemp(prefix="aerosonic-checkpoint-")
        log.warning("spark.checkpoint.dir is unset on a local session; using %s", root)
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/aerosonic/{name}-{uuid.uuid4().hex[:12]}"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system (local, HDFS, object store) it names."""
    fs, hadoop_path = _hadoop(spark, path)
    return bool(fs.exists(hadoop_path))


@contextmanager
def write_settings(spark: SparkSession) -> Iterator[None]:
    """Run the writes inside with the settings that suit tables which are read back; restore the session's own after."""
    before = {key: spark.conf.get(key, None) for key in _WRITE_SETTINGS}
    for key, value in _WRITE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def write_table(df: DataFrame, root: str, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as parquet table ``name`` of a run's folder and return it read back.

    Every run names a new folder: a table that exists already is an error, never
    overwritten and never taken for this run's result.
    """
    path = f"{root.rstrip('/')}/{name}"
    with write_settings(df.sparkSession):
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)


# Folders that materialize has made inside passing_tables.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`materialize` makes inside, unless kept, when the block ends."""
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for path in made:
            fs, hadoop_path = _hadoop(spark, path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as parquet under the checkpoint root and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing the shuffle behind it) and lets later branches of one plan
    scan the result with column pruning instead of recomputing it.  Its shuffle
    files go as soon as it is written.  ``keep`` saves it from :func:`passing_tables`.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    made = _passing.get()
    if made is not None and not keep:
        made.append(path)
    with write_settings(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def task_count(table: DataFrame, rows: int = TASK_ROWS) -> int:
    """Over how many tasks to deal ``table``, so that each gets about ``rows`` rows; counting a stored table is cheap."""
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // rows))


def spread(df: DataFrame, *keys: str, rows: int = TASK_ROWS) -> DataFrame:
    """Deal a written table by ``keys`` to so many tasks that each gets about ``rows`` rows, whatever the table's size."""
    return df.repartition(task_count(df, rows), *keys)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count is a cheap action on a dimension table.  Beyond the bound the
    frame is returned unhinted and Spark plans a shuffled join instead.
    """
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df)
    log.warning("not broadcasting a %d-row table (bound %d)", n, max_rows)
    return df


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small binary file on whatever file system ``path`` names."""
    fs, hadoop_path = _hadoop(spark, path)
    out = fs.create(hadoop_path, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (UDFs, Python data sources).

    Zips the package once per session, writes the zip under the checkpoint
    root and adds it with ``addPyFile``, the programmatic form of
    ``--py-files``.  A cluster that already installs the package on its
    workers is unaffected.
    """
    if spark.conf.get("spark.aerosonic.shipped", "false") == "true":
        return
    import io
    import os
    import zipfile

    import aerosonic

    pkg_dir = os.path.dirname(os.path.abspath(aerosonic.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{checkpoint_root(spark)}/aerosonic/pkg-{uuid.uuid4().hex[:12]}.zip"
    write_bytes(spark, target, buf.getvalue())
    spark.sparkContext.addPyFile(target)
    spark.conf.set("spark.aerosonic.shipped", "true")
