"""The sound-recording archive, listed from file paths without opening any file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Hourly sound-level file name: NVSPL_<unit><station>_<yyyy>_<mm>_<dd>_<hh>.txt,
# where the unit (park) code has four characters.
NVSPL_NAME = r"^NVSPL_.{4}(.+)_(\d{4})_(\d{2})_(\d{2})_(\d{2})\.txt$"


def scan_recordings(spark: SparkSession, root: str, name_pattern: str = NVSPL_NAME) -> DataFrame:
    """One row per hourly sound file under ``root``: station, date, hour and path.

    Uses the ``binaryFile`` source for its parallel, recursive file listing;
    only the ``path`` column is selected, so file contents are never read.
    Names that do not match ``name_pattern`` are skipped.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "NVSPL_*.txt")
        .load(root)
        .select("path")
    )
    name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    parts = [F.regexp_extract(name, name_pattern, i) for i in range(1, 6)]
    station, year, month, day, hour = parts
    date = F.try_make_timestamp_ntz(
        year.cast("int"), month.cast("int"), day.cast("int"), F.lit(0), F.lit(0), F.lit(0)
    )
    return files.where(name.rlike(name_pattern)).select(
        station.alias("station_id"),
        F.to_date(date).alias("rec_date"),
        hour.cast("int").alias("hr"),
        "path",
    ).where(F.col("rec_date").isNotNull() & (F.col("hr") < 24))
