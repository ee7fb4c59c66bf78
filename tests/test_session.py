"""Written tables: what stays on disk beside them, and how they are dealt to tasks."""

from __future__ import annotations

import time

from aerosonic.session import materialize, passing_tables, path_exists, spread


def _shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    table = materialize(spark.range(10_000).repartition(4, "id"), "dealt")
    for _ in range(100):
        if not _shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert table.count() == 10_000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_tables_go_when_they_have_passed(spark):
    with passing_tables(spark):
        first = materialize(spark.range(10), "first")
        second = materialize(first.where("id > 4"), "second", keep=True)
        folder = first.inputFiles()[0].rpartition("/")[0]
    assert not path_exists(spark, folder)
    assert second.count() == 5


def test_larger_tables_go_to_more_tasks(spark):
    table = materialize(spark.range(10_000), "numbers")
    assert spread(table, "id", rows=100).rdd.getNumPartitions() == 100
    assert spread(table.limit(0), "id").count() == 0
