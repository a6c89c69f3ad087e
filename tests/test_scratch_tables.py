"""Tables written to the checkpoint folder between steps of a job."""

from __future__ import annotations

import time

from dwellspark.config import SHUFFLE_CLEANUP, materialize


def test_shuffle_files_go_once_their_table_is_written(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {name for name in map(str, disk.getAllFiles().mkString("\n").split("\n")) if "/shuffle_" in name}
    setting, before = spark.conf.get(SHUFFLE_CLEANUP), shuffles()
    counts = materialize(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count())
    until = time.time() + 10
    while shuffles() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffles() - before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert counts.count() == 7
