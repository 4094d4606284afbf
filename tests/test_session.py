"""Intermediate tables in the shared folder."""

from __future__ import annotations

import time
from pathlib import Path

from sensorstream.session import SHUFFLE_CLEANUP, materialize


def test_an_intermediate_table_leaves_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    shuffled = lambda: {path for folder in folders for path in Path(folder.getPath()).rglob("shuffle_*.data")}
    before = shuffled()
    table = materialize(spark.range(1000).selectExpr("id % 7 as part").groupBy("part").count(), "case")
    deadline = time.monotonic() + 5
    while (left := shuffled() - before) and time.monotonic() < deadline:  # Spark removes them in the background
        time.sleep(0.1)
    assert not left
    assert table.count() == 7
    assert all(spark.conf.get(key, None) is None for key in SHUFFLE_CLEANUP)
