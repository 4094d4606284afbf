"""Session settings and shared working folders.

Event times in the payloads carry no zone and are read as UTC, and every
text rendering of a time (wire timestamps, report times) is in UTC.  Spark
renders timestamps in the session time zone, so jobs pin it to UTC.

Streaming checkpoints and bounded-run sinks need a folder that every
executor and the driver can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; a local session without that setting gets a fresh
temporary folder instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


# Streaming state in RocksDB, saved as the changes of each micro-batch instead of whole snapshots.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Otherwise shuffle files stay on disk until the driver happens to collect its garbage.
SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextmanager
def session_settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within a ``with`` block and are restored after it."""
    previous = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def build_session(
    master: str | None = "local[*]",
    app_name: str = "sensorstream",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    rocksdb_state: bool = False,
) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    ``master=None`` keeps the master chosen by the launcher (spark-submit).

    ``shuffle_partitions`` also fixes the number of state partitions of the
    status stream's join when its checkpoint is first created; a live
    deployment sizes it for the largest expected state.  ``rocksdb_state``
    keeps streaming join state in RocksDB instead of the JVM heap, the
    choice for large state.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in ((STATE_SETTINGS if rocksdb_state else {}) | (extra or {})).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Render and parse session-zoned timestamps in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints and sink output that all nodes can reach.

    Uses ``spark.checkpoint.dir`` when the session names one.  Without it, a
    local-mode session gets a new temporary folder; a cluster session must
    name a shared folder, because an executor-local path would lose state
    with the executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    if context.master.startswith("local"):
        if context.applicationId not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[context.applicationId] = tempfile.mkdtemp(prefix="sensorstream-")
        return _LOCAL_ROOTS[context.applicationId]
    raise ValueError("spark.checkpoint.dir is not set; name a folder shared by all nodes")


# One temporary root per local application that names no shared folder.
_LOCAL_ROOTS: dict[str, str] = {}


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared root and read it back.

    For an intermediate result that several later steps read: they then
    read the written table instead of each recomputing (and re-parsing) its
    whole lineage, and a lost executor costs a re-read, not a recompute.
    Runs one Spark job when called, whose shuffle files go as soon as it ends.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    with session_settings(spark, SHUFFLE_CLEANUP):
        df.write.parquet(path)
    return spark.read.parquet(path)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")
