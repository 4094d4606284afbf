"""Streams over tables of any layout, resumed jobs, restarts, fresh starts and publishing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sensorstream.plans import batch, streams
from sensorstream.sources.topics import TopicSource, read_topic
from sensorstream.specs import MonitorSpec

from .compare import spark_rows

TABLES = ("temperature_topic", "humidity_topic")
QUICK = MonitorSpec(triggers_s={"temperature_alert": 0.5, "humidity_alert": 0.5, "combined_status": 0.5})
ALERT = ["warehouse_id", "event_time", "message"]


@pytest.fixture
def folders(spark, odd_dir, scratch_dir):
    """The topic tables, each a folder of three part files."""
    for table in TABLES:
        spark.read.parquet(f"{odd_dir}/{table}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    return scratch_dir


def test_streams_read_one_file_and_many_alike(spark, odd_dir, folders):
    for job, columns in (
        (streams.topic_source, ["topic", "partition", "offset", "value"]),
        (streams.interval_join_stream, ["warehouse_id", "temperature", "humidity", "event_time"]),
        (streams.warehouse_monitor, ["output", *ALERT]),
    ):
        rows = spark_rows(job(spark, folders).select(*columns))
        assert rows and rows == spark_rows(job(spark, odd_dir).select(*columns))


def test_jobs_resume_on_the_same_roots(spark, odd_dir, folders):
    roots = {"checkpoint_root": f"{folders}/checkpoints", "output_root": f"{folders}/output", "interval_s": 0.5}
    for job, expected in (
        (streams.temperature_alert_stream, batch.temperature_messages),
        (streams.humidity_alert_stream, batch.humidity_messages),
        (streams.combined_status_stream, None),
    ):
        first = job(spark, folders, **roots)
        before = first.count()
        assert before and job(spark, folders, **roots).count() == before
        if expected:
            assert spark_rows(first.select(*ALERT)) == spark_rows(expected(spark, odd_dir).select(*ALERT))


def test_restarted_monitor_delivers_every_row_once(spark, odd_dir, folders):
    got = streams.monitor_restart(spark, folders, QUICK, maxFilesPerTrigger="1")
    for output, expected in (("temperature_alert", batch.temperature_messages), ("humidity_alert", batch.humidity_messages)):
        assert spark_rows(got.where(F.col("output") == output).select(*ALERT)) == spark_rows(expected(spark, odd_dir).select(*ALERT))
    status = got.where("output = 'combined_status'").select("warehouse_id", "temperature", "humidity", "event_time")
    assert status.count() and not spark_rows(status) - spark_rows(batch.interval_join(spark, odd_dir))


def test_publish_writes_a_folder_per_topic(spark, odd_dir, scratch_dir):
    outbox = os.path.join(scratch_dir, "outbox")
    returned = batch.publish_readings(spark, odd_dir, outbox)
    samples = spark.read.parquet(f"{odd_dir}/probe_samples.parquet").groupBy("sensor").count().collect()
    for sensor, count in samples:
        topic = {"temperature": "sensor-suhu-gudang", "humidity": "sensor-kelembaban-gudang"}[sensor]
        assert spark.read.parquet(f"{outbox}/topic={topic}").count() == count
    assert spark_rows(returned) == spark_rows(batch.encoded_readings(spark, odd_dir))


class StubQuery:
    """A query that ends, well or badly, at its n-th look."""

    def __init__(self, looks: int, error: Exception | None = None):
        self.looks, self.error, self.seen = looks, error, 0

    @property
    def isActive(self) -> bool:
        self.seen += 1
        return self.seen <= self.looks

    def exception(self):
        self.seen += 1
        return self.error if self.seen > self.looks else None

    def awaitTermination(self, timeout=None) -> None:
        self.seen += 1

    def stop(self) -> None:
        self.looks = 0


def test_batch_read_of_a_topic_folder(spark, odd_dir, folders):
    source = TopicSource.landed_table(folders, TABLES[0])
    assert read_topic(spark, source, streaming=False).count() == spark.read.parquet(f"{odd_dir}/{TABLES[0]}.parquet").count()
