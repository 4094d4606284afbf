"""Publishing readings as topic records, and reading them back."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from sensorstream import operators as ops
from sensorstream.plans import batch
from sensorstream.sources.sinks import publish
from sensorstream.specs import SENSORS

SAMPLE_SCHEMA = "sample_id long, warehouse_id string, sensor string, value int, sampled_at timestamp"


def _samples(spark):
    t0 = dt.datetime(2024, 3, 4)
    # Readings made up for the test, with odd ids and NULLs.
    rows = [
        (1, "GD-0001", "temperature", 85, t0),
        (2, "GD-0001", "temperature", 85, t0),
        (3, None, "humidity", 71, t0 + dt.timedelta(microseconds=250000)),
        (4, "GD-Ü\"q", "humidity", None, t0 + dt.timedelta(microseconds=1)),
        (5, " gd-0002", "temperature", -127, None),
    ]
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)


def test_records_are_keyless_json_per_topic(spark):
    records = ops.encode_readings(_samples(spark)).collect()
    assert len(records) == 5
    topics = {spec.name: spec.topic for spec in SENSORS}
    assert sorted(r.topic for r in records) == sorted(
        [topics["temperature"]] * 3 + [topics["humidity"]] * 2
    )
    assert all(r.key is None for r in records)
    payloads = [json.loads(bytes(r.value).decode("utf-8")) for r in records]
    first = next(p for p in payloads if p.get("suhu") == 85)
    assert set(first) == {"gudang_id", "suhu", "timestamp"}
    assert first["timestamp"] == "2024-03-04T00:00:00"
    fractional = next(p for p in payloads if p.get("kelembaban") == 71)
    assert fractional["timestamp"] == "2024-03-04T00:00:00.250000"
    assert fractional.get("gudang_id") is None


def test_round_trip_is_exact(spark):
    samples = _samples(spark)
    back = ops.decode_topics(ops.encode_readings(samples), SENSORS).select(
        "sensor", "warehouse_id", "value", "event_time"
    )
    want = samples.select("sensor", "warehouse_id", "value", F.col("sampled_at").alias("event_time"))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_round_trip_on_odd_table(spark, odd_dir):
    back = batch.publish_round_trip(spark, odd_dir)
    want = batch.probe_samples(spark, odd_dir).select(
        "sensor", "warehouse_id", "value", F.col("sampled_at").alias("event_time")
    )
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0


def test_publish_writes_a_folder_per_topic(spark, scratch_dir):
    target = os.path.join(scratch_dir, "published")
    publish(ops.encode_readings(_samples(spark)), target)
    folders = sorted(name for name in os.listdir(target) if name.startswith("topic="))
    assert folders == sorted(f"topic={spec.topic}" for spec in SENSORS)
    again = spark.read.parquet(target)
    assert again.count() == 5
    assert again.where(F.col("key").isNotNull()).count() == 0


def test_publish_stream_writes_each_record_once(spark, odd_dir, scratch_dir):
    from sensorstream.sources.sinks import publish_stream

    samples_dir = os.path.join(scratch_dir, "samples")
    batch.probe_samples(spark, odd_dir).write.parquet(samples_dir)
    schema = spark.read.parquet(samples_dir).schema
    stream = spark.readStream.schema(schema).parquet(samples_dir)
    query = publish_stream(
        ops.encode_readings(stream),
        os.path.join(scratch_dir, "out"),
        os.path.join(scratch_dir, "cp"),
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    assert query.exception() is None
    out = spark.read.parquet(os.path.join(scratch_dir, "out"))
    assert out.count() == batch.probe_samples(spark, odd_dir).count()


def test_published_folder_reads_back_as_a_topic(spark, odd_dir, scratch_dir):
    from sensorstream.sources.topics import TopicSource, read_topic
    from sensorstream.specs import HUMIDITY, TEMPERATURE
    from sensorstream.streaming.jobs import start_job, trigger_options

    target = os.path.join(scratch_dir, "published")
    publish(batch.publish_readings(spark, odd_dir), target)
    samples = batch.probe_samples(spark, odd_dir)
    for spec in (TEMPERATURE, HUMIDITY):
        source = TopicSource.files(os.path.join(target, f"topic={spec.topic}"))
        decoded = ops.decode(read_topic(spark, source), spec).select(
            "warehouse_id", F.col(spec.column).alias("value"), "event_time"
        )
        out = os.path.join(scratch_dir, f"out-{spec.name}")
        query = start_job(decoded, out, os.path.join(scratch_dir, f"cp-{spec.name}"), trigger_options(available_now=True))
        query.awaitTermination()
        assert query.exception() is None
        got = spark.read.parquet(out).select("warehouse_id", "value", "event_time")
        want = samples.where(F.col("sensor") == spec.name).select(
            "warehouse_id", "value", F.col("sampled_at").alias("event_time")
        )
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0
