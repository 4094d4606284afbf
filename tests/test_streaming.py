"""Streaming jobs: exactly-once sink, stream equals batch, late data, restart, failure."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorstream.plans import batch, streams
from sensorstream.sources.sinks import BatchSink, read_sink
from sensorstream.sources.topics import ENVELOPE_SCHEMA, TopicSource, read_topic
from sensorstream.specs import MonitorSpec
from sensorstream.streaming.jobs import pair_stream, start_job, trigger_options

from .compare import spark_rows

T0 = dt.datetime(2024, 1, 1)


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_batch_sink_replay_replaces_and_empty_writes_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sink")
    sink = BatchSink(path)
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    sink(rows, 0)
    sink(rows, 0)
    sink(rows.limit(0), 1)
    sink(rows.limit(1), 2)
    schema = rows.schema
    got = read_sink(spark, path, schema)
    assert sorted((r.k, r.batch_id) for r in got.collect()) == [("a", 0), ("a", 2), ("b", 0)]
    assert not os.path.exists(os.path.join(path, "batch_id=1"))


def _land_in_parts(spark, odd_dir, table, folder, parts):
    records = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{odd_dir}/{table}.parquet")
    records.repartition(parts, "partition", "offset").write.mode("append").parquet(folder)


def test_stream_join_in_one_batch_equals_batch_join(spark, odd_dir):
    got = streams.interval_join_stream(spark, odd_dir)
    assert spark_rows(got) == spark_rows(batch.interval_join(spark, odd_dir))


def _message(warehouse, value_field, value, seconds):
    stamp = (T0 + dt.timedelta(seconds=seconds)).isoformat()
    # Made-up sensor message for the test.
    return f'{{"gudang_id": "{warehouse}", "{value_field}": {value}, "timestamp": "{stamp}"}}'.encode()


def _land(spark, folder, field, readings, step):
    rows = [
        (None, _message("G1", field, value, seconds), "t", 0, step * 100 + i, T0, 0)
        for i, (value, seconds) in enumerate(readings)
    ]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_rows_dropped_across_runs(spark, scratch_dir):
    t_dir, h_dir = f"{scratch_dir}/t", f"{scratch_dir}/h"
    steps = [
        ([(1, 100)], [(1, 100)]),
        ([(2, 200)], [(2, 200)]),
        ([(3, 105), (4, 190), (5, 191)], []),
        ([(6, 300)], []),
        ([], [(3, 205)]),
    ]
    pairs_after = []
    for step, (temps, hums) in enumerate(steps):
        if temps:
            _land(spark, t_dir, "suhu", temps, step)
        if hums:
            _land(spark, h_dir, "kelembaban", hums, step)
        if not os.path.exists(h_dir):
            continue
        rows = pair_stream(
            read_topic(spark, TopicSource.files(t_dir)), read_topic(spark, TopicSource.files(h_dir)), MonitorSpec()
        )
        _finish(start_job(rows, f"{scratch_dir}/out", f"{scratch_dir}/cp", trigger_options(available_now=True)))
        got = read_sink(spark, f"{scratch_dir}/out", rows.schema).collect()
        pairs_after.append(Counter((r.temperature, r.humidity) for r in got))
    assert pairs_after[-1] == Counter({(1, 1): 1, (2, 2): 1, (5, 2): 1, (2, 3): 1})
    assert pairs_after[1] == Counter({(1, 1): 1, (2, 2): 1})


def test_monitor_outputs_equal_batch_queries(spark, odd_dir):
    got = streams.warehouse_monitor(spark, odd_dir)
    cols = ["warehouse_id", "event_time", "message"]
    alerts = got.where(F.col("output") == "temperature_alert").select(*cols)
    assert spark_rows(alerts) == spark_rows(batch.temperature_messages(spark, odd_dir).select(*cols))
    status = got.where(F.col("output") == "combined_status").select(
        "warehouse_id", "temperature", "humidity", "event_time", "status_code", "status"
    )
    assert spark_rows(status) == spark_rows(batch.combined_status(spark, odd_dir))


def test_stream_join_with_split_hot_warehouse(spark, odd_dir):
    from sensorstream.specs import JoinSpec

    spec = MonitorSpec(join=JoinSpec(hot_keys=(("GD-0001", 4), ("GD-0002", 2))))
    got = streams.interval_join_stream(spark, odd_dir, spec)
    assert spark_rows(got) == spark_rows(batch.interval_join(spark, odd_dir))


def test_monitor_progress_summary(spark, odd_dir, scratch_dir):
    monitor = streams.run_monitor_to_end(
        spark,
        TopicSource.landed_table(odd_dir, "temperature_topic"),
        TopicSource.landed_table(odd_dir, "humidity_topic"),
        f"{scratch_dir}/run",
    )
    summary = monitor.progress()
    records = spark.read.parquet(f"{odd_dir}/temperature_topic.parquet").count()
    assert summary["temperature_alert"]["input_rows"] == records
    assert summary["combined_status"]["batches"] >= 1
    assert summary["combined_status"]["dropped_late"] == 0
    assert summary["temperature_alert"]["state_rows"] == 0
