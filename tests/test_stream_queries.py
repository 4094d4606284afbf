"""Streaming jobs against their expected SQL, in one and in several micro-batches, and over several runs."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from sensorstream.plans import batch, streams
from sensorstream.plans import expected_sql as ref
from sensorstream.session import new_run_folder
from sensorstream.sources.topics import ENVELOPE_SCHEMA

from .compare import assert_same_rows, duckdb_over, spark_rows

CASES = [
    (streams.reading_history, ref.READING_HISTORY_SQL),
    (streams.climate_history, ref.CLIMATE_HISTORY_SQL),
    (streams.quarantine_repair, ref.QUARANTINE_REPAIR_SQL),
    (streams.silence_alarm_stream, ref.SILENCE_ALARMS_SQL),
    (streams.guarded_status_stream, ref.GUARDED_STATUS_SQL),
    (streams.alert_topic, ref.ALERT_TOPIC_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_stream_matches_expected_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duckdb_over(data_dir), sql)


def land(spark, data_dir: str, target: str, parts: int, only: int | None = None) -> None:
    """Copy the topic tables in ``parts`` files each, in order of broker time; or only one of them."""
    for table in batch.TOPIC_TABLES.values():
        records = spark.read.parquet(f"{data_dir}/{table}.parquet")
        low, high = (F.unix_micros(F.lit(bound)) for bound in records.agg(F.min("timestamp"), F.max("timestamp")).first())
        part = F.least(F.floor((F.unix_micros("timestamp") - low) * parts / (high - low + 1)), F.lit(parts - 1))
        for number in range(parts) if only is None else [only]:
            records.where(part == number).coalesce(1).write.mode("append").parquet(f"{target}/{table}.parquet")


def test_silence_alarms_do_not_depend_on_micro_batches(spark, medium_dir, scratch_dir):
    land(spark, medium_dir, scratch_dir, 4)
    # Files hold equal spans of broker time, so both topics advance together.
    alarms = streams.silence_alarm_stream(spark, scratch_dir, maxFilesPerTrigger="1")
    assert_same_rows(alarms, duckdb_over(medium_dir), ref.SILENCE_ALARMS_SQL)


def test_silence_ends_exactly_at_the_gap(spark, scratch_dir):
    # Made-up records: "A" is heard again after exactly five minutes, "B" a microsecond later.
    start = dt.datetime(2024, 3, 4)
    second = dt.timedelta(seconds=1)
    heard = [("A", 0 * second), ("A", 300 * second), ("B", 0 * second), ("B", 300 * second + dt.timedelta(microseconds=1)), ("C", 900 * second)]
    rows = [(None, f'{{"gudang_id": "{i}"}}'.encode(), "t", 0, k, start + at, 0) for k, (i, at) in enumerate(heard)]
    for table in batch.TOPIC_TABLES.values():
        spark.createDataFrame(rows if "temp" in table else [], ENVELOPE_SCHEMA).write.parquet(f"{scratch_dir}/{table}.parquet")
    got = {(r.warehouse_id, r.last_heard - start) for r in streams.silence_alarm_stream(spark, scratch_dir).collect()}
    assert got == {("A", 300 * second), ("B", 0 * second), ("B", heard[3][1])}


@pytest.mark.parametrize("name", ["interval_join_stream", "combined_status_stream", "guarded_status_stream", "warehouse_monitor", "monitor_restart", "alert_topic"])
def test_a_join_that_nobody_resumes_ends_with_its_last_reading(spark, odd_dir, monkeypatch, name):
    batches = []
    monkeypatch.setattr(streams, "new_run_folder", lambda spark, purpose: batches.append(new_run_folder(spark, purpose)) or batches[-1])
    getattr(streams, name)(spark, odd_dir)
    joins = [os.path.dirname(state) for run in batches for state in glob.glob(f"{run}/checkpoints/*/state")]
    assert [[name for name in os.listdir(f"{join}/commits") if name.isdigit()] for join in joins] == [["0"]]


def test_backfill_completes_the_status_table_once(spark, medium_dir, scratch_dir):
    landing, output = f"{scratch_dir}/landing", f"{scratch_dir}/output"
    land(spark, medium_dir, landing, 4)
    stream = streams.combined_status_stream(spark, landing, output_root=output, available_now=True, maxFilesPerTrigger="1")
    kept = stream.count()
    for _ in range(2):
        table = streams.status_backfill(spark, medium_dir, f"{output}/combined_status")
        assert_same_rows(table.drop("added_by"), duckdb_over(medium_dir), ref.COMBINED_STATUS_SQL)
        assert 0 < kept == table.where("added_by = 'stream'").count() < table.count()


def test_a_guard_saves_the_pairs_that_a_wrong_clock_costs(spark, scratch_dir):
    # Made-up records: one pair of "A" in each file, and in the first a probe of "B" whose clock is a day ahead.
    start = dt.datetime(2024, 3, 4)
    for part in range(4):
        at = start + dt.timedelta(minutes=part)
        for table, field in (("temperature_topic", "suhu"), ("humidity_topic", "kelembaban")):
            times = [("A", at)] + [("B", at + dt.timedelta(days=1))] * (part == 0)
            rows = [(None, f'{{"gudang_id": "{i}", "{field}": 75, "timestamp": "{t.isoformat()}"}}'.encode(), "t", 0, part, at, 0) for i, t in times]
            spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{table}.parquet")
    guarded = streams.guarded_status_stream(spark, scratch_dir, maxFilesPerTrigger="1").collect()
    plain = streams.interval_join_stream(spark, scratch_dir, maxFilesPerTrigger="1")
    assert sorted((r.output, r.sensor, r.warehouse_id) for r in guarded if r.output == "clock_ahead") == [("clock_ahead", "humidity", "B"), ("clock_ahead", "temperature", "B")]
    assert sorted(r.event_time.minute for r in guarded if r.output == "status") == [0, 1, 2, 3]
    assert {r.event_time.minute for r in plain.where("warehouse_id = 'A'").collect()} < {0, 1, 2, 3}


def test_alert_topic_resumes_without_repeats(spark, medium_dir, scratch_dir):
    landing, run = f"{scratch_dir}/landing", f"{scratch_dir}/run"
    for part in range(2):
        land(spark, medium_dir, landing, 2, only=part)
        published = streams.alert_topic(spark, landing, run_root=run, available_now=True)
    alerts = published.where(~F.col("value").cast("string").contains("Status"))
    expected = batch.temperature_messages(spark, medium_dir).select("message").unionAll(batch.humidity_messages(spark, medium_dir).select("message"))
    assert spark_rows(alerts.select(F.col("value").cast("string").alias("message"))) == spark_rows(expected)
