"""Decoding payloads: one row per record, field by field, never an error."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorstream import operators as ops
from sensorstream.sources.topics import ENVELOPE_SCHEMA
from sensorstream.specs import HUMIDITY, SENSORS, TEMPERATURE

BROKER_TIME = dt.datetime(2024, 1, 1, 0, 0, 5)

# Payloads made up for the test: one valid message and single changes to it.
PAYLOADS = {
    "valid": '{"gudang_id": "G1", "suhu": 85, "timestamp": "2024-01-01T00:00:00.250000"}',
    "offset": '{"gudang_id": "G1", "suhu": 85, "timestamp": "2024-01-01T07:00:00+07:00"}',
    "no_time": '{"gudang_id": "G1", "suhu": 85}',
    "word_time": '{"gudang_id": "G1", "suhu": 85, "timestamp": "yesterday"}',
    "epoch_time": '{"gudang_id": "G1", "suhu": 85, "timestamp": 1704067200}',
    "extra": '{"gudang_id": "G1", "suhu": 85, "timestamp": "2024-01-01T00:00:00", "probe": "x", "diag": "' + "z" * 4000 + '"}',
    "no_id": '{"suhu": 85, "timestamp": "2024-01-01T00:00:00"}',
    "null_id": '{"gudang_id": null, "suhu": 85, "timestamp": "2024-01-01T00:00:00"}',
    "number_id": '{"gudang_id": 7, "suhu": 85, "timestamp": "2024-01-01T00:00:00"}',
    "padded_id": '{"gudang_id": " GD-0001", "suhu": 85, "timestamp": "2024-01-01T00:00:00"}',
    "escaped_id": '{"gudang_id": "GD-\\u00dc", "suhu": 85, "timestamp": "2024-01-01T00:00:00"}',
    "wrong_case": '{"gudang_id": "G1", "Suhu": 85, "timestamp": "2024-01-01T00:00:00"}',
    "decimal": '{"gudang_id": "G1", "suhu": 85.5, "timestamp": "2024-01-01T00:00:00"}',
    "whole_decimal": '{"gudang_id": "G1", "suhu": 85.0, "timestamp": "2024-01-01T00:00:00"}',
    "text_value": '{"gudang_id": "G1", "suhu": "85", "timestamp": "2024-01-01T00:00:00"}',
    "too_big": '{"gudang_id": "G1", "suhu": 2147483648, "timestamp": "2024-01-01T00:00:00"}',
    "fault_code": '{"gudang_id": "G1", "suhu": -127, "timestamp": "2024-01-01T00:00:00"}',
    "pretty": '{\n  "timestamp": "2024-01-01T00:00:00",\n  "suhu": 85,\n  "gudang_id": "G1"\n}',
    "csv": "G1,85,2024-01-01T00:00:00",
    "truncated": '{"gudang_id": "G1", "suhu": 85, "timest',
    "array": '[{"gudang_id": "G1", "suhu": 85, "timestamp": "2024-01-01T00:00:00"}]',
    "closed_early": '{"gudang_id": "G1", "suhu": 85, "timestamp": "2024-01-01T00:00:00"}]',
    "text_after": '{"gudang_id": "G1", "suhu": 85, "timestamp": "2024-01-01T00:00:00"}] tail',
    "second_after": '{"gudang_id": "G1", "suhu": 85, "timestamp": "2024-01-01T00:00:00"}],[1',
    "two_objects": '{"gudang_id": "G1", "suhu": 85}, {"_end": 1}',
    "imitated_end": '{"gudang_id": "G1", "suhu": 85},{"_end":50}] tail',
    "empty": "",
    "null": None,
}


def _records(spark):
    rows = [
        (None, None if p is None else p.encode("utf-8"), name, 0, i, BROKER_TIME, 0)
        for i, (name, p) in enumerate(PAYLOADS.items())
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _decoded(spark):
    df = ops.decode(_records(spark), TEMPERATURE, keep=("topic",))
    return {
        r.topic: r
        for r in df.select(
            "topic", "warehouse_id", "temperature", F.unix_micros("event_time").alias("us"), "ingest_time"
        ).collect()
    }


def test_decode_keeps_every_record(spark):
    records = _records(spark)
    assert ops.decode(records, TEMPERATURE).count() == records.count() == len(PAYLOADS)


def test_decode_field_rules(spark):
    got = _decoded(spark)
    base = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert (got["valid"].warehouse_id, got["valid"].temperature, got["valid"].us) == ("G1", 85, base + 250000)
    assert got["offset"].us == base
    for name in ("no_time", "word_time", "epoch_time"):
        assert (got[name].warehouse_id, got[name].temperature, got[name].us) == ("G1", 85, None)
    assert (got["extra"].warehouse_id, got["extra"].temperature, got["extra"].us) == ("G1", 85, base)
    assert got["no_id"].warehouse_id is None and got["no_id"].temperature == 85
    assert got["null_id"].warehouse_id is None
    assert got["number_id"].warehouse_id == "7"
    assert got["padded_id"].warehouse_id == " GD-0001"
    assert got["escaped_id"].warehouse_id == "GD-Ü"
    for name in ("wrong_case", "decimal", "whole_decimal", "text_value", "too_big"):
        assert got[name].temperature is None, name
        assert got[name].warehouse_id == "G1" and got[name].us == base, name
    assert got["fault_code"].temperature == -127
    assert (got["pretty"].warehouse_id, got["pretty"].temperature, got["pretty"].us) == ("G1", 85, base)
    for name in ("csv", "truncated", "array", "empty", "null"):
        assert (got[name].warehouse_id, got[name].temperature, got[name].us) == (None, None, None), name
    assert all(r.ingest_time == BROKER_TIME for r in got.values())


def test_decode_failures_flags(spark):
    rows = {
        r.topic: r
        for r in ops.decode_failures(_records(spark), TEMPERATURE).collect()
    }
    assert "valid" not in rows and "fault_code" not in rows and "padded_id" not in rows
    assert (rows["no_time"].missing_id, rows["no_time"].missing_value, rows["no_time"].missing_time) == (
        False,
        False,
        True,
    )
    assert (rows["decimal"].missing_id, rows["decimal"].missing_value, rows["decimal"].missing_time) == (
        False,
        True,
        False,
    )
    assert (rows["csv"].missing_id, rows["csv"].missing_value, rows["csv"].missing_time) == (True, True, True)
    assert rows["null"].value is None
    assert bytes(rows["csv"].value) == PAYLOADS["csv"].encode()


def test_event_times_keep_raw_text(spark):
    rows = {r.topic: r for r in ops.event_times(_records(spark)).collect()}
    assert rows["epoch_time"].event_time_raw == "1704067200" and rows["epoch_time"].event_time is None
    assert rows["word_time"].event_time_raw == "yesterday"
    assert rows["no_time"].event_time_raw is None
    assert rows["csv"].event_time_raw is None


def test_decode_topics_equals_per_topic_decode(spark, odd_dir):
    from sensorstream.plans.batch import topic_records

    for spec in SENSORS:
        records = topic_records(spark, odd_dir, spec).withColumn("topic", F.lit(spec.topic))
        one = ops.decode(records, spec).select(
            "warehouse_id", F.col(spec.column).alias("value"), "event_time", "ingest_time"
        )
        many = ops.decode_topics(records, SENSORS).where(F.col("sensor") == spec.name).drop("sensor")
        assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    assert HUMIDITY.wire_field == "kelembaban"


@pytest.mark.parametrize(
    "value",
    ['{"gudang_id": "G1"} tail', '{"gudang_id": "G1"}{"gudang_id": "G2"}', '{"gudang_id": "G1"},{"gudang_id": "G2"}', "{'gudang_id': 'G1'}", '[{"gudang_id": "G1"}]', "[]", ""],
)
def test_values_other_than_one_object_give_null(spark, value):
    # Made-up payloads that are not one JSON object.
    records = spark.createDataFrame([(None, value.encode(), "t", 0, 0, None, 0)], ENVELOPE_SCHEMA)
    assert ops.decode(records, TEMPERATURE).first().warehouse_id is None


def test_time_followed_by_a_line_break_is_no_time(spark):
    value = b'{"gudang_id": "G1", "timestamp": "2024-01-01T00:00:00\\n"}'
    row = ops.decode(spark.createDataFrame([(None, value, "t", 0, 0, None, 0)], ENVELOPE_SCHEMA), TEMPERATURE).first()
    assert row.warehouse_id == "G1" and row.event_time is None
