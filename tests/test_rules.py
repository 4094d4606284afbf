"""Thresholds, status rules and labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorstream import operators as ops
from sensorstream.specs import HUMIDITY, LONG_LABELS, SHORT_LABELS, TEMPERATURE

GOLDEN = [
    (84, 73, "critical"),
    (78, 68, "safe"),
    (85, 65, "high_temperature"),
    (80, 70, "safe"),
    (81, 70, "high_temperature"),
    (80, 71, "high_humidity"),
    (81, 71, "critical"),
    (None, 71, "high_humidity"),
    (81, None, "high_temperature"),
    (None, None, "safe"),
]


def test_status_rules(spark):
    pairs = spark.createDataFrame(
        [("G1", t, h) for t, h, _ in GOLDEN], "warehouse_id string, temperature int, humidity int"
    )
    rows = ops.classify(pairs).collect()
    got = [(r.temperature, r.humidity, r.status_code) for r in rows]
    assert sorted(got, key=str) == sorted(GOLDEN, key=str)
    labels = dict(LONG_LABELS.as_pairs())
    assert all(r.status == labels[r.status_code] for r in rows)


def test_short_labels_in_report(spark):
    pairs = spark.createDataFrame(
        [("G1", t, h) for t, h, _ in GOLDEN], "warehouse_id string, temperature int, humidity int"
    )
    rows = ops.status_report(pairs).collect()
    short = dict(SHORT_LABELS.as_pairs())
    want = {(t, h): short[code] for t, h, code in GOLDEN}
    assert {(r.temperature, r.humidity): r.status for r in rows} == want
    assert short["critical"] == "Bahaya tinggi! Barang berisiko rusak"


@pytest.mark.parametrize("spec,values,alerting", [(TEMPERATURE, [79, 80, 81, None, 999, -127], [81, 999]),
                                                   (HUMIDITY, [69, 70, 71, None, 999], [71, 999])])
def test_thresholds_are_strict(spark, spec, values, alerting):
    df = spark.createDataFrame([(None, v) for v in values], f"warehouse_id string, {spec.column} int")
    got = sorted(r[spec.column] for r in ops.exceedances(df, spec).collect())
    assert got == alerting


def test_threshold_is_a_parameter(spark):
    df = spark.createDataFrame([("G1", 75), ("G1", 76)], "warehouse_id string, temperature int")
    spec = TEMPERATURE.with_threshold(75)
    assert [r.temperature for r in ops.exceedances(df, spec).collect()] == [76]


def test_alert_report_rows(spark):
    t = spark.createDataFrame(
        [("G1", 85, None)], "warehouse_id string, temperature int, event_time timestamp"
    )
    h = spark.createDataFrame(
        [(None, 75, None)], "warehouse_id string, humidity int, event_time timestamp"
    ).withColumn("event_time", F.timestamp_micros(F.lit(1_704_067_200_999_999)))
    rows = sorted(ops.alert_report(t, h).collect(), key=lambda r: r.sensor)
    assert [tuple(r) for r in rows] == [
        ("humidity", None, 75, "2024-01-01 00:00:00"),
        ("temperature", "G1", 85, "N/A"),
    ]
