"""Time parsing and rendering, message text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sensorstream.functions import parse_event_time, report_time, wire_time
from sensorstream.functions.messages import alert_message, status_message
from sensorstream.specs import HUMIDITY, TEMPERATURE

UTC = dt.timezone.utc


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    rows = df.select("raw", F.unix_micros(parse_event_time(F.col("raw"))).alias("us")).collect()
    return {r.raw: r.us for r in rows}


def _us(*args) -> int:
    return int(dt.datetime(*args, tzinfo=UTC).timestamp() * 1_000_000)


def test_accepted_time_forms(spark):
    got = _parse(
        spark,
        [
            "2024-03-04T00:00:24.537796",
            "2024-03-04T00:00:24",
            "2024-03-04 00:00:24.5",
            "2024-03-04T00:00:24.657Z",
            "2024-03-04T07:00:03+07:00",
            "2024-03-04T00:00:00-03:30",
        ],
    )
    assert got["2024-03-04T00:00:24.537796"] == _us(2024, 3, 4, 0, 0, 24) + 537796
    assert got["2024-03-04T00:00:24"] == _us(2024, 3, 4, 0, 0, 24)
    assert got["2024-03-04 00:00:24.5"] == _us(2024, 3, 4, 0, 0, 24) + 500000
    assert got["2024-03-04T00:00:24.657Z"] == _us(2024, 3, 4, 0, 0, 24) + 657000
    assert got["2024-03-04T07:00:03+07:00"] == _us(2024, 3, 4, 0, 0, 3)
    assert got["2024-03-04T00:00:00-03:30"] == _us(2024, 3, 4, 3, 30, 0)


def test_rejected_time_forms_give_null(spark):
    bad = [
        "04/03/2024 00:00:00",
        "1709510400",
        "yesterday",
        "N/A",
        "",
        "2024-02-30T00:00:00",
        "2024-03-04T24:00:00",
        "2024-03-04T00:00:00.1234567",
        " 2024-03-04T00:00:00",
        "2024-3-4T00:00:00",
        "2024-03-04",
    ]
    got = _parse(spark, bad)
    assert all(got[t] is None for t in bad)
    assert _parse(spark, [None]) == {None: None}


def test_parse_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        got = _parse(spark, ["2024-03-04T00:00:00"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got["2024-03-04T00:00:00"] == _us(2024, 3, 4)


def test_wire_time_round_trip(spark):
    micros = [
        _us(2024, 3, 4, 0, 0, 1),
        _us(2024, 3, 4, 0, 0, 1) + 250000,
        _us(2024, 3, 4, 0, 0, 1) + 1,
        _us(1969, 12, 31, 23, 59, 59) + 999999,
    ]
    df = spark.createDataFrame([(m,) for m in micros] + [(None,)], "us long").select(
        F.timestamp_micros("us").alias("ts")
    )
    rows = df.select(
        F.unix_micros("ts").alias("us"),
        wire_time(F.col("ts")).alias("wire"),
        F.unix_micros(parse_event_time(wire_time(F.col("ts")))).alias("back"),
    ).collect()
    by_us = {r.us: r for r in rows}
    assert by_us[micros[0]].wire == "2024-03-04T00:00:01"
    assert by_us[micros[1]].wire == "2024-03-04T00:00:01.250000"
    assert by_us[micros[2]].wire == "2024-03-04T00:00:01.000001"
    assert by_us[micros[3]].wire == "1969-12-31T23:59:59.999999"
    assert all(r.back == r.us for r in rows if r.us is not None)
    assert by_us[None].wire is None


def test_report_time_cuts_fraction(spark):
    df = spark.createDataFrame([(_us(2024, 3, 4, 1, 2, 3) + 999999,), (None,)], "us long")
    rows = df.select(report_time(F.timestamp_micros("us")).alias("t")).collect()
    assert sorted(r.t for r in rows) == ["2024-03-04 01:02:03", "N/A"]


def test_alert_and_status_message_text(spark):
    df = spark.createDataFrame(
        [("G1", 85, 73), ("G2", 78, 68), (None, 82, None)], "id string, t int, h int"
    )
    rows = df.select(
        alert_message(F.col("id"), F.col("t"), TEMPERATURE).alias("tm"),
        alert_message(F.col("id"), F.col("h"), HUMIDITY).alias("hm"),
        status_message(F.col("id"), F.col("t"), F.col("h"), F.lit("Aman")).alias("sm"),
    ).collect()
    assert rows[0].tm == "Gudang G1: Suhu 85°C"
    assert rows[0].hm == "Gudang G1: Kelembaban 73%"
    assert rows[1].sm == "Gudang G2:\n  - Suhu: 78°C\n  - Kelembaban: 68%\n  - Status: Aman"
    assert rows[2].tm == "Gudang None: Suhu 82°C"
    assert rows[2].sm == "Gudang None:\n  - Suhu: 82°C\n  - Kelembaban: None%\n  - Status: Aman"
