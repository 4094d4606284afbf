"""Topic source options."""

from __future__ import annotations

from sensorstream.sources.topics import ENVELOPE_SCHEMA, TopicSource, kafka_read_options


def test_kafka_options_tolerate_lost_offsets():
    source = TopicSource.kafka("broker-1:9092,broker-2:9092", "sensor-suhu-gudang")
    options = kafka_read_options(source, min_tasks=16)
    assert options == {
        "kafka.bootstrap.servers": "broker-1:9092,broker-2:9092",
        "subscribe": "sensor-suhu-gudang",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": "16",
    }


def test_extra_options_pass_through():
    source = TopicSource.kafka("b:9092", "t", starting="earliest", maxOffsetsPerTrigger="1000")
    options = kafka_read_options(source)
    assert options["startingOffsets"] == "earliest"
    assert options["maxOffsetsPerTrigger"] == "1000"
    assert "minPartitions" not in options


def test_envelope_schema_matches_broker_records():
    assert [f.name for f in ENVELOPE_SCHEMA.fields] == [
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    ]


def test_landed_topic_reads_whole_table(spark, odd_dir):
    import pyarrow.parquet as pq

    from sensorstream.sources.topics import read_topic

    source = TopicSource.landed_table(odd_dir, "temperature_topic.parquet".removesuffix(".parquet"))
    df = read_topic(spark, source, streaming=False)
    assert df.count() == pq.ParquetFile(f"{odd_dir}/temperature_topic.parquet").metadata.num_rows


def test_trigger_options():
    from sensorstream.streaming.jobs import trigger_options

    assert trigger_options(5) == {"processingTime": "5 seconds"}
    assert trigger_options(0.5) == {"processingTime": "0.5 seconds"}
    assert trigger_options(8, available_now=True) == {"availableNow": True}
    assert trigger_options(None) == {}


def test_monitor_defaults():
    from sensorstream.specs import MonitorSpec

    spec = MonitorSpec()
    assert spec.triggers_s == {"temperature_alert": 5.0, "humidity_alert": 6.0, "combined_status": 8.0}
    assert (spec.join.tolerance_s, spec.join.watermark_s) == (10.0, 10.0)
    assert (spec.temperature.threshold, spec.humidity.threshold) == (80, 70)
