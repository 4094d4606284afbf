"""The alert topic: every alert as one message that operators follow live.

Three queries publish to it, each on its own trigger and checkpoint: temperature alerts,
humidity alerts and critical warehouse statuses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorstream.session import use_utc
from sensorstream.sources.sinks import publish_stream, read_table
from sensorstream.sources.topics import TopicSource, read_topic
from sensorstream.specs import MonitorSpec
from sensorstream.streaming.jobs import alert_stream, state_settings, status_stream, trigger_options
from sensorstream.streaming.monitor import OUTPUTS, Monitor

ALERT_TOPIC = "peringatan-gudang"

RECORD_SCHEMA = T.StructType(
    [T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()), T.StructField("topic", T.StringType())]
)


def alert_records(alerts: DataFrame, topic: str) -> DataFrame:
    """Alerts with a ``message`` -> keyless records of the alert topic."""
    return alerts.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), F.col("message").cast("binary").alias("value")
    )


def start_alert_topic(
    spark: SparkSession,
    temperature_source: TopicSource,
    humidity_source: TopicSource,
    checkpoint_root: str,
    target: str | None = None,
    kafka_servers: str | None = None,
    topic: str = ALERT_TOPIC,
    spec: MonitorSpec = MonitorSpec(),
    available_now: bool = False,
    settings: dict[str, str] | None = None,
) -> Monitor:
    """Start, or resume, publishing to ``topic`` on a broker, or to folders under ``target``.

    Folders get every record once.  A broker may get the last micro-batch again after a
    crash, as Kafka's sink delivers at least once.  ``settings`` are further session settings
    for the status join.
    """
    use_utc(spark)

    def publish(name: str, alerts: DataFrame) -> StreamingQuery:
        return publish_stream(
            alert_records(alerts, topic),
            f"{target}/{name}",
            f"{checkpoint_root}/{name}",
            kafka_servers,
            trigger_options(spec.triggers_s.get(name), available_now),
        )

    def records() -> list[DataFrame]:
        return [read_topic(spark, source) for source in (temperature_source, humidity_source)]

    queries: dict[str, StreamingQuery] = {}
    try:
        for name, source, sensor in zip(OUTPUTS, records(), (spec.temperature, spec.humidity)):
            queries[name] = publish(name, alert_stream(source, sensor))
        with state_settings(spark, spec.state_partitions, **(settings or {})):
            critical = status_stream(*records(), spec, spec.labels).where("status_code = 'critical'")
            queries[OUTPUTS[2]] = publish(OUTPUTS[2], critical)
    except Exception:
        for query in queries.values():
            query.stop()
        raise
    return Monitor(spark, queries, str(target), checkpoint_root)


def read_alert_topic(spark: SparkSession, target: str) -> DataFrame:
    """What has been published to the folders under ``target``: ``topic, key, value``."""
    parts = [read_table(spark, f"{target}/{name}", RECORD_SCHEMA) for name in OUTPUTS]
    return reduce(DataFrame.unionByName, parts).select("topic", "key", "value")
