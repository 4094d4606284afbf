"""Where records come from and where results go.

Topic records arrive either from a Kafka broker or as landed files that
carry the same broker envelope (one Parquet row per delivered record).  Both
give the same DataFrame schema, so every operator works on either, batch or
streaming.
"""

from sensorstream.sources.sinks import BatchSink, publish, publish_stream, read_sink
from sensorstream.sources.topics import (
    ENVELOPE_SCHEMA,
    TopicSource,
    kafka_read_options,
    read_topic,
    read_topic_table,
)

__all__ = [
    "ENVELOPE_SCHEMA",
    "BatchSink",
    "TopicSource",
    "kafka_read_options",
    "publish",
    "publish_stream",
    "read_sink",
    "read_topic",
    "read_topic_table",
]
