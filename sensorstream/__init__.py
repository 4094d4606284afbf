"""Warehouse climate monitoring on Spark.

Sensors in storage warehouses publish one JSON message per temperature or
humidity reading to two topics.  This package decodes those records, raises
threshold alerts, pairs the two feeds per warehouse within a time tolerance,
labels each pair from safe to critical, and writes the results to
checkpointed sinks, with the same operators on batch tables and on
Structured Streaming.

Subpackages:

- ``functions``: column expressions (time parsing/rendering, message text)
- ``operators``: DataFrame -> DataFrame steps (decode, alert, join, classify)
- ``sources``: topic readers and sinks
- ``plans``: whole batch queries over a folder of landed topic tables
- ``streaming``: the streaming jobs and the three-output monitor
"""

__version__ = "0.1.0"

from sensorstream.session import build_session
from sensorstream.sources.topics import TopicSource
from sensorstream.specs import HUMIDITY, TEMPERATURE, JoinSpec, MonitorSpec, SensorSpec

__all__ = [
    "HUMIDITY",
    "TEMPERATURE",
    "JoinSpec",
    "MonitorSpec",
    "SensorSpec",
    "TopicSource",
    "build_session",
]
