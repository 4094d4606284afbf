"""Column expressions: time parsing and rendering, message text.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from sensorstream.functions.messages import alert_message, status_label, status_message
from sensorstream.functions.timestamps import (
    EVENT_TIME_PATTERN,
    parse_event_time,
    report_time,
    wire_time,
)

__all__ = [
    "EVENT_TIME_PATTERN",
    "alert_message",
    "parse_event_time",
    "report_time",
    "status_label",
    "status_message",
    "wire_time",
]
