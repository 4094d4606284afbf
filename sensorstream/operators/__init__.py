"""DataFrame -> DataFrame operators; each works on batch and streaming input."""

from sensorstream.operators.alerts import exceedances
from sensorstream.operators.backfill import missing_rows
from sensorstream.operators.classify import classify, status_code
from sensorstream.operators.decode import (
    decode,
    decode_failures,
    decode_topics,
    event_times,
    payload_schema,
)
from sensorstream.operators.encode import encode_readings
from sensorstream.operators.interval_join import interval_join
from sensorstream.operators.reports import (
    alert_messages,
    alert_report,
    daily_summary,
    status_counts,
    status_messages,
    status_report,
)

__all__ = [
    "alert_messages",
    "alert_report",
    "classify",
    "daily_summary",
    "decode",
    "decode_failures",
    "decode_topics",
    "encode_readings",
    "event_times",
    "exceedances",
    "interval_join",
    "missing_rows",
    "payload_schema",
    "status_counts",
    "status_code",
    "status_messages",
    "status_report",
]
