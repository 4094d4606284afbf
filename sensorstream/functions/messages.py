"""Operator-facing message text, built as columns on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorstream.specs import HUMIDITY, TEMPERATURE, SensorSpec, StatusLabels

# How a missing warehouse id or measurement is written in messages.
MISSING_TEXT = "None"


def _or_missing(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(MISSING_TEXT))


def alert_message(warehouse_id: Column, value: Column, spec: SensorSpec) -> Column:
    """One-line alert, e.g. ``Gudang GD-0001: Suhu 85°C``."""
    return F.format_string(spec.alert_format, _or_missing(warehouse_id), value)


def status_label(status_code: Column, labels: StatusLabels) -> Column:
    """Map a status code to its label text."""
    expr = None
    for code, text in labels.as_pairs():
        expr = (F.when(status_code == code, F.lit(text)) if expr is None
                else expr.when(status_code == code, F.lit(text)))
    return expr


def status_message(
    warehouse_id: Column,
    temperature: Column,
    humidity: Column,
    status: Column,
    temperature_spec: SensorSpec = TEMPERATURE,
    humidity_spec: SensorSpec = HUMIDITY,
) -> Column:
    """Four-line status message joined by single line feeds::

        Gudang <id>:
          - Suhu: <t>°C
          - Kelembaban: <h>%
          - Status: <status>
    """
    return F.concat_ws(
        "\n",
        F.format_string("Gudang %s:", _or_missing(warehouse_id)),
        F.format_string(temperature_spec.status_format, _or_missing(temperature)),
        F.format_string(humidity_spec.status_format, _or_missing(humidity)),
        F.format_string("  - Status: %s", _or_missing(status)),
    )
