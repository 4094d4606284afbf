"""Status classification of matched temperature/humidity pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstream.functions.messages import status_label
from sensorstream.specs import HUMIDITY, LONG_LABELS, TEMPERATURE, SensorSpec, StatusLabels


def status_code(
    temperature: Column,
    humidity: Column,
    temperature_spec: SensorSpec = TEMPERATURE,
    humidity_spec: SensorSpec = HUMIDITY,
) -> Column:
    """First matching rule: critical, high_temperature, high_humidity, safe.

    Thresholds are strict, and a NULL measurement is never high (a NULL
    comparison falls through to the next rule).
    """
    hot = temperature > F.lit(temperature_spec.threshold)
    humid = humidity > F.lit(humidity_spec.threshold)
    return (
        F.when(hot & humid, F.lit("critical"))
        .when(hot, F.lit("high_temperature"))
        .when(humid, F.lit("high_humidity"))
        .otherwise(F.lit("safe"))
    )


def classify(
    pairs: DataFrame,
    labels: StatusLabels = LONG_LABELS,
    temperature_spec: SensorSpec = TEMPERATURE,
    humidity_spec: SensorSpec = HUMIDITY,
) -> DataFrame:
    """Add ``status_code`` and its ``status`` label to joined pairs."""
    coded = pairs.withColumn(
        "status_code",
        status_code(
            F.col(temperature_spec.column), F.col(humidity_spec.column), temperature_spec, humidity_spec
        ),
    )
    return coded.withColumn("status", status_label(F.col("status_code"), labels))
