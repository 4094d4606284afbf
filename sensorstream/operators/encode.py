"""Encode typed readings as publish-ready topic records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstream.functions.timestamps import wire_time
from sensorstream.specs import SENSORS, WIRE_TIME_FIELD, WIRE_WAREHOUSE_FIELD, SensorSpec


def _case(sensor: Column, branches: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, value in branches:
        expr = F.when(sensor == name, value) if expr is None else expr.when(sensor == name, value)
    return expr


def encode_readings(
    readings: DataFrame,
    specs: Sequence[SensorSpec] = SENSORS,
    sensor: str = "sensor",
    warehouse_id: str = "warehouse_id",
    value: str = "value",
    time: str = "sampled_at",
) -> DataFrame:
    """Readings -> ``topic, key, value`` records, one per reading.

    ``topic`` is the topic of the reading's sensor spec; ``key`` is NULL
    (records are keyless); ``value`` is UTF-8 JSON with exactly the payload
    fields: warehouse id, the measurement under the sensor's wire name and
    the wire timestamp.  NULL columns are left out of the object, which
    decodes back to NULL.  A reading whose sensor has no spec gets a NULL
    topic and value.
    """
    s = F.col(sensor)
    topic = _case(s, [(spec.name, F.lit(spec.topic)) for spec in specs])
    payload = _case(
        s,
        [
            (
                spec.name,
                F.to_json(
                    F.struct(
                        F.col(warehouse_id).alias(WIRE_WAREHOUSE_FIELD),
                        F.col(value).cast("int").alias(spec.wire_field),
                        wire_time(F.col(time)).alias(WIRE_TIME_FIELD),
                    )
                ),
            )
            for spec in specs
        ],
    )
    return readings.select(
        topic.alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(payload, "UTF-8").alias("value"),
    )
