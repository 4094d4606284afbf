"""Threshold alerts: stateless filters over decoded readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorstream.specs import SensorSpec


def exceedances(readings: DataFrame, spec: SensorSpec) -> DataFrame:
    """Readings whose measurement is strictly above the spec's threshold.

    A NULL measurement never alerts; the id and time do not matter, so a
    reading with a NULL or odd id or a NULL time still alerts.  There is no
    deduplication and no lateness rule: every delivered record counts.
    """
    return readings.where(F.col(spec.column) > F.lit(spec.threshold))
