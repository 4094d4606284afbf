"""Operator-facing outputs: messages and report rows, as columns.

Each batch's rows are rendered on the executors and written by a sink;
nothing is collected to the driver for printing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorstream.functions.messages import alert_message, status_label, status_message
from sensorstream.functions.timestamps import report_time
from sensorstream.operators.classify import status_code
from sensorstream.specs import HUMIDITY, SHORT_LABELS, TEMPERATURE, SensorSpec, StatusLabels


def alert_messages(alerts: DataFrame, spec: SensorSpec) -> DataFrame:
    """Alerts -> ``warehouse_id, <measurement>, event_time, message``."""
    return alerts.select(
        "warehouse_id",
        spec.column,
        "event_time",
        alert_message(F.col("warehouse_id"), F.col(spec.column), spec).alias("message"),
    )


def status_messages(
    statuses: DataFrame,
    temperature_spec: SensorSpec = TEMPERATURE,
    humidity_spec: SensorSpec = HUMIDITY,
) -> DataFrame:
    """Classified pairs -> ``warehouse_id, temperature, humidity, event_time, message``."""
    t, h = temperature_spec.column, humidity_spec.column
    return statuses.select(
        "warehouse_id",
        t,
        h,
        "event_time",
        status_message(
            F.col("warehouse_id"), F.col(t), F.col(h), F.col("status"), temperature_spec, humidity_spec
        ).alias("message"),
    )


def alert_report(
    temperature_alerts: DataFrame,
    humidity_alerts: DataFrame,
    temperature_spec: SensorSpec = TEMPERATURE,
    humidity_spec: SensorSpec = HUMIDITY,
) -> DataFrame:
    """Both sensors' alerts as ``sensor, warehouse_id, value, event_time_text``.

    ``event_time_text`` is the event time to the second (fraction cut off)
    or ``N/A`` when it is unknown.
    """

    def rows(alerts: DataFrame, spec: SensorSpec) -> DataFrame:
        return alerts.select(
            F.lit(spec.name).alias("sensor"),
            "warehouse_id",
            F.col(spec.column).cast("int").alias("value"),
            report_time(F.col("event_time")).alias("event_time_text"),
        )

    return rows(temperature_alerts, temperature_spec).unionByName(rows(humidity_alerts, humidity_spec))


def status_report(
    pairs: DataFrame,
    labels: StatusLabels = SHORT_LABELS,
    temperature_spec: SensorSpec = TEMPERATURE,
    humidity_spec: SensorSpec = HUMIDITY,
) -> DataFrame:
    """Joined pairs -> ``warehouse_id, temperature, humidity, status`` (short labels)."""
    t, h = temperature_spec.column, humidity_spec.column
    code = status_code(F.col(t), F.col(h), temperature_spec, humidity_spec)
    return pairs.select("warehouse_id", t, h, status_label(code, labels).alias("status"))


def status_counts(
    statuses: DataFrame,
    bucket: str = "1 hour",
) -> DataFrame:
    """Per warehouse and event-time bucket, how many pairs had each status.

    Output: ``warehouse_id, window_start, pairs, critical, high_temperature,
    high_humidity, safe, critical_share``.  Partial aggregation runs before
    the shuffle, so a busy warehouse sends one row per bucket and task.
    """
    window = F.window("event_time", bucket)
    code = F.col("status_code")
    return (
        statuses.groupBy("warehouse_id", window.start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count(F.when(code == "critical", 1)).alias("critical"),
            F.count(F.when(code == "high_temperature", 1)).alias("high_temperature"),
            F.count(F.when(code == "high_humidity", 1)).alias("high_humidity"),
            F.count(F.when(code == "safe", 1)).alias("safe"),
        )
        .withColumn("critical_share", F.col("critical") / F.col("pairs"))
    )


def daily_summary(
    readings: DataFrame,
    statuses: DataFrame,
    thresholds: dict[str, int],
    silence: DataFrame | None = None,
) -> DataFrame:
    """Per warehouse and UTC day of event time: readings, alerts and critical pairs.

    ``readings``: ``sensor, warehouse_id, value, event_time`` for every
    sensor; ``statuses``: classified pairs.  Readings without an id or time
    are left out.  Output: ``warehouse_id, day``, then for each sensor
    ``<sensor>_readings`` and ``<sensor>_alerts``, then ``critical_pairs``;
    with ``silence`` (``silent_minutes_by_day`` output) also
    ``<sensor>_silent_minutes``, and days that were silent throughout
    appear with zero readings.
    Both inputs aggregate partially before their shuffle; the two small
    aggregates are joined on (warehouse, day).
    """
    dated = readings.where(F.col("warehouse_id").isNotNull() & F.col("event_time").isNotNull()).withColumn(
        "day", F.to_date("event_time")
    )
    counts = []
    for name, limit in thresholds.items():
        own = F.col("sensor") == name
        counts.append(F.count(F.when(own, 1)).alias(f"{name}_readings"))
        counts.append(F.count(F.when(own & (F.col("value") > F.lit(limit)), 1)).alias(f"{name}_alerts"))
    per_day = dated.groupBy("warehouse_id", "day").agg(*counts)
    critical = (
        statuses.where(F.col("status_code") == "critical")
        .groupBy("warehouse_id", F.to_date("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("critical_pairs"))
    )
    summary = per_day.join(critical, ["warehouse_id", "day"], "left").withColumn(
        "critical_pairs", F.coalesce(F.col("critical_pairs"), F.lit(0).cast("bigint"))
    )
    if silence is None:
        return summary
    quiet = silence.groupBy("warehouse_id", "day").agg(
        *[F.sum(F.when(F.col("sensor") == name, F.col("silent_minutes"))).alias(f"{name}_silent_minutes")
          for name in thresholds]
    )
    joined = summary.join(quiet, ["warehouse_id", "day"], "full")
    zero_counts = {c: 0 for c in summary.columns if c not in ("warehouse_id", "day")}
    zero_minutes = {f"{name}_silent_minutes": 0.0 for name in thresholds}
    return joined.fillna({**zero_counts, **zero_minutes})
