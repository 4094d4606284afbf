"""Batch queries over a folder of landed topic tables.

A data folder holds one Parquet table per topic dump
(``temperature_topic``, ``humidity_topic``: one row per delivered broker
record with the broker envelope) and ``probe_samples`` (typed readings
waiting to be published).  Each function here takes ``(spark, data_dir)``
and returns a lazy DataFrame over the whole tables; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstream import operators as ops
from sensorstream.functions.timestamps import wire_time
from sensorstream.operators.climate import FAULT_CODES
from sensorstream.session import materialize, new_run_folder, table_path, use_utc
from sensorstream.sources.sinks import publish
from sensorstream.sources.topics import read_topic_table
from sensorstream.specs import (
    DEFAULT_JOIN,
    HUMIDITY,
    LONG_LABELS,
    SENSORS,
    SHORT_LABELS,
    TEMPERATURE,
    JoinSpec,
    SensorSpec,
)

# Table names of the landed topic dumps and of the publish queue.
TOPIC_TABLES = {"temperature": "temperature_topic", "humidity": "humidity_topic"}
SAMPLES_TABLE = "probe_samples"


def topic_records(spark: SparkSession, data_dir: str, spec: SensorSpec) -> DataFrame:
    """All landed records of one sensor's topic, as stored."""
    return read_topic_table(spark, data_dir, TOPIC_TABLES[spec.name])


def readings(spark: SparkSession, data_dir: str, spec: SensorSpec) -> DataFrame:
    """Decoded readings of one sensor's topic."""
    use_utc(spark)
    return ops.decode(topic_records(spark, data_dir, spec), spec)


def probe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, SAMPLES_TABLE))


# -- decoding ---------------------------------------------------------------


def decode_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every temperature record decoded: id, temperature, event and broker time."""
    return readings(spark, data_dir, TEMPERATURE)


def decode_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every humidity record decoded: id, humidity, event and broker time."""
    return readings(spark, data_dir, HUMIDITY)


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payload time text and parsed event time of every record of both topics."""
    use_utc(spark)
    parts = [ops.event_times(topic_records(spark, data_dir, spec)) for spec in SENSORS]
    return parts[0].unionByName(parts[1])


def decode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of both topics that lack a decodable id, measurement or time."""
    use_utc(spark)
    parts = [ops.decode_failures(topic_records(spark, data_dir, spec), spec) for spec in SENSORS]
    return parts[0].unionByName(parts[1])


def wire_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's time rendered as the producers' wire text."""
    use_utc(spark)
    return probe_samples(spark, data_dir).select(
        "sample_id", wire_time(F.col("sampled_at")).alias("wire_time")
    )


# -- alerts -----------------------------------------------------------------


def high_temperature(spark: SparkSession, data_dir: str, threshold: int = TEMPERATURE.threshold) -> DataFrame:
    """Temperature readings strictly above the threshold (default 80 °C)."""
    spec = TEMPERATURE.with_threshold(threshold)
    return ops.exceedances(readings(spark, data_dir, spec), spec)


def high_humidity(spark: SparkSession, data_dir: str, threshold: int = HUMIDITY.threshold) -> DataFrame:
    """Humidity readings strictly above the threshold (default 70 %)."""
    spec = HUMIDITY.with_threshold(threshold)
    return ops.exceedances(readings(spark, data_dir, spec), spec)


def temperature_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each temperature alert with its one-line operator message."""
    return ops.alert_messages(high_temperature(spark, data_dir), TEMPERATURE)


def humidity_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each humidity alert with its one-line operator message."""
    return ops.alert_messages(high_humidity(spark, data_dir), HUMIDITY)


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of both sensors as report rows (event time to the second or N/A)."""
    return ops.alert_report(high_temperature(spark, data_dir), high_humidity(spark, data_dir))


# -- pairing and status -----------------------------------------------------


def interval_join(spark: SparkSession, data_dir: str, join: JoinSpec = DEFAULT_JOIN) -> DataFrame:
    """Every temperature/humidity pair of a warehouse within the tolerance."""
    return ops.interval_join(
        readings(spark, data_dir, TEMPERATURE), readings(spark, data_dir, HUMIDITY), join
    )


def combined_status(spark: SparkSession, data_dir: str, join: JoinSpec = DEFAULT_JOIN) -> DataFrame:
    """Every pair labelled critical, high_temperature, high_humidity or safe."""
    return ops.classify(interval_join(spark, data_dir, join), LONG_LABELS)


def status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled pair with its four-line operator message."""
    return ops.status_messages(combined_status(spark, data_dir))


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair as a report row with the short status label."""
    return ops.status_report(interval_join(spark, data_dir), SHORT_LABELS)


# -- publishing -------------------------------------------------------------


def encoded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued samples encoded as keyless JSON records for their sensor topic."""
    use_utc(spark)
    return ops.encode_readings(probe_samples(spark, data_dir))


def publish_readings(spark: SparkSession, data_dir: str, outbox: str | None = None) -> DataFrame:
    """Publish the queued samples to a folder per topic under ``outbox``.

    Returns the records in the outbox, by default a new folder under the
    session's shared root.
    """
    outbox = outbox or new_run_folder(spark, "outbox")
    records = encoded_readings(spark, data_dir)
    publish(records, outbox)
    return spark.read.schema(records.schema).parquet(outbox).select(*records.columns)


def publish_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples published and decoded again: sensor, id, value, event time.

    Equals the samples' own (sensor, warehouse_id, value, sampled_at) as a
    multiset; any difference is an encoding or decoding fault.
    """
    records = encoded_readings(spark, data_dir)
    decoded = ops.decode_topics(records, SENSORS)
    return decoded.select("sensor", "warehouse_id", "value", "event_time")


def late_data(
    spark: SparkSession,
    data_dir: str,
    join: JoinSpec = DEFAULT_JOIN,
    trigger_s: float = 8.0,
    cutoff_lag: int = 1,
) -> DataFrame:
    """Readings the status stream's watermarks drop as late.

    Replays broker arrival order at the status stream's trigger interval
    (default 8 s) and reports each reading whose event time is at or before
    the late-input cutoff of its micro-batch.  With the default
    ``cutoff_lag=1`` that is Spark's own rule (the watermark of the
    micro-batch before), so the report names exactly the readings a live run
    drops; ``cutoff_lag=0`` uses the watermark in force and lists every
    reading that may be dropped.
    """
    return ops.late_readings(
        readings(spark, data_dir, TEMPERATURE),
        readings(spark, data_dir, HUMIDITY),
        join,
        trigger_s,
        cutoff_lag=cutoff_lag,
    )


# -- operations reports -----------------------------------------------------


def status_by_hour(spark: SparkSession, data_dir: str, join: JoinSpec = DEFAULT_JOIN) -> DataFrame:
    """Hourly per-warehouse counts of each status among matched pairs."""
    return ops.status_counts(combined_status(spark, data_dir, join), "1 hour")


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads landed more than once on either topic: retries and replays."""
    parts = [ops.repeated_deliveries(topic_records(spark, data_dir, spec)) for spec in SENSORS]
    return parts[0].unionByName(parts[1])


def sensor_silence(spark: SparkSession, data_dir: str, min_gap_s: float = 300.0) -> DataFrame:
    """Gaps of more than ``min_gap_s`` (default 5 minutes) in each warehouse's feeds."""
    use_utc(spark)
    parts = [
        readings(spark, data_dir, spec).select(F.lit(spec.name).alias("sensor"), "warehouse_id", "event_time")
        for spec in SENSORS
    ]
    return ops.silent_gaps(parts[0].unionByName(parts[1]), min_gap_s)


def alert_episodes(spark: SparkSession, data_dir: str, max_gap_s: float = 60.0) -> DataFrame:
    """Runs of consecutive alerting readings per warehouse and sensor."""
    use_utc(spark)
    parts = [
        readings(spark, data_dir, spec).select(
            F.lit(spec.name).alias("sensor"), "warehouse_id", F.col(spec.column).alias("value"), "event_time"
        )
        for spec in SENSORS
    ]
    thresholds = {spec.name: spec.threshold for spec in SENSORS}
    return ops.alert_runs(parts[0].unionByName(parts[1]), thresholds, max_gap_s)


def clock_skew(spark: SparkSession, data_dir: str, max_ahead_s: float = 60.0) -> DataFrame:
    """Readings of both topics whose event time is ahead of their broker time by over a minute."""
    use_utc(spark)
    parts = [
        readings(spark, data_dir, spec).select(
            F.lit(spec.name).alias("sensor"),
            "warehouse_id",
            F.col(spec.column).alias("value"),
            "event_time",
            "ingest_time",
        )
        for spec in SENSORS
    ]
    return ops.clocks_ahead(parts[0].unionByName(parts[1]), max_ahead_s)


def _both_sensors(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Decoded readings of both topics: ``sensor, warehouse_id, value, event_time`` and the columns ``more``."""
    use_utc(spark)
    parts = [
        readings(spark, data_dir, spec).select(
            F.lit(spec.name).alias("sensor"), "warehouse_id", F.col(spec.column).alias("value"), "event_time", *more
        )
        for spec in SENSORS
    ]
    return parts[0].unionByName(parts[1])


def goods_exposure(spark: SparkSession, data_dir: str, max_age_s: float = 10.0) -> DataFrame:
    """Per warehouse and day, how long its goods were in critical, hot, humid and safe conditions."""
    return ops.goods_exposure(_both_sensors(spark, data_dir), max_age_s)


def warehouse_board(spark: SparkSession, data_dir: str, join: JoinSpec = DEFAULT_JOIN) -> DataFrame:
    """The present state of every warehouse: latest matched readings, their status, last broker time."""
    return ops.warehouse_board(_both_sensors(spark, data_dir, "ingest_time"), join.tolerance_s)


def probe_comparison(spark: SparkSession, data_dir: str, fault_codes: tuple[int, ...] = FAULT_CODES) -> DataFrame:
    """How each probe's mean compares with that of the other probes in its warehouse."""
    use_utc(spark)
    parts = []
    for spec in SENSORS:
        records = topic_records(spark, data_dir, spec).withColumn("payload", F.col("value"))
        named = ops.decode(records, spec, ("payload",), ("probe",)).where("probe is not null")
        parts.append(named.select(F.lit(spec.name).alias("sensor"), "warehouse_id", "probe", F.col(spec.column).alias("value"), "event_time", "payload"))
    columns = ("sensor", "warehouse_id", "probe", "value", "event_time")
    # Records with the same payload are one reading, delivered again.
    once = parts[0].unionByName(parts[1]).select(*columns, F.unhex(F.sha2("payload", 256)).alias("digest")).distinct()
    return ops.compare_probes(once.select(*columns), fault_codes)


def late_pairs(
    spark: SparkSession,
    data_dir: str,
    join: JoinSpec = DEFAULT_JOIN,
    trigger_s: float = 8.0,
    cutoff_lag: int = 1,
) -> DataFrame:
    """Per warehouse and hour, matched pairs and how many the status stream loses to lateness."""
    flagged = ops.flag_late(
        readings(spark, data_dir, TEMPERATURE), readings(spark, data_dir, HUMIDITY), join, trigger_s,
        cutoff_lag=cutoff_lag,
    )
    return ops.lost_pairs(flagged, join)


def warehouse_daily(spark: SparkSession, data_dir: str, join: JoinSpec = DEFAULT_JOIN) -> DataFrame:
    """Per warehouse and day: readings, alerts and silent minutes of each sensor, and critical pairs.

    The decoded readings feed three aggregations (counts, silence, pairs),
    so they are written once and read three times instead of parsing the
    payloads three times.
    """
    use_utc(spark)
    parts = [
        readings(spark, data_dir, spec).select(
            F.lit(spec.name).alias("sensor"), "warehouse_id", F.col(spec.column).alias("value"), "event_time"
        )
        for spec in SENSORS
    ]
    both = materialize(parts[0].unionByName(parts[1]), "warehouse-daily-readings")
    thresholds = {spec.name: spec.threshold for spec in SENSORS}

    def side(spec: SensorSpec) -> DataFrame:
        return both.where(F.col("sensor") == spec.name).select(
            "warehouse_id", F.col("value").alias(spec.column), "event_time"
        )

    statuses = ops.classify(ops.interval_join(side(TEMPERATURE), side(HUMIDITY), join), LONG_LABELS)
    silence = ops.silent_minutes_by_day(ops.silent_gaps(both.drop("value")))
    return ops.daily_summary(both, statuses, thresholds, silence)
