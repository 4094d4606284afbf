"""Streaming jobs: alert streams, the pair stream and the status stream.

Each ``*_stream`` function turns topic records (a streaming DataFrame with
the broker envelope) into the rows one job outputs; ``start_job`` attaches
the exactly-once micro-batch sink, a checkpoint and a trigger.

- Alert streams are stateless: decode, filter, render.  No watermark, so
  late and repeated records always alert.
- The pair stream is a stream-stream inner join.  Both inputs carry an
  event-time watermark; the join condition keeps plain lower and upper time
  bounds, so Spark evicts join state once the watermark passes a reading's
  band, and drops input readings that arrive at or before the watermark.
  The time bucket key of ``interval_join`` also bounds the rows each probe
  scans in state.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorstream import operators as ops
from sensorstream.functions.messages import status_message
from sensorstream.session import STATE_SETTINGS, session_settings
from sensorstream.sources.sinks import BatchSink
from sensorstream.specs import HUMIDITY, LONG_LABELS, TEMPERATURE, JoinSpec, MonitorSpec, SensorSpec, StatusLabels


def trigger_options(seconds: float | None = None, available_now: bool = False) -> dict:
    """``DataStreamWriter.trigger`` keywords.

    ``available_now`` processes everything available at start, in as many
    micro-batches as the source's rate limits ask for, then stops: the mode
    for catch-up runs and tests.  Otherwise a fixed processing-time interval.
    """
    if available_now:
        return {"availableNow": True}
    if seconds is None:
        return {}
    return {"processingTime": f"{seconds:g} seconds"}


# For joins whose checkpoint ends with the run.  Once the input is read, Spark would clear old readings
# from the state in a micro-batch of its own, which outputs nothing; on a checkpoint that nobody resumes
# that is lost work, as is counting the rows in state.  One store holds all of a partition's state.
SINGLE_RUN_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@contextmanager
def state_settings(spark: SparkSession, partitions: int | None = None, **more: str) -> Iterator[None]:
    """Session settings under which a stateful query is started.

    State is kept in RocksDB, off the JVM heap, and each micro-batch saves only its
    changes.  ``partitions`` sets the number of state partitions when the checkpoint
    is created, by default the session's ``spark.sql.shuffle.partitions``; a
    checkpoint that exists keeps the number it was created with.  Spark reads these
    settings from the session at start, so they are restored afterwards.
    """
    wanted = STATE_SETTINGS | more
    if partitions:
        wanted = wanted | {"spark.sql.shuffle.partitions": str(partitions)}
    with session_settings(spark, wanted):
        yield


def alert_stream(records: DataFrame, spec: SensorSpec) -> DataFrame:
    """Topic records -> ``warehouse_id, <measurement>, event_time, message`` alerts."""
    return ops.alert_messages(ops.exceedances(ops.decode(records, spec), spec), spec)


def watermarked(records: DataFrame, spec: SensorSpec, join: JoinSpec, max_ahead_s: float | None = None) -> DataFrame:
    """Decoded readings with an event-time watermark of ``join.watermark_s``.

    Readings without a warehouse id cannot pair, so they are left out before
    the watermark and do not move it; neither do readings stamped more than
    ``max_ahead_s`` after their broker time, if given.
    """
    readings = ops.decode(records, spec).where(F.col("warehouse_id").isNotNull())
    if max_ahead_s is not None:
        readings = readings.where(~F.coalesce(ops.is_ahead(max_ahead_s), F.lit(False)))
    return readings.withWatermark("event_time", f"{join.watermark_s:g} seconds")


def ahead_stream(temperature_records: DataFrame, humidity_records: DataFrame, spec: MonitorSpec) -> DataFrame:
    """Readings of both sensors whose clocks run more than ``spec.max_ahead_s`` ahead of the broker's.

    Columns: ``sensor, warehouse_id, temperature, humidity, event_time, ingest_time``;
    the other sensor's measurement is NULL.
    """
    parts = []
    for records, sensor in ((temperature_records, spec.temperature), (humidity_records, spec.humidity)):
        ahead = ops.decode(records, sensor).where(ops.is_ahead(spec.max_ahead_s))
        values = [
            (F.col(other.column) if other is sensor else F.lit(None)).cast("int").alias(other.column)
            for other in (spec.temperature, spec.humidity)
        ]
        parts.append(ahead.select(F.lit(sensor.name).alias("sensor"), "warehouse_id", *values, "event_time", "ingest_time"))
    return parts[0].unionByName(parts[1])


def pair_stream(
    temperature_records: DataFrame,
    humidity_records: DataFrame,
    spec: MonitorSpec = MonitorSpec(),
) -> DataFrame:
    """Watermarked stream-stream interval join of the two feeds."""
    return ops.interval_join(
        watermarked(temperature_records, spec.temperature, spec.join, spec.max_ahead_s),
        watermarked(humidity_records, spec.humidity, spec.join, spec.max_ahead_s),
        spec.join,
        spec.temperature,
        spec.humidity,
    )


def status_stream(
    temperature_records: DataFrame,
    humidity_records: DataFrame,
    spec: MonitorSpec = MonitorSpec(),
    labels: StatusLabels = LONG_LABELS,
) -> DataFrame:
    """Labelled pairs with their status message.

    Columns: ``warehouse_id, temperature, humidity, event_time,
    status_code, status, message``.  Readings join unfiltered, so safe
    pairs appear too.
    """
    statuses = ops.classify(
        pair_stream(temperature_records, humidity_records, spec), labels, spec.temperature, spec.humidity
    )
    t, h = spec.temperature.column, spec.humidity.column
    return statuses.select(
        "warehouse_id",
        t,
        h,
        "event_time",
        "status_code",
        "status",
        status_message(
            F.col("warehouse_id"), F.col(t), F.col(h), F.col("status"), spec.temperature, spec.humidity
        ).alias("message"),
    )


SESSION_SETTINGS = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}
# Records of one sensor may arrive this many seconds out of broker-time order.
BROKER_DELAY_S = 10


def silence_stream(temperature_records: DataFrame, humidity_records: DataFrame, min_gap_s: float = 300.0) -> DataFrame:
    """Sensors that fell silent: ``warehouse_id, sensor, last_heard``.

    A sensor is heard with every record that names its warehouse, by broker time.  A
    session of records without a gap over ``min_gap_s`` closes, and is output, once any
    record is ``min_gap_s`` and ten seconds newer than its last one (Spark keeps watermarks
    in milliseconds).  State holds one row for each sensor that is heard.  Start it with
    ``SESSION_SETTINGS``, so that a busy sensor's records are merged before the shuffle.
    """
    parts = [
        ops.decode(records, spec).select("warehouse_id", F.lit(spec.name).alias("sensor"), "ingest_time")
        for records, spec in ((temperature_records, TEMPERATURE), (humidity_records, HUMIDITY))
    ]
    # A record exactly at the end of the gap still continues the session.
    gap = f"{int(round(min_gap_s * 1_000_000))} microseconds"
    heard = parts[0].unionByName(parts[1]).where("warehouse_id is not null").withWatermark("ingest_time", f"{BROKER_DELAY_S} seconds")
    sessions = heard.groupBy("warehouse_id", "sensor", F.session_window("ingest_time", gap))
    return sessions.agg(F.max("ingest_time").alias("last_heard")).select("warehouse_id", "sensor", "last_heard")


def start_job(
    rows: DataFrame,
    sink_path: str,
    checkpoint: str,
    trigger: dict,
    name: str | None = None,
    stateful: bool = False,
    state_partitions: int | None = None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start one streaming query writing ``rows`` through a ``BatchSink``.

    The checkpoint folder records source progress, watermarks and state, so
    a restart on the same folder resumes where the last committed batch
    ended.

    ``stateful`` queries (joins, windows) start under ``state_settings``, with the
    further session ``settings`` that a query needs.
    """
    writer = (
        rows.writeStream.outputMode("append")
        .foreachBatch(BatchSink(sink_path))
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    if not stateful:
        return writer.start()
    with state_settings(rows.sparkSession, state_partitions, **(settings or {})):
        return writer.start()
