"""Runs of the streaming jobs over landed topic tables.

Each function reads the topic tables of a data folder as streams, runs one
job until everything that has landed is read, stops it, and returns the
sink's contents as a batch DataFrame.  The jobs are the ones that the live
monitor runs, on the same triggers; ``available_now`` reads without waiting
for them.

Extra keyword arguments are file source options.  Without them everything that has
landed is one micro-batch.  ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` bounds each
micro-batch of a backlog, so the status join's state holds one micro-batch and its band
at a time; readings that are late between micro-batches then lose their pairs, which
``status_backfill`` adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorstream import operators as ops
from sensorstream.functions.messages import status_message
from sensorstream.operators.climate import FAULT_CODES
from sensorstream.plans.batch import TOPIC_TABLES, combined_status
from sensorstream.session import new_run_folder, use_utc
from sensorstream.sources.sinks import BatchSink, read_sink
from sensorstream.sources.topics import ENVELOPE_SCHEMA, TopicSource, read_topic
from sensorstream.specs import HUMIDITY, TEMPERATURE, MonitorSpec, SensorSpec
from sensorstream.streaming.alert_topic import ALERT_TOPIC, read_alert_topic, start_alert_topic
from sensorstream.streaming.history import ReadingHistory, start_history
from sensorstream.streaming.jobs import (
    SESSION_SETTINGS,
    SINGLE_RUN_SETTINGS,
    ahead_stream,
    alert_stream,
    pair_stream,
    silence_stream,
    start_job,
    status_stream,
    trigger_options,
)
from sensorstream.streaming.monitor import (
    PAIR_SINK_SCHEMA,
    STATUS_SINK_SCHEMA,
    Monitor,
    alert_sink_schema,
    start_monitor,
)

AHEAD_SINK_SCHEMA = T.StructType(
    [
        T.StructField("sensor", T.StringType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("temperature", T.IntegerType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
)

SILENCE_SINK_SCHEMA = T.StructType(
    [
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("last_heard", T.TimestampType()),
    ]
)

# Micro-batch number of status rows that were added after the stream; its own start at 0.
BACKFILL_BATCH = -1


def landed_source(data_dir: str, spec: SensorSpec, **options: str) -> TopicSource:
    """The landed dump of one sensor's topic in a data folder, as a topic source."""
    return TopicSource.landed_table(data_dir, TOPIC_TABLES[spec.name], **options)


def _join_settings(root: str | None) -> dict[str, str] | None:
    """Settings of a join that keeps its checkpoint under ``root``; without one, no later call can resume it."""
    return None if root else SINGLE_RUN_SETTINGS


def _finish(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def topic_source(
    spark: SparkSession,
    data_dir: str,
    sensors: tuple[SensorSpec, ...] = (TEMPERATURE, HUMIDITY),
    **options: str,
) -> DataFrame:
    """Every record of the chosen topics, read as a stream to its end.

    Records pass through unchanged (envelope columns and types) into a
    Parquet file sink, whose commit log makes each record land once.
    """
    run = new_run_folder(spark, "topic-source")
    streams = [read_topic(spark, landed_source(data_dir, spec, **options)) for spec in sensors]
    records = streams[0]
    for other in streams[1:]:
        records = records.unionByName(other)
    query = (
        records.writeStream.format("parquet")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{run}/output")
    )
    _finish(query)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{run}/output")


def _run_job(
    spark: SparkSession,
    name: str,
    rows: DataFrame,
    schema: T.StructType,
    interval_s: float,
    checkpoint_root: str | None,
    output_root: str | None,
    available_now: bool,
    **state,
) -> DataFrame:
    """Run (or resume) one job until its input is read, and return its sink's rows."""
    run = new_run_folder(spark, name)
    output = f"{output_root or run}/{name}"
    trigger = trigger_options(interval_s, available_now)
    query = start_job(rows, output, f"{checkpoint_root or run + '/checkpoints'}/{name}", trigger, **state)
    if not available_now:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    _finish(query)
    return read_sink(spark, output, schema)


def temperature_alert_stream(
    spark: SparkSession,
    data_dir: str,
    checkpoint_root: str | None = None,
    output_root: str | None = None,
    interval_s: float = 5.0,
    available_now: bool = False,
    **options: str,
) -> DataFrame:
    """Temperature alert messages, stamped with batch id and write time.

    A call on the same roots as an earlier one resumes it and adds only what
    has landed since; without roots each call starts anew.
    """
    use_utc(spark)
    rows = alert_stream(read_topic(spark, landed_source(data_dir, TEMPERATURE, **options)), TEMPERATURE)
    schema = alert_sink_schema(TEMPERATURE.column)
    return _run_job(spark, "temperature_alert", rows, schema, interval_s, checkpoint_root, output_root, available_now)


def humidity_alert_stream(
    spark: SparkSession,
    data_dir: str,
    checkpoint_root: str | None = None,
    output_root: str | None = None,
    interval_s: float = 6.0,
    available_now: bool = False,
    **options: str,
) -> DataFrame:
    """Humidity alert messages, stamped with batch id and write time; resumes like the temperature job."""
    use_utc(spark)
    rows = alert_stream(read_topic(spark, landed_source(data_dir, HUMIDITY, **options)), HUMIDITY)
    schema = alert_sink_schema(HUMIDITY.column)
    return _run_job(spark, "humidity_alert", rows, schema, interval_s, checkpoint_root, output_root, available_now)


def combined_status_stream(
    spark: SparkSession,
    data_dir: str,
    spec: MonitorSpec = MonitorSpec(),
    checkpoint_root: str | None = None,
    output_root: str | None = None,
    interval_s: float = 8.0,
    available_now: bool = False,
    **options: str,
) -> DataFrame:
    """Labelled pairs from the watermarked stream join, with status messages; resumes like the alert jobs."""
    use_utc(spark)
    temperature, humidity = _both_topics(spark, data_dir, spec, options)
    rows = status_stream(temperature, humidity, spec, spec.labels)
    return _run_job(
        spark, "combined_status", rows, STATUS_SINK_SCHEMA, interval_s, checkpoint_root, output_root, available_now,
        stateful=True, state_partitions=spec.state_partitions, settings=_join_settings(checkpoint_root),
    )


def interval_join_stream(
    spark: SparkSession, data_dir: str, spec: MonitorSpec = MonitorSpec(), **options: str
) -> DataFrame:
    """Pairs from the watermarked stream-stream interval join."""
    use_utc(spark)
    rows = pair_stream(*_both_topics(spark, data_dir, spec, options), spec)
    pairs = _run_job(
        spark, "interval_join", rows, PAIR_SINK_SCHEMA, 0, None, None, True,
        stateful=True, state_partitions=spec.state_partitions, settings=_join_settings(None),
    )
    return pairs.select(*PAIR_SINK_SCHEMA.fieldNames())


def _both_topics(spark: SparkSession, data_dir: str, spec: MonitorSpec, options: dict) -> list[DataFrame]:
    return [read_topic(spark, landed_source(data_dir, sensor, **options)) for sensor in (spec.temperature, spec.humidity)]


def _drained(monitor: Monitor, available_now: bool) -> Monitor:
    """Wait until the queries of a monitor have read their input, and stop them."""
    if not available_now:
        try:
            for query in monitor.queries.values():
                query.processAllAvailable()
        finally:
            monitor.stop()
    monitor.wait()
    return monitor


def reading_history(spark: SparkSession, data_dir: str, root: str | None = None, **options: str) -> DataFrame:
    """Every reading of both topics once, loaded into a lasting history.

    A call with the ``root`` of an earlier one adds what has landed since.  The records
    set aside are in ``ReadingHistory(spark, root).quarantine()``.
    """
    return _loaded(spark, data_dir, root, options).readings()


def quarantine_repair(spark: SparkSession, data_dir: str, root: str | None = None, **options: str) -> DataFrame:
    """What became of each record that the reading history had set aside.

    Loads the history as ``reading_history`` does, then reads the records set aside a
    second time and adds those whose meaning is certain to the history, each once.
    """
    history = _loaded(spark, data_dir, root, options)
    history.repair()
    return history.repairs()


def climate_history(
    spark: SparkSession, data_dir: str, root: str | None = None, fault_codes: tuple[int, ...] = FAULT_CODES, **options: str
) -> DataFrame:
    """Lowest, mean and highest temperature and humidity of each warehouse and hour.

    Loads the reading history as ``reading_history`` does; only hours with new readings
    get new aggregates.
    """
    return _loaded(spark, data_dir, root, options, fault_codes).climate()


def _loaded(
    spark: SparkSession, data_dir: str, root: str | None, options: dict, fault_codes: tuple[int, ...] = FAULT_CODES
) -> ReadingHistory:
    history = ReadingHistory(spark, root or new_run_folder(spark, "history"), fault_codes)
    sources = [landed_source(data_dir, sensor, **options) for sensor in (TEMPERATURE, HUMIDITY)]
    _finish(start_history(spark, *sources, history, trigger_options(available_now=True)))
    return history


def alert_topic(
    spark: SparkSession,
    data_dir: str,
    spec: MonitorSpec = MonitorSpec(),
    topic: str = ALERT_TOPIC,
    run_root: str | None = None,
    available_now: bool = False,
    **options: str,
) -> DataFrame:
    """Alerts and critical statuses as published to the alert topic; resumes on the same ``run_root``."""
    run = run_root or new_run_folder(spark, "alert-topic")
    sources = [landed_source(data_dir, sensor, **options) for sensor in (spec.temperature, spec.humidity)]
    _drained(
        start_alert_topic(
            spark, *sources, f"{run}/checkpoints", f"{run}/outbox", topic=topic, spec=spec, available_now=available_now,
            settings=_join_settings(run_root),
        ),
        available_now,
    )
    return read_alert_topic(spark, f"{run}/outbox")


def guarded_status_stream(
    spark: SparkSession,
    data_dir: str,
    spec: MonitorSpec = MonitorSpec(max_ahead_s=60.0),
    run_root: str | None = None,
    **options: str,
) -> DataFrame:
    """Labelled pairs, and the readings that were set aside because their clocks run ahead.

    ``output`` is ``status`` or ``clock_ahead``.  Both are jobs of their own; a call on the
    same ``run_root`` as an earlier one resumes them.
    """
    use_utc(spark)
    run = run_root or new_run_folder(spark, "guarded-status")
    jobs = {
        "status": (status_stream(*_both_topics(spark, data_dir, spec, options), spec, spec.labels), STATUS_SINK_SCHEMA),
        "clock_ahead": (ahead_stream(*_both_topics(spark, data_dir, spec, options), spec), AHEAD_SINK_SCHEMA),
    }
    parts = []
    for name, (rows, schema) in jobs.items():
        table = _run_job(
            spark, name, rows, schema, 0, f"{run}/checkpoints", f"{run}/output", True,
            stateful=name == "status", state_partitions=spec.state_partitions, settings=_join_settings(run_root),
        )
        parts.append(table.drop("message", "batch_id", "emitted_at").withColumn("output", F.lit(name)))
    columns = ("sensor", "warehouse_id", "temperature", "humidity", "event_time", "ingest_time", "status_code", "status")
    return parts[0].unionByName(parts[1], allowMissingColumns=True).select("output", *columns)


def silence_alarm_stream(
    spark: SparkSession,
    data_dir: str,
    min_gap_s: float = 300.0,
    checkpoint_root: str | None = None,
    output_root: str | None = None,
    **options: str,
) -> DataFrame:
    """An alarm for each time that a sensor of a warehouse fell silent; resumes like the alert jobs."""
    use_utc(spark)
    rows = silence_stream(*_both_topics(spark, data_dir, MonitorSpec(), options), min_gap_s)
    alarms = _run_job(
        spark, "silence_alarm", rows, SILENCE_SINK_SCHEMA, 0, checkpoint_root, output_root, True,
        stateful=True, settings=SESSION_SETTINGS,
    )
    return alarms.select(*SILENCE_SINK_SCHEMA.fieldNames())


def status_backfill(spark: SparkSession, data_dir: str, status_table: str, spec: MonitorSpec = MonitorSpec()) -> DataFrame:
    """Add the pairs that the status stream lost to late readings to the table that it wrote.

    ``status_table`` is the sink folder of ``combined_status_stream``.  Added rows form a
    partition of their own, which a later run replaces as a whole: a run repeated on the
    same topics, also after a crash, changes nothing.

    Returns the completed table; ``added_by`` is ``stream`` or ``backfill``.
    """
    columns = [name for name in STATUS_SINK_SCHEMA.fieldNames() if name != "message"]
    stored = read_sink(spark, status_table, STATUS_SINK_SCHEMA).where(F.col("batch_id") != BACKFILL_BATCH)
    lost = ops.missing_rows(combined_status(spark, data_dir, spec.join).select(*columns), stored)
    message = status_message(*(F.col(name) for name in ("warehouse_id", "temperature", "humidity", "status")))
    BatchSink(status_table)(lost.withColumn("message", message), BACKFILL_BATCH)
    added_by = F.when(F.col("batch_id") == BACKFILL_BATCH, "backfill").otherwise("stream")
    return read_sink(spark, status_table, STATUS_SINK_SCHEMA).select(*columns, added_by.alias("added_by"))


def run_monitor_to_end(
    spark: SparkSession,
    temperature_source: TopicSource,
    humidity_source: TopicSource,
    run_root: str,
    spec: MonitorSpec = MonitorSpec(),
    settings: dict[str, str] | None = None,
) -> Monitor:
    """Run (or resume) the monitor on ``run_root`` until its sources are drained."""
    monitor = start_monitor(
        spark,
        temperature_source,
        humidity_source,
        checkpoint_root=f"{run_root}/checkpoints",
        output_root=f"{run_root}/output",
        spec=spec,
        available_now=True,
        settings=settings,
    )
    monitor.wait()
    return monitor


def warehouse_monitor(
    spark: SparkSession, data_dir: str, spec: MonitorSpec = MonitorSpec(), **options: str
) -> DataFrame:
    """All three monitor outputs after a catch-up run over the landed topics."""
    run = new_run_folder(spark, "warehouse-monitor")
    monitor = run_monitor_to_end(
        spark,
        landed_source(data_dir, spec.temperature, **options),
        landed_source(data_dir, spec.humidity, **options),
        run,
        spec,
        _join_settings(None),
    )
    return monitor.read()


def monitor_restart(
    spark: SparkSession, data_dir: str, spec: MonitorSpec = MonitorSpec(), run_root: str | None = None, **options: str
) -> DataFrame:
    """Stop the running monitor once each query has written a micro-batch, then resume it to the end of its input."""
    run = run_root or new_run_folder(spark, "monitor-restart")
    sources = [landed_source(data_dir, sensor, **options) for sensor in (spec.temperature, spec.humidity)]
    settings = _join_settings(run_root)
    monitor = start_monitor(spark, *sources, f"{run}/checkpoints", f"{run}/output", spec, settings=settings)
    try:
        while not all(progress["batches"] for progress in monitor.progress().values()):
            if monitor.wait(timeout_s=0.5):
                break
    finally:
        monitor.stop()
    return run_monitor_to_end(spark, *sources, run, spec, settings).read()


__all__ = [
    "alert_topic",
    "climate_history",
    "combined_status_stream",
    "guarded_status_stream",
    "humidity_alert_stream",
    "interval_join_stream",
    "landed_source",
    "monitor_restart",
    "quarantine_repair",
    "reading_history",
    "run_monitor_to_end",
    "silence_alarm_stream",
    "status_backfill",
    "temperature_alert_stream",
    "topic_source",
    "warehouse_monitor",
]
