"""Command line: run the monitor, or write one batch report.

    python -m sensorstream monitor --kafka broker:9092 \\
        --checkpoints hdfs:///monitor/checkpoints --output hdfs:///monitor/output
    python -m sensorstream monitor --landed /data/landed --checkpoints ... --output ... --drain
    python -m sensorstream report combined_status --data /data/landed --out /data/reports/status
"""

from __future__ import annotations

import argparse
import sys

from sensorstream.plans import batch
from sensorstream.session import build_session
from sensorstream.sources.topics import TopicSource
from sensorstream.specs import HUMIDITY, TEMPERATURE, JoinSpec, MonitorSpec
from sensorstream.streaming.monitor import start_fresh_monitor, start_monitor

# Batch reports that can be written from the command line.
REPORTS = {
    "decode_temperature": batch.decode_temperature,
    "decode_humidity": batch.decode_humidity,
    "event_time": batch.event_time,
    "decode_failures": batch.decode_failures,
    "high_temperature": batch.high_temperature,
    "high_humidity": batch.high_humidity,
    "temperature_messages": batch.temperature_messages,
    "humidity_messages": batch.humidity_messages,
    "alert_report": batch.alert_report,
    "interval_join": batch.interval_join,
    "combined_status": batch.combined_status,
    "status_messages": batch.status_messages,
    "status_report": batch.status_report,
    "late_data": batch.late_data,
    "status_by_hour": batch.status_by_hour,
    "alert_episodes": batch.alert_episodes,
    "sensor_silence": batch.sensor_silence,
    "repeated_deliveries": batch.repeated_deliveries,
    "clock_skew": batch.clock_skew,
    "late_pairs": batch.late_pairs,
    "warehouse_daily": batch.warehouse_daily,
    "goods_exposure": batch.goods_exposure,
    "warehouse_board": batch.warehouse_board,
    "publish_readings": batch.publish_readings,
    "wire_timestamp": batch.wire_timestamp,
}


def _sources(args) -> tuple[TopicSource, TopicSource]:
    if args.kafka:
        starting = "latest" if args.fresh else args.starting
        return (
            TopicSource.kafka(args.kafka, args.temperature_topic, starting),
            TopicSource.kafka(args.kafka, args.humidity_topic, starting),
        )
    return (
        TopicSource.landed_table(args.landed, "temperature_topic"),
        TopicSource.landed_table(args.landed, "humidity_topic"),
    )


def _hot_keys(values: list[str]) -> list[tuple[str, int]]:
    keys = []
    for value in values:
        name, _, ways = value.rpartition(":")
        keys.append((name, int(ways)))
    return keys


def run_monitor(args) -> int:
    spark = build_session(master=args.master, rocksdb_state=args.rocksdb)
    temperature, humidity = _sources(args)
    if args.fresh:
        monitor = start_fresh_monitor(spark, temperature, humidity, args.checkpoints)
    else:
        spec = MonitorSpec(join=JoinSpec(hot_keys=tuple(_hot_keys(args.hot))))
        monitor = start_monitor(
            spark, temperature, humidity, args.checkpoints, args.output, spec, available_now=args.drain
        )
    try:
        monitor.wait()
    except KeyboardInterrupt:
        monitor.stop()
    return 0


def run_report(args) -> int:
    spark = build_session(master=args.master)
    REPORTS[args.name](spark, args.data).write.mode(args.mode).parquet(args.out)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sensorstream", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; default: the launcher's")
    commands = parser.add_subparsers(dest="command", required=True)

    monitor = commands.add_parser("monitor", help="run the three monitor queries")
    where = monitor.add_mutually_exclusive_group(required=True)
    where.add_argument("--kafka", help="bootstrap servers")
    where.add_argument("--landed", help="folder of landed topic tables")
    monitor.add_argument("--temperature-topic", default=TEMPERATURE.topic)
    monitor.add_argument("--humidity-topic", default=HUMIDITY.topic)
    monitor.add_argument("--starting", default="latest", choices=["latest", "earliest"])
    monitor.add_argument("--checkpoints", required=True, help="checkpoint root (shared storage)")
    monitor.add_argument("--output", help="output root (shared storage)")
    monitor.add_argument("--drain", action="store_true", help="process what is available, then stop")
    monitor.add_argument("--fresh", action="store_true", help="new checkpoint each launch, newest records")
    monitor.add_argument("--rocksdb", action="store_true", help="keep join state in RocksDB")
    monitor.add_argument(
        "--hot", action="append", default=[], metavar="WAREHOUSE:WAYS", help="split a busy warehouse's join keys"
    )
    monitor.set_defaults(run=run_monitor)

    report = commands.add_parser("report", help="write one batch report as Parquet")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--data", required=True, help="folder of landed topic tables")
    report.add_argument("--out", required=True, help="output folder")
    report.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    report.set_defaults(run=run_report)

    args = parser.parse_args(argv)
    if args.command == "monitor" and not args.fresh and not args.output:
        parser.error("--output is required unless --fresh")
    return args.run(args)


if __name__ == "__main__":
    sys.exit(main())
