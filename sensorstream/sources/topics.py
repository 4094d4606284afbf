"""Topic sources: a Kafka subscription or a folder of landed records."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorstream.session import table_path

# Broker envelope of one topic record, as Kafka's Spark source delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


@dataclass(frozen=True)
class TopicSource:
    """One topic to read.

    kind        ``"kafka"`` for a broker subscription, ``"files"`` for a
                folder of landed Parquet records with the envelope schema
    location    bootstrap servers (kafka) or folder path (files)
    topic       topic name (kafka) or file name glob inside the folder (files)
    starting    ``"earliest"`` or ``"latest"``; where a new query starts.
                For landed files, "latest" skips those that are there when
                the stream is defined.
    options     extra reader options, passed through unchanged
                (for example ``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``)
    """

    kind: str
    location: str
    topic: str
    starting: str = "latest"
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def kafka(servers: str, topic: str, starting: str = "latest", **options: str) -> "TopicSource":
        return TopicSource("kafka", servers, topic, starting, dict(options))

    @staticmethod
    def files(folder: str, pattern: str = "*.parquet", **options: str) -> "TopicSource":
        return TopicSource("files", folder, pattern, "earliest", dict(options))

    @staticmethod
    def landed_table(data_dir: str, table: str, **options: str) -> "TopicSource":
        """A topic dump stored as ``<data_dir>/<table>.parquet``, a file or a folder of part files.

        A stream needs a folder or a path pattern; the pattern here matches just this path.
        """
        return TopicSource("files", f"{data_dir}/{{{table}.parquet}}", "*.parquet", "earliest", dict(options))


def kafka_read_options(source: TopicSource, min_tasks: int | None = None) -> dict[str, str]:
    """Reader options for a Kafka subscription.

    Missing offsets (retention deleted them, or the topic was recreated) do
    not fail the query: ``failOnDataLoss`` is off.  ``min_tasks`` sets
    ``minPartitions`` so that a topic with few partitions is still read (and
    its JSON decoded) by at least that many tasks per micro-batch.
    """
    options = {
        "kafka.bootstrap.servers": source.location,
        "subscribe": source.topic,
        "startingOffsets": source.starting,
        "failOnDataLoss": "false",
    }
    if min_tasks:
        options["minPartitions"] = str(min_tasks)
    options.update(source.options)
    return options


def _file_read_options(source: TopicSource, streaming: bool) -> dict[str, str]:
    options = {"pathGlobFilter": source.topic}
    if streaming:
        # Files deleted between listing and reading are skipped, the landed-file
        # counterpart of tolerating lost offsets.  A batch read fails instead.
        options["ignoreMissingFiles"] = "true"
    options.update(source.options)
    return options


def _after_those_present(spark: SparkSession, source: TopicSource, records: DataFrame) -> DataFrame:
    """Only records of files newer than the newest that is there now."""
    present = spark.read.format("binaryFile").option("pathGlobFilter", source.topic).load(source.location)
    newest = present.agg(F.max("modificationTime")).first()[0]
    if newest is None:
        return records
    newer = F.col("_metadata.file_modification_time") > F.lit(newest)
    return records.where(newer).select(*ENVELOPE_COLUMNS)


def read_topic(spark: SparkSession, source: TopicSource, streaming: bool = True) -> DataFrame:
    """Read a topic as broker records with the envelope schema.

    ``streaming=True`` gives an unbounded stream; ``False`` a bounded batch
    read of what the topic holds now.
    """
    if source.kind == "kafka":
        options = kafka_read_options(source, spark.sparkContext.defaultParallelism)
        if streaming:
            df = spark.readStream.format("kafka").options(**options).load()
        else:
            options = {k: v for k, v in options.items() if k != "startingOffsets"}
            options.setdefault("startingOffsets", "earliest")
            df = spark.read.format("kafka").options(**options).load()
        return df.select(*ENVELOPE_COLUMNS)
    if source.kind == "files":
        options = _file_read_options(source, streaming)
        reader = spark.readStream if streaming else spark.read
        records = reader.schema(ENVELOPE_SCHEMA).options(**options).parquet(source.location)
        if streaming and source.starting == "latest":
            return _after_those_present(spark, source, records)
        return records
    raise ValueError(f"unknown topic source kind: {source.kind!r}")


# Session setting: number of tasks to deal a batch scan's records to before decoding.
SCAN_TASKS_SETTING = "sensorstream.scan.tasks"


def read_topic_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Batch read of a landed topic table ``<data_dir>/<table>.parquet``.

    Decoding JSON is CPU-bound and runs in as many tasks as the scan has.  A
    dump that is one large row group scans in one task; for such dumps set
    ``sensorstream.scan.tasks``, which deals the records to that many tasks
    by their position.  It is unset by default.
    """
    records = spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(data_dir, table))
    tasks = spark.conf.get(SCAN_TASKS_SETTING, None)
    return records.repartition(int(tasks), "partition", "offset") if tasks else records
