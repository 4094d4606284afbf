"""Sinks: exactly-once micro-batch output and record publishing."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


class BatchSink:
    """``foreachBatch`` writer that appends each micro-batch once.

    Every row gets ``batch_id`` (the micro-batch that wrote it) and
    ``emitted_at`` (wall-clock time of the write).  Rows land in
    ``<path>/batch_id=<id>/``, written with dynamic partition overwrite:

    - a replayed micro-batch (after a crash between write and commit)
      replaces its own earlier folder instead of adding a second copy;
    - an empty micro-batch creates no partition, so it writes nothing;
    - executors write the rows; nothing is collected to the driver.
    """

    def __init__(self, path: str, fmt: str = "parquet"):
        self.path = path
        self.fmt = fmt

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn(
            "emitted_at", F.current_timestamp()
        )
        (
            stamped.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .format(self.fmt)
            .save(self.path)
        )


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table with its partition columns; one that nothing was written to yet is empty."""
    try:
        return spark.read.schema(schema).format(fmt).option("basePath", path).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_sink(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read what a ``BatchSink`` wrote; ``schema`` lists the data columns.

    ``batch_id`` and ``emitted_at`` are appended.  A sink that has not
    written anything yet reads as an empty DataFrame.
    """
    stamps = [T.StructField("emitted_at", T.TimestampType()), T.StructField("batch_id", T.LongType())]
    rows = read_table(spark, path, T.StructType([*schema.fields, *stamps]), fmt)
    return rows.select(*schema.fieldNames(), "batch_id", "emitted_at")


def publish(records: DataFrame, target: str, kafka_servers: str | None = None) -> None:
    """Write publish-ready records (``topic``, ``key``, ``value``).

    With ``kafka_servers`` the records go to the broker, each to the topic in
    its ``topic`` column.  Otherwise ``target`` is a folder and each topic
    gets its own ``topic=<name>`` subfolder of Parquet records.
    """
    if kafka_servers:
        records.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
        return
    records.write.mode("append").partitionBy("topic").parquet(target)


def publish_stream(
    records: DataFrame,
    target: str,
    checkpoint: str,
    kafka_servers: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Continuously publish a stream of records (``topic``, ``key``, ``value``).

    To Kafka when ``kafka_servers`` is given (each record to the topic in its
    ``topic`` column), otherwise to Parquet files under ``target`` with one
    ``topic=<name>`` folder per topic.  The checkpoint makes the file output
    exactly once; Kafka delivery is at least once, as Kafka's sink is.
    """
    writer = records.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if trigger:
        writer = writer.trigger(**trigger)
    if kafka_servers:
        return writer.format("kafka").option("kafka.bootstrap.servers", kafka_servers).start()
    return writer.format("parquet").partitionBy("topic").start(target)
