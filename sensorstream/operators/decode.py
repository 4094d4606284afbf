"""Decode topic records into typed readings.

The payload is read with a fixed schema (warehouse id as text, measurement
as a 32-bit integer, event time as text) by ``from_json``:

- a record is never dropped; anything unreadable becomes NULL;
- a value that is not one JSON object (NULL, empty, CSV, truncated JSON, a
  top-level array) gives NULL in every decoded column;
- inside an object each field stands alone: a measurement written as
  ``85.0``, ``85.5``, ``"85"`` or beyond 32 bits is NULL while the id and
  time of the same message are kept;
- field names match exactly, so a wrong-case spelling is ignored;
- the warehouse id is kept as written (no trimming, case folding or Unicode
  normalization); a JSON number id gives its digits.

All of it runs in the JVM, on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorstream.functions.timestamps import parse_event_time
from sensorstream.specs import WIRE_TIME_FIELD, WIRE_WAREHOUSE_FIELD, SensorSpec


def payload_schema(spec: SensorSpec) -> T.StructType:
    """Fixed payload schema of one sensor's messages."""
    return T.StructType(
        [
            T.StructField(WIRE_WAREHOUSE_FIELD, T.StringType()),
            T.StructField(spec.wire_field, T.IntegerType()),
            T.StructField(WIRE_TIME_FIELD, T.StringType()),
        ]
    )


_TIME_ONLY = T.StructType([T.StructField(WIRE_TIME_FIELD, T.StringType())])
# Field of the element that closes the array a value is read in.
_END = "_end"


def _payload(value: Column, schema: T.StructType) -> Column:
    """The value as an array of payloads: two elements, the second marked, if it is one JSON object.

    The parser stops at the end of the first complete value, so text after an
    object, or after a bracket that closes early, would pass unseen.  The value is
    therefore read as the first element of an array whose second element names the
    value's length: only a value that is one whole object leaves both in place.  A
    top-level array becomes an array in an array, which is no payload.
    """
    end = F.concat(F.lit(f',{{"{_END}":'), F.octet_length(value).cast("string"), F.lit("}]"))
    closed = T.StructType([*schema.fields, T.StructField(_END, T.LongType())])
    return F.from_json(F.concat(F.lit("["), value.cast("string"), end), T.ArrayType(closed), {"allowSingleQuotes": "false"})


def _parsed(records: DataFrame, schema: T.StructType, *keep) -> DataFrame:
    """Columns ``keep`` and the parsed payload ``_p``, NULL if the value is not one JSON object.

    JSON parsing is the dominant cost of every job.  Without a barrier,
    Catalyst pushes filters on decoded fields (a threshold, the join's
    not-NULL keys) below the projection that parses the payload and inlines
    the parse into each predicate, so one record is parsed once per
    predicate and again for the output.  Filters cannot move below a
    generator that produces the column they test, so parsing through a
    one-element ``explode`` keeps it to one parse per record.  That array
    always has one element (possibly NULL), so no record is dropped.
    """
    length = F.octet_length("value").cast("bigint")
    # Chosen before the ``explode``, so that filters on decoded fields don't repeat the choice.
    one = lambda read: F.when((F.size(read) == 2) & (F.get(read, F.lit(1))[_END] == length), F.get(read, F.lit(0)))
    return records.select(*keep, F.explode(F.transform(F.array(_payload(F.col("value"), schema)), one)).alias("_p"))


def decode(envelopes: DataFrame, spec: SensorSpec, keep: tuple[str, ...] = (), texts: tuple[str, ...] = ()) -> DataFrame:
    """Topic records -> ``warehouse_id, <measurement>, event_time, ingest_time``.

    ``ingest_time`` is the broker timestamp.  Envelope columns named in
    ``keep`` are carried in front of the decoded ones.  Payload fields named in
    ``texts`` come last; they are NULL unless they hold a JSON string.
    """
    schema = T.StructType([*payload_schema(spec).fields, *(T.StructField(name, T.VariantType()) for name in texts)])
    parsed = _parsed(envelopes, schema, *keep, F.col("timestamp").alias("ingest_time"))
    return parsed.select(
        *keep,
        F.col("_p").getField(WIRE_WAREHOUSE_FIELD).alias("warehouse_id"),
        F.col("_p").getField(spec.wire_field).alias(spec.column),
        parse_event_time(F.col("_p").getField(WIRE_TIME_FIELD)).alias("event_time"),
        "ingest_time",
        *(_json_string(F.col("_p").getField(name)).alias(name) for name in texts),
    )


def _json_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def event_times(envelopes: DataFrame) -> DataFrame:
    """Topic records -> ``topic, partition, offset, event_time_raw, event_time``.

    ``event_time_raw`` is the payload's time field as text (NULL when the
    value is not one JSON object, lacks the field or holds null).
    """
    parsed = _parsed(envelopes, _TIME_ONLY, "topic", "partition", "offset")
    parsed = parsed.select("topic", "partition", "offset", F.col("_p").getField(WIRE_TIME_FIELD).alias("event_time_raw"))
    return parsed.withColumn("event_time", parse_event_time(F.col("event_time_raw")))


def decode_failures(envelopes: DataFrame, spec: SensorSpec) -> DataFrame:
    """Records whose payload lacks a warehouse id, a measurement or a time.

    Output: ``topic, partition, offset, value`` (the envelope's, unchanged)
    and ``missing_id, missing_value, missing_time`` flags.  Records that
    decode fully are not output; odd but decodable values are not failures.
    """
    decoded = decode(envelopes, spec, keep=("topic", "partition", "offset", "value"))
    flagged = decoded.select(
        "topic",
        "partition",
        "offset",
        "value",
        F.col("warehouse_id").isNull().alias("missing_id"),
        F.col(spec.column).isNull().alias("missing_value"),
        F.col("event_time").isNull().alias("missing_time"),
    )
    return flagged.where(F.col("missing_id") | F.col("missing_value") | F.col("missing_time"))


def decode_topics(records: DataFrame, specs, topic: str = "topic") -> DataFrame:
    """Decode records of several sensor topics in one pass.

    Each record is decoded by the rules of the spec whose topic it carries.
    Output: ``sensor, warehouse_id, value, event_time, ingest_time``; a
    record on an unknown topic gets NULL ``sensor`` and ``value``.  The
    measurement fields of all specs are read by one ``from_json``; fields
    decode independently, so this equals decoding each topic separately.
    """
    fields = [T.StructField(WIRE_WAREHOUSE_FIELD, T.StringType())]
    fields += [T.StructField(spec.wire_field, T.IntegerType()) for spec in specs]
    fields += [T.StructField(WIRE_TIME_FIELD, T.StringType())]
    parsed = _parsed(
        records,
        T.StructType(fields),
        F.col(topic).alias("_topic"),
        F.col("timestamp").alias("ingest_time") if "timestamp" in records.columns
        else F.lit(None).cast("timestamp").alias("ingest_time"),
    )
    sensor = None
    value = None
    for spec in specs:
        on_topic = F.col("_topic") == F.lit(spec.topic)
        name = F.lit(spec.name)
        reading = F.col("_p").getField(spec.wire_field)
        sensor = F.when(on_topic, name) if sensor is None else sensor.when(on_topic, name)
        value = F.when(on_topic, reading) if value is None else value.when(on_topic, reading)
    return parsed.select(
        sensor.alias("sensor"),
        F.col("_p").getField(WIRE_WAREHOUSE_FIELD).alias("warehouse_id"),
        value.alias("value"),
        parse_event_time(F.col("_p").getField(WIRE_TIME_FIELD)).alias("event_time"),
        "ingest_time",
    )
