"""From raw documents to sharded training data, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  Every stage's
output is written and read again before the next one starts, so a lost executor
costs at most part of one stage.

Ids can be null or repeated, so the stages tell rows apart by a key of their own.  The
first stage writes it once with the documents, marked in the column's metadata, and the
last one drops it.  Columns of the input stay as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstream.llm.contamination import find_passages
from sensorstream.llm.mixing import mix
from sensorstream.llm.near_duplicates import near_duplicate_groups
from sensorstream.llm.queries import SHARDS, read
from sensorstream.llm.sharding import assign_shards
from sensorstream.llm.toxicity import score_toxicity, train_toxicity
from sensorstream.session import materialize

ROW_KEY = "row_key"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    docs = _keyed(docs)
    scores = score_toxicity(_by_key(docs), train_toxicity(docs, read(spark, data_dir, "labels")))
    return _without(docs, scores.where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    docs = _keyed(docs)
    return _without(docs, near_duplicate_groups(_by_key(docs), width=5, percent=80).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    docs = _keyed(docs)
    return _without(docs, find_passages(_by_key(docs), read(spark, data_dir, "benchmark")).where("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target weight."""
    return mix(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard that each document belongs to."""
    key = _key(docs)
    return assign_shards(docs.drop(key) if key else docs, SHARDS, F.col("doc_id"))


def _key(docs: DataFrame) -> str | None:
    """The column that holds the stages' key of each row, if there is one."""
    return next((field.name for field in docs.schema if field.metadata.get(ROW_KEY)), None)


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key for each row, written so that it stays the same."""
    if _key(docs):
        return docs
    name, taken = ROW_KEY, {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    key = F.monotonically_increasing_id().alias(name, metadata={ROW_KEY: True})
    return materialize(docs.select("*", key), "documents")


def _by_key(docs: DataFrame) -> DataFrame:
    """The texts, with the key of each row in place of its id."""
    return docs.select(F.col(_key(docs)).alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row keys are not among the ids of ``dropped``."""
    key = _key(docs)
    dropped = materialize(dropped.select(F.col("doc_id").alias("dropped")), "dropped")
    return docs.join(dropped, docs[key] == dropped["dropped"], "left_anti").select(*(docs[name] for name in docs.columns))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
