"""Corpus preparation jobs over a folder of tables.

Each function takes ``(spark, data_dir)``, where the folder holds the Parquet tables
``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, and returns a
row for each row of the table it works on.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstream.llm.alignment import align_tokens
from sensorstream.llm.contamination import find_passages
from sensorstream.llm.embedding_duplicates import similar_embeddings
from sensorstream.llm.line_duplicates import drop_repeated_lines
from sensorstream.llm.mixing import mix_plan
from sensorstream.llm.near_duplicates import near_duplicate_groups
from sensorstream.llm.personal_data import KINDS, find_personal_data, span_list
from sensorstream.llm.phrases import best_phrases, mine_phrases
from sensorstream.llm.sharding import assign_shards
from sensorstream.llm.token_files import read_token_files, write_token_files
from sensorstream.llm.toxicity import score_toxicity, train_toxicity
from sensorstream.llm.url_rules import ALLOW, BLOCK, judge_urls
from sensorstream.session import new_run_folder, table_path

SHARDS = [f"shard-{number:03d}" for number in range(64)]
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
PHRASES_PER_LANGUAGE = 2_000
# One labelled document in so many is held out of training.
HELD_OUT_PART = 5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read(spark, data_dir, "documents").select("doc_id"), SHARDS, F.col("doc_id"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    found = find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every crawled page is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, data_dir, "pages"), rules)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    found = find_personal_data(read(spark, data_dir, "documents"))
    counts = [F.size(F.filter("base", _is(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list("base"), 256).alias("base_sha256"), span_list("spans").alias("spans"))


def _is(kind: str):
    return lambda span: span.kind == kind


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(HELD_OUT_PART)) == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, by a model that has not seen the held-out labels."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    scores = score_toxicity(documents, train_toxicity(documents, labels.where(~held_out(F.col("doc_id")))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical embeddings of one label."""
    return similar_embeddings(read(spark, data_dir, "embeddings"), similarity=0.93)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicate_groups(read(spark, data_dir, "documents"), width=2, percent=80)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources takes from every document."""
    planned = mix_plan(read(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand, equal or nearly so, earlier in the corpus."""
    return drop_repeated_lines(read(spark, data_dir, "documents"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, by default the one that the environment names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where the token ids of every document stand in the corpus, and their checksum, as read back from the files."""
    folder = new_run_folder(spark, "token-files")
    write_token_files(read(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json", tokenizers), end_id=1)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    files = [tokenizer_file(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(read(spark, data_dir, "documents"), *files)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words hold together most."""
    phrases = best_phrases(mine_phrases(read(spark, data_dir, "documents")), PHRASES_PER_LANGUAGE)
    return phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
