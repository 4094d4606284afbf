"""Mixing of sources to target weights, by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorstream.session import materialize

# Weights of the sources in order of name, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
# Size of the mix in parts of the corpus, and how often a source may be repeated.
MIX_SHARE, MOST_REPEATS = 1.5, 2.0


def word_count(text: Column) -> Column:
    """Number of words between blanks; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Decide how many words of each source a mix takes.

    ``sizes`` has a row per document with ``source`` and ``size``.  The mix has
    ``share`` times all words.  Sources in order of their names by code point,
    null last, get parts of it in proportion to the repeating ``weights``, but no
    source more than ``most`` times its own words; what is beyond goes to the
    others by weight, until none is above.  Returns ``source, source_size,
    target``, one row per source.

    A source is full where its words per weight lie under a common level, so one
    pass over the sources in that order finds the level.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    totals = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
    fullest_last = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest_last.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest_last.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    left = budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(onward)
    # The first source that its level does not fill sets the level of all after it.
    totals = totals.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return totals.select(
        "source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(common * F.col("weight")).alias("target")
    )


def mix_plan(documents: DataFrame, seed: int = 0, **settings) -> DataFrame:
    """Say how often a mix takes each document.

    ``documents`` has ``doc_id``, ``text`` and ``source``; other columns are kept, unless
    they have the name of an added one.  Adds ``size`` (words), ``source_size``,
    ``target`` and ``copies``: the whole part of the source's repetition rate, plus one
    with a probability of its fraction, drawn from a hash of the id and ``seed``, so
    reruns agree.  Documents without words are taken like others of their source; in a
    source without words none is taken.  Rows with a null id share one draw.
    """
    kept = [name for name in documents.columns if name.lower() not in PLAN_COLUMNS]
    planned = _planned(documents.select(F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("document")), seed, settings)
    return planned.select(*(F.col("document")[name].alias(name) for name in kept), *PLAN_COLUMNS)


PLAN_COLUMNS = ("size", "source_size", "target", "copies")


def _planned(documents: DataFrame, seed: int, settings: dict) -> DataFrame:
    """The plan beside each document, whose own columns stay apart in ``document``."""
    documents = documents.withColumn("size", word_count(F.col("document")["text"]))
    targets = materialize(source_targets(documents.select(F.col("document")["source"].alias("source"), "size"), **settings), "targets")
    mixed = documents.join(targets, F.col("document")["source"].eqNullSafe(F.col("source")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.col("document")["doc_id"], F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return mixed.withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"))


def mix(documents: DataFrame, seed: int = 0, **settings) -> DataFrame:
    """The mixed corpus: every document as often as the plan takes it, with all columns it came with."""
    rows = documents.select(F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("document"))
    copies = _planned(rows, seed, settings).where("copies > 0")
    return copies.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
