"""Groups of near-duplicate documents, found with MinHash bands and odd sketches.

A document's set holds the hashes of its distinct word shingles.  Two documents
are linked if the Jaccard similarity of their sets reaches a threshold, and a
group is what links reach.

1. Each text yields MinHash samples.  Runs of samples form band keys; all
   samples together are folded into an odd sketch, a bitmap in which every
   sample flips one bit.  The bits in which two sketches differ tell how many
   samples differ, most precisely where similarity is high.
2. Documents with equal sets form one class, and one of them stands for it.
3. In every bucket of equal band keys, one member is the pivot.  Each document is
   compared with the pivots that it meets most often: pairs alike by sketch are
   confirmed on their full sets and linked.
4. Buckets whose members are not all in one group by then have every pair from
   two different groups tested the same way, so large groups of copies cost few
   comparisons and no link between groups is lost.

The full set of a document is folded into a parity bitmap as well.  Two such bitmaps
never differ in more bits than the sets differ in shingles, so a pair that differs in
more than its sizes allow at the threshold is ruled out for certain.

At the default setting a pair at the threshold of 80 % shares no band with a
probability of 1 in 100,000, and the sketch test rejects it more rarely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstream.llm.buckets import between_groups, shared_buckets
from sensorstream.llm.components import connected_components
from sensorstream.llm.words import by_text, mix, seeds, shingle_hashes, word_hashes
from sensorstream.session import materialize

BANDS, BAND_ROWS = 63, 8
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 1024
# Bits of a full set's parity bitmap, as a power of two.
PARITY_BITS = 10
# How far below the threshold an estimate may lie: over four standard errors.
SKETCH_MARGIN = 0.1
# Pivots that each document is compared with before the groups are formed.
COMPARED_FIRST = 3

_FLIPS = (seeds(SAMPLES) >> np.uint64(32)).astype(np.uint32)
_FACTORS = (seeds(SAMPLES, 1_000) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Assign every document to its group of near duplicates.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Words
    are separated by blanks and A-Z is read as a-z.  Shingles have ``width``
    words; a text of fewer is one shingle.  Documents are linked if the shared
    shingles are at least ``percent`` % of all shingles of both.

    Returns a row per row of ``documents``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reached by links, its own included) and
    ``kept`` (whether that is the document itself).  Null texts and texts
    without words have no shingles and link with nothing.  Rows with a null id
    link with nothing either and are kept.  Rows that repeat an id belong to the
    same group.
    """
    documents = documents.select("doc_id", "text")
    signed = materialize(_signatures(documents, width), "signatures")
    classes = signed.where("doc_id is not null and digest is not null").groupBy("digest")
    classes = classes.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("members")).where("members > 1")
    classes = materialize(classes.select("digest", "first_id"), "classes")
    placed = signed.select("doc_id", "digest", "n_shingles").join(classes, "digest", "left")
    placed = placed.withColumn("first_id", F.coalesce("first_id", "doc_id"))

    distinct = signed.where("doc_id is not null and digest is not null").join(classes, "digest", "left")
    distinct = distinct.where("first_id is null or first_id = doc_id")
    members = shared_buckets(distinct.select(F.col("doc_id").alias("node"), F.explode("bands").alias("band")))
    candidates = members.select(F.col("node").alias("doc_id")).distinct()
    sketches = distinct.select("doc_id", "n_shingles", "parity", "sketch", F.transform("bands", lambda band: F.hash(band)).alias("marks"))
    sketches = materialize(sketches.join(candidates, "doc_id", "left_semi"), "sketches")
    sets = materialize(_sets(documents.join(candidates, "doc_id", "left_semi"), width), "shingles")

    first = materialize(_confirmed(_likeliest(members, sketches, percent), sets, percent), "pairs")
    groups = connected_components(first)
    rest = materialize(_confirmed(_between_groups(members, groups, sketches, percent), sets, percent), "pairs")
    groups = connected_components(first.unionByName(rest))

    grouped = placed.join(groups, placed.first_id == groups.node, "left")
    component = F.coalesce("component", "first_id")
    return grouped.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def _signatures(documents: DataFrame, width: int) -> DataFrame:
    """Per document the size and digest of its shingle set, its band keys and its odd sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in by_text(batches, "text"):
            words, begin = word_hashes(texts)
            sizes, digests = np.zeros(len(texts), np.int64), []
            samples = np.zeros((len(texts), SAMPLES), np.uint32)
            odd = np.zeros((len(texts), 1 << PARITY_BITS), np.uint8)
            for i in range(len(texts)):
                shingles = shingle_hashes(words[begin[i] : begin[i + 1]], width)
                sizes[i] = len(shingles)
                digests.append(hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None)
                if len(shingles):
                    samples[i] = _min_hashes(shingles)
                    odd[i] = np.bincount((shingles >> np.uint64(64 - PARITY_BITS)).astype(np.int64), minlength=1 << PARITY_BITS) & 1
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(digests, pa.binary()), _lists(_band_keys(samples)), _lists(_odd_sketches(samples)), _lists(_packed(odd))],
                ["doc_id", "n_shingles", "digest", "bands", "sketch", "parity"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(sign, f"doc_id {kind}, n_shingles long, digest binary, bands array<long>, sketch array<long>, parity array<long>")


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the sampling permutations."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 4_096):
        block = short[None, start : start + 4_096]
        np.minimum(least, ((block ^ _FLIPS[:, None]) * _FACTORS[:, None]).min(axis=1), out=least)
    return least


def _band_keys(samples: np.ndarray) -> np.ndarray:
    runs = samples.reshape(len(samples), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(seeds(BANDS, 3_000), runs.shape[:2])
    for k in range(BAND_ROWS):
        keys = mix(keys ^ runs[:, :, k])
    return keys


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold the samples of each row into a bitmap: a bit is set if an odd number of samples fall on it."""
    bits = mix(samples.astype(np.uint64) ^ seeds(SAMPLES, 2_000)) % np.uint64(SKETCH_BITS)
    bits = bits.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(bits.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return _packed(odd.astype(np.uint8).reshape(len(samples), -1))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit numbers."""
    return np.packbits(bits, axis=1).view(np.uint64)


def _lists(rows: np.ndarray) -> pa.Array:
    """A matrix of 64-bit numbers as one list per row."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(rows).view(np.int64).ravel()))


def _sets(documents: DataFrame, width: int) -> DataFrame:
    """The full shingle set of each document."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in by_text(batches, "text"):
            words, begin = word_hashes(texts)
            sets = [shingle_hashes(words[a:b], width).view(np.int64) for a, b in zip(begin, begin[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(collect, f"doc_id {kind}, shingles array<long>")


def _alike(percent: int) -> Column:
    """Whether two documents, with columns ending in ``_a`` and ``_b``, may be similar enough.

    The parity bitmaps decide for certain, the sketches with the margin above.
    """
    parity = _differing("parity", (1 << PARITY_BITS) // 64).cast("long") * (100 + percent)
    sizes = F.col("n_shingles_a") + F.col("n_shingles_b")
    least = max(0.0, percent / 100 - SKETCH_MARGIN)
    most = SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - least) / SKETCH_BITS))
    return (parity <= sizes * (100 - percent)) & (_differing("sketch", SKETCH_BITS // 64) <= int(np.ceil(most)))


def _differing(name: str, words: int) -> Column:
    a, b = F.col(f"{name}_a"), F.col(f"{name}_b")
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(words)), F.lit(0))


def _likeliest(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Each document with the pivots that it shares most buckets with, if alike by sketch."""
    met = members.where("node <> pivot").groupBy(F.col("node").alias("a"), "pivot").agg(F.count("*").alias("buckets"))
    met = met.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("buckets", "pivot")), asc=False).alias("pivots"))
    pairs = met.select("a", F.explode(F.slice("pivots", 1, COMPARED_FIRST)).alias("met")).select("a", F.col("met.pivot").alias("b"))
    for side in ("a", "b"):
        pairs = _with(pairs, sketches, side, "sketch", "parity", "n_shingles")
    return pairs.where(_alike(percent)).select("a", "b")


def _between_groups(members: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs alike by sketch that share a bucket and are not yet in one group.

    A pair may share many buckets and is taken from the first of them, so no pair
    is repeated.  Buckets are told apart by 32-bit marks of their bands.
    """
    placed = between_groups(members, groups).withColumnRenamed("node", "doc_id")
    placed = materialize(placed.join(sketches, "doc_id"), "buckets")
    columns = ("sketch", "parity", "n_shingles", "marks", "group_id")
    left, right = (
        placed.select("band", F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)) for side in "ab"
    )
    first = F.array_intersect("marks_a", "marks_b")[0] == F.hash(left.band)
    return left.join(right, (left.band == right.band) & (F.col("group_id_a") < F.col("group_id_b")) & _alike(percent) & first).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    pairs = _with(_with(pairs, sets, "a", "shingles"), sets, "b", "shingles")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long")
    total = F.size("shingles_a") + F.size("shingles_b") - shared
    return pairs.where(shared * 100 >= total * percent).select("a", "b")


def _with(pairs: DataFrame, table: DataFrame, side: str, *columns: str) -> DataFrame:
    return pairs.join(table.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
