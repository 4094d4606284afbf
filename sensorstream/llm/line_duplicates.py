"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Equal lines share a 64-bit hash.  Different lines are similar if the Jaccard
similarity of their sets of character shingles reaches a threshold.  One-permutation
MinHash signatures put likely pairs into common band buckets, the pairs are
confirmed on their full shingle sets, and a distributed union-find joins them into
groups.  The first line of each group in order of document id and position stays.

The shingle set of a line is also folded into a parity bitmap.  Two such bitmaps never
differ in more bits than the sets differ in shingles, so a pair that differs in more
than its sizes allow at the threshold is ruled out for certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstream.llm.buckets import between_groups, shared_buckets
from sensorstream.llm.components import connected_components
from sensorstream.llm.words import by_text, mix, seeds
from sensorstream.session import materialize

# Short enough that one changed character leaves a line of 50 characters similar.
SHINGLE_CHARS = 5
# A pair at 80 % similarity shares no band with a probability of 0.8 %, one at 90 % of 1 in 180,000.
# With six rows in a band, unlike lines of one language rarely meet.
BANDS, BAND_ROWS = 16, 6
SAMPLES = BANDS * BAND_ROWS
# Bits of a line's parity bitmap, as a power of two.
PARITY_BITS = 8

_EMPTY = np.uint32(0xFFFFFFFF)
_FACTORS = seeds(SHINGLE_CHARS, 7_000) | np.uint64(1)


def drop_repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Keep one line of every group of equal or similar lines of a corpus.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Lines
    end at line feeds.  Blank lines shape a text and always stay.  Lines are
    similar if they share at least ``percent`` % of the distinct runs of five
    characters that either has; a shorter line is one run.

    Returns a row per row of ``documents``: ``doc_id``, ``text`` without the
    dropped lines, ``n_lines`` and ``n_dropped``.  Null texts stay null and have
    no lines.  Rows with a null id stay as they are and drop no other lines.
    Rows that repeat an id count as one document: equal lines at equal positions
    are one line.
    """
    documents = documents.select("doc_id", "text")
    lines = documents.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    lines = lines.where(~F.col("line").rlike(r"^\s*$")).withColumn("line_id", F.xxhash64("line"))
    groups = _similar_groups(lines, percent)

    places = materialize(lines.select("doc_id", "position", "line_id"), "lines")
    places = places.join(groups, places.line_id == groups.node, "left")
    places = places.select("doc_id", "position", "line_id", F.coalesce("component", "line_id").alias("group_id"))
    place = F.struct("doc_id", "position", "line_id")
    repeated = places.groupBy("group_id").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    repeated = materialize(repeated.select("group_id", "first"), "lines")
    dropped = materialize(places, "lines").join(repeated, "group_id").where(place != F.col("first"))
    dropped = dropped.groupBy("doc_id").agg(F.collect_set(F.struct("position", "line_id")).alias("dropped"))

    texts = documents.join(materialize(dropped, "lines"), "doc_id", "left").withColumn("lines", F.split("text", "\n"))
    stays = lambda line, at: ~F.array_contains("dropped", F.struct(at.alias("position"), F.xxhash64(line).alias("line_id")))
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.filter("lines", stays))
    n_lines = F.coalesce(F.size("lines"), F.lit(0))
    return texts.withColumn("kept", kept).select(
        "doc_id",
        F.array_join("kept", "\n").alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(n_lines - F.size("kept")).cast("long").alias("n_dropped"),
    )


def _similar_groups(lines: DataFrame, percent: int) -> DataFrame:
    """The groups, as ``node, component``, of different lines that similarity joins."""
    lines = lines.select("line_id", "line").distinct().mapInArrow(_sign, "node long, line string, size long, bands array<long>, parity array<long>")
    lines = materialize(lines, "lines")
    members = shared_buckets(lines.select("node", F.explode("bands").alias("band")))
    wanted = materialize(members.select("node").distinct(), "lines")
    texts = materialize(lines.drop("bands").join(wanted, "node", "left_semi"), "lines")

    pivots = members.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    first = materialize(_confirmed(pivots, texts, percent), "pairs")
    rest = materialize(_between_groups(members, connected_components(first), lines.drop("line"), percent), "pairs")
    return connected_components(first.unionByName(materialize(_confirmed(rest, texts, percent), "pairs")))


def _between_groups(members: DataFrame, groups: DataFrame, bands: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket, are not yet in one group and can be similar by size and parity of their sets.

    A pair may share many buckets and is taken from the first of them.
    """
    placed = materialize(between_groups(members, groups).join(bands, "node"), "buckets")
    left, right = (placed.select("band", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "group_id", "size", "bands", "parity"))) for side in "ab")
    first = F.array_intersect("bands_a", "bands_b")[0] == left.band
    pairs = left.join(right, (left.band == right.band) & (F.col("group_id_a") < F.col("group_id_b")) & _can_be_similar(percent) & first)
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def _can_be_similar(percent: int) -> Column:
    """Whether sizes and parities of two shingle sets, ``a`` and ``b``, allow that they are similar."""
    sizes = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    a, b = F.col("parity_a"), F.col("parity_b")
    differing = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range((1 << PARITY_BITS) // 64)), F.lit(0)).cast("long")
    return sizes & (differing * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose lines are similar enough on their full shingle sets."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("line", "size", "parity"))), side)
    pairs = pairs.where(_can_be_similar(percent)).select("a", "b", "line_a", "line_b")
    return pairs.mapInArrow(_confirm(percent), "a long, b long")


def _shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character shingles of each line, and where each line's shingles begin."""
    texts = lines.to_pylist()
    lengths = np.array([len(x) for x in texts], np.int64)
    # No line holds a line feed, so a short line filled up with them is like no other run.
    gap = "\n" * (SHINGLE_CHARS - 1)
    chars = np.frombuffer("".join(x + gap for x in texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    hashed = np.zeros(max(len(chars) - len(gap), 0), np.uint64)
    for k, factor in enumerate(_FACTORS):
        hashed += chars[k : k + len(hashed)] * factor
    counts = np.maximum(lengths - len(gap), np.minimum(lengths, 1))
    begin = np.concatenate([[0], np.cumsum(counts)])
    starts = np.cumsum(lengths + len(gap)) - lengths - len(gap)
    return mix(hashed[np.arange(begin[-1]) + np.repeat(starts - begin[:-1], counts)]), begin


def _sets(shingles: np.ndarray, owner: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each owner, and whose they are.

    Both are sorted as one number: the owner, then as many bits of the hash as fit.
    """
    bits = np.uint64(owners.bit_length())
    keys = np.sort(owner.astype(np.uint64) << (np.uint64(64) - bits) | shingles >> bits)
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    keys = keys[new]
    return keys << bits, (keys >> (np.uint64(64) - bits)).astype(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each line the size of its shingle set, its band keys and its parity bitmap."""
    for part, lines in by_text(batches, "line"):
        shingles, begin = _shingles(lines)
        owner = np.repeat(np.arange(len(lines)), np.diff(begin))
        bins = (shingles >> np.uint64(32)).astype(np.uint32) % np.uint32(SAMPLES)
        least = np.full(len(lines) * SAMPLES, _EMPTY, np.uint32)
        np.minimum.at(least, owner * SAMPLES + bins, shingles.astype(np.uint32))
        keys = _band_keys(_filled(least.reshape(-1, SAMPLES)))
        shingles, owner = _sets(shingles, owner, len(lines))
        bits = owner * (1 << PARITY_BITS) + (shingles >> np.uint64(64 - PARITY_BITS)).astype(np.int64)
        odd = (np.bincount(bits, minlength=len(lines) << PARITY_BITS) & 1).astype(np.uint8)
        parity = np.packbits(odd.reshape(len(lines), -1), axis=1).view(np.uint64)
        sizes = pa.array(np.bincount(owner, minlength=len(lines)), pa.int64())
        columns = {"node": part.column("line_id"), "line": part.column("line"), "size": sizes, "bands": _lists(keys), "parity": _lists(parity)}
        yield pa.RecordBatch.from_pydict(columns)


def _lists(rows: np.ndarray) -> pa.Array:
    """A matrix of 64-bit numbers as one list per row."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(rows).view(np.int64).ravel()))


def _filled(samples: np.ndarray) -> np.ndarray:
    """Fill the samples that no shingle fell on from samples chosen by a fixed random order."""
    filled = samples.copy()
    rows, places = np.nonzero(samples == _EMPTY)
    for attempt in range(1, 4 * SAMPLES):
        if not len(rows):
            break
        source = (seeds(SAMPLES, attempt * SAMPLES) % np.uint64(SAMPLES)).astype(np.int64)
        found = samples[rows, source[places]]
        filled[rows, places] = found
        rows, places = rows[found == _EMPTY], places[found == _EMPTY]
    return filled


def _band_keys(samples: np.ndarray) -> np.ndarray:
    runs = samples.reshape(len(samples), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(seeds(BANDS, 8_000), runs.shape[:2])
    for k in range(BAND_ROWS):
        keys = mix(keys ^ runs[:, :, k])
    return np.ascontiguousarray(keys)


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, lines in by_text(batches, "line_a"):
            sets = []
            for side in (lines, part.column("line_b")):
                shingles, begin = _shingles(side)
                sets.append(_sets(shingles, np.repeat(np.arange(len(lines)), np.diff(begin)), len(lines)))
            both = _sets(*(np.concatenate(columns) for columns in zip(*sets)), len(lines))
            a, b, total = (np.bincount(owner, minlength=len(lines)) for _, owner in (*sets, both))
            yield part.select(["a", "b"]).filter(pa.array((a + b - total) * 100 >= total * percent))

    return confirm
