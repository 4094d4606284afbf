"""Phrases of a corpus that recur and hold together, by dynamic itemset counting.

A phrase can only be frequent if the phrases without its last and without its first word are.
Instead of one pass over the corpus for each length, the corpus is cut into shards that are
scanned in turn, and a longer phrase joins in as soon as both of its parts have proved frequent:

1. Where both parts of a phrase are known to be frequent, its occurrences are counted by a hash,
   once in each shard.  A phrase with ``least`` occurrences has its share of them in at least one
   shard, so a shard's counts alone show which phrases to follow.
2. From then on the phrase itself is counted, in every shard once: one full cycle.
3. Scans end when no shard is left that hasn't been seen since the last phrase was found.

Which phrases are followed is kept as a bitmap of fixed size.  Two phrases on one bit only make
a scan count more than it must; the counts themselves are exact, kept by the phrase's words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorstream.llm.words import block_end, by_text, mix, seeds, text_bytes, word_hashes
from sensorstream.session import materialize, new_run_folder

LEAST, MOST_WORDS = 30, 4
SHARDS = 3
# Size of the bitmap, as a power of two.
BITMAP_BITS = 26
# Bytes of text whose phrases are counted together.  A task needs about 50 times as much memory; Spark
# adds up the counts of its blocks before they are shuffled.
COUNTED_BYTES = 1 << 21
# A phrase is dropped for a longer one that has at least this part of its occurrences.
MOST_CONTAINED = 80
UNKNOWN_LANGUAGE = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
# Bytes within a piece, and those within a word.
_PIECE = np.array([chr(b) not in ".,;:!?\n\v\f\r" for b in range(256)])
_WORD = _PIECE & np.array([chr(b) not in " \t" for b in range(256)])
_FACTORS = seeds(2 * MOST_WORDS * MOST_WORDS, 9_000) | np.uint64(1)


def mine_phrases(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """Find the phrases of two to four words that occur at least ``least`` times in a language.

    ``documents`` has ``text`` and ``lang``; other columns are ignored.  A-Z is read as a-z.  Texts
    are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at spaces and tabs;
    phrases lie within a piece.  Null texts are empty, a null language is ``und``.

    Returns ``lang, phrase, a, l, r, n, score``: how often the phrase, its first part and its rest
    occur, the words of the language, and the score 2,000,000 a / (l + r), rounded down, for the cut
    that scores lowest.  A phrase inside a longer one that has at least 80 % of its occurrences is
    left out.
    """
    counts = materialize(_count_phrases(documents, least), "phrases")
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    phrases = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    candidates = phrases.where((F.size("words") > 1) & (F.col("count") >= least)).withColumnRenamed("count", "a")

    part = lambda first, length: F.array_join(F.slice("words", first, length), " ")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    for name, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count)), ["lang", name])
    score = F.expr("cast(cast(a as decimal(28, 0)) * 2000000 div (cast(l as decimal(28, 0)) + r) as bigint)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.where(F.size("words") > 2).withColumn("length", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
    inner = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    exact = lambda name: F.col(name).cast("decimal(28, 0)")
    contained = F.coalesce(exact("longer") * 100 >= exact("a") * MOST_CONTAINED, F.lit(False))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(~contained).join(totals, "lang")
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_phrases(phrases: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language by score, then occurrences, then words, with their ``rank``."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)


def _count_phrases(documents: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, count`` of every frequent phrase and word, and of some others.

    The phrase without words counts all words of the language.
    """
    spark, folder = documents.sparkSession, new_run_folder(documents.sparkSession, "phrase-shards")
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    texts.withColumn("shard", (F.monotonically_increasing_id() % SHARDS).cast("int")).write.partitionBy("shard").parquet(folder)
    shards = spark.read.schema("text string, lang string, shard int").parquet(folder)

    share = -(-least // SHARDS)
    followed = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    seen: list[np.ndarray | None] = [None] * SHARDS
    scans, step = [], 0
    while any(before is None or (before != followed).any() for before in seen):
        shard = step % SHARDS
        step += 1
        if seen[shard] is not None and (seen[shard] == followed).all():
            continue
        shared = spark.sparkContext.broadcast([None if bits is None else zlib.compress(bits, 1) for bits in (followed, seen[shard])])
        found = shards.where(F.col("shard") == shard).select("text", "lang").mapInArrow(_scan(shared), "id long, lang string, phrase string, count long")
        found = found.groupBy("id", "lang", "phrase").agg(F.sum("count").alias("count"))
        found = materialize(found.where((F.col("count") >= share) | F.col("phrase").isNotNull()), "phrases")
        shared.destroy()
        scans.append(found.where("phrase is not null").select("lang", "phrase", "count"))
        seen[shard] = followed
        followed = followed | _bitmap(found.where("phrase is null").select("id"))
    return reduce(DataFrame.unionByName, scans).groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _bitmap(ids: DataFrame) -> np.ndarray:
    """The bits of some phrases.  At most ``2 ** BITMAP_BITS / 64`` rows reach the driver."""
    bit = F.shiftrightunsigned("id", 64 - BITMAP_BITS)
    in_word = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(64)).cast("int"))
    words = ids.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(in_word).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return bitmap


def _is_set(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    bit = ids >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _scan(shared):
    """Count what a shard has of newly active phrases: by hash, or by words if the phrase is followed."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        followed, before = (None if bits is None else np.frombuffer(zlib.decompress(bits), np.uint64) for bits in shared.value)
        for rows, texts in by_text(batches, "text", COUNTED_BYTES):
            data, borders = text_bytes(texts)
            languages = rows.column("lang").dictionary_encode()
            at = 0
            while at < len(data):
                end = block_end(data, borders, _PIECE, at, COUNTED_BYTES)
                yield from _count(_LOWER[data[at:end]], borders - at, languages, followed, before)
                at = end

    return scan


def _count(block: np.ndarray, borders: np.ndarray, languages: pa.DictionaryArray, followed: np.ndarray, before: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    inside = _WORD[block]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = borders[(borders > 0) & (borders < len(block))]
    first[cuts], last[cuts - 1] = inside[cuts], inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(starts):
        return
    offsets = np.stack([starts, ends], axis=1).ravel().astype(np.int64)  # every second value lies between two words
    coded = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(block)).dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy()[::2]
    hashes, begin = word_hashes(words)
    of_word = np.append(hashes, np.uint64(0))[begin[:-1]]

    text = np.searchsorted(borders, starts, "right") - 1
    language = languages.indices.to_numpy()[text]
    names = languages.dictionary
    salts = seeds(1, 9_900) * np.array([zlib.crc32(name.encode()) for name in names.to_pylist()], np.uint64)
    piece = np.cumsum(~_PIECE[block])[starts] + text
    single = mix(of_word[codes] ^ salts[language])

    if before is None:
        counts = np.bincount(language, minlength=len(names))
        yield _rows(None, names, pa.array([""] * len(names)), counts)
    now = past = None  # whether the phrases one word shorter are followed, and were when this shard was last seen
    for length in range(1, MOST_WORDS + 1):
        size = len(single) - length + 1
        if size <= 0:
            return
        ids = single
        if length > 1:
            ids = mix(sum((single[k : k + size] * _FACTORS[length * MOST_WORDS + k] for k in range(length)), np.zeros(size, np.uint64)))
        whole = piece[:size] == piece[length - 1 :]
        active = whole if length == 1 else whole & now[:-1] & now[1:]
        known = np.zeros(size, bool) if before is None else whole if length == 1 else whole & past[:-1] & past[1:]
        now = whole & _is_set(followed, ids)
        past = np.zeros(size, bool) if before is None else whole & _is_set(before, ids)
        found, counts = np.unique(ids[active & ~known & ~now], return_counts=True)
        yield _rows(found, None, None, counts)
        places = np.flatnonzero(now & ~past)
        _, place, counts = np.unique(ids[places], return_index=True, return_counts=True)
        place = places[place]
        phrase = [words.take(pa.array(codes[place + k])) for k in range(length)]
        yield _rows(None, names.take(pa.array(language[place])), pc.binary_join_element_wise(*phrase, pa.scalar(" ", words.type)), counts)


def _rows(ids: np.ndarray | None, lang: pa.Array | None, phrase: pa.Array | None, counts: np.ndarray) -> pa.RecordBatch:
    size = len(counts)
    columns = [
        pa.nulls(size, pa.int64()) if ids is None else pa.array(ids.view(np.int64)),
        pa.nulls(size, pa.string()) if lang is None else lang.cast(pa.string()),
        pa.nulls(size, pa.string()) if phrase is None else phrase.cast(pa.string()),
        pa.array(counts.astype(np.int64)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["id", "lang", "phrase", "count"])
