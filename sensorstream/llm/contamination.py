"""Benchmark passages in a corpus, found through a positional inverted index.

1. The corpus is read once into postings: where each term that any test item uses
   occurs.  Postings are written as a table without being moved between tasks.
2. Every test item is cut into windows of consecutive words.  The postings tell
   which three terms of a window are rarest.  Their lists, each shifted by the
   term's offset in the window, are intersected per document.
3. Where all of them agree on a start, the document's words are compared with the
   whole window: an exact phrase.  Where that fails, or two of them only come close,
   the window is a proximity match, so one replaced word does not hide it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorstream.session import materialize

WINDOW_WORDS = 10
# How many words the rarest terms may stray from their places in a proximity match.
NEAR_WORDS = 3

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII characters other than digits and lower-case letters part words.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, A-Z read as a-z; null for a null text."""
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.array_remove(F.split(lowered, _GAPS), "")


def find_passages(documents: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, near: int = NEAR_WORDS) -> DataFrame:
    """Find test items in documents.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  A window is ``width`` consecutive words of
    an item; an item of fewer words is one window, an item without words has none.

    Returns a row per row of ``documents``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside any occurrence of a window), ``items`` (ids of the items with
    occurring windows) and ``n_near`` (windows that only have proximity matches).
    Null texts have no words.  Rows with a null document id get counts of words
    but no hits.  Rows that repeat an id are searched one by one for occurring
    windows, but share their proximity matches.
    """
    windows = materialize(_windows(items, width), "windows")
    terms = windows.select(F.explode("words").alias("term")).distinct()
    index = build_index(documents, terms)
    matches = _matches(index, *_probes(windows, index), near)
    matches = matches.join(windows, "window_id").groupBy("doc_id").agg(
        F.collect_list(F.when(F.size("starts") > 0, F.struct("starts", "words", "item_ids"))).alias("candidates"),
        F.count_if(F.size("starts") == 0).alias("n_near"),
    )
    matches = materialize(matches, "matches")

    # Texts are joined before they are cut into words, which take twice the space.
    texts = documents.select("doc_id", "text").join(matches, "doc_id", "left").withColumn("words", words(F.col("text")))
    found = F.transform("candidates", lambda c: F.struct(_confirmed(c).alias("starts"), F.size(c.words).alias("width"), c.item_ids.alias("item_ids")))
    texts = texts.withColumn("compared", found).withColumn("found", F.filter("compared", lambda c: F.size(c.starts) > 0))
    n_near = F.col("n_near") + F.size("compared") - F.size("found")
    covered = F.flatten(F.transform("found", lambda c: F.flatten(F.transform(c.starts, lambda s: F.sequence(s, s + c.width - 1)))))
    return texts.select(
        "doc_id",
        F.coalesce(F.when(F.col("words").isNotNull(), F.size("words")), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(F.when(F.col("found").isNotNull(), F.size(F.array_distinct(covered))), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_distinct(F.flatten(F.transform("found", lambda c: c.item_ids))), F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.when(F.col("words").isNotNull(), n_near), F.lit(0)).alias("n_near"),
    )


def build_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``term, doc_id, position`` of every occurrence of ``terms`` in the corpus."""
    places = documents.where("doc_id is not null").select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "term"))
    return materialize(places.join(terms, "term"), "postings")


def _windows(items: DataFrame, width: int) -> DataFrame:
    """Distinct windows, as ``window_id, words, item_ids``."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = items.select("item_id", "words", F.explode(starts).alias("start"))
    windows = windows.groupBy(F.slice("words", F.col("start"), F.lit(width)).alias("words"))
    return windows.agg(F.collect_set("item_id").alias("item_ids")).withColumn("window_id", F.sha2(F.array_join("words", " "), 256))


def _probes(windows: DataFrame, index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The three rarest terms of the windows, and how the windows lie around them.

    Returns ``probe_id, rank, term, shift`` and ``probe_id, window``.  Windows in
    which the same rarest terms stand equally far apart share a probe: ``shift`` is
    the term's distance from the rarest, and ``window`` holds the id of a window and
    the rarest term's offset in it.  A window gets no probe if fewer than two of its
    rarest terms are in any document.  The term of a window of one word counts twice.

    The terms are a table of their own, small enough that Spark can send it to the
    postings instead of sorting all postings by term.
    """
    frequencies = index.groupBy("term").agg(F.count("*").alias("frequency"))
    places = windows.select("window_id", F.posexplode("words").alias("offset", "term")).join(frequencies, "term", "left")
    place = F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "term", "offset")
    places = places.groupBy("window_id").agg(F.slice(F.sort_array(F.collect_list(place)), 1, 3).alias("terms"))
    places = places.withColumn("terms", F.when(F.size("terms") == 1, F.array_repeat(F.col("terms")[0], 2)).otherwise(F.col("terms")))
    places = places.where(F.size(F.filter("terms", lambda t: t.frequency > 0)) >= 2)
    offset = F.col("terms")[0].offset
    sides = F.transform("terms", lambda t: F.struct(t.term.alias("term"), (t.offset - offset).alias("shift")))
    probes = places.groupBy(sides.alias("sides")).agg(F.collect_list(F.struct("window_id", offset.alias("offset"))).alias("windows"))
    probes = materialize(probes.select(F.xxhash64("sides").alias("probe_id"), "sides", "windows"), "probes")
    sides = probes.select("probe_id", F.posexplode("sides").alias("rank", "side"))
    sides = materialize(sides.select("probe_id", "rank", "side.term", "side.shift"), "terms")
    return sides, probes.select("probe_id", F.explode("windows").alias("window"))


def _matches(index: DataFrame, probes: DataFrame, windows: DataFrame, near: int) -> DataFrame:
    """Documents and windows whose rarest terms meet.

    Returns ``doc_id, window_id, starts``: the starts on which the shifted lists
    agree, none where two of them only come within ``near`` words of each other.
    """
    shifted = index.join(probes, "term")
    # A place and its list are one number, so that a document's few places for a probe are shuffled as one short array.
    coded = (F.col("position") - F.col("shift")) * 4 + F.col("rank")
    lists = shifted.select("doc_id", "probe_id", coded.alias("coded")).groupBy("doc_id", "probe_id").agg(F.collect_set("coded").alias("coded"))
    of_list = lambda k: F.transform(F.filter("coded", lambda c: c.bitwiseAND(F.lit(3)) == k), lambda c: F.shiftright(c, 2))
    lists = lists.where("size(coded) > 1").select("doc_id", "probe_id", *(of_list(k).alias(f"places_{k}") for k in range(3)))
    lists = lists.where(sum((F.size(f"places_{k}") > 0).cast("int") for k in range(3)) >= 2)
    agreed = F.array_intersect("places_0", "places_1")
    lists = lists.withColumn("places", F.when(F.size("places_2") > 0, F.array_intersect(agreed, "places_2")).otherwise(agreed))
    # In order of place, lists that come close have neighbours from different lists that are close.
    marked = [F.transform(f"places_{k}", lambda s: F.struct(s.alias("place"), F.lit(k).alias("list"))) for k in range(3)]
    lists = lists.withColumn("merged", F.when(F.size("places") == 0, F.array_sort(F.concat(*marked))))
    gaps = F.zip_with("merged", F.slice("merged", 2, 1 << 30), lambda a, b: (a.list != b.list) & (b.place - a.place <= near))
    close = F.coalesce(F.exists(gaps, lambda g: g), F.lit(False))
    met = lists.where((F.size("places") > 0) | close).select("doc_id", "probe_id", "places")
    met = met.join(windows, "probe_id")
    starts = F.transform("places", lambda s: s - F.col("window.offset"))
    return met.groupBy("doc_id", "window.window_id").agg(F.array_distinct(F.flatten(F.collect_list(starts))).alias("starts"))


def _confirmed(candidate: Column) -> Column:
    """The starts at which the document's words are the window's."""
    width = F.size(candidate.words)
    return F.filter(candidate.starts, lambda s: (s >= 0) & (F.slice(F.col("words"), F.greatest(s, F.lit(0)) + 1, width) == candidate.words))
