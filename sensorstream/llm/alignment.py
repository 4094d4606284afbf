"""How the tokens of two tokenizers line up over a corpus.

Each text, with a space in front, is encoded by a byte-level tokenizer (A) and by a piece
tokenizer (B).  Places where a token of both ends cut the tokens into groups; the two tokens
that end there are linked.

A stretch of a text gives a *fragment*: the tokens up to its first common end (open, as tokens
before the stretch may belong to that group), the closed groups behind it, and the open tokens
after its last common end.  Joining two neighbouring fragments closes the group between them,
and joins can be made in any order.  So a very long text is cut into byte ranges that different
tasks encode, and a tree of joins puts its fragments together.

Links are counted over the corpus.  The most frequent pairs, as many as a broadcast may hold,
are looked up in place; the rest are joined.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorstream.llm.words import by_text, kept, text_bytes
from sensorstream.session import materialize

# Texts of more bytes are cut into ranges of about this length.
RANGE_BYTES = 1 << 16
# Bytes of text aligned at a time.
ALIGNED_BYTES = 1 << 22
# How the byte-level vocabulary writes a space.
SPACE = "\u0120"
# Words whose alignment a worker remembers.
CACHED_WORDS = 120_000
# Fragments joined by one task of the tree.
JOINED = 16
# Pairs whose counts are broadcast.
MOST_BROADCAST = 1 << 20

_SOLID = np.array([0x21 <= b <= 0x7E for b in range(256)])
_TWO_BYTES = np.array([0xC3 <= b <= 0xDF for b in range(256)])  # characters of two bytes that aren't white space
_LETTER = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])
_PUNCTUATION = np.array([chr(b) in ".,;:!?*" for b in range(256)])


class Fragment(NamedTuple):
    """Groups of a stretch of text.  Without a common end, ``head`` is None and all tokens are in ``tail``."""

    head: tuple[str, str] | None
    groups: str
    tail: tuple[str, str]


NOTHING = Fragment(None, "", ("", ""))


def _open(x: tuple[str, str], y: tuple[str, str]) -> tuple[str, str]:
    return tuple(f"{a},{b}" if a and b else a or b for a, b in zip(x, y))


def join_fragments(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring stretches."""
    if y.head is None:
        return Fragment(x.head, x.groups, _open(x.tail, y.tail))
    between = _open(x.tail, y.head)
    if x.head is None:
        return Fragment(between, y.groups, y.tail)
    return Fragment(x.head, ";".join(filter(None, (x.groups, "|".join(between), y.groups))), y.tail)


def text_of(fragment: Fragment) -> str:
    """All groups of a whole text."""
    return "" if fragment.head is None else ";".join(filter(None, ("|".join(fragment.head), fragment.groups)))


def fragment_of(a: list[int], a_ends: list[int], b: list[int], b_ends: list[int]) -> tuple[Fragment, list[int]]:
    """The fragment of some tokens, given as ids and the bytes at which they end, and its links."""
    closed, links, done_a, done_b, at = [], [], 0, 0, 0
    for place, end in enumerate(a_ends, 1):
        while at < len(b) and b_ends[at] < end:
            at += 1
        if at < len(b) and b_ends[at] == end:
            at += 1
            closed.append((_listed(a[done_a:place]), _listed(b[done_b:at])))
            links.append(a[place - 1] << 32 | b[at - 1])
            done_a, done_b = place, at
    tail = (_listed(a[done_a:]), _listed(b[done_b:]))
    return Fragment(closed[0] if closed else None, ";".join(["|".join(group) for group in closed[1:]]), tail), links


def _listed(ids: list[int]) -> str:
    return str(ids[0]) if len(ids) == 1 else ",".join(map(str, ids))


class Aligned(NamedTuple):
    groups: str
    links: list[int]
    n_a: int
    n_b: int
    same_bytes: bool


class Aligner:
    """Aligns words, each different word only once.

    A word here is a stretch that neither tokenizer joins to its neighbours.  It begins with the
    single space in front of it, or with punctuation that follows a letter.
    """

    def __init__(self, byte_definition: str, piece_model: bytes):
        self.a = Tokenizer.from_str(byte_definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = _byte_level(self.a)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = [[len(x) for x in side] for side in (self.a_bytes, self.b_bytes)]
        # Each id as text, first as it stands inside its side of a group and then as it stands at the end.
        self.listed = [np.array([f"{i}{mark}" for mark in marks for i in range(len(sizes))], object) for marks, sizes in zip((",|", ",;"), self.sizes)]
        # A piece with a space or punctuation behind a letter would join words.
        self.by_word = not any("\u2581" in p.lstrip("\u2581") or re.search(r"[A-Za-z][.,;:!?*]", p) for p in pieces)
        self.known: dict[str, Aligned] = {}
        self.older: dict[str, Aligned] = {}

    def tokens(self, words: list[str]) -> list[tuple[list[int], list[int], bool]]:
        """Ids of both tokenizers for each word, and whether both give back its bytes."""
        # Tokenizer B puts a space in front of all that it reads, so punctuation gets a letter to follow.
        a_ids: list = [None] * len(words)
        others = []
        for place, word in enumerate(words):
            if word[:1] == " " and word.isascii() and word[1:].isalpha():
                a_ids[place] = [token.id for token in self.a.model.tokenize(SPACE + word[1:])]
            else:
                others.append(place)
        texts = [word if word[:1] == " " else " a" + word for word in words]
        for place, found in zip(others, self.a.encode_batch_fast([texts[i] for i in others], add_special_tokens=False)):
            a_ids[place] = found.ids
        tokens = []
        for word, text, a, b in zip(words, texts, a_ids, self.b.encode([text[1:] for text in texts], num_threads=1)):
            if text is not word:
                a, b = a[1:], b[1:]
            data = word.encode()
            tokens.append((a, b, b"".join([self.a_bytes[i] for i in a]) == data == b"".join([self.b_bytes[i] for i in b])))
        return tokens

    def ends(self, a: list[int], b: list[int], start: int = 0) -> list[list[int]]:
        """The bytes at which the tokens of both sides end."""
        return [list(accumulate(map(sizes.__getitem__, ids), initial=start))[1:] for sizes, ids in zip(self.sizes, (a, b))]

    def align(self, words: list[str]) -> list[Aligned]:
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        new = []
        for word in words:
            if word not in self.known:
                if word in self.older:
                    self.known[word] = self.older[word]
                else:
                    new.append(word)
        tokens = self.tokens(new)
        grouped = self.grouped([(a, b) for a, b, same in tokens if same])
        for word, (a, b, same) in zip(new, tokens):
            groups, links = next(grouped) if same else ("", [])
            self.known[word] = Aligned(groups, links, len(a), len(b), same)
        return [self.known[word] for word in words]

    def grouped(self, words: list[tuple[list[int], list[int]]]) -> Iterator[tuple[str, list[int]]]:
        """Groups and links of each word, from its ids on both sides, which stand for the same bytes.

        All words are cut at once, as if they were one text: both sides end together at the end of each word.
        """
        (a, a_ends, a_words), (b, b_ends, b_words) = (
            (ids, np.cumsum(np.array(sizes)[ids]), np.cumsum([len(word[side]) for word in words], dtype=np.int64))
            for side, sizes in enumerate(self.sizes)
            for ids in [np.fromiter(chain.from_iterable(word[side] for word in words), np.int64)]
        )
        place = np.searchsorted(b_ends, a_ends)
        a_last = b_ends[place] == a_ends
        b_last = np.zeros(len(b), bool)
        b_last[place[a_last]] = True
        # Tokens of each side up to the end of every group, and the group of each token.
        a_until, b_until = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        listed = np.empty(len(a) + len(b), object)
        listed[np.arange(len(a)) + np.concatenate([[0], b_until])[a_group]] = self.listed[0][a + a_last * len(self.sizes[0])]
        listed[np.arange(len(b)) + a_until[b_group]] = self.listed[1][b + b_last * len(self.sizes[1])]
        listed, links = listed.tolist(), (a[a_last] << 32 | b[b_last]).tolist()
        text, link = 0, 0
        for text_end, link_end in zip((a_words + b_words).tolist(), np.searchsorted(a_until, a_words, "right").tolist()):
            yield "".join(listed[text:text_end])[:-1], links[link:link_end]
            text, link = text_end, link_end


def _byte_level(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary, in which one character stands for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    byte_of = {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    words = {number: token for token, number in tokenizer.get_vocab().items()}
    return [
        token.encode() if token in special else bytes(byte_of[c] for c in token)
        for token in (words.get(i, "") for i in range(max(words) + 1))
    ]


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where words begin in the bytes of texts that have a space in front; not the starts of the texts.

    A single space between solid characters begins a word, and so does punctuation behind a letter.
    """
    spaces = np.flatnonzero(data[2:-1] == 0x20) + 2
    before, after = data[spaces - 1], data[spaces + 1]
    solid = _SOLID[before] | ((before & 0xC0 == 0x80) & _TWO_BYTES[data[spaces - 2]])
    marks = np.flatnonzero(_PUNCTUATION[data[1:]] & _LETTER[data[:-1]]) + 1
    return np.sort(np.concatenate([spaces[solid & (_SOLID[after] | _TWO_BYTES[after])], marks]))


def _words(texts: pa.Array, by_word: bool) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words, which of them stand where, and where each text's words begin.

    The texts aren't empty.
    """
    data, borders = text_bytes(texts)
    starts = np.union1d(borders, _cuts(data)) if by_word else borders
    values = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
    coded = values.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.searchsorted(starts, borders)


def _counted(links: np.ndarray, begin: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The different links of each row and how often it has them, as lists."""
    pairs, codes = np.unique(links, return_inverse=True)
    owner = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    keys, counts = np.unique(owner * max(len(pairs), 1) + codes, return_counts=True)
    ends = pa.array(np.searchsorted(keys, np.arange(len(begin)) * max(len(pairs), 1)).astype(np.int32))
    return pa.ListArray.from_arrays(ends, pa.array(pairs[keys % max(len(pairs), 1)])), pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int64)))


_RANGE = pa.struct([("piece", pa.int32()), ("low", pa.int64()), ("high", pa.int64()), ("text", pa.string())])


def _ranges(text: str, by_word: bool) -> list[dict]:
    """Byte ranges of a long text, each with the whole words that reach into it.

    ``low`` and ``high`` are the range's borders in its text.  A border never falls into a word
    longer than a range.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.concatenate([[0], _cuts(data) if by_word else [], [len(data)]]).astype(np.int64)
    borders = np.arange(RANGE_BYTES, len(data), RANGE_BYTES)
    word = np.searchsorted(starts, borders, "right")
    long = starts[word] - starts[word - 1] > RANGE_BYTES
    borders = np.unique(np.concatenate([[0], np.where(long, starts[word], borders), [len(data)]]))
    ranges = []
    for piece, (low, high) in enumerate(zip(borders, borders[1:])):
        start, end = starts[np.searchsorted(starts, low, "right") - 1], starts[np.searchsorted(starts, high)]
        ranges.append({"piece": piece, "low": low - start, "high": high - start, "text": data[start:end].tobytes().decode()})
    return ranges


def _fragment_of_range(aligner: Aligner, text: str, low: int, high: int) -> tuple[Fragment, list[int], int, int, bool]:
    """The fragment of the tokens that end behind byte ``low`` and up to ``high``, its links and numbers."""
    words, codes, _ = _words(pa.array([text]), aligner.by_word)
    aligned = aligner.align(words)
    if not all(word.same_bytes for word in aligned):
        return NOTHING, [], 0, 0, False
    sizes = np.array([len(word.encode()) for word in words])
    ends = np.cumsum(sizes[codes])
    fragment, links, n_a, n_b, inside = NOTHING, [], 0, 0, []

    def close() -> None:
        nonlocal fragment
        if inside:
            first, _, rest = ";".join(inside).partition(";")
            fragment = join_fragments(fragment, Fragment(tuple(first.split("|")), rest, ("", "")))
            inside.clear()

    for code, end in zip(codes.tolist(), ends.tolist()):
        word, start = aligned[code], end - int(sizes[code])
        if start >= low and end <= high:
            inside.append(word.groups)
            links += word.links
            n_a, n_b = n_a + word.n_a, n_b + word.n_b
            continue
        # Only the tokens of this word that end in the range are its own.
        ((a, b, _),) = aligner.tokens([words[code]])
        sides = []
        for ids, places in zip((a, b), aligner.ends(a, b, start)):
            first, last = bisect_right(places, low), bisect_right(places, high)
            sides += [ids[first:last], places[first:last]]
        part, more = fragment_of(*sides)
        close()
        fragment = join_fragments(fragment, part)
        links += more
        n_a, n_b = n_a + len(sides[0]), n_b + len(sides[2])
    close()
    return fragment, links, n_a, n_b, True


def align_tokens(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Align the tokens of both tokenizers in every text.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  The tokenizers are files.
    Returns a row per row of ``documents``: ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links,
    groups_sha256`` (digest of the groups as ``a1,a2|b1;a3|b2,b3``), ``n_best`` (links whose pair is the
    most frequent of all with the same B token, ties included) and ``count_sum`` (how often the corpus
    links each pair, summed over the links).  Null and empty texts, and those whose bytes one of the
    tokenizers does not give back, count as texts without tokens: zeros and an empty digest.
    """
    spark = documents.sparkSession
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_tokenizer, "rb") as b:
        shared = spark.sparkContext.broadcast({"files": [a.read(), b.read()]})
    numbers = "n_a long, n_b long, n_groups long, same boolean, pairs array<long>, counts array<long>"

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept(shared, Aligner)
        for rows, texts in by_text(batches, "text", ALIGNED_BYTES):
            texts = pc.binary_join_element_wise("", texts.fill_null(""), " ")
            lengths = np.diff(text_bytes(texts)[1]) - 1
            ranges = [_ranges(texts[i].as_py(), aligner.by_word) if size > RANGE_BYTES else None for i, size in enumerate(lengths)]
            short = pc.if_else(pa.array(lengths > RANGE_BYTES), " ", texts)
            words, codes, begin = _words(short, aligner.by_word)
            aligned = aligner.align(words)
            table = np.array([(x.n_a, x.n_b, len(x.links), not x.same_bytes) for x in aligned], np.int64).reshape(-1, 4)
            sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(table[codes], axis=0)])
            sums = sums[begin[1:]] - sums[begin[:-1]]
            good = (sums[:, 3] == 0) & (lengths > 0) & (lengths <= RANGE_BYTES)
            sums[~good] = 0
            groups = np.array([x.groups for x in aligned], object)
            digests = [hashlib.sha256(";".join(groups[codes[i:j]]).encode()).hexdigest() if ok else "" for i, j, ok in zip(begin, begin[1:], good)]
            codes = codes[np.repeat(good, np.diff(begin))]
            counts = table[:, 2]
            pool, first, ends = np.array([y for x in aligned for y in x.links], np.int64), np.cumsum(counts) - counts, np.cumsum(counts[codes])
            links = pool[np.arange(counts[codes].sum()) + np.repeat(first[codes] - ends + counts[codes], counts[codes])]
            pairs, often = _counted(links, np.concatenate([[0], np.cumsum(sums[:, 2])]))
            columns = [rows.column("row"), rows.column("doc_id"), *(pa.array(sums[:, k]) for k in range(3)), pa.array(good), pairs, often, pa.array(digests), pa.array(ranges, pa.list_(_RANGE))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_a", "n_b", "n_groups", "same", "pairs", "counts", "digest", "ranges"])

    def ranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept(shared, Aligner)
        for batch in batches:
            for row in batch.to_pylist():
                fragment, links, n_a, n_b, same = _fragment_of_range(aligner, row["text"], row["low"], row["high"])
                pairs, counts = np.unique(np.array(links, np.int64), return_counts=True)
                found = {"row": row["row"], "piece": row["piece"], "n_a": n_a, "n_b": n_b, "n_groups": len(links), "same": same}
                found |= {"pairs": pairs.tolist(), "counts": counts.tolist(), "fragment": list(fragment.head or []) + [fragment.groups, *fragment.tail]}
                yield pa.RecordBatch.from_pylist([found], schema=pa.schema([*((n, pa.int64()) for n in ("row", "piece", "n_a", "n_b", "n_groups")), ("same", pa.bool_()), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("fragment", pa.list_(pa.string()))]))

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    schema = f"row long, doc_id {kind}, {numbers}, digest string, ranges array<struct<piece:int,low:long,high:long,text:string>>"
    rows = materialize(texts.mapInArrow(whole, schema), "aligned")
    ranges = rows.where("ranges is not null").select("row", F.inline("ranges")).repartition("row", "piece")
    pieces = materialize(ranges.mapInArrow(ranged, f"row long, piece long, {numbers}, fragment array<string>"), "aligned")
    long = materialize(_joined(pieces), "aligned")
    pieces = pieces.join(long.where("same").select("row"), "row", "left_semi")

    linked = rows.where("ranges is null").select("row", "pairs", "counts").unionByName(pieces.select("row", "pairs", "counts"))
    scores = _scores(linked)
    columns = ["n_a", "n_b", "n_groups", "digest"]
    found = rows.join(long.select("row", *(F.col(c).alias(f"long_{c}") for c in columns)), "row", "left").join(scores, "row", "left")
    n_a, n_b, n_groups, digest = (F.coalesce(f"long_{c}", c) for c in columns)
    return found.select(
        "doc_id",
        n_a.alias("n_a"),
        n_b.alias("n_b"),
        n_groups.alias("n_groups"),
        n_groups.alias("n_links"),  # no token is empty, so one pair ends at every common end
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        digest.alias("groups_sha256"),
    )


def _joined(pieces: DataFrame) -> DataFrame:
    """Put the fragments of each long text together, ``JOINED`` at a time."""

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("piece").to_pylist()
        parts = [Fragment(tuple(x[:2]) if len(x) == 5 else None, *x[-3:-2], tuple(x[-2:])) for x in (row["fragment"] for row in rows)]
        fragment = reduce(join_fragments, parts)
        found = {name: sum(row[name] for row in rows) for name in ("n_a", "n_b", "n_groups")}
        found |= {"row": rows[0]["row"], "piece": rows[0]["piece"] // JOINED, "same": all(row["same"] for row in rows)}
        found["fragment"] = list(fragment.head or []) + [fragment.groups, *fragment.tail]
        return pa.Table.from_pylist([found], schema=pa.schema([*((n, pa.int64()) for n in ("row", "piece", "n_a", "n_b", "n_groups")), ("same", pa.bool_()), ("fragment", pa.list_(pa.string()))]))

    schema = "row long, piece long, n_a long, n_b long, n_groups long, same boolean, fragment array<string>"
    last = pieces.agg(F.max("piece")).first()[0] or 0
    parts = pieces.select("row", "piece", "n_a", "n_b", "n_groups", "same", "fragment")
    while True:
        parts = parts.groupBy("row", F.floor(F.col("piece") / JOINED)).applyInArrow(join, schema)
        last //= JOINED
        if not last:
            break
    head, groups = F.concat_ws("|", F.slice("fragment", 1, 2)), F.col("fragment")[2]
    text = F.when(groups == "", head).otherwise(F.concat_ws(";", head, groups))
    zero = lambda name: F.when(F.col("same"), F.col(name)).otherwise(0).alias(name)
    return parts.select("row", "same", *map(zero, ("n_a", "n_b", "n_groups")), F.when(F.col("same"), F.sha2(text, 256)).otherwise("").alias("digest"))


def _scores(linked: DataFrame) -> DataFrame:
    """Per row ``n_best`` and ``count_sum`` of its links.  ``linked`` has ``row, pairs, counts``."""
    spark = linked.sparkSession
    each = linked.select("row", F.inline(F.arrays_zip("pairs", "counts")))
    counts = materialize(each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("counts").alias("count")), "pairs")
    b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(b.alias("b")).agg(F.max("count").alias("most"))
    counts = materialize(counts.withColumn("b", b).join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best")), "pairs")

    # The lowest power of two that few enough pairs reach.
    sizes = counts.groupBy(F.floor(F.log2("count")).alias("power")).agg(F.count("*").alias("pairs")).collect()  # at most 64 rows
    least = min((r.power for r in sizes if sum(s.pairs for s in sizes if s.power >= r.power) <= MOST_BROADCAST), default=64)
    frequent = F.floor(F.log2("count")) >= least
    table = counts.where(frequent).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast(tuple(table.column(name).to_numpy() for name in ("pair", "count", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = shared.value
        for batch in batches:
            begin = batch.column("pairs").offsets.to_numpy()
            pairs, often = (batch.column(name).flatten().to_numpy() for name in ("pairs", "counts"))
            place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            place = place[found]
            sums = []
            for value in (best, count):
                part = np.zeros(len(pairs) + 1, np.int64)
                part[1:][found] = often[found] * value[place].astype(np.int64)
                sums.append(pa.array(np.diff(np.cumsum(part)[begin - begin[0]])))
            left = np.concatenate([[0], np.cumsum(~found)])[begin - begin[0]].astype(np.int32)
            rare = [pa.ListArray.from_arrays(pa.array(left), pa.array(x[~found])) for x in (pairs, often)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *sums, *rare], ["row", "n_best", "count_sum", "pairs", "counts"])

    scores = materialize(linked.mapInArrow(look_up, "row long, n_best long, count_sum long, pairs array<long>, counts array<long>"), "pairs")
    rare = scores.select("row", F.inline(F.arrays_zip("pairs", "counts"))).join(counts.where(~frequent), F.col("pairs") == F.col("pair"))
    rare = rare.select("row", F.when(F.col("best"), F.col("counts")).otherwise(0).alias("n_best"), (F.col("counts") * F.col("count")).alias("count_sum"))
    return scores.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
