"""Token ids of a corpus in bit-packed binary files.

Every id takes as many bits as the largest id of the vocabulary needs.  A file is

    header    8 bytes of magic, then width and block length as unsigned 32-bit integers
    blocks    ``BLOCK_IDS`` ids each, packed from the lowest bit on

A block fills whole bytes, so block ``k`` begins at byte ``16 + k * width * BLOCK_IDS / 8``,
and any range of ids is read by unpacking the blocks that hold it.  The last block ends with
the last id.  An index table names the file and the place of every document.

Documents stand in ascending order of their id: the table is dealt to tasks by ranges of ids,
and each task writes one file.  A file belongs to the corpus only once the index names it, so
files left behind by lost or repeated tasks are never read.
"""

from __future__ import annotations

import struct
import uuid
from array import array
from collections.abc import Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorstream.llm.words import by_text, kept

MAGIC = b"IDBLOCKS"
HEADER = "<8sII"
HEADER_BYTES = struct.calcsize(HEADER)
BLOCK_IDS = 1 << 16
# Ids unpacked at a time, unless one document has more.
READ_IDS = 1 << 21
# Parts of words whose ids a worker remembers.
CACHED_PARTS = 500_000
# Punctuation that is encoded apart from the word before it.
PUNCTUATION = ".,;:!?*"
# Bytes of text encoded at a time.
ENCODED_BYTES = 1 << 22


def pack(ids: np.ndarray, width: int) -> np.ndarray:
    """Ids as a run of ``width`` bits each."""
    bits = np.unpackbits(np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little")


def unpack(data: np.ndarray, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes."""
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(data, count=count * width, bitorder="little").reshape(count, width)
    return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()


class Encoder:
    """Encodes text columns with a tokenizer, each different word only once.

    Words are told apart only for tokenizers that drop white space, read A-Z as a-z and keep a
    run of letters as it is and apart from the punctuation behind it; others get whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = ids("One \t two,!\n") == self._of_letters("one") + self._of_letters("two") + ids(",!") and not ids(" ")
        self._forget()

    def _of_letters(self, word: str) -> list[int]:
        """The ids of a run of letters a-z, which needs no preparation before the model."""
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def _forget(self) -> None:
        self.parts: dict[str, int] = {"": 0}
        self.pool, self.ends = array("I"), array("q", [0, 0])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has; null texts are empty."""
        texts = texts.fill_null("")
        if not self.by_word:
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return np.concatenate([np.empty(0, np.uint32), *(np.array(x, np.uint32) for x in found)]), np.array([len(x) for x in found], np.int64)
        words = pc.ascii_split_whitespace(texts)
        begin = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        number = self._numbers(coded.dictionary)[coded.indices.to_numpy()].ravel()
        pool, ends = np.array(self.pool, np.uint32), np.array(self.ends)
        counts = ends[number + 1] - ends[number]
        after = np.cumsum(counts)
        places = np.arange(counts.sum()) + np.repeat(ends[number] - after + counts, counts)
        return pool[places], np.diff(np.concatenate([[0], after])[2 * begin])

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The places of each word's two parts among the known ones, whose ids stand in ``pool`` one after the other."""
        if len(self.parts) > CACHED_PARTS:
            self._forget()
        numbers = []
        for column in self._cut(words):
            coded = column.dictionary_encode()
            parts = _strings(coded.dictionary)
            self._learn([part for part in parts if part not in self.parts])
            places = np.fromiter(map(self.parts.__getitem__, parts), np.int64, len(parts))
            numbers.append(places[coded.indices.to_numpy()])
        return np.stack(numbers, axis=1)

    def _learn(self, parts: list[str]) -> None:
        odd = [part for part in parts if not (part.isascii() and part.isalpha())]
        found = dict(zip(odd, self.tokenizer.encode_batch_fast(odd, add_special_tokens=False)))
        for part in parts:
            self.parts[part] = len(self.ends) - 1
            self.pool.extend(found[part].ids if part in found else self._of_letters(part))
            self.ends.append(len(self.pool))

    @staticmethod
    def _cut(words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The words in lower case without the punctuation behind them, and that punctuation.

        Words of other characters than ASCII letters stay as they are.
        """
        stems = pc.ascii_rtrim(words, PUNCTUATION)
        plain = pc.and_(pc.string_is_ascii(stems), pc.ascii_is_alpha(stems))
        return pc.if_else(plain, pc.ascii_lower(stems), words), pc.if_else(plain, pc.ascii_ltrim(words, ascii_letters), "")


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode all texts and write their ids, each followed by ``end_id``, to files in ``folder``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Null texts are empty.
    Rows without an id come first; rows that repeat an id follow each other.  ``folder`` must be
    new and one that all nodes reach, as a path or a URI that pyarrow can open.  Returns the
    index: ``doc_id, part, file, first, n_tokens``.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    width = max(end_id, Tokenizer.from_str(definition).get_vocab_size() - 1).bit_length()
    shared = spark.sparkContext.broadcast({"files": [definition]})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = kept(shared, Encoder), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, written, waiting = f"{part:06d}-{uuid.uuid4().hex}.ids", 0, np.empty(0, np.uint32)
        with store.open_output_stream(f"{root}/{name}") as out:
            out.write(struct.pack(HEADER, MAGIC, width, BLOCK_IDS))
            for rows, texts in by_text(batches, "text", ENCODED_BYTES):
                ids, counts = encode(texts)
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                waiting = np.concatenate([waiting, ids])
                full = len(waiting) // BLOCK_IDS * BLOCK_IDS
                out.write(pack(waiting[:full], width).tobytes())
                waiting = waiting[full:]
                first = written + np.cumsum(counts) - counts
                written += len(ids)
                same = [pa.array([value] * len(counts), kind) for value, kind in ((part, pa.int32()), (name, pa.string()))]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *same, pa.array(first), pa.array(counts)], ["doc_id", "part", "file", "first", "n_tokens"])
            out.write(pack(waiting, width).tobytes())

    order = ["doc_id", "text_hash"]
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).repartitionByRange(*order).sortWithinPartitions(*order)
    kind = documents.schema["doc_id"].dataType.simpleString()
    index = rows.mapInArrow(write, f"doc_id {kind}, part int, file string, first long, n_tokens long")
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files back: a row per document.

    Columns: ``doc_id, start`` (number of ids of all documents before it), ``n_tokens`` and ``ids``,
    the ids as little-endian unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/index")
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # a row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    rows = index.join(starts, "part").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "file", "first")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            files = batch.column("file").to_pylist()
            first, counts = batch.column("first").to_numpy(), batch.column("n_tokens").to_numpy()
            at = 0
            while at < len(files):
                to = at + 1
                while to < len(files) and files[to] == files[at] and first[to] == first[to - 1] + counts[to - 1] and first[to] + counts[to] - first[at] <= READ_IDS:
                    to += 1
                with store.open_input_file(f"{root}/{files[at]}") as file:
                    ids = read_ids(file, int(first[at]), int(first[to - 1] + counts[to - 1]))
                ends = np.concatenate([[0], np.cumsum(counts[at:to])]).astype(np.int64) * 4
                found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), to - at, [None, pa.py_buffer(ends), pa.py_buffer(ids)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(at, to - at) for i in range(3)), found], ["doc_id", "start", "n_tokens", "ids"])
                at = to

    kind = index.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids binary")


def read_ids(file, first: int, end: int) -> np.ndarray:
    """The ids from place ``first`` up to ``end`` of an open file."""
    file.seek(0)
    magic, width, block = struct.unpack(HEADER, file.read(HEADER_BYTES))
    if magic != MAGIC:
        raise ValueError("not a token file")
    start = first // block * block
    file.seek(HEADER_BYTES + start * width // 8)
    data = np.frombuffer(file.read(((end - start) * width + 7) // 8), np.uint8)
    return unpack(data, width, end - start)[first - start :]
