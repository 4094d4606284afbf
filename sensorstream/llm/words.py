"""Hashes of words and word shingles, computed on whole Arrow columns.

Texts arrive in Arrow batches.  Words are found and hashed with numpy over the
UTF-8 bytes of a batch, in blocks of bounded size, so a text of any length needs
little memory beyond eight bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; a block grows only to hold one longer word.
BLOCK_BYTES = 1 << 20

# Odd constants from the SplitMix64 generator and the golden ratio.
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_GOLDEN = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def seeds(count: int, start: int = 1) -> np.ndarray:
    """A fixed series of 64-bit random numbers."""
    with np.errstate(over="ignore"):
        return mix(np.arange(start, start + count, dtype=np.uint64) * np.uint64(_GOLDEN))


def _bytes_where(test) -> np.ndarray:
    return np.array([test(b) for b in range(256)])


# Words between blanks: anything but a space and \t \n \v \f \r.
BLANK_SEPARATED = _bytes_where(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Words of letters and digits: every byte of a non-ASCII character counts as a letter.
LETTERS_AND_DIGITS = _bytes_where(lambda b: b >= 0x80 or chr(b).isalnum())

# One random number per byte value, the same for A-Z as for a-z.
_BYTE_CODES = seeds(256)
_BYTE_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]

_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def _power_series(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers["base"]) < length:
        for name, factor in (("base", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
            series = np.full(length, factor, np.uint64)
            series[0] = 1
            _powers[name] = np.cumprod(series, dtype=np.uint64)
    return _powers["base"], _powers["inverse"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text in them; null texts are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = BLANK_SEPARATED) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z read as a-z, in order, and where each text's words begin.

    The second array has one entry more than there are texts: text ``i`` owns
    the hashes from entry ``i`` up to entry ``i + 1``.
    """
    data, borders = text_bytes(texts)
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    at = 0
    while at < len(data):
        end = block_end(data, borders, word_bytes, at)
        block = data[at:end]
        inside = word_bytes[block]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = borders[np.searchsorted(borders, at, "right") : np.searchsorted(borders, end, "left")] - at
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        base, inverse = _power_series(len(block))
        sums = np.cumsum(_BYTE_CODES[block] * base[: len(block)], dtype=np.uint64)
        before = np.where(first > 0, sums[first - 1], np.uint64(0))
        hashes.append(mix((sums[last] - before) * inverse[first]))
        places.append(first + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), borders)


def block_end(data: np.ndarray, borders: np.ndarray, word_bytes: np.ndarray, at: int, size: int = BLOCK_BYTES) -> int:
    """End of the block from ``at``: ``size`` bytes, moved on to where no word (or text) is cut."""
    end = at + size
    while end < len(data):
        stop = min(len(data), end + BLOCK_BYTES)
        gaps = np.flatnonzero(~word_bytes[data[end:stop]])
        border = borders[np.searchsorted(borders, end)]
        if len(gaps) or border < stop:
            return int(min(border, end + gaps[0] if len(gaps) else border))
        end = stop
    return len(data)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of the runs of ``width`` words of one text, in ascending order.

    A text of fewer words has one shingle, all of its words; a text without words has none.
    """
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    for k, factor in enumerate(seeds(width, 1000) | np.uint64(1)):
        total += words[k : k + count] * factor
    return np.unique(mix(total))


def kept(shared, make):
    """What ``make`` builds from the broadcast ``files``, built once and kept by the worker from task to task.

    Broadcast only plain data: a worker unpacks it once, and what is added to its dictionary stays there.
    """
    held = shared.value
    if "made" not in held:
        held["made"] = make(*held["files"])
    return held["made"]


def by_text(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut Arrow batches into parts of at most ``size`` bytes of text, or one text, each."""
    for batch in batches:
        texts = batch.column(column)
        _, borders = text_bytes(texts)
        start = 0
        while start < len(texts):
            stop = int(np.searchsorted(borders, borders[start] + size, "right"))
            stop = min(max(stop, start + 1), len(texts))
            part = batch.slice(start, stop - start)
            yield part, part.column(column)
            start = stop
