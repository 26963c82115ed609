"""Words of a text column as numpy arrays, for whole slices of an Arrow batch at a time.

Separators are ASCII bytes, so words are found on the UTF-8 bytes without decoding them. A word or a run of
words is told by a 64-bit hash of its bytes; the same word has the same hash in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

#: Bytes of words that white space separates.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of letters and digits alone; every byte of a non-ASCII character counts as a letter.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

#: Words longer than this many bytes are hashed one by one.
LONG = 64
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


@dataclass
class Words:
    """Word i is ``data[starts[i]:ends[i]]``; text t has the words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def bound_batches(spark: SparkSession, rows: int = 2_000) -> None:
    """Lets Spark send texts to Python in smaller batches than its usual 10,000 rows, of which tasks hold several at once.

    A session that has a number of its own keeps it.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(name) == "10000":
        spark.conf.set(name, str(rows))


def slices(batches: Iterator[pa.RecordBatch], limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the ``text`` column of a slice holds at most ``limit`` bytes, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (with the end of the last); a null is empty."""
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and len(offsets) else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, is_word: np.ndarray = SPACED, lower: bool = False) -> Words:
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = is_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]  # the first byte of every text that has one
    begins[edges] = inside[edges]
    stops[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, from its bytes alone."""
    if not len(words.starts):
        return np.empty(0, np.uint64)
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each byte on
    size = words.ends - words.starts
    out = mix((eight[words.starts] & _MASKS[np.minimum(size, 8)]) + size.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for done in range(8, LONG, 8):
        more = np.flatnonzero(size > done)
        if not len(more):
            break
        part = eight[words.starts[more] + done] & _MASKS[np.minimum(size[more] - done, 8)]
        out[more] = mix(out[more] * np.uint64(0x9E3779B97F4A7C15) + part)
    for i in np.flatnonzero(size > LONG):
        out[i] = xxhash.xxh3_64_intdigest(words.data[words.starts[i] : words.ends[i]].tobytes())
    return out


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the n words from each word on; the last n - 1 words have none."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
    return mix(out)


def run_starts(words: Words, n: int) -> np.ndarray:
    """True for every word, but the last n - 1, from which n words of one text follow."""
    count = max(0, len(words.starts) - n + 1)
    text = words.text_of
    return text[:count] == text[len(text) - count :]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + size - 1`` of every pair, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def without(words: Words, removed: np.ndarray) -> list[bytes]:
    """Every text without its removed words and the white space that follows them."""
    out, data, size = [], words.data, len(words.starts)
    nexts = np.append(words.starts, len(data))[1:]
    for t, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:], strict=True)):
        gone = np.flatnonzero(removed[words.first[t] : words.first[t + 1]]) + words.first[t] if size else ()
        if not len(gone):
            out.append(data[a:b].tobytes())
            continue
        keep = np.ones(b - a, np.int8)
        cut = ranges(words.starts[gone], np.minimum(nexts[gone], b) - words.starts[gone])
        keep[cut - a] = 0
        out.append(data[a:b][keep.astype(bool)].tobytes())
    return out


def lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list for each size, with the next values."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, kind))
