"""Vectorized hashing of words and byte windows over Arrow string columns.

Texts of a batch are hashed together from their UTF-8 buffer: with prefix sums of
``table[byte] * BASE ** position`` (modulo 2**64) the hash of any span is one subtraction and one
multiplication by an inverse power.  No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 17
PART_BYTES = 1 << 20


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective finalizer, so that every bit of a hash depends on all of its input."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))

#: Bytes that belong to words: all but white space; letters, with all of non-ASCII; also digits.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
LETTERS_AND_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, BASE, dtype=np.uint64)
    down = np.full(size, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``data[start:end]``; equal bytes give equal hashes."""
    size = SLICE_BYTES
    while size <= len(data):
        size *= 2
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in batches of about ``PART_BYTES``, which bounds what a worker holds
    beside its input."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * PART_BYTES / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def utf8_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of about ``SLICE_BYTES``; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield (first, data[offsets[first]: offsets[last]],
               offsets[first: last + 1] - offsets[first])
        first = last


def lower_latin(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the capitals of Western European languages (A-Z, À-Þ) lower-cased."""
    low = np.where((data >= 65) & (data <= 90), data | 32, data)
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E) & (data[accented] != 0x97)]
    low[capital] += 32
    return low


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True,
          word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, ...]:
    """(hash, row, start, end) of every word: a run of ``word_bytes`` (by default all but space and
    tab to carriage return), hashed with A-Z lower-cased if ``lower``.  A word never crosses a
    row."""
    if not len(data):
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    solid = word_bytes[data]
    before = np.empty_like(solid)
    before[0], before[1:] = False, solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before[edges] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.empty_like(solid)
    after[-1], after[:-1] = False, solid[1:]
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    row = np.searchsorted(offsets, starts, "right") - 1
    if lower:
        data = np.where((data >= 65) & (data <= 90), data | 32, data)
    return span_hashes(data, starts, ends), row, starts, ends


def shingles(word_hash: np.ndarray, row: np.ndarray, size: int, rows: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, row, first word) of every run of ``size`` words of a row, in order; a row with fewer
    words gives one shingle of all its words, a row without words none."""
    counts = np.bincount(row, minlength=rows)
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    left = counts[row] - (np.arange(len(row)) - starts[row])
    first = np.flatnonzero((left >= size) | ((counts[row] < size) & (left == counts[row])))
    width = np.minimum(counts[row[first]], size)
    h = np.zeros(len(first), dtype=np.uint64)
    for k in range(size):
        inside = k < width
        at = np.where(inside, first + k, first)
        h = np.where(inside, mixed(h * np.uint64(BASE) + word_hash[at]), h)
    return h, row[first], first


class HashSet:
    """A set of hashes that is asked about whole arrays; a table of bits answers most of them."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.sorted = np.unique(hashes)
        self.table = np.zeros(1 << 22, dtype=bool)
        self.table[self.sorted & np.uint64(len(self.table) - 1)] = True

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``hashes`` holds members, and the rank of each of them in ``sorted``."""
        maybe = np.flatnonzero(self.table[hashes & np.uint64(len(self.table) - 1)])
        if not len(maybe):
            return maybe, maybe
        rank = np.minimum(np.searchsorted(self.sorted, hashes[maybe]), len(self.sorted) - 1)
        member = self.sorted[rank] == hashes[maybe]
        return maybe[member], rank[member]
