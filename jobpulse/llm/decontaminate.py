"""Finding benchmark items inside training documents.

For every item size, windows of that many words slide over the documents; a document with fewer
words is one window, as it may be an item cut short.  A window's SimHash is the sign, bit by bit,
of the sum over its word shingles; prefix sums give it for every window without rereading words.
Fingerprints within ``RADIUS`` bits of an item's agree with it in at least one of ``RADIUS + 1``
blocks of bits, so an index over the blocks finds them all.  The weighted Jaccard similarity of the
shingles (weighted by how often they occur) then decides.

A window that shares no shingle with any item has similarity 0, so only windows around the shingles
of items are fingerprinted.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.hashing import LETTERS_AND_DIGITS, HashSet, in_parts, lower_latin, shingles, utf8_slices, words

WORDS = 5
SIMILARITY = 0.8
# Shingle sets of similarity 0.8 differ in about 10 of 64 bits; 20 is over three deviations more.
RADIUS = 20
ITEM_BYTES_AT_ONCE = 32 << 20
BIT = np.arange(64, dtype=np.uint64)


def _signs(hashes: np.ndarray) -> np.ndarray:
    """Rows of 64 times +1 or -1, one per bit."""
    return ((hashes[:, None] >> BIT) & np.uint64(1)).astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return ((sums > 0).astype(np.uint64) << BIT).sum(axis=-1, dtype=np.uint64)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles, each weighted by its occurrences."""
    left, right = Counter(a.tolist()), Counter(b.tolist())
    shared = (left & right).total()
    total = left.total() + right.total() - shared
    return shared / total if total else 0.0


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """The shingles of ``width`` words of one text that has at least that many."""
    return shingles(hashes, np.zeros(len(hashes), np.int64), width, 1)[0]


class BlockIndex:
    """Fingerprints found by the blocks of bits they share with a query."""

    def __init__(self, prints: np.ndarray, radius: int = RADIUS) -> None:
        self.prints, self.radius = prints, radius
        cuts = np.linspace(0, 64, radius + 2).astype(int).tolist()
        self.blocks = [(np.uint64(a), np.uint64((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]
        self.rows: list[dict[int, np.ndarray]] = []
        for shift, mask in self.blocks:
            at: dict[int, list[int]] = defaultdict(list)
            for row, value in enumerate(((prints >> shift) & mask).tolist()):
                at[value].append(row)
            self.rows.append({value: np.array(rows) for value, rows in at.items()})

    def within(self, prints: np.ndarray) -> list[tuple[int, int]]:
        """All (query, indexed) pairs of fingerprints that differ in at most ``radius`` bits."""
        near: set[tuple[int, int]] = set()
        for (shift, mask), rows in zip(self.blocks, self.rows):
            values = (prints >> shift) & mask
            for value, stored in rows.items():
                asked = np.flatnonzero(values == value)
                apart = np.bitwise_count(prints[asked, None] ^ self.prints[stored])
                i, j = np.nonzero(apart <= self.radius)
                near.update(zip(asked[i].tolist(), stored[j].tolist()))
        return sorted(near)


class BenchmarkIndex:
    """Items by their size in words, each size with its shingles and fingerprint index."""

    def __init__(self, ids: list, texts: list[str]) -> None:
        self.sizes: dict[int, list[tuple[object, np.ndarray]]] = defaultdict(list)
        for first, data, offsets in utf8_slices(pa.array(texts, pa.large_string())):
            hashes, row, *_ = words(lower_latin(data), offsets, word_bytes=LETTERS_AND_DIGITS)
            n = len(offsets) - 1
            size = np.bincount(row, minlength=n)
            shingle, of, _ = shingles(hashes, row, WORDS, n)
            for r in np.flatnonzero(size).tolist():
                self.sizes[int(size[r])].append((ids[first + r], shingle[of == r]))
        self.index = {size: BlockIndex(_fingerprints(np.stack([_signs(s).sum(0) for _, s in items])))
                      for size, items in self.sizes.items()}
        own = {size: np.unique(np.concatenate([s for _, s in items]))
               for size, items in self.sizes.items()}
        self.of_size = own
        self.shingles = HashSet(np.concatenate([np.zeros(0, np.uint64), *own.values()]))

    def search(self, hashes: np.ndarray, width: int) -> dict[object, tuple[float, int, int]]:
        """item -> (similarity, first word, words) of its best window in a document of words, for
        items with shingles of ``width`` words."""
        found: dict[object, tuple[float, int, int]] = {}
        if len(hashes) < width:
            return found
        shingle = windows(hashes, width)
        shared = shingle[self.shingles.places(shingle)[0]]
        sums = None
        for size, own in self.of_size.items():
            span = min(size - width + 1, len(shingle))
            if min(size, WORDS) != width or not np.isin(shared, own).any():
                continue
            if sums is None:
                sums = np.zeros((len(shingle) + 1, 64), np.int32)
                np.cumsum(_signs(shingle), axis=0, out=sums[1:])
            anchors = np.flatnonzero(np.isin(shingle, own))
            starts = np.unique(np.clip(anchors[:, None] - np.arange(span), 0, len(shingle) - span))
            prints = _fingerprints(sums[starts + span] - sums[starts])
            for at, item in self.index[size].within(prints):
                start, (item_id, of_item) = int(starts[at]), self.sizes[size][item]
                if found.get(item_id, (0.0,))[0] == 1:
                    continue
                similar = weighted_similarity(shingle[start: start + span], of_item)
                if similar >= SIMILARITY and similar > found.get(item_id, (0.0,))[0]:
                    found[item_id] = similar, start, span + width - 1
        return found


def find_contamination(spark: SparkSession, docs: DataFrame, items: DataFrame,
                       id_column: str = "doc_id") -> DataFrame:
    """(id, item_id, similarity, first_word, n_words): the best window for every item that a
    document holds, where the similarity is 0.8 or more.

    Words are runs of letters and digits, without regard to case; shingles are five words, or all
    words of a shorter item.  Texts and items without words match nothing.  Items of any number are
    sent to the executors in parts of bounded size; each part reads the documents once.
    """
    items = items.select(F.col("item_id"), F.col("text").cast("string").alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // ITEM_BYTES_AT_ONCE
    texts = docs.select(docs[id_column].alias("id"), docs["text"].cast("string").alias("text"))
    schema = (f"id {texts.schema['id'].dataType.simpleString()}, "
              f"item_id {items.schema['item_id'].dataType.simpleString()}, "
              "similarity double, first_word int, n_words int")

    def searched(part: pd.DataFrame):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(part["item_id"].tolist(), part["text"].tolist())
            for batch in in_parts(batches):
                rows = []
                for first, data, offsets in utf8_slices(batch.column(1)):
                    hashes, row, *_ = words(lower_latin(data), offsets, word_bytes=LETTERS_AND_DIGITS)
                    n = len(offsets) - 1
                    ends = np.searchsorted(row, np.arange(n + 1))
                    # Items shorter than a shingle are one shingle of all their words.
                    for width in sorted({min(size, WORDS) for size in index.sizes}):
                        shingle, of, _ = shingles(hashes, row, width, n)
                        for r in np.unique(of[index.shingles.places(shingle)[0]]).tolist():
                            best = index.search(hashes[ends[r]: ends[r + 1]], width)
                            rows += [(first + r, item, *found) for item, found in best.items()]
                at, *columns = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(columns[0], pa.int64()),
                     pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.int32()),
                     pa.array(columns[3], pa.int32())],
                    ["id", "item_id", "similarity", "first_word", "n_words"])
        return search

    found = None
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toPandas()
        matches = texts.mapInArrow(searched(own), schema)
        found = matches if found is None else found.union(matches)
    return found.withColumnRenamed("id", id_column)
