"""Packing tokenized documents into as few fixed-length training sequences as possible.

Token counts never exceed the sequence length, so however many documents there are, a histogram
of at most that many rows describes the packing problem.  The driver solves it on the histogram:

1. Linear grouping: large lengths, in descending order, are cut into groups of equal cardinality
   and each group is rounded up to its largest length, which leaves few distinct sizes.
2. Configurations of those few sizes are used fullest first, for the largest size left.
3. Real documents take the places of the rounded sizes, which frees the rounding loss again.
4. Small lengths go, longest first, where they fit best.

The plan is a short list of runs ("documents number a to b of length l fill sequences s onwards"),
applied to all documents by their number within their length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations_with_replacement
from string import ascii_letters, ascii_lowercase, ascii_uppercase, punctuation
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobpulse.llm.chunk_table import ChunkTable, ragged
from jobpulse.llm.hashing import in_parts, utf8_slices
from jobpulse.session import materialize

if TYPE_CHECKING:
    from tokenizers import Tokenizer

GROUPS = 24
LARGE_PER_SEQUENCE = 4
RANKED_TOGETHER = 100_000
#: Distinct chunks whose ids a Python worker remembers; more save tokenizing but stay in memory.
REMEMBERED_CHUNKS = 400_000


class Run(NamedTuple):
    """``count`` documents of one length, from number ``rank`` on, laid ``each`` per sequence from
    ``sequence`` on, the first in each sequence at ``offset``."""

    length: int
    rank: int
    count: int
    sequence: int
    each: int
    offset: int


def _groups(counts: dict[int, int], least: int) -> list[list[list[int]]]:
    """Lengths of at least ``least`` in descending order, as groups of [length, rank, count] with
    equally many documents each."""
    large = sorted((x for x in counts if x >= least), reverse=True)
    size = -(-sum(counts[x] for x in large) // GROUPS) or 1
    groups, room = [], 0
    for length in large:
        rank = 0
        while rank < counts[length]:
            if not room:
                groups.append([])
                room = size
            n = min(room, counts[length] - rank)
            groups[-1].append([length, rank, n])
            rank, room = rank + n, room - n
    return groups


def _take(group: list[list[int]], most: int) -> tuple[int, int, int]:
    """Up to ``most`` documents of one length from a group, as (length, rank, count)."""
    length, rank, count = group[0]
    n = min(most, count)
    if n == count:
        group.pop(0)
    else:
        group[0] = [length, rank + n, count - n]
    return length, rank, n


def packing_plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Runs that place ``counts[length]`` documents of each length, none over ``capacity``.

    Of plans that group the large lengths, and one that places all by best fit, the one with the
    fewest sequences is returned.
    """
    starts = (capacity // (LARGE_PER_SEQUENCE + 1) + 1, capacity // 3 + 1, capacity + 1)
    plans = [_plan(counts, capacity, least) for least in starts]
    return min(plans, key=lambda plan: max((r.sequence + -(-r.count // r.each) for r in plan), default=0))


def _plan(counts: dict[int, int], capacity: int, least: int) -> list[Run]:
    """A plan that groups lengths of at least ``least``."""
    plan: list[Run] = []
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    rooms: list[int] = []
    sequences = 0

    def reopen(room: int, first: int, n: int) -> None:
        if room and n:
            if not open_runs[room]:
                insort(rooms, room)
            open_runs[room].append((first, n))

    groups = _groups(counts, least)
    size = [g[0][0] for g in groups]
    left = [sum(n for _, _, n in g) for g in groups]
    configurations = [c for k in range(1, LARGE_PER_SEQUENCE + 1)
                      for c in combinations_with_replacement(range(len(groups)), k)
                      if sum(size[g] for g in c) <= capacity]
    configurations.sort(key=lambda c: (c[0], -sum(size[g] for g in c)))
    for config in configurations:
        times = min(left[g] // config.count(g) for g in config)
        if not times:
            continue
        runs = [(sequences, times, 0)]
        sequences += times
        for g in config:
            left[g] -= times
            filled = []
            for first, n, used in runs:
                while n:
                    length, rank, took = _take(groups[g], n)
                    plan.append(Run(length, rank, took, first, 1, used))
                    filled.append((first, took, used + length))
                    first, n = first + took, n - took
            runs = filled
        for first, n, used in runs:
            reopen(capacity - used, first, n)

    for length in sorted((x for x in counts if x < least), reverse=True):
        rank, count = 0, counts[length]
        while count:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = open_runs[room].pop()
                if not open_runs[room]:
                    rooms.pop(at)
            else:
                room, first, n = capacity, sequences, -(-count // (capacity // length))
                sequences += n
            each = room // length
            full = min(n, count // each)
            if full:
                plan.append(Run(length, rank, full * each, first, each, capacity - room))
                reopen(room - each * length, first, full)
                rank, count = rank + full * each, count - full * each
            if full < n and count:
                plan.append(Run(length, rank, count, first + full, count, capacity - room))
                reopen(room - count * length, first + full, 1)
                full, count = full + 1, 0
            reopen(room, first + full, n - full)
    return plan


def _parted(tokenizer: Tokenizer) -> tuple[str, bool]:
    """The ASCII punctuation that a tokenizer always parts from letters A-Z next to it, and whether it
    lower-cases these letters.  Punctuation of its added tokens, which may hold letters, is left out."""
    clean = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    fold = clean(ascii_uppercase) == ascii_lowercase and not any(token.isalpha() for token in added)
    if not tokenizer.pre_tokenizer:
        return "", fold
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return "".join(p for p in punctuation if not any(p in token for token in added) and all(
        [place for _, place in split(clean(c + p + c))] == [(0, 1), (1, 2), (2, 3)] for c in ascii_letters)), fold


@lru_cache(maxsize=2)
def _token_table(tokenizer_file: str) -> ChunkTable:
    # Spark runs a task per core already; more threads only cost time and memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    return ChunkTable(lambda chunks: [
        e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)],
        REMEMBERED_CHUNKS, *_parted(tokenizer))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096,
                 end_id: int | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Token runs of at most ``capacity`` ids: (id, piece, start, length, ids_crc32).

    A document is its token ids and then ``end_id``; only longer ones are cut, every ``capacity``
    ids.  The tokenizer must drop white space and encode the chunks between it independently.
    Null text is empty; a document without any id gives no piece.  ``ids_crc32`` is the CRC-32 of
    the ids as little-endian unsigned 32-bit integers.
    """
    tail = [] if end_id is None else [end_id]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_table(tokenizer_file)
        for batch in in_parts(batches):
            for first, data, offsets in utf8_slices(batch.column(1)):
                row, start, length = table.look_up(data, offsets)
                ids = table.values[ragged(start, length)].astype("<u4")
                n = len(offsets) - 1
                ends = np.cumsum(np.bincount(row, length, minlength=n).astype(np.int64))
                out: list[tuple[int, int, int, int, int]] = []
                begin = 0
                for r, end in enumerate(ends.tolist()):
                    seq = np.append(ids[begin:end], np.array(tail, "<u4"))
                    begin = end
                    for piece, at in enumerate(range(0, len(seq), capacity)):
                        part = seq[at: at + capacity]
                        out.append((first + r, piece, at, len(part), zlib.crc32(part.tobytes())))
                at, *columns = zip(*out) if out else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(columns[0], pa.int32()),
                     *(pa.array(c, pa.int64()) for c in columns[1:])],
                    ["id", "piece", "start", "length", "ids_crc32"])

    ids = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    kind = ids.schema["id"].dataType.simpleString()
    return (ids.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("id", id_column))


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and a gapless ``offset`` in that sequence.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; equal rows are placed each.  The
    input is read twice, so it should be stored.
    """
    columns = pieces.columns
    per_length = {r["length"]: r["n"] for r in
                  pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = sorted(packing_plan(per_length, capacity))
    runs = {name: np.array([getattr(r, name) for r in plan], np.int64) for name in Run._fields}
    starts = runs["length"] << 44 | runs["rank"]

    # Documents of one length are numbered in buckets, so that a common length is not one task.
    buckets = 1 + max(per_length.values(), default=0) // RANKED_TOGETHER
    dealt = pieces.withColumn("__bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    skipped = (dealt.groupBy("length", "__bucket").agg(F.count("*").alias("n"))
               .select("length", "__bucket",
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before")))
    number = F.row_number().over(Window.partitionBy("length", "__bucket").orderBy(*columns))
    ranked = (dealt.withColumn("__rank", number)
              .join(skipped, ["length", "__bucket"])
              .select(*columns, (F.col("__rank") - 1 + F.col("__before")).alias("__rank")))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length, rank = frame["length"].to_numpy(np.int64), frame.pop("__rank").to_numpy(np.int64)
            run = np.searchsorted(starts, length << 44 | rank, "right") - 1
            nth = rank - runs["rank"][run]
            frame["sequence_id"] = runs["sequence"][run] + nth // runs["each"][run]
            frame["offset"] = runs["offset"][run] + nth % runs["each"][run] * length
            yield frame

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return ranked.mapInPandas(place, schema)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str,
                   capacity: int = 4096, end_id: int | None = None) -> DataFrame:
    """Every piece of every document with its place: the columns of ``token_pieces`` and ``pack``."""
    return pack(spark, materialize(spark, token_pieces(docs, tokenizer_file, capacity, end_id)),
                capacity)
