"""Exact top-k inner-product search by columnar branch and bound.

Vectors are stored column by column in blocks.  For a block of queries, partial scores grow by a
few dimensions at a time.  What the remaining dimensions can still add is at most the product of
the remaining lengths (Cauchy-Schwarz), so a vector whose bound is below the k-th best score so far
leaves the block, and the survivors are compacted before the next dimensions are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobpulse.session import materialize

BLOCK = 2048
QUERIES = 512
DIMENSIONS_AT_ONCE = 8


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors of a partition: (ids, columns), the columns one after
    another; vectors shorter than the longest of their block are filled up with zeros."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                vector = part.column(1)
                sizes = np.diff(vector.offsets.to_numpy())
                block = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
                block[np.arange(block.shape[1]) < sizes[:, None]] = vector.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).to_numpy().tobytes()], pa.binary()),
                     pa.array([block.T.tobytes()], pa.binary())], ["ids", "columns"])

    return vectors.mapInArrow(pack, "ids binary, columns binary")


def block_top_k(queries: np.ndarray, query_ids: np.ndarray, columns: np.ndarray, ids: np.ndarray,
                k: int, floor: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, scores) of the vectors that may be among each query's best ``k``.

    ``queries`` has a row per query, ``columns`` a row per dimension.  ``floor`` holds scores that
    ``k`` other vectors are known to reach; it is raised in place.  Ties are kept.
    """
    size = min(queries.shape[1], len(columns))
    queries, columns = queries[:, :size], columns[:size]
    steps = range(0, size, DIMENSIONS_AT_ONCE)
    rest = lambda m: np.sqrt(np.cumsum((m.astype(float) ** 2)[::-1], axis=0)[::-1])
    rest_columns, rest_queries = rest(columns), rest(queries.T)
    found = []
    for q, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[q])
        score = np.zeros(len(alive), np.int64)
        for at in steps:
            if at:
                # One is added for rounding in the square roots.
                bound = score + rest_queries[at, q] * rest_columns[at, alive] * (1 + 1e-12) + 1
                keep = bound >= floor[q]
                if not keep.all():
                    alive, score = alive[keep], score[keep]
            score = score + query[at: at + DIMENSIONS_AT_ONCE] @ columns[at: at + DIMENSIONS_AT_ONCE, alive]
        if len(score) > k:
            floor[q] = max(floor[q], np.partition(score, -k)[-k])
        keep = score >= floor[q]
        found.append((q, ids[alive[keep]], score[keep]))
    return found


def top_k(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the highest inner product for each
    query, ties to the smaller id, all if there are fewer; a query never finds its own id.

    Both inputs are (vec_id long, vector array<long>) without nulls.  Vectors of different lengths
    are compared over the shorter one's dimensions.  Products must fit 64-bit integers.  Repeated
    rows of ``vectors`` are found each; queries should have distinct ids.

    Every block of queries meets every block of vectors once: the blocks of vectors are dealt to
    tasks by a number, and each block of queries is sent to every number.
    """
    parts = max(1, -(-queries.count() // QUERIES))
    asked = materialize(spark, _packed(queries.repartition(parts), QUERIES))
    stored = materialize(spark, _packed(vectors, BLOCK))
    lanes = max(1, stored.count() // 4)
    pairs = (stored.select(F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int").alias("lane"), "ids", "columns")
             .join(asked.select(F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
                                F.col("ids").alias("query_ids"), F.col("columns").alias("queries")), "lane"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for ids, columns, query_ids, queries in zip(*(c.to_pylist() for c in batch.columns)):
                asked_ids, stored_ids = (np.frombuffer(x, np.int64) for x in (query_ids, ids))
                if query_ids not in known:
                    known.clear()
                    known[query_ids] = np.full(len(asked_ids), np.iinfo(np.int64).min)
                matrix = lambda raw, n: np.frombuffer(raw, np.int64).reshape(-1, n)
                rows = block_top_k(matrix(queries, len(asked_ids)).T, asked_ids,
                                   matrix(columns, len(stored_ids)), stored_ids, k, known[query_ids])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked_ids, [len(x) for _, x, _ in rows])),
                     pa.array(np.concatenate([x for _, x, _ in rows])),
                     pa.array(np.concatenate([s for _, _, s in rows]))], ["query_id", "vec_id", "score"])

    found = pairs.select("ids", "columns", "query_ids", "queries").mapInArrow(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
