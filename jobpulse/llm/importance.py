"""Importance resampling: draw the documents that look most like a target corpus.

Every run of words is hashed into one of a fixed number of buckets.  How much more common a bucket is
in the target than in the documents is its gain, and a document's weight is the mean gain of its
features.  Noise that follows from the document's id turns the highest scores into a weighted random
draw without replacement.  Words are split, numbered and hashed batch-wise by Arrow kernels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobpulse.llm.hashing import in_parts
from jobpulse.session import materialize

#: Everything in ASCII but digits and lower-case letters parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
LONGEST = 2
SCALE = 1000
_AT_ONCE = 1 << 17


def _joined(first: np.ndarray, second: np.ndarray, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
    """CRC-32 of every first text, a space and the second word, from the CRC of the first text."""
    found = np.empty(len(first), np.int64)
    for at in range(0, len(first), _AT_ONCE):
        part = slice(at, at + _AT_ONCE)
        found[part] = [crc32(words[b], a) for a, b in zip(hashes[first[part]].tolist(), second[part].tolist())]
    return found


def features(texts: pa.Array, buckets: int = BUCKETS, longest: int = LONGEST
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words per text, text, bucket): the bucket of every run of 1 to ``longest`` words of a text."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), SEPARATORS)
    encoded = pc.list_flatten(split).dictionary_encode()
    words = encoded.dictionary.cast(pa.binary()).to_pylist()
    code = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    # Separators at either end of a text leave an empty word there.
    solid = np.array([bool(w) for w in words], dtype=bool)[code]
    code, row = code[solid], row[solid]

    hashes = np.array([crc32(w) for w in words], np.int64)
    after = [b" " + w for w in words]
    rows, found = [row], [hashes[code] % buckets]
    start, gram = np.arange(len(code)), code
    for size in range(1, longest):
        inside = start + size < len(code)
        inside[inside] = row[start[inside] + size] == row[start[inside]]
        start, gram = start[inside], gram[inside]
        pairs = pa.array(gram * len(words) + code[start + size]).dictionary_encode()
        distinct = pairs.dictionary.to_numpy(zero_copy_only=False)
        gram = pairs.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        hashes = _joined(distinct // max(len(words), 1), distinct % max(len(words), 1), hashes, after)
        rows.append(row[start])
        found.append(hashes[gram] % buckets)
    return np.bincount(row, minlength=len(texts)), np.concatenate(rows), np.concatenate(found)


def document_features(docs: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, buckets): the bucket of every feature of every row's whole text."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            n_words, row, bucket = features(batch.column(1), buckets, longest)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                             pa.array(bucket[np.argsort(row, kind="stable")], pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), lists],
                                             ["id", "n_words", "buckets"])

    ids = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    return ids.mapInArrow(found, f"id {ids.schema['id'].dataType.simpleString()}, n_words long, "
                          "buckets array<int>")


def feature_counts(found: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many of all documents' features fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten(), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in (found.select("buckets").mapInArrow(counted, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log of how much more common each bucket is in the target, in thousandths; every bucket
    counts one feature more than it has."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(SCALE * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def importance_weights(spark: SparkSession, docs: DataFrame, target: DataFrame, buckets: int = BUCKETS,
                       longest: int = LONGEST, id_column: str = "doc_id", text_column: str = "text"
                       ) -> DataFrame:
    """(id, n_words, n_features, weight) of every row of ``docs``: how much its words and runs of up to
    ``longest`` words are those of the ``text`` of ``target``, as their mean gain rounded down.

    Null texts and texts without words have no features and weigh 0.  The documents' buckets are
    stored in the session's work folder, so that each text is split once.
    """
    stored = materialize(spark, document_features(docs, buckets, longest, id_column, text_column))
    wanted = document_features(target.select(F.lit(0).alias("id"), "text"), buckets, longest, "id")
    gains = bucket_gains(feature_counts(stored, buckets), feature_counts(wanted, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            n = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            sums = np.concatenate([[0], np.cumsum(gains.take(lists.flatten()))])
            total = np.diff(sums[np.concatenate([[0], np.cumsum(n)])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n), pa.array(total // np.maximum(n, 1))],
                ["id", "n_words", "n_features", "weight"])

    return (stored.mapInArrow(weighed, f"id {stored.schema['id'].dataType.simpleString()}, n_words long, "
                              "n_features long, weight long").withColumnRenamed("id", id_column))


def draw_documents(spark: SparkSession, weighted: DataFrame, percent: int, least_words: int, seed: int,
                   id_column: str = "doc_id") -> DataFrame:
    """``weighted`` with ``score``, the weight plus noise that follows from ``seed`` and the id, and with
    ``rank`` from 1 for the drawn: ``percent`` of the documents with at least ``least_words`` words,
    by falling score and rising id.  Others have no rank; rows without an id have no score either.

    Ranks are a count of all higher scores plus a place among equal ones, so no task sorts all
    documents.  Scores are whole numbers within some tens of thousands, which bounds their counts.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0 ** 32)
    scored = materialize(spark, weighted.withColumns({
        "score": F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))),
        "__takes_part": F.col(id_column).isNotNull() & (F.col("n_words") >= least_words)}))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    by_score = (scored.where("__takes_part").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
                .select(F.col("score").alias("__score"), F.coalesce(F.sum("n").over(higher), F.lit(0))
                        .alias("__higher"), F.sum("n").over(Window.partitionBy()).alias("__all")))
    equal = Window.partitionBy("__takes_part", "score").orderBy(id_column)
    rank = F.col("__higher") + F.row_number().over(equal)
    drawn = F.col("__takes_part") & (rank <= F.floor(F.col("__all") * percent / 100))
    return (scored.join(F.broadcast(by_score), F.col("score") == F.col("__score"), "left")
            .withColumn("rank", F.when(drawn, rank).cast("long"))
            .drop("__takes_part", "__score", "__higher", "__all"))
