"""Toxic passages by maximum-scoring segment search.

A word's score is its log-odds between toxic and clean documents under an informative Dirichlet
prior (the word's share in both together).  Words whose log-odds are not significant carry a small
negative score, so that evidence fades with distance.  A linear-time scan finds every maximal
scoring segment of a text.  Extreme-value statistics tell how many segments of such a score a clean
text of that length would hold by chance; the document's score is the probability of none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.hashing import LETTERS, HashSet, in_parts, lower_latin, utf8_slices, words
from jobpulse.llm.labelled import labelled
from jobpulse.session import materialize

#: Weight of the prior, as a share of the counted words.
PRIOR_SHARE = 1 / 15
#: So many words travel as short numbers; about so many documents tell which.  Counts do not depend on either.
FREQUENT, SAMPLED = 1 << 16, 5_000
SIGNIFICANT_Z = 3.0
FADE = 0.1


class ToxicityModel(NamedTuple):
    """Sorted hashes of significant words with their scores, and the extreme-value decay rate."""

    words: np.ndarray
    scores: np.ndarray
    decay: float


def _decay(share: np.ndarray, score: np.ndarray) -> float:
    """The positive root of ``sum(share * exp(rate * score)) = 1`` over the words of clean text."""
    rest = 1 - share.sum()
    low, high = 1e-6, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        if (share * np.exp(np.minimum(rate * score, 500))).sum() + rest * np.exp(-rate * FADE) < 1:
            low = rate
        else:
            high = rate
    return low


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(ids, row, hash) of batches of ids and texts: every word once per row, by row."""
    for batch in in_parts(batches):
        for first, data, offsets in utf8_slices(batch.column(1)):
            hashes, row, _, _ = words(lower_latin(data), offsets, word_bytes=LETTERS)
            seen = pd.DataFrame({"row": row, "word": hashes}).drop_duplicates()
            yield batch.column(0).slice(first, len(offsets) - 1), seen["row"].to_numpy(), seen["word"].to_numpy()


def _frequent_words(texts: DataFrame) -> np.ndarray:
    """Hashes of at most ``FREQUENT`` words, the most frequent of a sample first."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, word in _distinct_words(batches):
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64))], ["word"])

    found = (texts.sample(min(1.0, SAMPLED / max(texts.count(), 1)), seed=7).mapInArrow(listed, "word long")
             .groupBy("word").count().orderBy(F.desc("count"), "word").limit(FREQUENT).toPandas())
    return found["word"].to_numpy(np.int64).view(np.uint64)


def _packed_words(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(doc_id, low, high, rare): the distinct words of every text in little space.

    Words of ``frequent`` are their places in it, in order, each as the distance from the one before: its low
    bytes, and its high bytes, which are mostly 0.  The hashes of all other words are in ``rare``.
    """
    known, place = HashSet(frequent), np.argsort(frequent)
    for ids, row, word in _distinct_words(batches):
        def column(row: np.ndarray, values: np.ndarray) -> pa.Array:
            ends = np.searchsorted(row, np.arange(len(ids) + 1)) * values.itemsize
            return pa.Array.from_buffers(pa.binary(), len(ids), [
                None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])

        hits, rank = known.places(word)
        order = np.lexsort((place[rank], row[hits]))
        at, code = row[hits][order], place[rank][order]
        step = np.where(np.diff(at, prepend=-1) > 0, code, np.diff(code, prepend=0))
        rare = np.ones(len(word), bool)
        rare[hits] = False
        yield pa.RecordBatch.from_arrays(
            [ids, column(at, (step & 255).astype(np.uint8)), column(at, (step >> 8).astype(np.uint8)),
             column(row[rare], word[rare])], ["doc_id", "low", "high", "rare"])


def _counted_words(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(word, toxic, clean): in how many toxic and clean documents words occur, from (low, high, rare, label)."""
    def counts(word: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64, copy=False)) for x in (
            word.view(np.int64), toxic, clean)], ["word", "toxic", "clean"])

    total = np.zeros((2, len(frequent)), np.int64)
    for batch in batches:
        low, high, rare = ([x.as_py() for x in column] for column in batch.columns[:3])
        is_toxic = batch.column(3).to_numpy(zero_copy_only=False) == 1
        size = np.array([len(x) for x in low])
        step = np.frombuffer(b"".join(low), np.uint8) + 256 * np.frombuffer(b"".join(high), np.uint8).astype(np.int64)
        sums = np.concatenate([[0], np.cumsum(step)])
        code = sums[1:] - np.repeat(sums[np.cumsum(size) - size], size)
        for kind, chosen in enumerate((is_toxic, ~is_toxic)):
            total[kind] += np.bincount(code[np.repeat(chosen, size)], minlength=len(frequent))
        toxic = np.repeat(is_toxic, [len(x) // 8 for x in rare])
        yield counts(np.frombuffer(b"".join(rare), np.uint64), toxic, ~toxic)
    found = total.any(0)
    yield counts(frequent[found], *total[:, found])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns word scores from all labelled documents.

    A word counts once per document.  Texts stay where they are read: their packed words meet the labels.
    Only significant words reach the driver.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", docs["text"].cast("string").alias("text"))
    frequent = _frequent_words(texts)
    packed = texts.mapInArrow(lambda batches: _packed_words(batches, frequent),
                              f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, low binary, high binary, rare binary")
    counts = materialize(docs.sparkSession, labelled(packed, labels, "toxic").select("low", "high", "rare", "label")
                         .mapInArrow(lambda batches: _counted_words(batches, frequent), "word long, toxic long, clean long")
                         .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    n_toxic, n_clean = total["toxic"] or 0, total["clean"] or 0
    if not n_toxic or not n_clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 1.0)
    prior_words = PRIOR_SHARE * (n_toxic + n_clean)
    prior = F.lit(PRIOR_SHARE) * (F.col("toxic") + F.col("clean"))
    log_odds = lambda n, of: F.log((F.col(n) + prior) / (F.lit(of + prior_words) - F.col(n) - prior))
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    found = (counts.select("word", "clean", prior.alias("prior"), spread.alias("spread"),
                           (log_odds("toxic", n_toxic) - log_odds("clean", n_clean)).alias("score"))
             .filter(F.col("score") >= SIGNIFICANT_Z * F.col("spread")).toPandas())
    hashes = found["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    score = found["score"].to_numpy(float)[order]
    share = ((found["clean"] + found["prior"]) / (n_clean + prior_words)).to_numpy(float)[order]
    return ToxicityModel(hashes[order], score, _decay(share, score))


def maximal_segments(places: list[int], scores: list[float], fade: float = FADE
                     ) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first place, last place, score) of a sequence with positive
    ``scores`` at ``places`` and ``-fade`` everywhere else, in linear time.

    Segments are kept on a stack with the running totals before and after them; a new one merges
    with the last earlier one that starts lower, as long as that one does not end higher.
    """
    stack: list[tuple[float, float, int, int, int]] = []  # before, after, first, last, lower one
    total, end = 0.0, -1
    for place, score in zip(places, scores):
        before = total - fade * (place - end - 1)
        total, end, first = before + score, place, place
        at = len(stack) - 1
        while True:
            while at >= 0 and stack[at][0] >= before:
                at = stack[at][4]
            if at < 0 or stack[at][1] >= total:
                stack.append((before, total, first, place, at))
                break
            before, _, first, _, lower = stack[at]
            del stack[at:]
            at = lower
    return [(first, last, after - before) for before, after, first, last, _ in stack]


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(id, score, passages) of every row: the passages with their words, score and expected number
    in clean text of that length, the score from 0 to 1.

    Texts without words, and null texts, score 0 and have no passages.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = HashSet(model.words)
        for batch in in_parts(batches):
            passages: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            score = np.zeros(batch.num_rows)
            for base, data, offsets in utf8_slices(batch.column(1)):
                hashes, row, start, end = words(lower_latin(data), offsets, word_bytes=LETTERS)
                hits, rank = known.places(hashes)
                n_words = np.bincount(row, minlength=len(offsets) - 1)
                cuts = np.flatnonzero(np.diff(row[hits])) + 1
                for places, ranks in zip(np.split(hits, cuts), np.split(rank, cuts)):
                    if not len(places):
                        continue
                    r, chance = row[places[0]], 0.0
                    for first, last, value in maximal_segments(places.tolist(), model.scores[ranks].tolist()):
                        expected = float(n_words[r] * np.exp(-model.decay * value))
                        chance = max(chance, np.exp(-expected))
                        passages[base + r].append({
                            "text": data[start[first]: end[last]].tobytes().decode(),
                            "score": value, "expected": expected})
                    score[base + r] = chance
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array(passages, kind)],
                                             ["id", "score", "passages"])

    kind = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64()), ("expected", pa.float64())]))
    ids = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    return (ids.mapInArrow(scored, f"id {ids.schema['id'].dataType.simpleString()}, score double, "
                           "passages array<struct<text: string, score: double, expected: double>>")
            .withColumnRenamed("id", id_column))
