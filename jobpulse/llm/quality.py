"""Document quality by Bradley-Terry pairwise ranking.

Every document gets a score such that the difference of two scores is the log-odds that the first
document is the better one.  Scores are linear in how the text is made up: the shares of its bytes,
and how much its words and lines repeat.  Weights are learned from preference pairs (a document
labelled good over one labelled bad) by logistic loss on feature differences.  The cut between good
and bad is a quantile of the scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.hashing import NOT_SPACE, in_parts, utf8_slices, words
from jobpulse.llm.labelled import labelled
from jobpulse.session import materialize

BLOCK = 512
RIDGE = 1e-3
MOST_STEPS, SMALL_STEP = 12, 1e-3
CUT = 0.3
LINE = np.ones(256, dtype=bool)
LINE[[10, 13]] = False
N_FEATURES = 256 + 4


class QualityModel(NamedTuple):
    """Feature centre and scale, their weights, and the score at which good documents begin."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``CUT`` is the score at the cut."""
        score = (features - self.centre) / self.scale @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(score + np.log(CUT / (1 - CUT)), -500, 500)))


def _repeated(data: np.ndarray, offsets: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Per row, the share of its units (words or lines) that repeat an earlier one of the row."""
    hashes, row, _, _ = words(data, offsets, word_bytes=units)
    n = len(offsets) - 1
    again = pd.DataFrame({"row": row, "hash": hashes}).duplicated().to_numpy()
    return np.bincount(row, again, minlength=n) / np.maximum(np.bincount(row, minlength=n), 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text: square roots of byte shares, repetition of words and lines,
    mean word length and length."""
    out = np.zeros((len(texts), N_FEATURES), np.float64)
    for first, data, offsets in utf8_slices(texts):
        n, size = len(offsets) - 1, np.diff(offsets)
        counts = np.bincount(np.repeat(np.arange(n) * 256, size) + data, minlength=n * 256)
        rows = out[first: first + n]
        rows[:, :256] = np.sqrt(counts.reshape(n, 256) / np.maximum(size, 1)[:, None])
        rows[:, 256] = _repeated(data, offsets, NOT_SPACE)
        rows[:, 257] = _repeated(data, offsets, LINE)
        rows[:, 258] = size / (1 + np.bincount(words(data, offsets)[1], minlength=n))
        rows[:, 259] = np.log1p(size)
    rows = out[:, 258]
    np.log1p(rows, out=rows)
    return out


def _blocks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(good, bad): the features of all labelled documents, ``BLOCK`` or more in a row where there are as
    many.  Documents are mixed by a hash of their id, so that a block holds both kinds."""
    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows = text_features(batch.column(1)).astype("<f4")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["doc_id", "x"])

    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[bool, list[bytes]] = {True: [], False: []}

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([b"".join(kept[kind])], pa.binary()) for kind in (True, False)], ["good", "bad"])

        for batch in batches:
            for x, label in zip(batch.column(0), batch.column(1).to_pylist()):
                if len(kept[True]) + len(kept[False]) >= 2 * BLOCK:
                    yield block()
                    kept = {True: [], False: []}
                kept[label == 1].append(x.as_py())
        if kept[True] or kept[False]:
            yield block()

    texts = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    features = texts.mapInArrow(featured, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, x binary")
    parts = 1 + labels.count() // (16 * BLOCK)
    return (labelled(features, labels, "quality").withColumn("mix", F.xxhash64("doc_id")).repartition(parts, "mix")
            .sortWithinPartitions("mix", "x").select("x", "label").mapInArrow(blocked, "good binary, bad binary"))


def _compared(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums over all pairs of a good and a bad document: the curvature of the logistic loss, and below it its
    negative gradient and the number of pairs."""
    p = 1 / (1 + np.exp(np.clip((good @ weights)[:, None] - bad @ weights, -500, 500)))
    q = p * (1 - p)
    across = good.T @ (q @ bad)
    curve = (good.T * q.sum(1)) @ good + (bad.T * q.sum(0)) @ bad - across - across.T
    return np.vstack([curve, p.sum(1) @ good - p.sum(0) @ bad, np.full(N_FEATURES, float(p.size))])


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learns from all labelled documents; quality 1 is better than 0.

    Every document is compared with all those of the other kind in its block.  Only sums over blocks reach
    the driver.  Without documents of both kinds there are no pairs, and every text scores ``CUT``.
    """
    blocks = materialize(docs.sparkSession, _blocks(docs, labels))

    def summed(of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                for row in zip(*batch.columns):
                    total = total + of(*(np.frombuffer(x.as_py(), "<f4").reshape(-1, N_FEATURES).astype(float) for x in row))
            values = np.ravel(total) if np.ndim(total) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "value"])

        sums = blocks.mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
        return sums.toPandas().sort_values("at")["value"].to_numpy().reshape(-1, N_FEATURES)

    if blocks.isEmpty():
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0)
    total, squares, n_good, n_bad = summed(lambda good, bad: np.stack(
        [good.sum(0) + bad.sum(0), (good ** 2).sum(0) + (bad ** 2).sum(0),
         np.full(N_FEATURES, float(len(good))), np.full(N_FEATURES, float(len(bad)))]))
    n, share = n_good[0] + n_bad[0], n_good[0] / (n_good[0] + n_bad[0])
    centre = total / n
    scale = np.sqrt(np.maximum(squares / n - centre ** 2, 0)) + 0.01
    w = np.zeros(N_FEATURES)
    for _ in range(MOST_STEPS):  # Newton steps on the convex penalized loss
        sums = summed(lambda good, bad: _compared((good - centre) / scale, (bad - centre) / scale, w))
        pairs = sums[-1, 0]
        if not pairs:
            return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0)
        step = np.linalg.solve(sums[:-2] / pairs + RIDGE * np.eye(N_FEATURES), sums[-2] / pairs - RIDGE * w)
        w += step
        if np.abs(step).max() < SMALL_STEP:
            break

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in (x.as_py() for column in batch.columns for x in column):
                rows = np.frombuffer(x, "<f4").reshape(-1, N_FEATURES)
                yield pa.RecordBatch.from_arrays([pa.array((rows - centre) / scale @ w)], ["score"])

    cut = blocks.mapInArrow(scored, "score double").agg(F.percentile_approx("score", float(1 - share), 100_000)).first()[0]
    return QualityModel(centre, scale, w, cut)


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text",
                  score_column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text, in place of any column of that name.

    Null text is scored as empty text; repeated rows get equal scores.  Only the texts go to Python workers.
    """
    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = in_parts([pa.RecordBatch.from_arrays([texts], ["text"])])
            yield pa.array(np.concatenate([model.probability(text_features(part.column(0))) for part in parts]))

    keep = [c for c in docs.columns if c.lower() != score_column.lower()]
    return docs.select(*keep, score(docs[text_column].cast("string")).alias(score_column))
