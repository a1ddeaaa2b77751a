"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists the most frequent n-grams of its texts, in order.  A document's own list is
compared with each profile by the out-of-place distance: how many places each of its n-grams is away
from its place in the profile, and the length of the list for one that the profile lacks.  An n-gram
is a number, 21 bits a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.llm.hashing import in_parts

UNKNOWN = "und"
PLACES = 300
DOCUMENTS_PER_LANGUAGE = 2000
PIECE_CHARACTERS, LONGEST_WORD = 1 << 16, 1000

Counts = tuple[np.ndarray, np.ndarray]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _pieces(text: str) -> Iterator[str]:
    """``text`` in pieces that end between words; only words beyond ``LONGEST_WORD`` are cut."""
    at = 0
    while at < len(text):
        end = at + PIECE_CHARACTERS
        while end < min(len(text), at + PIECE_CHARACTERS + LONGEST_WORD) and text[end].isalpha():
            end += 1
        yield text[at:end]
        at = end


def merged(counts: list[Counts]) -> Counts:
    """Counts by n-gram, summed."""
    if len(counts) == 1:
        return counts[0]
    grams, at = np.unique(np.concatenate([np.zeros(0, np.int64), *(g for g, _ in counts)]), return_inverse=True)
    weights = np.concatenate([np.zeros(0, np.int64), *(n for _, n in counts)])
    return grams, np.bincount(at, weights, minlength=len(grams)).astype(np.int64)


def gram_counts(text: str | None) -> Counts:
    """All distinct runs of 1 to 3 characters of the lower-cased words and how often they occur.  A word
    has a space at either end, and no run reaches from one word into the next."""
    found = []
    for piece in _pieces(text or ""):
        c = np.frombuffer(f" {piece.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        letter = _letters()[c]
        # Of what parts two words only the last character stays, as a space.
        stays = letter.copy()
        stays[:-1] |= letter[1:]
        stays[-1] = True
        c, letter = np.where(letter, c, 32)[stays], letter[stays]
        pair = c[:-1] << 21 | c[1:]
        grams = np.concatenate([c[letter], pair[letter[:-1] | letter[1:]],
                                (c[:-2] << 42 | pair[1:])[letter[1:-1]]])
        distinct = pa.array(grams).value_counts()
        found.append((distinct.field(0).to_numpy(), distinct.field(1).to_numpy()))
    return merged(found)


@dataclass
class LanguageProfiles:
    """``places`` has each of the sorted ``grams``' place in each language's profile, or -1."""
    languages: list[str]
    grams: np.ndarray
    places: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language with the least distance (ties: the first name), and how near it is: 1 minus the
        distance as a share of the greatest possible one."""
        grams, counts = gram_counts(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        common = grams[np.lexsort((grams, -counts))[:PLACES]]
        at = np.minimum(np.searchsorted(self.grams, common), len(self.grams) - 1)
        theirs = np.where((self.grams[at] == common)[:, None], self.places[at], -1)
        away = np.abs(theirs - np.arange(len(common))[:, None])
        distance = np.where(theirs < 0, PLACES, away).sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (PLACES * len(common))


def fit_languages(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE, language_column: str = "lang",
                  id_column: str = "doc_id", text_column: str = "text") -> LanguageProfiles:
    """Profiles of all languages named in ``docs``.

    A language is learned from about ``per_language`` documents, or from all if it has fewer; a hash of
    the id draws them.  Rows without an id, text or language are not learned from.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            names, texts = batch.column(0).to_pylist(), batch.column(1)
            for language in sorted(set(names)):
                grams, n = merged([gram_counts(texts[i].as_py()) for i, name in enumerate(names)
                                   if name == language])
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(n), pa.string()), pa.array(grams),
                                                  pa.array(n)], ["language", "gram", "n"])

    known = docs.select(docs[id_column].alias("id"), docs[language_column].alias("language"),
                        docs[text_column].cast("string").alias("text")).dropna()
    sizes = known.groupBy("language").agg(F.count(F.lit(1)).alias("size"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30)) * F.col("size") < per_language
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    # One row per language, so the table of sizes is small whatever the size of the corpus.
    profiles = (known.join(F.broadcast(sizes), "language").where(draw).select("language", "text")
                .mapInArrow(counted, "language string, gram long, n long")
                .groupBy("language", "gram").agg(F.sum("n").alias("n"))
                .withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < PLACES)
                .select("language", "gram", "place").collect())
    languages = sorted({r.language for r in profiles})
    grams = np.array(sorted({r.gram for r in profiles}), np.int64)
    places = np.full((len(grams), len(languages)), -1, np.int32)
    for language, gram, place in profiles:
        places[np.searchsorted(grams, gram), languages.index(language)] = place
    return LanguageProfiles(languages, grams, places)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row: the nearest language and how near it is, from 0 to 1.

    Null texts and texts without a letter are ``und`` and score 0.  Whole texts count, however long.
    """
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = [profiles.nearest(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])

    ids = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    return (ids.mapInArrow(named, f"id {ids.schema['id'].dataType.simpleString()}, lang_pred string, "
                           "score double").withColumnRenamed("id", id_column))
