"""Greedy longest-match token counts by a linear-time automaton.

The vocabulary is a trie whose nodes carry a failure link and the number of pieces that taking
the link finishes.  One pass over a word's characters then gives the number of pieces that greedy
longest-match-first tokenization cuts it into; no piece is ever built and no character is read
twice.  Only pieces marked as word ends may finish a word, so every node also carries the number of
pieces that a word ending there still takes.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobpulse.llm.chunk_table import ChunkTable
from jobpulse.llm.hashing import in_parts, utf8_slices

WORD_END = "\0"


class PieceAutomaton:
    """Counts greedy longest-match pieces.  Pieces that may only end a word end in ``WORD_END``."""

    def __init__(self, pieces: Iterable[str]) -> None:
        step: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for c in piece:
                node = step[node].setdefault(c, len(step))
                if node == len(step):
                    step.append({})
                    whole.append(False)
            whole[node] = node != 0
        fail, popped, last = [-1] * len(step), [0] * len(step), [0] * len(step)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, node in step[parent].items():
                queue.append(node)
                # The longest piece shorter than the node's text, and what is left after it.
                back, count = fail[parent], popped[parent]
                while back >= 0 and c not in step[back]:
                    count += popped[back]
                    back = fail[back]
                rest = step[back][c] if back >= 0 else 0
                if WORD_END in step[node]:
                    last[node] = 1
                elif whole[node] and WORD_END in step[0]:
                    last[node] = 2
                elif last[rest]:
                    last[node] = count + last[rest]
                if whole[node]:
                    fail[node], popped[node] = 0, 1
                elif rest:
                    fail[node], popped[node] = rest, count
        self.step, self.fail, self.popped, self.last = step, fail, popped, last

    def count(self, word: str) -> int:
        """Pieces of ``word``; a word that the pieces cannot spell counts as one unknown piece."""
        step, fail, popped = self.step, self.fail, self.popped
        node = total = 0
        for c in word:
            while c not in step[node]:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = step[node][c]
        return total + self.last[node] if self.last[node] else 1


@lru_cache(maxsize=2)
def _counter(tokenizer_file: str) -> ChunkTable:
    """A table of piece counts under the file's vocabulary, text normalization and word split."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        model = json.load(f)["model"]
    suffix = model["end_of_word_suffix"]
    automaton = PieceAutomaton(p.removesuffix(suffix) + WORD_END * p.endswith(suffix)
                               for p in model["vocab"])
    clean, split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
    return ChunkTable(lambda chunks: [[sum(automaton.count(w) for w, _ in split(clean(c)))]
                                      for c in chunks])


def token_counts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, n_words, n_tokens) of every row of ``docs``.

    ``tokenizer_file`` is a tokenizer in JSON form whose vocabulary marks word ends with a suffix;
    every worker must be able to read it.  Words are the white-space-delimited chunks; tokens are
    greedy longest-match pieces of the words that the tokenizer's own rules split the text into.
    Null and empty texts have no words and no tokens; repeated rows are counted each.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _counter(tokenizer_file)
        for batch in in_parts(batches):
            words = np.zeros(batch.num_rows, np.int64)
            tokens = np.zeros(batch.num_rows, np.int64)
            for first, data, offsets in utf8_slices(batch.column(1)):
                row, start, _ = table.look_up(data, offsets)
                n = len(offsets) - 1
                words[first: first + n] = np.bincount(row, minlength=n)
                tokens[first: first + n] = np.bincount(row, table.values[start], minlength=n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(tokens)],
                                             ["id", "n_words", "n_tokens"])

    ids = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    kind = ids.schema["id"].dataType.simpleString()
    return (ids.mapInArrow(counted, f"id {kind}, n_words long, n_tokens long")
            .withColumnRenamed("id", id_column))
