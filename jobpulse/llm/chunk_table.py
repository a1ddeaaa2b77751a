"""Per-process memory of what each distinct chunk of text encodes to.

Texts repeat their chunks, so a tokenizer needs to see each distinct chunk once.  The table maps
a chunk's 64-bit hash to a run of integers and is looked up for all chunks of a text slice at once.
When it would hold more than ``max_chunks`` chunks, the half used least is forgotten, which bounds a
worker's memory and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from jobpulse.llm.hashing import NOT_SPACE, span_hashes

#: Chunks that are encoded at once: a tokenizer's results take far more memory than the integers kept of them.
ENCODED_TOGETHER = 2_000
ASCII_LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated ranges ``start .. start + length``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class ChunkTable:
    """``encode`` turns a list of chunks into a list of integer sequences.

    A chunk is what stands between white space.  ``apart`` are ASCII characters that ``encode`` always
    parts from a letter A-Z next to them: chunks end there too, so that a word is the same chunk with
    and without a comma.  With ``fold``, chunks of such letters alone are the same in any case.
    """

    def __init__(self, encode: Callable[[list[str]], list], max_chunks: int = 600_000,
                 apart: str = "", fold: bool = False) -> None:
        self.encode, self.max_chunks, self.fold = encode, max_chunks, fold
        self.apart = np.isin(np.arange(256), list(apart.encode("ascii")))
        self.known = np.zeros(0, np.uint64)
        self.uses = np.zeros(0, np.int32)
        self.start = np.zeros(0, np.int32)
        self.length = np.zeros(0, np.int32)
        self.values = np.zeros(0, np.int32)

    def _chunks(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """(hash, row, start, end) of every chunk, in order.  A chunk never crosses a row."""
        if not len(data):
            return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
        solid, letter, apart = NOT_SPACE[data], ASCII_LETTERS[data], self.apart[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = (solid[1:] != solid[:-1]) | (letter[1:] & apart[:-1]) | (apart[1:] & letter[:-1])
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        first, last = edges[:-1], edges[1:]
        if self.fold:
            data = np.where(np.repeat(np.logical_and.reduceat(letter, first), last - first), data | 32, data)
        chunk = solid[first]
        first, last = first[chunk], last[chunk]
        return span_hashes(data, first, last), np.searchsorted(offsets, first, "right") - 1, first, last

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``hashes`` stand in the table or would, and which of them it lacks."""
        at = np.searchsorted(self.known, hashes)
        new = at == len(self.known)
        new[~new] = self.known[at[~new]] != hashes[~new]
        return at, new

    def _forget(self) -> None:
        """Keeps the half of the chunks that most slices used; older uses count half from then on."""
        keep = np.sort(np.argsort(-self.uses, kind="stable")[: len(self.known) // 2])
        self.values = self.values[ragged(self.start[keep], self.length[keep])]
        self.known, self.uses, self.length = self.known[keep], self.uses[keep] // 2, self.length[keep]
        self.start = (np.cumsum(self.length) - self.length).astype(np.int32)

    def _learn(self, at: np.ndarray, hashes: np.ndarray, chunks: list[str]) -> None:
        """Adds ascending ``hashes``, each before the place ``at`` of the table."""
        lengths, values = [], [self.values]
        for k in range(0, len(chunks), ENCODED_TOGETHER):
            coded = self.encode(chunks[k: k + ENCODED_TOGETHER])
            lengths.append(np.fromiter(map(len, coded), np.int32, len(coded)))
            values.append(np.fromiter(chain.from_iterable(coded), np.int32, int(lengths[-1].sum())))
        length = np.concatenate(lengths)
        start = len(self.values) + np.cumsum(length) - length
        self.values = np.concatenate(values)
        self.known = np.insert(self.known, at, hashes)
        self.uses = np.insert(self.uses, at, 0)
        self.start = np.insert(self.start, at, start)
        self.length = np.insert(self.length, at, length)

    def look_up(self, data: np.ndarray, offsets: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, start, length) of every chunk of a text slice; start and length point into
        ``values``."""
        hashes, row, first, last = self._chunks(data, offsets)
        distinct, seen, codes = np.unique(hashes, return_index=True, return_inverse=True)
        at, new = self._find(distinct)
        if len(self.known) + np.count_nonzero(new) > self.max_chunks:
            self._forget()
            at, new = self._find(distinct)
        if new.any():
            raw = data.tobytes()
            self._learn(at[new], distinct[new],
                        [raw[a:b].decode() for a, b in zip(first[seen[new]], last[seen[new]])])
            at += np.cumsum(new) - new
        self.uses[at] += 1
        return row, self.start[at][codes], self.length[at][codes]
