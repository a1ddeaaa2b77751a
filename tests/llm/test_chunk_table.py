"""What a Python worker's memory of encoded chunks holds, and how much it asks for at once."""

import numpy as np

from jobpulse.llm import chunk_table
from jobpulse.llm.chunk_table import ChunkTable, ragged


def test_many_new_chunks_are_encoded_in_bounded_groups():
    asked = []

    def encode(chunks):
        asked.append(len(chunks))
        return [[int(c)] * (int(c) % 3) for c in chunks]

    numbers = list(range(5_000)) + [7, 4_999, 7]
    data = " ".join(map(str, numbers)).encode()
    table = ChunkTable(encode)
    _, start, length = table.look_up(np.frombuffer(data, np.uint8), np.array([0, len(data)]))

    assert table.values[ragged(start, length)].tolist() == [n for n in numbers for _ in range(n % 3)]
    assert sum(asked) == 5_000
    assert max(asked) <= chunk_table.ENCODED_TOGETHER < 5_000


def test_a_word_is_encoded_once_in_any_case_and_beside_any_punctuation():
    asked = []

    def encode(chunks):
        asked.extend(chunks)
        return [[len(c)] for c in chunks]

    data = "Word, word. (WORD) word's word\tWörd wörd,".encode()
    table = ChunkTable(encode, apart=",.()", fold=True)
    row, start, length = table.look_up(np.frombuffer(data, np.uint8), np.array([0, 5, 5, len(data)]))

    assert sorted(asked) == sorted(["Word", ",", ".", "(", ")", "word's", "Wörd", "wörd"])
    assert table.values[ragged(start, length)].tolist() == [4, 1, 4, 1, 1, 4, 1, 6, 4, 4, 4, 1]
    assert row.tolist() == [0, 0] + [2] * 10


def test_a_full_table_keeps_the_chunks_that_many_slices_use():
    asked = []

    def encode(chunks):
        asked.extend(chunks)
        return [[int(c)] * (int(c) % 3) for c in chunks]

    table = ChunkTable(encode, max_chunks=100)
    for at in range(0, 3_000, 30):
        numbers = [*range(10), *range(at + 10, at + 40)]
        data = " ".join(map(str, numbers)).encode()
        _, start, length = table.look_up(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        assert table.values[ragged(start, length)].tolist() == [n for n in numbers for _ in range(n % 3)]
        assert len(table.known) <= 100
    assert len(asked) == 3_010
