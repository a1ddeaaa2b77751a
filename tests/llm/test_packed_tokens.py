"""Packed documents against plain tokenizing, on texts made up for the test."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from jobpulse.llm.chunk_table import ragged
from jobpulse.llm.packing import _token_table, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
CAPACITY = 64


def test_places_and_checksums_like_plain_tokenizing(spark):
    draw = random.Random(8)
    words = ["grün", "don't", "packing", "x" * 90, "日本", "1,234.5", "a", "THE", "(see", "below)", " ", "🙂"]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 5, 20, 60, 63, 64, 200]))) for _ in range(60)]
    texts += [None, "", " \n\t", "twice", "twice"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(spark, docs, TOKENIZER, CAPACITY, 1).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = {}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), CAPACITY)):
            part = ids[start: start + CAPACITY]
            expected[i, piece] = start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= CAPACITY
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / CAPACITY + 1


def test_remembered_ids_equal_plain_tokenizing_of_odd_texts():
    """Texts made up for the test: contractions, marks of composed letters and the tokenizer's own markers."""
    draw = random.Random(3)
    parts = [*"astlvdehTSH'\".,-!<|>_09 \t\néß—日̸̱́ ", "<|endoftext|>", "<|ENDOFTEXT|>", "endoftext", "'re", "'LL"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(3_000)]
    tokenizer, table = Tokenizer.from_file(TOKENIZER), _token_table(TOKENIZER)
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        _, start, length = table.look_up(data, np.array([0, len(data)]))
        assert table.values[ragged(start, length)].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
