"""Importance resampling against a plain version, on texts made up for the test."""

import hashlib
import math
import re
import zlib
from collections import Counter

from jobpulse.llm.importance import draw_documents, importance_weights


def plain_features(text):
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def test_like_a_plain_version(spark):
    texts = {i: " ".join(f"word{(i * k) % 17}" for k in range(i)) for i in range(60)}
    texts |= {60: None, 61: "", 62: " ,.\x00 ", 63: "ÄÖ Ü1! Straße\tÄ", 64: "Solo", 65: "a b " * 50_000,
              66: texts[40], 67: texts[40].upper()}
    target = ["word1 word2 word3", None, "word4 word1", "word1 word2"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, weight int")
    weighted = importance_weights(spark, docs, spark.createDataFrame([(t,) for t in target], "text string"))
    got = {r.doc_id: r for r in draw_documents(spark, weighted, 25, 20, 7).collect()}

    found = {i: plain_features(t) for i, t in texts.items()}
    source = Counter(b for _, runs in found.values() for b in runs)
    wanted = Counter(b for t in target for b in plain_features(t)[1])
    expected = {}
    for i, (n_words, runs) in found.items():
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + 10_000)
                                            / ((source[b] + 1) * (wanted.total() + 10_000)))) for b in runs]
        weight = sum(gains) // len(gains) if gains else 0
        noise = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2 ** 32)))
        expected[i] = [n_words, len(runs), weight, score, None]
    large = sorted((i for i in found if found[i][0] >= 20), key=lambda i: (-expected[i][3], i))
    for rank, i in enumerate(large[:25 * len(large) // 100], 1):
        expected[i][4] = rank
    assert {i: [r.n_words, r.n_features, r.weight, r.score, r.rank] for i, r in got.items()} == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert draw_documents(spark, importance_weights(spark, none, none), 25, 20, 7).collect() == []
