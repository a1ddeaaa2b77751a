"""Language profiles on languages made up for the tests."""

import random
import re
from collections import Counter

import pytest

from jobpulse.llm import language
from jobpulse.llm.language import fit_languages, gram_counts, identify_languages

SYLLABLES = {"aa": "ka lo mi tu re", "bb": "schu pfe itz öde gru", "cc": "ció ña lla que rro"}


def passage(name, seed, n=60):
    draw = random.Random(f"{name}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[name].split(), k=draw.randint(1, 4))) for _ in range(n))


def plain_counts(text):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        padded = f" {word} "
        counts.update(padded[i: i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
    del counts[" "]
    return counts


@pytest.mark.parametrize("piece", [1 << 16, 50])
def test_counts_like_word_by_word(monkeypatch, piece):
    monkeypatch.setattr(language, "PIECE_CHARACTERS", piece)
    for text in ["It's 3 o'clock -- Ähm, ÄHM!", "x", "  ", "".join(passage("bb", 1)), "日本 2"]:
        grams, counts = gram_counts(text)
        spelled = {"".join(chr(g >> 21 * k & 0x1FFFFF) for k in (2, 1, 0)).strip("\0"): n
                   for g, n in zip(grams.tolist(), counts.tolist())}
        assert spelled == dict(plain_counts(text))


def test_held_out_texts_and_odd_rows(spark):
    rows = [(i, passage(name, i), name) for i, name in enumerate(sorted(SYLLABLES) * 20)]
    odd = [(900, None, "aa"), (901, "12 + 3 = ?", "bb"), (902, "", None), (903, passage("cc", 1).upper(), None),
           (904, passage("aa", 2, 60_000), None), (904, "Schupfe", None), (None, "ka", "zz")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    profiles = fit_languages(docs.where("doc_id % 4 > 0 OR doc_id IS NULL"))
    assert profiles.languages == sorted(SYLLABLES)
    found = identify_languages(docs, profiles).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in found if r.doc_id is not None and r.doc_id < 900)
    assert all(0 <= r.score <= 1 for r in found)
    assert sorted((r.doc_id, r.lang_pred) for r in found if (r.doc_id or 0) >= 900) == [
        (900, "und"), (901, "und"), (902, "und"), (903, "cc"), (904, "aa"), (904, "bb")]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ka lo", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify_languages(docs, fit_languages(docs)).collect()] == ["und"]
    assert identify_languages(docs.limit(0), fit_languages(docs)).collect() == []
