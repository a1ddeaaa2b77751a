"""The values that each stage of the corpus pipeline returns, on texts made up for the tests."""

import random

import pytest

from corpus_pipeline import (cut_repeated_passages, drop_benchmark_leaks, keep_good_quality,
                             keep_one_of_near_copies, pack_sequences)

SCHEMA = "doc_id long, text string, lang string, n_chars long"
LETTERS = str.maketrans("0123456789", "abcdefghij")


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(str(draw.randrange(5000)).translate(LETTERS) for _ in range(n))


@pytest.fixture()
def table(spark):
    def make(rows):
        return spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in rows], SCHEMA)
    return make


def kept(stage, spark, docs, folder=""):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return sorted((tuple(r) for r in found.collect()), key=repr)


def test_quality_keeps_documents_like_the_good_ones(spark, table, scratch):
    rows = [(i, prose(i, 80) if i % 2 else "$$$ 1234 !!! " * (20 + i)) for i in range(120)]
    spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int").write.parquet(
        f"{scratch}/labels.parquet")
    found = kept(keep_good_quality, spark, table(rows), scratch)
    assert [r[0] for r in sorted(found)] == list(range(1, 120, 2))


def test_one_of_every_group_of_near_copies_stays(spark, table):
    rows = []
    for family in range(4):  # changed words add up, so only some members are similar to each other
        base, draw = prose(family, 120).split(), random.Random(family)
        for member in range(12):
            text = list(base)
            for at in draw.sample(range(120), member // 2):
                text[at] = f"changed{draw.randrange(10**6)}"
            rows.append((len(rows) + 5, " ".join(text)))
    rows += [(1, None), (2, ""), (3, "two words"), (4, "Two  words"), (None, prose(0, 120))]

    sets = {i: {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set()
            for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    expected = {i for i in sets if group[i] == i} | {None}
    assert len(expected) < len(rows) - 20
    assert {r[0] for r in kept(keep_one_of_near_copies, spark, table(rows))} == expected


def test_repeated_passages_are_cut_from_later_documents(spark, table):
    passage = prose(1, 30)
    rows = [(1, f"First {passage}"), (2, f"é{passage}ü"), (3, passage), (4, None), (5, ""), (6, prose(2, 40))]
    found = kept(cut_repeated_passages, spark, table(rows))
    assert found == sorted([(1, rows[0][1], "en", len(rows[0][1])), (2, "éü", "en", 2), (4, None, "en", 0),
                            (5, "", "en", 0), (6, rows[5][1], "en", len(rows[5][1]))], key=repr)


def test_documents_with_benchmark_items_go(spark, table, scratch):
    item = prose(3, 40)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    rows = [(1, f"{prose(4, 50)} {item.upper()} {prose(5, 20)}"), (2, prose(6, 90)), (3, None), (None, item),
            (5, " ".join(item.split()[:15]))]
    assert {r[0] for r in kept(drop_benchmark_leaks, spark, table(rows), scratch)} == {2, 3, 5}


def test_every_document_is_packed(spark, table):
    rows = [(i, prose(i, 10 + 40 * i)) for i in range(30)] + [(90, None), (91, ""), (92, prose(92, 5000))]
    found = pack_sequences(spark, table(rows), "").collect()
    assert {r.doc_id for r in found} == {i for i, _ in rows}
    assert sum(r.doc_id == 92 for r in found) > 1
    used = {}
    for r in found:
        used[r.sequence_id] = used.get(r.sequence_id, 0) + r.length
    assert max(used.values()) <= 4096 and len(used) <= 1.1 * sum(used.values()) / 4096 + 1
