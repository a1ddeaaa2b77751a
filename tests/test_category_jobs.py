"""Stem-dependent jobs against a plain-Python computation over the same stored rows."""

import datetime as dt
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import porter2_plain
from conftest import data_dir
from jobpulse.plans import table_jobs as tj

WORD = re.compile(r"(?<![A-Za-z0-9_])job(?![A-Za-z0-9_])", re.I)


def python_posts(folder):
    feed = pq.read_table(f"{folder}/post_feed.parquet").to_pylist()
    states = pq.read_table(f"{folder}/us_states.parquet").to_pylist()
    seed = pq.read_table(f"{folder}/vocab_seed.parquet").to_pylist()
    codes = sorted(r["code"] for r in states if r["kind"] == "state")
    loc = re.compile(r"[A-Za-z0-9_]+, (?:" + "|".join(codes) + r")(?![A-Za-z0-9_])")
    vocab = {(r["cluster"], t) for r in seed for t in r["terms"] if t is not None}
    posts = []
    for r in feed:
        text = r["text"]
        state = None
        tags = []
        if text is not None:
            toks = [t for t in re.split(r"[^A-Za-z0-9_]+", text) if t in codes]
            state = toks[-1] if toks else None
            clean = loc.sub("", re.sub(r"http[^ ]*", "", text))
            for tok in clean.split():
                if tok.startswith("#"):
                    t = re.sub(r"[^A-Za-z0-9_]", "", tok).lower()
                    if t:
                        tags.append(t)
        terms = [s for s in (porter2_plain.stem(t) for t in tags) if s not in ("job", "hire")]
        place = r["place"] or {}
        admitted = (place.get("country_code") == "US" and r["lang"] == "en"
                    and text is not None and WORD.search(text) is not None)
        posts.append({"id": r["id"], "state": state, "tags": tags, "terms": terms,
                      "admitted": admitted})
    return posts, vocab


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = data_dir(request.param)
    posts, vocab = python_posts(folder)
    return folder, posts, vocab


def test_terms_and_dictionary(spark, case):
    folder, posts, vocab = case
    want = Counter((p["id"], i, t) for p in posts for i, t in enumerate(p["terms"]))
    got = Counter((r.id, r.pos, r.term) for r in tj.post_terms(spark, folder).collect())
    assert got == want
    tags = Counter(t for p in posts for t in p["tags"])
    got = {r.tag: (r.term, r.n) for r in tj.term_dictionary(spark, folder).collect()}
    assert got == {t: (porter2_plain.stem(t), n) for t, n in tags.items()}


def _ranking(posts, vocab):
    clusters = sorted({c for c, _ in vocab})
    counts = Counter()
    seen = set()
    for p in posts:
        if not p["admitted"]:
            continue
        seen.add(p["state"])
        for t in p["terms"]:
            for c, tt in vocab:
                if tt == t:
                    counts[(p["state"], c)] += 1
    rows = {}
    for s in seen:
        ordered = sorted(clusters, key=lambda c: (-counts[(s, c)], c))
        for rank, c in enumerate(ordered, 1):
            rows[(s, c)] = (counts[(s, c)], rank)
    return rows


def test_state_ranking_board_and_messages(spark, case):
    folder, posts, vocab = case
    want = _ranking(posts, vocab)
    got = {(r.state, r.cluster): (r.n, r.rank)
           for r in tj.state_cluster_ranking(spark, folder).collect()}
    assert got == want
    counts = {(r.state, r.cluster): r.n for r in tj.state_cluster_counts(spark, folder).collect()}
    assert counts == {k: v[0] for k, v in want.items() if v[0] > 0}
    messages = {r.state: json.loads(r.message) for r in tj.ranking_messages(spark, folder).collect()}
    for state, message in messages.items():
        key = "null" if state is None else state
        pairs = sorted(((c, n) for (s, c), (n, rank) in want.items() if s == state),
                       key=lambda x: want[(state, x[0])][1])
        assert message == {key: [[c, n] for c, n in pairs]}
    board = {r.state: r.clusters for r in tj.state_board(spark, folder).collect()}
    assert len(board) == 50
    for s, names in board.items():
        expected = [c for (st, c), _ in sorted(((k, v) for k, v in want.items() if k[0] == s),
                                                key=lambda kv: kv[1][1])]
        assert names == (", ".join(expected) if expected else "N/A")


def test_one_epoch_learning(spark, case):
    folder, posts, vocab = case
    known = {t for _, t in vocab}
    n, co = Counter(), Counter()
    for p in posts:
        if not p["admitted"]:
            continue
        for t in p["terms"]:
            if t in known:
                continue
            n[t] += 1
            for u in p["terms"]:
                for c, tt in vocab:
                    if tt == u:
                        co[(t, c)] += 1
    got_n = {r.term: r.n for r in tj.candidate_counts(spark, folder).collect()}
    assert got_n == dict(n)
    got_co = {(r.term, r.cluster): r.co for r in tj.candidate_cooccurrence(spark, folder).collect()}
    assert got_co == dict(co)
    for r in tj.candidate_decisions(spark, folder).collect():
        mine = {c: v for (t, c), v in co.items() if t == r.term}
        total = sum(mine.values())
        best = max(mine, key=lambda c: (mine[c], c)) if mine else None
        if n[r.term] <= 100:
            action = "hold"
        elif total / n[r.term] < 0.2:
            action = "new"
        elif mine[best] / n[r.term] > 0.2:
            action = "merge"
        else:
            action = "hold"
        assert (r.total, r.best, r.action) == (total, best, action)


def test_seed_vocabulary_is_kept(spark, case):
    folder, _, vocab = case
    grown = {(r.cluster, r.term): r.valid_from for r in tj.vocabulary_apply(spark, folder).collect()}
    assert vocab <= set(grown)
    assert all(grown[p].replace(tzinfo=None) == dt.datetime(1970, 1, 1) for p in vocab)


def test_ranking_snapshots(spark):
    folder = data_dir("sf0.001")
    snaps = tj.state_ranking_snapshots(spark, folder)
    ends = [r.snapshot_end for r in snaps.select("snapshot_end").distinct().collect()]
    ends = sorted(ends)
    posts = tj.FeedData(spark, folder).admitted_terms
    from pyspark.sql import functions as F
    from jobpulse.operators import clusters
    vocab = tj.FeedData(spark, folder).vocab
    got = {(r.snapshot_end, r.state, r.cluster): (r.n, r.rank) for r in snaps.collect()}
    for end in [ends[0], ends[len(ends) // 2], ends[-1]]:
        before = posts.where(F.col("event_time") < F.lit(end))
        matched = clusters.term_clusters(before.select("state", F.explode("terms").alias("term")), vocab)
        grid = clusters.cluster_grid(before.select("state").distinct(), vocab,
                                     matched.groupBy("state", "cluster").agg(F.count("term").alias("n")))
        want = {(end, r.state, r.cluster): (r.n, r.rank)
                for r in clusters.rank_clusters(grid).collect()}
        assert {k: v for k, v in got.items() if k[0] == end} == want
