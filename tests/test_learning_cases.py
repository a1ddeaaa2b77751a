"""Learner decisions for one epoch, and the multi-epoch learner against a plain simulation."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from jobpulse.operators import learner, learning

VOCAB = [("a", "a"), ("b", "b")]

# (posts as (copies, terms), n, total, action, cluster)
CASES = [
    ([(100, ["x"])], 100, 0, "hold", None),
    ([(101, ["x"])], 101, 0, "new", "x"),
    ([(20, ["x", "a"]), (85, ["x"])], 105, 20, "new", "x"),
    ([(21, ["x", "a"]), (84, ["x"])], 105, 21, "hold", None),
    ([(22, ["x", "a"]), (83, ["x"])], 105, 22, "merge", "a"),
    ([(60, ["x", "a"]), (30, ["x", "b"]), (15, ["x"])], 105, 90, "merge", "a"),
    ([(40, ["x", "a"]), (40, ["x", "b"]), (25, ["x"])], 105, 80, "merge", "b"),
    ([(15, ["x", "a"]), (15, ["x", "b"]), (75, ["x"])], 105, 30, "hold", None),
    ([(1, ["x", "x", "a", "a"])], 2, 4, "hold", None),
]


def _vocab(spark, pairs=VOCAB):
    return spark.createDataFrame(pairs, "cluster string, term string")


def _names(spark, posts):
    """A dictionary for made-up tags that are their own stems."""
    return posts.select(F.explode("tags").alias("tag")).distinct().withColumn("term", F.col("tag"))


@pytest.mark.parametrize("posts,n,total,action,cluster", CASES)
def test_one_epoch(spark, posts, n, total, action, cluster):
    rows = [(0, terms) for copies, terms in posts for _ in range(copies)]
    df = spark.createDataFrame(rows, "e bigint, tags array<string>")
    vocab, names = _vocab(spark), _names(spark, df)
    counts = learning.epoch_counts(df, learning.unknown_tags(names, vocab)).select("term", "n")
    co = learning.cooccurrence(df, names, vocab)
    got = {r.term: r for r in learning.candidate_decisions(counts, co).collect()}["x"]
    assert (got.n, got.total, got.action, got.cluster) == (n, total, action, cluster)
    pruned = learning.candidate_prune(learning.candidate_decisions(counts, co), co).collect()
    assert bool(pruned) == (action == "hold")


def simulate(posts, vocab, origin, seconds, support=100, ratio=0.2):
    """Epoch by epoch, as the learner is defined: {term: (epoch, action, cluster)} and, after every epoch,
    the pool as {(term, cluster): (n, co)}."""
    members = {}
    for c, t in vocab:
        members.setdefault(t, set()).add(c)
    by_epoch = {}
    for ts, terms in posts:
        e = int((ts - origin).total_seconds() // seconds)
        by_epoch.setdefault(e, []).append(terms)
    n, co, result, pools = {}, {}, {}, {}
    for e in sorted(by_epoch):
        for terms in by_epoch[e]:
            for t in terms:
                if t in members:
                    continue
                n[t] = n.get(t, 0) + 1
                for u in terms:
                    for c in members.get(u, ()):
                        co[(t, c)] = co.get((t, c), 0) + 1
        decided = {}
        for t in n:
            if n[t] <= support:
                continue
            mine = {c: v for (tt, c), v in co.items() if tt == t}
            total = sum(mine.values())
            best = max(mine, key=lambda c: (mine[c], c)) if mine else None
            if total / n[t] < ratio:
                decided[t] = ("new", t)
            elif mine and mine[best] / n[t] > ratio:
                decided[t] = ("merge", best)
        for t, (action, c) in decided.items():
            result[t] = (e, action, c)
            members.setdefault(t, set()).add(c)
            del n[t]
            for key in [k for k in co if k[0] == t]:
                del co[key]
        pools[e] = {(t, c): (n[t], v) for (t, c), v in co.items()}
        pools[e] |= {(t, None): (n[t], 0) for t in n if not any(key[0] == t for key in co)}
    return result, pools


ORIGIN = dt.datetime(2025, 3, 10)
SEEDS = [("a", "a"), ("b", "b"), ("b", "bb")]


def made_up_posts(seed, n, first=0, last=600):
    rng = random.Random(seed)
    posts = []
    for i in range(n):
        bias = ["x", "a"] if i % 3 == 0 else (["y", "z"] if i % 5 == 0 else [])
        drawn = [rng.choice(["a", "b", "bb", "x", "y", "z", "w", "v", "rare" + str(i % 90)])
                 for _ in range(rng.randint(1, 4))]
        posts.append((ORIGIN + dt.timedelta(seconds=rng.randint(first, last)), bias + drawn))
    return posts


def check(history, posts, epochs):
    result, pools = simulate(posts, SEEDS, ORIGIN, 20)
    assert {r.term: ((r.epoch_end - ORIGIN).total_seconds() // 20 - 1, r.action, r.cluster)
            for r in history.changes().collect()} == result
    assert result and {r.term for r in history.pool().collect()}.isdisjoint(
        {r.term for r in history.vocabulary().collect()})
    for epoch in epochs:
        known = {(c, t) for c, t in SEEDS} | {(c, t) for t, (e, _, c) in result.items() if e <= epoch}
        assert {(r.cluster, r.term) for r in history.vocabulary(epoch).collect()} == known
        assert {(r.term, r.cluster): (r.n, r.co) for r in history.pool(epoch).collect()} == pools[epoch]
        assert {r.term for r in history.changes(epoch).collect()} == {t for t, v in result.items() if v[0] <= epoch}


def epoch_table(spark, posts):
    df = spark.createDataFrame(posts, "event_time timestamp, tags array<string>")
    return learner.epoch_posts(df, origin=ORIGIN.replace(tzinfo=dt.timezone.utc))


def test_history_matches_simulation_at_every_epoch(spark, scratch):
    early, late = made_up_posts(5, 1500, 0, 299), made_up_posts(6, 1500, 300, 600)
    history = learner.VocabularyHistory(spark, scratch, _vocab(spark, SEEDS),
                                        origin=ORIGIN.replace(tzinfo=dt.timezone.utc))
    history.follow(epoch_table(spark, early), "half")
    check(history, early, [0, 7, 14])
    # Learning goes on after the last epoch, from the stored counters.
    history.follow(epoch_table(spark, early + late), "all")
    assert [tuple(r) for r in history.steps().orderBy("step").collect()] == [(0, 0), (1, 15)]
    check(history, early + late, [3, 14, 15, 22, 30])
    # A post that comes late takes the history back to its epoch.
    belated = (ORIGIN + dt.timedelta(seconds=105), ["x", "b", "b", "new"])
    history.follow(epoch_table(spark, early + late + [belated]), "more")
    assert history.steps().agg(F.max("first")).first()[0] == 15 and history.steps().count() == 3
    check(history, early + late + [belated], [4, 5, 14, 30])
    history.follow(None, "more")


def test_learning_ranking_equals_counting_each_term(spark):
    from conftest import data_dir
    from jobpulse.operators import clusters, terms
    from jobpulse.plans import stream_jobs
    from jobpulse.plans.context import FeedData
    from jobpulse.sources import messages as msg

    folder = data_dir("sf0.01")
    got = {(r.state, r.cluster): (r.n, r.rank)
           for r in stream_jobs.state_ranking_with_learning(spark, folder).collect()}
    d = FeedData(spark, folder)
    posts = d.analysed(msg.admissible(msg.parse_messages(d.messages)))
    history = learner.VocabularyHistory(
        spark, learner.run_folder(spark, "whole_table", folder), d.vocab)
    history.follow(learner.epoch_posts(d.with_state_and_tags(posts)), folder)
    vocab = history.vocabulary()
    occurrences = terms.explode_terms(posts, "event_time", "state")
    counts = (clusters.term_clusters(occurrences, vocab).groupBy("state", "cluster")
              .agg(F.count(F.lit(1)).alias("n")))
    grid = clusters.cluster_grid(posts.select("state").distinct(), vocab, counts)
    assert history.changes().count() > 0
    assert got == {(r.state, r.cluster): (r.n, r.rank) for r in clusters.rank_clusters(grid).collect()}
