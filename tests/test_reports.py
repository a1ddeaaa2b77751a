"""Reports against plain-Python counts over the same stored rows."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from jobpulse.plans import table_jobs as tj
from test_category_jobs import python_posts
from test_more_jobs import _event_time


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    """(folder, admitted posts with event time, author and matched categories, categories)."""
    folder = data_dir(request.param)
    posts, vocab = python_posts(folder)
    for post, row in zip(posts, pq.read_table(f"{folder}/post_feed.parquet").to_pylist()):
        post["time"] = _event_time(row["timestamp_ms"], row["received_at"])
        post["author"] = (row["user"] or {}).get("screen_name")
        post["found"] = [c for t in post["terms"] for c, term in vocab if term == t]
    return folder, [p for p in posts if p["admitted"]], {c for c, _ in vocab}


def test_shares(spark, case):
    folder, posts, names = case
    counts = Counter((p["state"], c) for p in posts for c in p["found"])
    totals = Counter(p["state"] for p in posts for _ in p["found"])
    want = {(s, c): (counts[s, c], counts[s, c] / totals[s] if totals[s] else None)
            for s in {p["state"] for p in posts} for c in names}
    got = {(r.state, r.cluster): (r.n, r.share) for r in tj.category_share_by_state(spark, folder).collect()}
    assert got == want


def test_daily_growth(spark, case):
    folder, posts, names = case
    counts = Counter((p["time"].date(), p["state"], c) for p in posts for c in p["found"])
    one = dt.timedelta(days=1)
    want = {(d, s, c): (counts[d, s, c], counts[d, s, c] - counts[d - one, s, c])
            for d in {p["time"].date() for p in posts} for s in {p["state"] for p in posts} for c in names}
    got = {(r.day, r.state, r.cluster): (r.n, r.change)
           for r in tj.category_growth_by_state(spark, folder).collect()}
    assert got == want


def test_recruiters(spark, case):
    folder, posts, _ = case
    ids = defaultdict(set)
    for p in posts:
        for c in p["found"]:
            if p["author"] is not None and p["state"] is not None:
                ids[p["state"], c, p["author"]].add(p["id"])
    ranked = defaultdict(list)
    for (s, c, a), found in ids.items():
        ranked[s, c].append((-len(found), a.encode()))
    want = {(s, c, i): (a.decode(), -n) for (s, c), rows in ranked.items()
            for i, (n, a) in enumerate(sorted(rows)[:5], 1)}
    got = {(r.state, r.cluster, r.rank): (r.author, r.n) for r in tj.recruiter_directory(spark, folder).collect()}
    assert got == want


def test_topic_health(spark, case):
    folder = case[0]
    rows = {r.msg_offset: r for r in tj.parse_posts(spark, folder).collect()}
    admitted = {r.msg_offset for r in tj.feed_fetch_admit(spark, folder).collect()}
    first, want = {}, defaultdict(Counter)
    messages = pq.read_table(f"{folder}/feed_messages.parquet").to_pylist()
    for m in sorted(messages, key=lambda m: m["msg_offset"]):
        r = rows[m["msg_offset"]]
        hour = want[m["arrival_time"].replace(minute=0, second=0, microsecond=0, tzinfo=None)]
        hour["messages"] += 1
        hour["corrupt"] += r.is_corrupt
        hour["admitted"] += r.msg_offset in admitted
        if r.id is not None:
            hour["posts"] += 1
            hour["redelivered"] += r.id in first
            first.setdefault(r.id, r.msg_offset)
            hour["late"] += (m["arrival_time"].replace(tzinfo=None) - r.event_time) > dt.timedelta(seconds=10)
    names = ("messages", "corrupt", "posts", "admitted", "redelivered", "late")
    got = {r.hour_start: {n: r[n] for n in names} for r in tj.topic_health(spark, folder).collect()}
    assert got == {h: {n: c[n] for n in names} for h, c in want.items()}


def test_notices_are_counted(spark, scratch):
    # Messages made up for this test.
    values = ['{"delete": {"status": {"id": 1}}}', '{"limit": null}', '{"id": 2, "x": {"delete": 1}}', "{", None]
    (spark.createDataFrame(list(enumerate(values)), "msg_offset long, value string")
     .selectExpr("msg_offset", "timestamp'2025-03-10 10:00:00' AS arrival_time", "'' AS msg_key", "value")
     .write.parquet(f"{scratch}/feed_messages.parquet"))
    row = tj.topic_health(spark, scratch).first()
    assert (row.messages, row.corrupt, row.deletes, row.limits, row.posts) == (5, 2, 1, 1, 1)


def test_learned_terms_in_use(spark):
    folder = data_dir("sf0.01")
    posts, vocab = python_posts(folder)
    feed = pq.read_table(f"{folder}/post_feed.parquet", columns=["timestamp_ms", "received_at"]).to_pylist()
    since = {(r.cluster, r.term): r.valid_from for r in tj.vocabulary_learn(spark, folder).collect()
             if (r.cluster, r.term) not in vocab}
    want = dict.fromkeys(since, 0)
    for p, row in zip(posts, feed):
        written = _event_time(row["timestamp_ms"], row["received_at"]).replace(tzinfo=None)
        for t in p["terms"] if p["admitted"] else ():
            for key, start in since.items():
                want[key] += key[1] == t and written >= start
    got = {(r.cluster, r.term): r.n for r in tj.learned_category_usage(spark, folder).collect()}
    assert got == want and len(got) > 0
