"""More jobs against plain-Python computations over the same stored rows."""

import datetime as dt
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from jobpulse.plans import table_jobs as tj
from test_category_jobs import python_posts

WORD_RE = re.compile(r"(?<![A-Za-z0-9_])job(?![A-Za-z0-9_])", re.I)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _event_time(ts_ms, fallback):
    if ts_ms is not None and re.fullmatch(r"[0-9]+", ts_ms) and int(ts_ms) > 0:
        return EPOCH + dt.timedelta(milliseconds=int(ts_ms))
    return fallback


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_heavy_hitters(spark, folder):
    d = data_dir(folder)
    rows = pq.read_table(f"{d}/post_feed.parquet").to_pylist()
    authors = Counter()
    for r in rows:
        place = r["place"] or {}
        text = r["text"]
        user = r["user"] or {}
        if (place.get("country_code") == "US" and r["lang"] == "en" and text is not None
                and WORD_RE.search(text) and user.get("screen_name") is not None):
            authors[user["screen_name"]] += 1
    total = sum(authors.values())
    got = {r.author: r.n_est for r in tj.heavy_hitter_authors(spark, d).collect()}
    for a, n in authors.items():
        if n >= 0.005 * total:
            assert a in got
    for a, n in got.items():
        assert authors[a] >= 0.004 * total
        assert abs(n - authors[a]) <= 0.001 * total


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_term_contexts_and_window_terms(spark, folder):
    d = data_dir(folder)
    posts, _ = python_posts(d)
    rows = pq.read_table(f"{d}/post_feed.parquet").to_pylist()
    want_ctx = Counter()
    windows = Counter()
    seen = set()
    for p, r in zip(posts, rows):
        if not p["admitted"]:
            continue
        for t in p["terms"]:
            if t != "job":
                want_ctx[(p["id"], t, tuple(p["terms"]))] += 1
        et = _event_time(r["timestamp_ms"], r["received_at"])
        w = EPOCH + dt.timedelta(seconds=5 * ((et - EPOCH) // dt.timedelta(seconds=5)))
        seen.add((w, p["state"]))
        for t in p["terms"]:
            windows[(w, p["state"], t)] += 1
    got_ctx = Counter((r.id, r.term, tuple(r.context))
                      for r in tj.term_contexts(spark, d).collect())
    assert got_ctx == want_ctx
    want_win = dict(windows)
    for w, s in seen:
        if not any(k[0] == w and k[1] == s for k in windows):
            want_win[(w, s, None)] = 0
    got_win = {(r.window_start.replace(tzinfo=dt.timezone.utc), r.state, r.term): r.n
               for r in tj.state_window_terms(spark, d).collect()}
    assert got_win == want_win


def test_candidate_prune_keeps_held_terms(spark):
    d = data_dir("sf0.01")
    decisions = {r.term: r for r in tj.candidate_decisions(spark, d).collect()}
    co = Counter({(r.term, r.cluster): r.co for r in tj.candidate_cooccurrence(spark, d).collect()})
    want = set()
    for t, r in decisions.items():
        if r.action != "hold":
            continue
        mine = [(c, v) for (tt, c), v in co.items() if tt == t]
        if mine:
            want |= {(t, c, r.n, v) for c, v in mine}
        else:
            want.add((t, None, r.n, 0))
    got = {(r.term, r.cluster, r.n, r.co) for r in tj.candidate_prune(spark, d).collect()}
    assert got == want


def _python_parse(value):
    """The message rule: exactly one JSON object, fields read by name with their JSON type."""
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return obj


def _string(obj, *path):
    for key in path:
        if not isinstance(obj, dict) or key not in obj:
            return None
        obj = obj[key]
    return obj if isinstance(obj, str) else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_and_admission_against_python_json(spark, folder):
    d = data_dir(folder)
    rows = pq.read_table(f"{d}/feed_messages.parquet").to_pylist()
    parsed = {r.msg_offset: r for r in tj.parse_posts(spark, d).collect()}
    admitted = {r.msg_offset: r.value for r in tj.feed_fetch_admit(spark, d).collect()}
    want_admitted = {}
    for row in rows:
        obj = _python_parse(row["value"])
        got = parsed[row["msg_offset"]]
        assert got.is_corrupt == (obj is None), row["value"]
        if obj is None:
            continue
        assert got.text == _string(obj, "text")
        assert got.lang == _string(obj, "lang")
        assert got.country_code == _string(obj, "place", "country_code")
        assert got.author == _string(obj, "user", "screen_name")
        assert got.post_id == _string(obj, "id_str")
        text = _string(obj, "text")
        if (text is not None and WORD_RE.search(text) and _string(obj, "lang") == "en"
                and _string(obj, "place", "country_code") == "US"):
            want_admitted[row["msg_offset"]] = row["value"]
    assert admitted == want_admitted
