"""Every job copes with empty posts and messages: it returns rows or nothing, never fails."""

import inspect
import os

import pytest

from conftest import data_dir
from jobpulse.plans import stream_jobs, table_jobs


def _jobs():
    found = []
    for module in (table_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if (not name.startswith("_") and fn.__module__ == module.__name__
                    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]):
                found.append((name, fn))
    return sorted(found, key=lambda job: job[0])


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    src = data_dir("sf0.001")
    out = str(tmp_path_factory.mktemp("empty"))
    for name in ("post_feed", "feed_messages"):
        spark.read.parquet(f"{src}/{name}.parquet").limit(0).coalesce(1).write.parquet(
            os.path.join(out, f"{name}.parquet"))
    for name in ("vocab_seed", "us_states"):
        spark.read.parquet(f"{src}/{name}.parquet").coalesce(1).write.parquet(
            os.path.join(out, f"{name}.parquet"))
    return out


# Jobs whose rows come from the dimension tables, so they keep rows without posts.
FROM_DIMENSIONS = {"state_board", "state_trend_board", "vocabulary_load", "vocabulary_terms",
                   "vocabulary_export", "vocabulary_apply", "vocabulary_learn",
                   "vocabulary_learn_stream"}


@pytest.mark.parametrize("name,job", _jobs(), ids=[n for n, _ in _jobs()])
def test_job_on_empty_feed(spark, empty_dir, name, job):
    rows = job(spark, empty_dir).collect()
    if name == "running_total":
        assert [r.n for r in rows] == [0]
    elif name in FROM_DIMENSIONS:
        assert len(rows) > 0
    else:
        assert rows == []
