"""Streaming jobs end with the table result, whatever the batch split, and after a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_dir, multiset, spark_rows
from jobpulse.operators import admission, clusters
from jobpulse.plans import table_jobs as tj
from jobpulse.plans.context import FeedData
from jobpulse.sources.feed import flatten_posts
from jobpulse.streaming.sources import post_feed_stream

ONCE = {"availableNow": True}


def land_in_slices(spark, src, dest, order_col, slices):
    """Copy a table into ``slices`` files ordered by ``order_col``, as a feed would land them."""
    df = spark.read.parquet(src)
    bounds = df.select(F.percentile_approx(order_col, [i / slices for i in range(1, slices)])
                       .alias("q")).first().q
    edges = [None] + list(bounds) + [None]
    paths = []
    for i in range(slices):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) <= edges[i + 1])
        path = os.path.join(dest, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_learning_stream_equals_table(spark, scratch):
    from jobpulse.operators.learner import VocabularyHistory
    from jobpulse.streaming.learning import LearningStream, start_vocabulary_learning
    d = FeedData(spark, data_dir("sf0.01"))
    land = os.path.join(scratch, "landing")
    land_in_slices(spark, f"{d.data_dir}/post_feed.parquet", land, "received_at", 3)

    def tagged(batch):
        return d.with_state_and_tags(admission.admitted_posts(flatten_posts(batch)))

    learning = LearningStream(VocabularyHistory(spark, os.path.join(scratch, "learn"), d.vocab))
    start_vocabulary_learning(post_feed_stream(spark, f"{land}/part-*/*.parquet", max_files=1), tagged, learning,
                              os.path.join(scratch, "ck"), trigger=ONCE).awaitTermination()
    mid = learning.history.changes().count()
    learning.close_all()
    assert 0 < mid <= learning.history.changes().count()
    for table in ("changes", "pool"):
        want = {"changes": tj.vocabulary_changes, "pool": tj.learner_pool}[table](spark, d.data_dir)
        assert multiset(spark_rows(getattr(learning.history, table)())) == multiset(spark_rows(want))


def test_registered_stream_learner_equals_table(spark):
    from jobpulse.plans import stream_jobs
    folder = data_dir("sf0.01")
    got = sorted(stream_jobs.vocabulary_learn_stream(spark, folder).collect())
    assert got == sorted(tj.vocabulary_learn(spark, folder).collect())
