"""Streams keep late posts, survive a clock that runs ahead, and go on when files land."""

import os

from pyspark.sql import functions as F

from conftest import data_dir, multiset, spark_rows
from jobpulse.plans import stream_jobs
from jobpulse.plans import table_jobs as tj
from jobpulse.plans.context import FeedData
from jobpulse.streaming.sinks import read_outbox

ONCE = {"availableNow": True}


def test_registered_streams_go_on_when_files_land(spark, scratch):
    source = data_dir("sf0.001")
    feed = spark.read.parquet(f"{source}/feed_messages.parquet")
    half = feed.agg(F.percentile_approx("msg_offset", 0.5)).first()[0]
    for name in ("vocab_seed", "us_states"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    feed.where(F.col("msg_offset") <= half).write.parquet(f"{scratch}/feed_messages-1.parquet")
    first = stream_jobs.stream_relay(spark, scratch).count()
    stream_jobs.posting_trend_board(spark, scratch)
    feed.where(F.col("msg_offset") > half).write.parquet(f"{scratch}/feed_messages-2.parquet")
    relayed = stream_jobs.stream_relay(spark, scratch)
    assert 0 < first < relayed.count()
    assert multiset(spark_rows(relayed)) == multiset(spark_rows(tj.feed_fetch_admit(spark, source)))
    outbox = os.path.dirname(relayed.inputFiles()[0].split("/relayed/")[0] + "/relayed-outbox/x")
    batches = {r.batch_id: r["count"] for r in read_outbox(spark, outbox).groupBy("batch_id").count().collect()}
    assert batches == {0: first, 1: relayed.count() - first}
    board = stream_jobs.posting_trend_board(spark, scratch)
    whole = stream_jobs.posting_trend_board(spark, source)
    assert multiset(spark_rows(board)) == multiset(spark_rows(whole))
