"""The post archive against a plain version, whatever the order and the split of the topic."""

import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from jobpulse.plans import stream_jobs
from jobpulse.streaming.archive import settle, start_archive
from jobpulse.streaming.sources import message_file_stream

ONCE = {"availableNow": True}


def number(value):
    if isinstance(value, str):
        return int(value) if value.isascii() and value.isdigit() and int(value) < 2 ** 63 else None
    return value if isinstance(value, int) and not isinstance(value, bool) else None


def plain_archive(rows):
    kept, withdrawn = {}, set()
    for offset, value in sorted(rows):
        try:
            message = json.loads(value or "")
        except ValueError:
            continue
        if not isinstance(message, dict):
            continue
        notice = message.get("delete")
        status = notice.get("status") if isinstance(notice, dict) else None
        if isinstance(status, dict) and number(status.get("id")) is not None:
            withdrawn.add(number(status["id"]))
        if number(message.get("id")) is not None:
            kept.setdefault(number(message["id"]), (offset, message.get("text")))
    return {i: post for i, post in kept.items() if i not in withdrawn}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_topic(spark, folder):
    data = data_dir(folder)
    rows = spark.read.parquet(f"{data}/feed_messages.parquet").select("msg_offset", "value").collect()
    got = {r.id: (r.msg_offset, r.text) for r in stream_jobs.post_archive(spark, data).collect()}
    assert got == plain_archive([tuple(r) for r in rows]) and got


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_notices_act_before_and_after_their_posts(spark, scratch, order):
    # Posts and delete notices made up for the test.
    def post(i, text="t"):
        return json.dumps({"id": i, "text": text})

    def notice(i):
        return json.dumps({"delete": {"status": {"id": i}}})

    parts = [[post(1), post(2, "first"), notice(3), post(4)], [post(2, "again"), notice(1), post(3), "{"],
             [post(1), notice(99), post("5"), notice("4"), None]]
    rows = [(10 * p + i, value) for p, part in enumerate(parts) for i, value in enumerate(part)]
    for p in order:
        df = spark.createDataFrame([r for r in rows if r[0] // 10 == p], "msg_offset bigint, value string")
        df = df.select("msg_offset", F.current_timestamp().alias("arrival_time"),
                       F.lit(None).cast("string").alias("msg_key"), "value")
        df.coalesce(1).write.parquet(f"{scratch}/land/part-{p}")
        # Each part is a run of its own, which goes on from the one before.
        start_archive(message_file_stream(spark, f"{scratch}/land/part-*/*.parquet"), f"{scratch}/archive",
                      os.path.join(scratch, "ck"), ONCE).awaitTermination()
        table = settle(spark, f"{scratch}/archive")
    assert {r.id: (r.msg_offset, r.text) for r in table.collect()} == plain_archive(rows) == {
        2: (1, "first"), 5: (22, "t")}
    assert settle(spark, f"{scratch}/archive").count() == 2


def test_batches_append_deliveries_and_settling_keeps_the_first(spark, scratch):
    # Posts made up for the test; the first is delivered three times, once without its text.
    values = [(7, '{"id": 1, "text": "late"}'), (3, '{"id": 1}'), (5, '{"id": 1, "text": "again"}'), (4, '{"id": 2}')]
    spark.createDataFrame(values, "msg_offset bigint, value string").write.parquet(f"{scratch}/land")
    start_archive(message_file_stream(spark, f"{scratch}/land"), f"{scratch}/archive", f"{scratch}/ck",
                  ONCE).awaitTermination()
    stored = spark.read.parquet(f"{scratch}/archive/posts")
    assert sorted(r.msg_offset for r in stored.collect()) == [3, 4, 5, 7]
    assert {(r.id, r.msg_offset, r.text) for r in settle(spark, f"{scratch}/archive").collect()} == {
        (1, 3, None), (2, 4, None)}
