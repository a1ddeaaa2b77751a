"""Sinks: channel publishing, result logs and versioned state tables.

A channel publisher is injected as a factory returning ``publish(channel, messages)``; it is
created once per partition on the executors, so a connection serves a whole partition.
Publishing from ``foreachBatch`` is at-least-once: a replayed batch can publish again, and
the batch id travels with every message so that a consumer can drop repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.sources.versions import VersionedTable

Publisher = Callable[[str, Iterable[str]], None]


def publish(df: DataFrame, column: str, channel: str,
            publisher_factory: Callable[[], Publisher] | None, batch_id: int,
            outbox: str) -> None:
    """Publish ``column`` of every row on ``channel``, one client per partition; without a
    publisher the messages go to ``outbox/channel=<channel>/batch_id=N``."""
    if publisher_factory is None:
        log_batch(df.select(F.col(column).alias("message")), f"{outbox}/channel={channel}", batch_id)
        return

    def send(rows):
        client = publisher_factory()
        client(channel, (f"{batch_id}\t{r[0]}" for r in rows))

    df.select(column).foreachPartition(send)


def publish_in_order(messages: DataFrame, channel: str, publisher_factory: Callable[[], Publisher] | None,
                     batch_id: int, outbox: str) -> None:
    """Publish ``value`` of every message in the order of the topic, as ``batch id, offset, value`` between
    tabs, so that a consumer can tell repeats and gaps.

    A topic keeps order within its partitions only, so each of them (``topic_partition``; without that
    column the topic is one) has one client, which sends the batch's rows as the sort delivers them.
    How long that can take is bounded by the size of a micro-batch.  Without a publisher the values go
    to the outbox, where order means nothing.
    """
    if publisher_factory is None:
        publish(messages, "value", channel, None, batch_id, outbox)
        return

    def send(rows):
        client = publisher_factory()
        client(channel, (f"{batch_id}\t{r.msg_offset}\t{r.value}" for r in rows))

    parts = [c for c in messages.columns if c == "topic_partition"]
    placed = messages.repartition(*parts) if parts else messages.repartition(1)
    placed.sortWithinPartitions(*parts, "msg_offset").foreachPartition(send)


def log_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch's result lines to ``folder/batch_id=N`` (overwritten on replay)."""
    df.write.mode("overwrite").json(f"{folder.rstrip('/')}/batch_id={batch_id}")


def read_outbox(spark: SparkSession, *outboxes: str) -> DataFrame:
    """(channel, batch_id, message) of all messages that jobs left in their outboxes."""
    boxes = [spark.read.schema("message string, channel string, batch_id bigint").json(box)
             for box in outboxes]
    return reduce(DataFrame.unionByName, boxes).select("channel", "batch_id", "message")


def preview(df: DataFrame, rows: int = 10) -> None:
    """Print the first rows of a result, as an operator would watch a running job."""
    df.show(rows, truncate=False)


def add_counts(table: VersionedTable, batch_id: int, increments: DataFrame, keys: list[str],
               schema: str) -> DataFrame:
    """Merge count increments into ``table`` as version ``batch_id``; null keys merge as keys.

    Summing by key (a group-by, not a join) keeps the null state as a key of its own.
    """
    previous = table.read(table.latest(below=batch_id), schema)
    merged = (previous.unionByName(increments.select(*keys, "n"))
              .groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n")))
    return table.write(merged, batch_id)


def write_to_kafka(df: DataFrame, servers: str, topic: str, key: str = "msg_offset",
                   value: str = "value") -> None:
    """Write a batch's rows to a Kafka topic (the message value unchanged, keyed by ``key``).

    Needs the Spark Kafka connector.  Called from ``foreachBatch``, it is at-least-once: a
    replayed batch writes its rows again.
    """
    (df.select(F.col(key).cast("string").alias("key"), F.col(value).alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
