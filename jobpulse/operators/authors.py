"""Author activity: per-bucket and rolling counts, top authors and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.timefmt import bucket_index, bucket_time

BATCH_LABEL = "Author counts this batch:"
MINUTE_LABEL = "Author counts (One minute rolling):"


def author_counts(posts: DataFrame, seconds: int = 5) -> DataFrame:
    """(bucket_start, author, n): posts per author per bucket; no author is a group of its own.

    A prolific author only costs one partial-aggregate row per task before the shuffle.
    """
    return (posts.groupBy(bucket_index(F.col("event_time"), seconds).alias("b"), "author")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(bucket_time(F.col("b"), seconds).alias("bucket_start"), "author", "n"))


def top_n(counts: DataFrame, key: str, k: int = 5) -> DataFrame:
    """Ranks 1..k of authors within each ``key`` by n descending, then author ascending.

    Filtering on ``row_number`` lets Spark limit each group before and after the shuffle.
    """
    order = Window.partitionBy(key).orderBy(F.desc("n"), F.asc("author"))
    return (counts.where(F.col("author").isNotNull())
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k))


def top_authors(counts: DataFrame, k: int = 5) -> DataFrame:
    """(bucket_start, rank, author, n) for the k most active authors of each bucket."""
    return top_n(counts, "bucket_start", k).select("bucket_start", "rank", "author", "n")


def rolling_author_counts(posts: DataFrame, length: int = 60, slide: int = 5) -> DataFrame:
    """(window_end, author, n): posts per author in [w - length, w) for every multiple w of slide.

    Posts are first counted per slide-sized bucket; each bucket count is then fanned out to the
    ``length / slide`` windows that contain it and summed, so the fan-out is over aggregates.
    """
    per_bucket = (posts.where(F.col("author").isNotNull())
                  .groupBy(bucket_index(F.col("event_time"), slide).alias("b"), "author")
                  .agg(F.count(F.lit(1)).alias("n")))
    fanned = per_bucket.select(
        "b", "author", "n", F.explode(F.sequence(F.lit(1), F.lit(length // slide))).alias("j"))
    return (fanned.groupBy((F.col("b") + F.col("j")).alias("e"), "author")
            .agg(F.sum("n").alias("n"))
            .select(bucket_time(F.col("e"), slide).alias("window_end"), "author", "n"))


def author_message(label: str, author, n):
    return F.concat(F.lit(label + "\t"), F.lit("Value "), author, F.lit("\tCount "),
                    n.cast("string"))


def author_messages(top: DataFrame) -> DataFrame:
    """(bucket_start, rank, message): the labelled, tab-separated line of each top author."""
    return top.select("bucket_start", "rank",
                      author_message(BATCH_LABEL, F.col("author"), F.col("n")).alias("message"))


def heavy_hitter_authors(posts: DataFrame, threshold: float = 0.005,
                         error: float = 0.001) -> DataFrame:
    """(author, n_est): authors writing at least ``threshold`` of the posts with an author.

    One pass builds a bounded-memory frequent-items sketch (``approx_top_k``, merged across
    tasks) that holds every author above ``threshold - error``; a second pass counts just those
    candidates exactly through a broadcast semi-join.  Memory is bounded by the sketch size
    and the candidate list (at most 1 / (threshold - error) names).
    """
    authored = posts.where(F.col("author").isNotNull()).select("author")
    k = int(math.ceil(1.0 / (threshold - error)))
    tracked = max(10_000, int(math.ceil(10.0 / error)))
    sketch = authored.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(author, {k}, {tracked})").alias("top"))
    # At most k candidates by construction, so the broadcast side is bounded.
    candidates = sketch.select("total", F.explode("top").alias("item")).select(
        "total", F.col("item.item").alias("author"))
    exact = (authored.join(F.broadcast(candidates), "author")
             .groupBy("author", "total").agg(F.count(F.lit(1)).alias("n_est")))
    return (exact.where(F.col("n_est") >= F.lit(threshold) * F.col("total"))
            .select("author", "n_est"))
