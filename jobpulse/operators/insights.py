"""Reports on the category counts: shares, daily growth, learned terms and recruiters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.timefmt import bucket_index
from jobpulse.operators.clusters import cluster_names
from jobpulse.operators.terms import STOP_TERMS

DAY = 86_400


def tag_clusters(dictionary: DataFrame, vocab: DataFrame) -> DataFrame:
    """``vocab`` by tag: every tag whose stem is a term of it; stop terms belong to no category."""
    return dictionary.join(vocab.distinct(), "term").where(~F.col("term").isin(list(STOP_TERMS)))


def category_shares(grid: DataFrame) -> DataFrame:
    """Adds ``share``: n divided by the state's sum of n, null for a state without any match."""
    total = F.sum("n").over(Window.partitionBy("state"))
    return grid.withColumn("share", F.col("n") / F.nullif(total, F.lit(0)))


def daily_tag_counts(posts: DataFrame) -> DataFrame:
    """(day, state, tag, n) of posts with ``state`` and ``tags``; a post without tags counts under
    the null tag, so that every day and state with a post is there."""
    day = F.date_from_unix_date(bucket_index(F.col("event_time"), DAY).cast("int"))
    return (posts.select(day.alias("day"), "state", F.explode_outer("tags").alias("tag"))
            .groupBy("day", "state", "tag").agg(F.count(F.lit(1)).alias("n")))


def category_growth(daily: DataFrame, by_tag: DataFrame, vocab: DataFrame) -> DataFrame:
    """(day, state, cluster, n, change) for every day with posts, state seen and category: the
    day's matched occurrences and how many more they are than on the calendar day before."""
    counts = (daily.join(by_tag.select("tag", "cluster"), "tag")
              .groupBy("day", "state", "cluster").agg(F.sum("n").alias("n")))
    states = daily.agg(F.collect_set(F.struct("state"))).scalar()
    asked = (daily.select("day").distinct().select("day", F.inline(states))
             .select("day", "state", F.explode(cluster_names(vocab)).alias("cluster"),
                     F.lit(0).alias("n"), F.lit(0).alias("change"), F.lit(True).alias("asked")))
    same_day = counts.select("day", "state", "cluster", "n", F.col("n").alias("change"),
                             F.lit(False).alias("asked"))
    day_after = counts.select(F.date_add("day", 1).alias("day"), "state", "cluster",
                              F.lit(0).alias("n"), (-F.col("n")).alias("change"),
                              F.lit(False).alias("asked"))
    return (asked.unionByName(same_day).unionByName(day_after).groupBy("day", "state", "cluster")
            .agg(F.sum("n").alias("n"), F.sum("change").alias("change"), F.bool_or("asked").alias("asked"))
            .where("asked").drop("asked"))


def learned_usage(posts: DataFrame, learned: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``learned`` (cluster, term, valid_from) with ``n``, the occurrences of the term in posts
    written since it became valid."""
    used = (posts.select("event_time", F.explode_outer("tags").alias("tag"))
            .join(tag_clusters(dictionary, learned), "tag")
            .where(F.col("event_time") >= F.col("valid_from"))
            .groupBy("cluster", "term").agg(F.count(F.lit(1)).alias("n")))
    return (learned.join(used, ["cluster", "term"], "left")
            .select("cluster", "term", "valid_from", F.coalesce("n", F.lit(0)).alias("n")))


def recruiters(posts: DataFrame, by_tag: DataFrame, k: int = 5) -> DataFrame:
    """(state, cluster, rank, author, n): the ``k`` authors with the most distinct posts in each
    state and category, ties by name.  Posts without an author, state or category are left out."""
    order = Window.partitionBy("state", "cluster").orderBy(F.desc("n"), F.asc("author"))
    return (posts.where(F.col("author").isNotNull() & F.col("state").isNotNull())
            .select("id", "author", "state", F.explode_outer("tags").alias("tag"))
            .join(by_tag.select("tag", "cluster"), "tag")
            .select("state", "cluster", "author", "id").distinct()
            .groupBy("state", "cluster", "author").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("state", "cluster", "rank", "author", "n"))
