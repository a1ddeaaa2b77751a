"""Category matching, per-state category counts, rankings and the state boards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.stem import stem
from jobpulse.functions.timefmt import bucket_index, bucket_time


def term_clusters(occurrences: DataFrame, vocab: DataFrame) -> DataFrame:
    """Each term occurrence paired with every cluster that holds the term; unknown terms drop.

    Spark broadcasts the vocabulary as long as it is small, which keeps the occurrences where they
    are.  With a ``valid_from`` column the pair must already be valid at
    the occurrence's ``event_time``.
    """
    cols = ["term", "cluster"] + (["valid_from"] if "valid_from" in vocab.columns
                                  and "event_time" in occurrences.columns else [])
    lookup = vocab.select(*cols).dropDuplicates(["term", "cluster"])
    joined = occurrences.join(lookup, "term")
    if "valid_from" in cols:
        joined = joined.where(F.col("valid_from") <= F.col("event_time")).drop("valid_from")
    return joined


def state_cluster_found(posts: DataFrame, vocab: DataFrame,
                        stop_terms=("job", "hire")) -> DataFrame:
    """(state, found): for every state seen among posts with ``state`` and ``tags``, the list of
    (cluster, n) matched occurrence counts, at most one entry per cluster plus one null entry.

    Occurrences are counted per (state, tag), and a tag's counts (one per state at most) are
    gathered in one row, which is stemmed once and opened again.  So the posts are read once.
    Joins stay left joins, and every post keeps its state in the result (through a null cluster
    when it matched nothing).
    """
    per_tag = (posts.select("state", F.explode_outer("tags").alias("tag"))
               .groupBy("state", "tag").agg(F.count(F.lit(1)).alias("c"))
               .groupBy("tag").agg(F.collect_list(F.struct("state", "c")).alias("states")))
    keyed = (per_tag.select(F.coalesce(stem(F.col("tag")), F.lit("")).alias("term"), "states")
             .select("term", F.inline("states"))
             .select("state", "c", F.when(~F.col("term").isin(list(stop_terms)), F.col("term")).alias("term")))
    lookup = vocab.select("term", "cluster").dropDuplicates(["term", "cluster"])
    per_cluster = (keyed.join(lookup, "term", "left")
                   .groupBy("state", "cluster").agg(F.sum("c").cast("bigint").alias("n")))
    return per_cluster.groupBy("state").agg(F.collect_list(F.struct("cluster", "n")).alias("found"))


def found_counts(found: DataFrame) -> DataFrame:
    """(state, cluster, n) with n > 0 from :func:`state_cluster_found`."""
    return (found.select("state", F.explode("found").alias("x"))
            .where(F.col("x.cluster").isNotNull())
            .select("state", F.col("x.cluster").alias("cluster"), F.col("x.n").alias("n")))


def found_grid(found: DataFrame, vocab: DataFrame) -> DataFrame:
    """(state, cluster, n) for every seen state and every cluster, zero-filled."""
    return cluster_grid(found, vocab, found_counts(found))


def cluster_names(vocab: DataFrame) -> Column:
    """Scalar column: the sorted distinct cluster names of a (small) vocabulary."""
    return vocab.agg(F.array_sort(F.collect_set("cluster"))).scalar()


def cluster_grid(states: DataFrame, vocab: DataFrame, counts: DataFrame) -> DataFrame:
    """(state, cluster, n) for every seen state and every cluster, zero-filled.

    Zero rows for all pairs are added to the counts and summed, so the null state needs no
    null-safe join; both inputs are dimension-sized.
    """
    zeros = states.select("state", F.explode(cluster_names(vocab)).alias("cluster"),
                          F.lit(0).cast("bigint").alias("n"))
    return (zeros.unionByName(counts.select("state", "cluster", "n"))
            .groupBy("state", "cluster").agg(F.sum("n").alias("n")))


def rank_clusters(grid: DataFrame, *by: str) -> DataFrame:
    """Adds ``rank``: 1.. within each state (and ``by`` keys), by n descending then name."""
    order = Window.partitionBy(*by, "state").orderBy(F.desc("n"), F.asc("cluster"))
    return grid.withColumn("rank", F.row_number().over(order))


def ranked_counts(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """(state, cluster, n, rank) from partial counts (state, cluster, n), in which a null cluster only says
    that its state was seen."""
    per_cluster = counts.groupBy("state", "cluster").agg(F.sum("n").cast("bigint").alias("n"))
    found = per_cluster.groupBy("state").agg(F.collect_list(F.struct("cluster", "n")).alias("found"))
    return rank_clusters(found_grid(found, vocab)).select("state", "cluster", "n", "rank")


def state_cluster_names(ranking: DataFrame) -> DataFrame:
    """(state, clusters): each known state's cluster names in rank order, comma-separated."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "cluster")))
    return (ranking.where(F.col("state").isNotNull())
            .groupBy("state")
            .agg(F.array_join(F.transform(ordered, lambda x: x["cluster"]), ", ")
                 .alias("clusters")))


def state_board(states: DataFrame, names: DataFrame) -> DataFrame:
    """All states with their ranked cluster names, or ``N/A`` where no post was seen."""
    return (states.join(names, "state", "left")
            .select("state", F.coalesce("clusters", F.lit("N/A")).alias("clusters")))


def _json_string(c: Column) -> Column:
    quoted = F.to_json(F.array(c))
    return F.substr(quoted, F.lit(2), F.length(quoted) - 2)


def ranking_messages(ranking: DataFrame) -> DataFrame:
    """(state, message): ``{"TX": [["food", 6], ...]}`` in rank order; the null state is "null"."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "cluster", "n")))
    pairs = F.transform(ordered, lambda x: F.concat(F.lit("["), _json_string(x["cluster"]),
                                                    F.lit(", "), x["n"].cast("string"),
                                                    F.lit("]")))
    key = _json_string(F.coalesce(F.col("state"), F.lit("null")))
    return ranking.groupBy("state").agg(
        F.concat(F.lit("{"), key, F.lit(": ["), F.array_join(pairs, ", "), F.lit("]}"))
        .alias("message"))


def window_tag_counts(posts: DataFrame, seconds: int = 5) -> DataFrame:
    """(b, state, tag, n): occurrences per tumbling window, state and tag of posts with ``tags``; a post
    without tags keeps its window and state through a null tag."""
    return (posts.select(bucket_index(F.col("event_time"), seconds).alias("b"), "state",
                         F.explode_outer("tags").alias("tag"))
            .groupBy("b", "state", "tag").agg(F.count(F.lit(1)).alias("n")))


def state_window_terms(counts: DataFrame, names: DataFrame, seconds: int = 5) -> DataFrame:
    """(window_start, state, term, n) from :func:`window_tag_counts` and the (tag, term) dictionary
    ``names`` without stop terms.

    A (window, state) whose posts all lack terms keeps one row with a null term and n = 0.
    """
    per_term = (counts.join(names, "tag", "left").groupBy("b", "state", "term")
                .agg(F.sum(F.when(F.col("term").isNull(), 0).otherwise(F.col("n"))).alias("n")))
    total = F.sum("n").over(Window.partitionBy("b", "state"))
    return (per_term.withColumn("_total", total)
            .where(F.col("term").isNotNull() | (F.col("_total") == 0))
            .select(bucket_time(F.col("b"), seconds).alias("window_start"), "state", "term", "n"))


def state_ranking_snapshots(counts: DataFrame, names: DataFrame, vocab: DataFrame, seconds: int = 5) -> DataFrame:
    """(snapshot_end, state, cluster, n, rank): the cumulative ranking as a dashboard showed it
    at the end of every active window, over the posts with event time before that end, from
    :func:`window_tag_counts` and the (tag, term) dictionary ``names`` without stop terms.

    Window ends are paired with the states already
    seen through a range join against each state's first window (one row per state, a bounded
    dimension, broadcast), every category is added, and running sums per (state, category)
    over windows fill in the counts.  The output has one row per (active window, seen state,
    category), which is what the replay must show.
    """
    lookup = names.join(vocab.select("term", "cluster").distinct(), "term").select("tag", "cluster")
    increments = counts.join(lookup, "tag", "left").groupBy("b", "state", "cluster").agg(F.sum("n").alias("n"))
    active = increments.select("b").distinct()
    first_seen = increments.groupBy("state").agg(F.min("b").alias("first_b"))
    ticks = (active.join(F.broadcast(first_seen), F.col("b") >= F.col("first_b"))
             .select("b", "state", F.explode(cluster_names(vocab)).alias("cluster"),
                     F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("tick")))
    events = increments.where(F.col("cluster").isNotNull()).select(
        "b", "state", "cluster", "n", F.lit(False).alias("tick"))
    running = (Window.partitionBy("state", "cluster").orderBy("b", "tick")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (ticks.unionByName(events).withColumn("total", F.sum("n").over(running))
              .where(F.col("tick")))
    order = Window.partitionBy("b", "state").orderBy(F.desc("total"), F.asc("cluster"))
    return filled.select(bucket_time(F.col("b") + 1, seconds).alias("snapshot_end"), "state",
                         "cluster", F.col("total").cast("bigint").alias("n"),
                         F.row_number().over(order).alias("rank"))
