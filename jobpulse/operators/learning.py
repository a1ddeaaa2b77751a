"""Vocabulary learning from hashtag co-occurrence: one epoch's building blocks.

For every term outside the vocabulary the learner keeps its support ``n`` and its
co-occurrence ``co(t, c)`` with each cluster: the sum over posts of the term's occurrences times
the occurrences of the cluster's terms.  A term with enough support founds its own cluster when it
rarely meets known terms, merges into the cluster it meets most when that share is large enough,
and is otherwise held with its counters.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.operators.terms import STOP_TERMS

MIN_SUPPORT = 100
RATIO = 0.2


def novel_terms(occurrences: DataFrame, vocab: DataFrame) -> DataFrame:
    """Term occurrences whose term is in no cluster."""
    return occurrences.join(vocab.select("term").distinct(), "term", "left_anti")


def unknown_tags(names: DataFrame, vocab: DataFrame, stop_terms=STOP_TERMS) -> DataFrame:
    """The rows of the (tag, term) dictionary ``names`` whose term is neither known nor a stop term."""
    return (names.where(~F.col("term").isin(list(stop_terms)))
            .join(vocab.select("term").distinct(), "term", "left_anti"))


def epoch_counts(posts: DataFrame, unknown: DataFrame) -> DataFrame:
    """(term, e, n): occurrences of every unknown term per epoch, from posts (e, tags).  They are summed
    by tag first, so the dictionary meets few rows."""
    return (posts.select("e", F.explode("tags").alias("tag")).groupBy("tag", "e").agg(F.count(F.lit(1)).alias("n"))
            .join(unknown, "tag").groupBy("term", "e").agg(F.sum("n").cast("bigint").alias("n")))


def epoch_pairs(posts: DataFrame, unknown: DataFrame, partners: DataFrame) -> DataFrame:
    """(term, u, e, w): for every unknown term and every term u of ``partners`` (tag, term), the sum over an
    epoch's posts (e, tags) of the product of their occurrences.  A post's distinct tags, counted once,
    only meet its own distinct partner tags."""
    tags = F.col("tags")
    counted = F.transform(F.array_distinct(tags), lambda tag: F.struct(
        tag.alias("tag"), (F.size(tags) - F.size(F.array_remove(tags, tag))).alias("n")))
    named = partners.select(F.col("tag").alias("b"), F.col("term").alias("u"))
    # Outer generators keep the optimizer from counting once more to leave out posts without tags.
    met = (posts.select("e", counted.alias("bag")).select("e", "bag", F.explode_outer("bag").alias("x"))
           .select("e", "bag", F.col("x.tag").alias("b"), F.col("x.n").alias("nb")).join(named, "b"))
    return (met.select("e", "u", "b", "nb", F.inline_outer("bag")).where(F.col("tag") != F.col("b"))
            .groupBy("tag", "u", "e").agg(F.sum(F.col("nb") * F.col("n")).alias("w"))
            .join(unknown, "tag").where(F.col("term") != F.col("u"))
            .groupBy("term", "u", "e").agg(F.sum("w").cast("bigint").alias("w")))


def cooccurrence(posts: DataFrame, names: DataFrame, vocab: DataFrame) -> DataFrame:
    """(term, cluster, co) with co > 0 for unknown terms and clusters, all posts taken as one epoch.  A
    term held by two clusters counts for each."""
    pairs = epoch_pairs(posts, unknown_tags(names, vocab), names.join(vocab.select("term").distinct(), "term"))
    members = vocab.select(F.col("term").alias("u"), "cluster").distinct()
    return pairs.join(members, "u").groupBy("term", "cluster").agg(F.sum("w").cast("bigint").alias("co"))


def decide(n, total, best_co, support: int = MIN_SUPPORT, ratio: float = RATIO):
    """The action for counters (columns): hold, new or merge.  Ratios compare exactly in
    integers: total / n < ratio  <=>  total * q < n * p  for ratio = p / q."""
    frac = Fraction(str(ratio)).limit_denominator(10**9)
    p, q = frac.numerator, frac.denominator
    return (F.when(n <= support, "hold")
            .when(total * q < n * p, "new")
            .when(best_co * q > n * p, "merge")
            .otherwise("hold"))


def summarize_cooccurrence(co: DataFrame, *by: str) -> DataFrame:
    """(term, total, best, best_co): total co and the cluster met most (ties: greatest name)."""
    return (co.groupBy(*by, "term")
            .agg(F.sum("co").alias("total"), F.max(F.struct("co", "cluster")).alias("_best"))
            .select(*by, "term", "total", F.col("_best.cluster").alias("best"),
                    F.col("_best.co").alias("best_co")))


def candidate_decisions(counts: DataFrame, co: DataFrame, support: int = MIN_SUPPORT,
                        ratio: float = RATIO) -> DataFrame:
    """(term, n, total, best, action, cluster) for every term of ``counts``."""
    joined = counts.join(summarize_cooccurrence(co), "term", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    best_co = F.coalesce(F.col("best_co"), F.lit(0))
    action = decide(F.col("n"), total, best_co, support, ratio)
    return (joined.select("term", "n", total.alias("total"), "best", action.alias("action"))
            .withColumn("cluster", F.when(F.col("action") == "new", F.col("term"))
                        .when(F.col("action") == "merge", F.col("best"))))


def promoted_pairs(decisions: DataFrame, valid_from) -> DataFrame:
    """(cluster, term, valid_from) for the terms decided new or merge."""
    return (decisions.where(F.col("action").isin("new", "merge"))
            .select("cluster", "term", F.lit(valid_from).cast("timestamp").alias("valid_from")))


def vocabulary_apply(vocab: DataFrame, decisions: DataFrame, valid_from) -> DataFrame:
    """The vocabulary grown by an epoch's promotions; one row per (cluster, term)."""
    grown = vocab.select("cluster", "term", "valid_from").unionByName(
        promoted_pairs(decisions, valid_from))
    return grown.groupBy("cluster", "term").agg(F.min("valid_from").alias("valid_from"))


def candidate_prune(decisions: DataFrame, co: DataFrame) -> DataFrame:
    """The pool carried forward: held terms with their counters, one row per co-occurring
    cluster, or one row with a null cluster and co = 0 when they met no cluster."""
    held = decisions.where(F.col("action") == "hold").select("term", "n")
    return (held.join(co, "term", "left")
            .select("term", "cluster", "n", F.coalesce("co", F.lit(0)).cast("bigint").alias("co")))
