"""Laws that tie the jobs together, and independence from row order and partitioning."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir, multiset, spark_rows
from jobpulse.operators import clusters, trend
from jobpulse.plans import table_jobs as tj
from jobpulse.plans.context import FeedData


def _total(df, col="n"):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_count_laws(spark, folder):
    d = data_dir(folder)
    admitted = tj.running_total(spark, d).first().n
    assert _total(tj.bucket_counts(spark, d)) == admitted
    per_bucket = tj.author_counts(spark, d).groupBy("bucket_start").agg(F.sum("n").alias("a"))
    joined = per_bucket.join(tj.bucket_counts(spark, d), "bucket_start")
    assert joined.where(F.col("a") != F.col("n")).count() == 0
    tags = tj.post_hashtags(spark, d).agg(F.sum(F.size("tags"))).first()[0]
    assert _total(tj.term_dictionary(spark, d)) == tags
    matched = tj.term_clusters(spark, d)
    assert _total(tj.state_cluster_counts(spark, d)) == matched.count()
    novel = tj.novel_terms(spark, d).count()
    assert _total(tj.candidate_counts(spark, d)) == novel
    fd = FeedData(spark, d)
    occurrences = fd.admitted_occurrences("id", "received_at")
    known = fd.vocab.select("term").distinct()
    with_cluster = occurrences.join(known, "term", "left_semi").count()
    assert with_cluster + novel == occurrences.count()
    assert matched.count() >= with_cluster


def test_pool_and_vocabulary_are_disjoint(spark):
    d = data_dir("sf0.01")
    pool = {r.term for r in tj.candidate_prune(spark, d).collect()}
    vocab = {r.term for r in tj.vocabulary_apply(spark, d).collect()}
    assert not pool & vocab
    seed = {(r.cluster, r.term) for r in tj.vocabulary_load(spark, d).collect()}
    assert seed <= {(r.cluster, r.term) for r in tj.vocabulary_apply(spark, d).collect()}


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(parts=st.integers(min_value=1, max_value=9), seed=st.integers(min_value=0, max_value=10**6))
def test_results_ignore_order_and_partitioning(spark, parts, seed):
    d = FeedData(spark, data_dir("sf0.001"))
    shuffled = d.admitted_tagged.orderBy(F.rand(seed)).repartition(parts)
    want_grid = spark_rows(clusters.found_grid(clusters.state_cluster_found(d.admitted_tagged,
                                                                            d.vocab), d.vocab))
    got_grid = spark_rows(clusters.found_grid(clusters.state_cluster_found(shuffled, d.vocab),
                                              d.vocab))
    assert multiset(got_grid) == multiset(want_grid)
    want_trend = spark_rows(trend.trend(trend.bucket_counts(d.admitted)))
    got_trend = spark_rows(trend.trend(trend.bucket_counts(
        d.admitted.orderBy(F.rand(seed)).repartition(parts))))
    assert multiset(got_trend) == multiset(want_trend)
