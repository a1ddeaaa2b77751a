"""Each table job equals its DuckDB statement, on a regular and on a dirty data folder."""

import pytest

from conftest import data_dir, duck, duck_rows, multiset, spark_rows
from jobpulse.plans import expected_sql as sql
from jobpulse.plans import table_jobs as tj

CASES = {
    "post_flatten": (tj.post_flatten, sql.FLATTENED_POSTS_SQL),
    "keyword_filter": (tj.keyword_filter, sql.KEYWORD_POSTS_SQL),
    "admit_posts": (tj.admit_posts, sql.US_ENGLISH_POSTS_SQL),
    "geo_points": (tj.geo_points, sql.MAP_POINTS_SQL),
    "running_total": (tj.running_total, sql.ADMITTED_TOTAL_SQL),
    "post_states": (tj.post_states, sql.POST_STATES_SQL),
    "strip_urls": (tj.strip_urls, sql.URL_FREE_TEXT_SQL),
    "strip_locations": (tj.strip_locations, sql.LOCATION_FREE_TEXT_SQL),
    "post_hashtags": (tj.post_hashtags, sql.POST_HASHTAGS_SQL),
    "bucket_counts": (tj.bucket_counts, sql.BUCKET_COUNTS_SQL),
    "trailing_counts": (tj.trailing_counts, sql.TRAILING_COUNTS_SQL),
    "horizon_vector": (tj.horizon_vector, sql.HORIZON_VECTOR_SQL),
    "horizon_deltas": (tj.horizon_deltas, sql.HORIZON_DELTAS_SQL),
    "trend_baseline": (tj.trend_baseline, sql.TREND_BASELINE_SQL),
    "trend_prior": (tj.trend_prior, sql.TREND_PRIOR_SQL),
    "trend_posterior": (tj.trend_posterior, sql.TREND_POSTERIOR_SQL),
    "trend_messages": (tj.trend_messages, sql.TREND_MESSAGES_SQL),
    "trend_backtest": (tj.trend_backtest, sql.TREND_BACKTEST_SQL),
    "state_trend_board": (tj.state_trend_board, sql.STATE_TREND_BOARD_SQL),
    "count_report": (tj.count_report, sql.COUNT_REPORT_SQL),
    "author_counts": (tj.author_counts, sql.AUTHOR_COUNTS_SQL),
    "top_authors": (tj.top_authors, sql.TOP_AUTHORS_SQL),
    "author_messages": (tj.author_messages, sql.AUTHOR_MESSAGES_SQL),
    "rolling_author_counts": (tj.rolling_author_counts, sql.ROLLING_AUTHOR_COUNTS_SQL),
    "vocabulary_load": (tj.vocabulary_load, sql.SEED_VOCABULARY_SQL),
    "vocabulary_terms": (tj.vocabulary_terms, sql.SEED_TERMS_SQL),
    "vocabulary_export": (tj.vocabulary_export, sql.VOCABULARY_JSON_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, name, folder):
    job, statement = CASES[name]
    d = data_dir(folder)
    got = multiset(spark_rows(job(spark, d)))
    want = multiset(duck_rows(duck(d), statement))
    assert len(got) == len(want)
    assert got == want
