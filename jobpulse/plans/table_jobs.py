"""Table jobs over a data folder: each function takes (spark, data_dir) and returns a DataFrame.

These are the batch forms of the feed analyses; the streaming forms in ``jobpulse.streaming``
reuse the same operators inside micro-batches and must end with the same results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.operators import (admission, authors, clusters, insights, learner, learning, terms,
                                trend)
from jobpulse.plans.context import FeedData
from jobpulse.session import files_fingerprint, materialize
from jobpulse.sources import messages as msg
from jobpulse.sources import tables
from jobpulse.sources.versions import VersionedTable
from jobpulse.sources.vocabulary import vocabulary_terms as seed_terms
from jobpulse.sources.vocabulary import write_vocabulary_file

DEFAULT_EPOCH_END = dt.datetime(2025, 3, 13, tzinfo=dt.timezone.utc)


def _stored(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """``rows`` written as the new version of the table ``name`` in the work folder.  If the write fails, the
    version before it stays current."""
    return VersionedTable(spark, learner.run_folder(spark, "tables", name, data_dir)).replace(rows)


# --- posts and admission -------------------------------------------------------------------

def post_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed post table, with resolved event time, written for other readers."""
    return _stored(spark, data_dir, "posts", FeedData(spark, data_dir).posts)


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts mentioning the tracked keyword ``job`` as a whole word."""
    d = FeedData(spark, data_dir)
    return admission.keyword_filter(d.posts).select("id", "received_at", "text")


def admit_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts placed in the US and written in English."""
    d = FeedData(spark, data_dir)
    return admission.admit_posts(d.posts).select("id", "received_at", "lang", "country_code")


def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map points of admitted posts that carry coordinates."""
    return admission.geo_points(FeedData(spark, data_dir).admitted)


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time number of admitted posts."""
    return trend.running_total(FeedData(spark, data_dir).admitted)


# --- text ----------------------------------------------------------------------------------

def post_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's US state: the last state code among the tokens of its raw text."""
    d = FeedData(spark, data_dir)
    return terms.with_state(d.posts, d.codes).select("id", "received_at", "state")


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text with URLs removed."""
    d = FeedData(spark, data_dir)
    return terms.with_url_free_text(d.posts).select("id", "received_at", "clean_text")


def strip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL-free post text with ``City, ST`` locations removed."""
    d = FeedData(spark, data_dir)
    return terms.with_location_free_text(d.posts, d.codes).select("id", "received_at",
                                                                  "clean_text")


def post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's cleaned, lower-cased hashtags in order."""
    d = FeedData(spark, data_dir)
    return d.tagged(d.posts).select("id", "received_at", "tags")


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct hashtag of the feed with its stem and number of occurrences."""
    d = FeedData(spark, data_dir)
    return terms.term_dictionary(d.tagged_posts)


def post_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's ordered stemmed terms, stop terms dropped, one row per term."""
    d = FeedData(spark, data_dir)
    dictionary = materialize(spark, terms.tag_stems(terms.tags_of(d.tagged_posts)))
    return (terms.stemmed_occurrences(d.tagged_posts, dictionary, terms.STOP_TERMS, "id",
                                      "received_at")
            .select("id", "received_at", "pos", "term"))


def term_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term of an admitted post beside the post's whole term list."""
    d = FeedData(spark, data_dir)
    return terms.stemmed_contexts(d.admitted_tagged, d.admitted_dictionary, "id", "received_at")


# --- categories per state ------------------------------------------------------------------

def _occurrences(d: FeedData) -> DataFrame:
    return d.admitted_occurrences("id", "received_at", "event_time", "state")


def term_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted term occurrences matched to every seed category holding the term."""
    d = FeedData(spark, data_dir)
    return (clusters.term_clusters(_occurrences(d), d.vocab.drop("valid_from"))
            .select("id", "received_at", "pos", "term", "cluster"))


def _found(d: FeedData) -> DataFrame:
    return clusters.state_cluster_found(d.admitted_tagged, d.vocab)


def _counts(d: FeedData) -> DataFrame:
    return clusters.found_counts(_found(d))


def state_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched hashtag occurrences per state and seed category."""
    return _counts(FeedData(spark, data_dir))


def _grid(d: FeedData) -> DataFrame:
    return clusters.found_grid(_found(d), d.vocab)


def state_cluster_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seen state with every category, zero-filled."""
    return _grid(FeedData(spark, data_dir))


def _ranking(d: FeedData) -> DataFrame:
    return clusters.rank_clusters(_grid(d))


def state_cluster_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All categories ranked within each state by matched hashtag count."""
    return _ranking(FeedData(spark, data_dir)).select("state", "cluster", "n", "rank")


def state_cluster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known state's category names in rank order."""
    return clusters.state_cluster_names(_ranking(FeedData(spark, data_dir)))


def state_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50-state category board."""
    d = FeedData(spark, data_dir)
    return clusters.state_board(d.states, clusters.state_cluster_names(_ranking(d)))


def ranking_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's full ranking as the JSON message of the dashboard channel."""
    return clusters.ranking_messages(_ranking(FeedData(spark, data_dir)))


def _window_counts(d: FeedData) -> tuple[DataFrame, DataFrame]:
    """Tag occurrences per 5-second window and state, and the terms of these tags."""
    counts = materialize(d.spark, clusters.window_tag_counts(d.admitted_tagged))
    names = materialize(d.spark, terms.tag_stems(counts.where(F.col("tag").isNotNull())))
    return counts, names.where(~F.col("term").isin(list(terms.STOP_TERMS)))


def state_ranking_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cumulative per-state ranking as of the end of every active 5-second window."""
    d = FeedData(spark, data_dir)
    return clusters.state_ranking_snapshots(*_window_counts(d), d.vocab)


def state_window_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag terms pooled per state and 5-second window."""
    return clusters.state_window_terms(*_window_counts(FeedData(spark, data_dir)))


# --- volume and trend ----------------------------------------------------------------------

def _bucket_counts(d: FeedData) -> DataFrame:
    return trend.bucket_counts(d.admitted)


def bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted posts per 5-second event-time bucket."""
    return _bucket_counts(FeedData(spark, data_dir))


def trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over the 20 trailing horizons of every active bucket."""
    return trend.trailing_counts(_bucket_counts(FeedData(spark, data_dir)))


def horizon_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 trailing counts of each active bucket in one row."""
    return trend.horizon_vector(_bucket_counts(FeedData(spark, data_dir)))


def horizon_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bucket counts of the current bucket and the 19 before it."""
    return trend.horizon_deltas(_bucket_counts(FeedData(spark, data_dir)))


def trend_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """History mean and exceedances of each active bucket."""
    return trend.trend_baseline(_bucket_counts(FeedData(spark, data_dir)))


def trend_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Beta prior of each active bucket."""
    return trend.trend_prior(trend.trend_baseline(_bucket_counts(FeedData(spark, data_dir))))


def _posterior(d: FeedData) -> DataFrame:
    return trend.trend(_bucket_counts(d))


def trend_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend score of each active bucket."""
    return _posterior(FeedData(spark, data_dir))


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the next bucket really held more posts, for each tenth of predicted probability."""
    return trend.backtest(materialize(spark, _bucket_counts(FeedData(spark, data_dir))))


def trend_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend channel's text line of each score."""
    return trend.trend_messages(_posterior(FeedData(spark, data_dir)))


def state_trend_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 50 states coloured by the latest trend score."""
    d = FeedData(spark, data_dir)
    return trend.state_trend_board(_posterior(d), d.states)


def count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active bucket's own and one-minute rolling counts, labelled."""
    return trend.count_report(_bucket_counts(FeedData(spark, data_dir)))


# --- authors -------------------------------------------------------------------------------

def author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted posts per author per 5-second bucket."""
    return authors.author_counts(FeedData(spark, data_dir).admitted)


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most active authors of every 5-second bucket."""
    return authors.top_authors(authors.author_counts(FeedData(spark, data_dir).admitted))


def author_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printed lines of the per-bucket top authors."""
    top = authors.top_authors(authors.author_counts(FeedData(spark, data_dir).admitted))
    return authors.author_messages(top)


def rolling_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute sliding post counts per author, every 5 seconds."""
    return authors.rolling_author_counts(FeedData(spark, data_dir).admitted)


def heavy_hitter_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors writing at least 0.5% of admitted posts."""
    return authors.heavy_hitter_authors(FeedData(spark, data_dir).admitted)


# --- vocabulary ----------------------------------------------------------------------------

def vocabulary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed vocabulary, one row per (cluster, term), valid since 1970: version 0 of the vocabulary that
    the learner goes on from."""
    d = FeedData(spark, data_dir)
    return VersionedTable(spark, learner.run_folder(spark, "vocabulary", data_dir, _dimensions(d))).write(d.vocab, 0)


def vocabulary_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seed terms, repeats kept."""
    return seed_terms(FeedData(spark, data_dir).seed)


def vocabulary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed vocabulary in its JSON file form, written as a new file and read back."""
    folder = learner.run_folder(spark, "vocabulary_files", data_dir)
    return spark.read.text(write_vocabulary_file(FeedData(spark, data_dir).vocab, folder)).select(
        F.col("value").alias("vocab_json"))


def novel_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted term occurrences outside every seed category."""
    d = FeedData(spark, data_dir)
    return (learning.novel_terms(_occurrences(d), d.vocab)
            .select("id", "received_at", "pos", "term"))


def _one_epoch(d: FeedData) -> tuple[DataFrame, DataFrame]:
    """The tags of all admitted posts, as one epoch, and their (tag, term) dictionary."""
    posts = materialize(d.spark, d.admitted_tagged.select(F.lit(0).cast("bigint").alias("e"), "tags"))
    return posts, materialize(d.spark, terms.tag_stems(terms.tags_of(posts)))


def _counts_and_cooccurrence(d: FeedData) -> tuple[DataFrame, DataFrame]:
    posts, names = _one_epoch(d)
    counts = learning.epoch_counts(posts, learning.unknown_tags(names, d.vocab)).select("term", "n")
    return counts, learning.cooccurrence(posts, names, d.vocab)


def candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support of every unknown term, the whole input as one epoch."""
    return _counts_and_cooccurrence(FeedData(spark, data_dir))[0]


def candidate_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence of unknown terms with seed categories, the whole input as one epoch."""
    return _counts_and_cooccurrence(FeedData(spark, data_dir))[1]


def candidate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, merge or hold for every unknown term, the whole input as one epoch."""
    return learning.candidate_decisions(*_counts_and_cooccurrence(FeedData(spark, data_dir)))


def vocabulary_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed vocabulary grown by one epoch's promotions over the whole input."""
    return learning.vocabulary_apply(FeedData(spark, data_dir).vocab, candidate_decisions(spark, data_dir),
                                     DEFAULT_EPOCH_END)


def candidate_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate pool carried forward after one epoch over the whole input."""
    counts, met = _counts_and_cooccurrence(FeedData(spark, data_dir))
    return learning.candidate_prune(learning.candidate_decisions(counts, met), met)


# --- raw message topic ---------------------------------------------------------------------

def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message parsed into a typed post row, corrupt ones flagged."""
    return msg.parse_messages(FeedData(spark, data_dir).messages).select(*msg.PARSED_COLUMNS)


def corrupt_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not exactly one JSON object, set aside unchanged in a table of their own."""
    return _stored(spark, data_dir, "corrupt_messages", msg.corrupt_messages(FeedData(spark, data_dir).messages))


def feed_fetch_admit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissible job posts of the raw topic, forwarded byte for byte."""
    parsed = msg.parse_messages(FeedData(spark, data_dir).messages, extra=("value",))
    return msg.admissible(parsed).select("msg_offset", "value")


def job_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map points of the admissible posts of the raw topic."""
    parsed = msg.admissible(msg.parse_messages(FeedData(spark, data_dir).messages))
    return message_points(parsed)


def message_points(parsed: DataFrame) -> DataFrame:
    """Points of parsed messages whose id is present and whose coordinates hold two numbers."""
    coords = F.col("coordinates")
    has_point = (F.col("has_id") & (F.size(coords) >= 2) & F.get(coords, 0).isNotNull()
                 & F.get(coords, 1).isNotNull())
    return parsed.where(F.coalesce(has_point, F.lit(False))).select(
        "msg_offset", F.coalesce("post_id", F.lit("0")).alias("post_id"),
        F.get(coords, 0).alias("lat"), F.get(coords, 1).alias("lng"))


# --- the learner over epochs ---------------------------------------------------------------

def _dimensions(d: FeedData) -> tuple:
    return tuple(files_fingerprint(d.spark, tables.table_path(d.data_dir, t))
                 for t in (tables.VOCAB_SEED, tables.US_STATES))


def _learned(d: FeedData) -> learner.VocabularyHistory:
    """The stored history of the vocabulary over the admitted stored posts, brought up to date."""
    folder = learner.run_folder(d.spark, "vocabulary_learn", d.data_dir, _dimensions(d))
    history = learner.VocabularyHistory(d.spark, folder, d.vocab)
    history.follow(learner.epoch_posts(d.admitted_tagged),
                   str(files_fingerprint(d.spark, tables.table_path(d.data_dir, tables.POST_FEED))))
    return history


def vocabulary_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary grown epoch by epoch (20-second epochs) from admitted stored posts."""
    return _learned(FeedData(spark, data_dir)).vocabulary()


def vocabulary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learner's log of promotions with the counters behind each decision."""
    return _learned(FeedData(spark, data_dir)).changes()


def learner_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms that the learner still holds after its last epoch, with their counters."""
    return _learned(FeedData(spark, data_dir)).pool()


# --- reports -------------------------------------------------------------------------------

def _tag_clusters(d: FeedData, dictionary: DataFrame) -> DataFrame:
    return insights.tag_clusters(dictionary, d.vocab.select("term", "cluster"))


def category_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's category counts as shares of its matched occurrences."""
    return insights.category_shares(state_cluster_grid(spark, data_dir))


def category_growth_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily category counts per state and their change from the day before."""
    d = FeedData(spark, data_dir)
    daily = materialize(spark, insights.daily_tag_counts(d.admitted_tagged))
    stems = terms.tag_stems(daily.where(F.col("tag").isNotNull()))
    return insights.category_growth(daily, _tag_clusters(d, stems), d.vocab)


def learned_category_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each learned category term was used after its promotion."""
    d = FeedData(spark, data_dir)
    learned = vocabulary_learn(spark, data_dir).join(d.vocab, ["cluster", "term"], "left_anti")
    return insights.learned_usage(d.admitted_tagged, learned, d.admitted_dictionary)


def recruiter_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five authors with the most job posts in each state and category."""
    d = FeedData(spark, data_dir)
    return insights.recruiters(d.admitted_tagged, _tag_clusters(d, d.admitted_dictionary))


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of posts, notices, corrupt, redelivered, late and admitted messages."""
    return msg.topic_health(FeedData(spark, data_dir).messages)
