"""Shared inputs of the table jobs: the stored tables of one data folder and the frames that
most jobs derive from them (flattened posts, admitted posts, states, terms, the seed vocabulary).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from jobpulse.operators.admission import admitted_posts
from jobpulse.operators.terms import (STOP_TERMS, stemmed_occurrences, tag_stems, tags_of,
                                     with_state, with_tags, with_terms)
from jobpulse.session import materialize
from jobpulse.sources import tables
from jobpulse.sources.feed import flatten_posts
from jobpulse.sources.vocabulary import load_vocabulary


class FeedData:
    """Lazily built frames over the tables in ``data_dir``; nothing runs until an action."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @cached_property
    def feed(self) -> DataFrame:
        return self.table(tables.POST_FEED)

    @cached_property
    def messages(self) -> DataFrame:
        return self.table(tables.FEED_MESSAGES)

    @cached_property
    def seed(self) -> DataFrame:
        return self.table(tables.VOCAB_SEED)

    @cached_property
    def states(self) -> DataFrame:
        """The 50 states (column ``state``)."""
        return tables.state_rows(self.table(tables.US_STATES))

    @cached_property
    def codes(self) -> list[str]:
        return tables.state_codes(self.table(tables.US_STATES))

    @cached_property
    def vocab(self) -> DataFrame:
        return load_vocabulary(self.seed)

    @cached_property
    def posts(self) -> DataFrame:
        return flatten_posts(self.feed)

    @cached_property
    def admitted(self) -> DataFrame:
        return admitted_posts(self.posts)

    def tagged(self, posts: DataFrame) -> DataFrame:
        return with_tags(posts, self.codes)

    def with_state_and_tags(self, posts: DataFrame) -> DataFrame:
        """Posts with ``state`` and ``tags``."""
        return with_tags(with_state(posts, self.codes), self.codes)

    def analysed(self, posts: DataFrame) -> DataFrame:
        """Posts with ``state`` and ``terms``."""
        return with_terms(with_state(posts, self.codes), self.codes)

    @cached_property
    def tagged_posts(self) -> DataFrame:
        """All stored posts with ``tags``."""
        return with_tags(self.posts, self.codes)

    @cached_property
    def admitted_dictionary(self) -> DataFrame:
        """(tag, term) for the distinct tags of admitted posts, computed once."""
        return materialize(self.spark, tag_stems(tags_of(self.admitted_tagged)))

    def admitted_occurrences(self, *keep: str) -> DataFrame:
        """Stemmed term occurrences of admitted posts, stop terms dropped."""
        return stemmed_occurrences(self.admitted_tagged, self.admitted_dictionary, STOP_TERMS,
                                   *keep)

    @cached_property
    def admitted_tagged(self) -> DataFrame:
        """Admitted posts with ``state`` and ``tags``."""
        return self.with_state_and_tags(self.admitted)

    @cached_property
    def admitted_terms(self) -> DataFrame:
        return self.analysed(self.admitted)
