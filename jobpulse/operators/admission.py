"""Admission of posts: the tracked keyword, the country and language, and map points."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.text import mentions_keyword

TRACKED_KEYWORDS = ("job",)


def keyword_filter(posts: DataFrame, keywords: Iterable[str] = TRACKED_KEYWORDS) -> DataFrame:
    """Posts whose text holds a tracked keyword as a whole word, in any case."""
    return posts.where(mentions_keyword(F.col("text"), keywords))


def admit_posts(posts: DataFrame, country: str = "US", language: str = "en") -> DataFrame:
    """Posts placed in ``country`` and written in ``language``; exact, case-sensitive, nulls fail.

    Plain equalities on (nested) columns, so Parquet scans receive them as pushed filters.
    """
    return posts.where((F.col("country_code") == country) & (F.col("lang") == language))


def admitted_posts(posts: DataFrame, keywords: Iterable[str] = TRACKED_KEYWORDS,
                   country: str = "US", language: str = "en") -> DataFrame:
    """Posts passing both admission rules.  The cheap equalities run before the regex."""
    return keyword_filter(admit_posts(posts, country, language), keywords)


def geo_points(posts: DataFrame) -> DataFrame:
    """Map points of posts whose coordinates hold at least two non-null values.

    Latitude is the first element and longitude the second, as stored; a missing id becomes "0".
    """
    coords = F.col("coordinates")
    has_point = ((F.size(coords) >= 2) & F.get(coords, 0).isNotNull()
                 & F.get(coords, 1).isNotNull())
    return posts.where(F.coalesce(has_point, F.lit(False))).select(
        F.coalesce(F.col("post_id"), F.lit("0")).alias("post_id"),
        "received_at",
        F.get(coords, 0).alias("lat"),
        F.get(coords, 1).alias("lng"))
