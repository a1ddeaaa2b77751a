"""The stored post feed, flattened into the typed post table that all table jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.timefmt import epoch_millis_or

# Stored post layout, declared so that streams never infer it.
POST_FEED_SCHEMA = (
    "id bigint, id_str string, created_at string, timestamp_ms string, text string, "
    "lang string, place struct<country_code: string, full_name: string>, "
    "geo struct<coordinates: array<double>>, user struct<id: bigint, screen_name: string>, "
    "received_at timestamp")

POST_COLUMNS = ("id", "post_id", "event_time", "author", "text", "lang", "country_code",
                "coordinates", "received_at")


def flatten_posts(feed: DataFrame) -> DataFrame:
    """One typed row per stored post, repeats kept.

    ``event_time`` is the post's own ``timestamp_ms`` when that is a usable epoch-millisecond
    string, else the time the post reached the store.  Nothing is trimmed, case-folded or
    corrected.  Only nested fields that are used are read, so the Parquet scan prunes the rest.
    """
    return feed.select(
        F.col("id"),
        F.col("id_str").alias("post_id"),
        epoch_millis_or(F.col("timestamp_ms"), F.col("received_at")).alias("event_time"),
        F.col("user.screen_name").alias("author"),
        F.col("text"),
        F.col("lang"),
        F.col("place.country_code").alias("country_code"),
        F.col("geo.coordinates").alias("coordinates"),
        F.col("received_at"),
    )
