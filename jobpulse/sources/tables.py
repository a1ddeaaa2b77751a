"""The stored tables: the post feed, the raw message topic, the seed vocabulary and the US state
dimension.  Each is one Parquet dataset under a data folder, read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.sources.feed import POST_FEED_SCHEMA
from jobpulse.sources.messages import MESSAGE_SCHEMA

POST_FEED = "post_feed"
FEED_MESSAGES = "feed_messages"
VOCAB_SEED = "vocab_seed"
US_STATES = "us_states"

SCHEMAS = {
    POST_FEED: POST_FEED_SCHEMA,
    FEED_MESSAGES: MESSAGE_SCHEMA,
    VOCAB_SEED: "cluster string, terms array<string>",
    US_STATES: "code string, name string, fips int, kind string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def state_rows(states: DataFrame) -> DataFrame:
    """The 50 rows of kind ``state``: the state list every job uses (no DC, no territories)."""
    return states.where(F.col("kind") == "state").select(F.col("code").alias("state"))


def state_codes(states: DataFrame) -> list[str]:
    """State codes as a Python list, for regex and set literals.

    Codes have two letters, so there are few distinct ones.
    """
    return sorted(r.state for r in state_rows(states).distinct().collect() if r.state)
