"""Streaming sources: landed Parquet files of the post feed or the message topic, or Kafka."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.sources.feed import POST_FEED_SCHEMA
from jobpulse.sources.messages import MESSAGE_SCHEMA


def landed_files(data_dir: str, table: str) -> str:
    """Glob of the files of ``table`` landed in ``data_dir`` (``table*.parquet``)."""
    return f"{data_dir.rstrip('/')}/{table}*.parquet"


def post_feed_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stored posts as a stream of landed files, with the declared post schema."""
    reader = spark.readStream.schema(POST_FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def message_file_stream(spark: SparkSession, path: str,
                        max_files: int | None = None) -> DataFrame:
    """The raw topic replayed from landed files (msg_offset, arrival_time, msg_key, value)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def kafka_messages(spark: SparkSession, servers: str, topic: str,
                   starting_offsets: str = "earliest") -> DataFrame:
    """The raw topic read from Kafka, in the same columns as the landed-file replay and
    ``topic_partition``, within which offsets count.

    Needs the Spark Kafka connector on the classpath.  Offsets are tracked by the query's
    checkpoint, so a restart resumes after the last committed batch.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("arrival_time"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"),
                      F.col("partition").alias("topic_partition"))
