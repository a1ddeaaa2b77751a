"""Streaming jobs run over a data folder's landed files until all available input is read.

Each function takes (spark, data_dir), starts the streaming job with an ``availableNow``
trigger, waits for it, and returns the job's result table.  Checkpoints and state live under
the session's work folder, in a folder named by the job and the data folder, so running a job
again resumes from its checkpoint and reads only files that have landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.operators import admission
from jobpulse.operators.learner import VocabularyHistory, run_folder
from jobpulse.plans.context import FeedData
from jobpulse.plans.table_jobs import message_points
from jobpulse.sources import messages as msg
from jobpulse.session import files_fingerprint
from jobpulse.sources import tables
from jobpulse.sources.feed import flatten_posts
from jobpulse.sources.versions import VersionedTable
from jobpulse.streaming import archive, jobs
from jobpulse.streaming import learning as stream_learning
from jobpulse.streaming.sinks import read_outbox
from jobpulse.streaming.sources import landed_files, message_file_stream, post_feed_stream

AVAILABLE_NOW = {"availableNow": True}


FILES_PER_BATCH = 1000
FILES_SCHEMA = "path string, length bigint, modificationTime timestamp, run int"


def _folder(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    """State and checkpoint folder of a job over the landed files of ``table``.

    The job goes on in its folder when new files land.  It starts afresh in a new one if a file
    that it knew has changed or is gone, or if the vocabulary or the states have changed.
    """
    dimensions = tuple(files_fingerprint(spark, landed_files(data_dir, t))
                       for t in (tables.VOCAB_SEED, tables.US_STATES))
    root = run_folder(spark, job, data_dir, dimensions)
    key = ["path", "length", "modificationTime"]
    files = spark.read.format("binaryFile").load(landed_files(data_dir, table)).select(*key)
    listings = VersionedTable(spark, f"{root}/files")
    last = listings.latest()
    known = listings.read(last, FILES_SCHEMA)
    row = known.agg(F.coalesce(F.max("run"), F.lit(0)).alias("run")).first()
    run = row.run if known.join(files, key, "left_anti").isEmpty() else row.run + 1
    if run != row.run or not files.join(known, key, "left_anti").isEmpty():
        listings.write(files.withColumn("run", F.lit(run)), 0 if last is None else last + 1)
    return f"{root}/run={run}"


def _post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_feed_stream(spark, landed_files(data_dir, tables.POST_FEED), FILES_PER_BATCH)


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_file_stream(spark, landed_files(data_dir, tables.FEED_MESSAGES), FILES_PER_BATCH)


def _admissible_messages(batch: DataFrame) -> DataFrame:
    """Admissible messages with only what is relayed or makes their points: the relay holds whole batches."""
    kept = [c for c in ("value", "topic_partition") if c in batch.columns]
    return msg.admissible(msg.parse_messages(batch, extra=kept)).select(
        "msg_offset", *kept, "has_id", "post_id", "coordinates")


def _run_relay(spark: SparkSession, data_dir: str, job: str, points=None) -> str:
    folder = _folder(spark, job, data_dir, tables.FEED_MESSAGES)
    q = jobs.start_relay(_message_stream(spark, data_dir), _admissible_messages,
                         f"{folder}/relayed", f"{folder}/checkpoint", trigger=AVAILABLE_NOW,
                         points=points, points_folder=f"{folder}/points")
    q.awaitTermination()
    return folder


def stream_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissible messages of the topic relayed unchanged, as the live map channel gets them."""
    folder = _run_relay(spark, data_dir, "stream_relay")
    return spark.read.parquet(f"{folder}/relayed").select("msg_offset", "value")


def job_map_points_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole map job on the topic stream: relay admitted posts and emit their points."""
    folder = _run_relay(spark, data_dir, "job_map_points", message_points)
    return spark.read.parquet(f"{folder}/points").select("msg_offset", "post_id", "lat", "lng")


def feed_fetch_admit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetcher: admissible messages of the topic, written byte for byte to an output folder.  A restarted
    fetcher goes on after the last offsets it committed; no message is skipped or written twice."""
    folder = _folder(spark, "feed_fetch_admit", data_dir, tables.FEED_MESSAGES)
    admitted = _admissible_messages(_message_stream(spark, data_dir)).select("msg_offset", "value")
    (admitted.writeStream.format("parquet").option("path", f"{folder}/admitted")
     .option("checkpointLocation", f"{folder}/checkpoint").trigger(**AVAILABLE_NOW).start().awaitTermination())
    return spark.read.schema(admitted.schema).parquet(f"{folder}/admitted")


def post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per post of the topic, without redeliveries and without withdrawn posts."""
    folder = _folder(spark, "post_archive", data_dir, tables.FEED_MESSAGES)
    archive.start_archive(_message_stream(spark, data_dir), folder, f"{folder}/checkpoint",
                          AVAILABLE_NOW).awaitTermination()
    return archive.settle(spark, folder)


def _tagged_posts(d: FeedData):
    def prepare(batch: DataFrame) -> DataFrame:
        return d.with_state_and_tags(admission.admitted_posts(flatten_posts(batch)))
    return prepare


def _tagged_messages(d: FeedData):
    def prepare(batch: DataFrame) -> DataFrame:
        return d.with_state_and_tags(msg.admissible(msg.parse_messages(batch)))
    return prepare


def _run_state_ranking(spark: SparkSession, data_dir: str, job: str, from_messages: bool) -> str:
    d = FeedData(spark, data_dir)
    folder = _folder(spark, job, data_dir, tables.FEED_MESSAGES if from_messages else tables.POST_FEED)
    stream = _message_stream(spark, data_dir) if from_messages else _post_stream(spark, data_dir)
    prepare = _tagged_messages(d) if from_messages else _tagged_posts(d)
    q = jobs.start_state_ranking(stream, prepare, d.vocab, folder, f"{folder}/checkpoint",
                                 trigger=AVAILABLE_NOW)
    q.awaitTermination()
    return folder


def stream_state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-state category ranking kept cumulatively over the post stream."""
    return jobs.state_ranking_result(
        spark, _run_state_ranking(spark, data_dir, "stream_state_ranking", False))


def state_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cumulative state-by-category counts after merging every batch."""
    return jobs.state_counts_result(
        spark, _run_state_ranking(spark, data_dir, "stream_state_ranking", False))


def state_category_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole counting job on the topic stream: cumulative per-state category ranking."""
    return jobs.state_ranking_result(
        spark, _run_state_ranking(spark, data_dir, "state_category_board", True))


def _admitted_posts(batch: DataFrame) -> DataFrame:
    return admission.admitted_posts(flatten_posts(batch))


def _dated_messages(batch: DataFrame) -> DataFrame:
    return msg.admissible(msg.parse_messages(batch, extra=("arrival_time",)))


def _run_trend(spark: SparkSession, data_dir: str) -> str:
    folder = _folder(spark, "stream_trend", data_dir, tables.POST_FEED)
    q = jobs.start_trend(_post_stream(spark, data_dir), _admitted_posts, folder,
                         f"{folder}/checkpoint", trigger=AVAILABLE_NOW)
    q.awaitTermination()
    jobs.announce_rest(spark, folder)
    return folder


def stream_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend score of every non-empty bucket, kept over the post stream."""
    return jobs.trend_result(spark, _run_trend(spark, data_dir))


def result_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """(channel, batch_id, message): the lines that the trend, author and ranking jobs publish over
    the post stream, as logged in one folder per channel and micro-batch."""
    authors = _folder(spark, "author_lines", data_dir, tables.POST_FEED)
    jobs.start_author_leaderboard(_post_stream(spark, data_dir), _admitted_posts, authors,
                                  f"{authors}/checkpoint", trigger=AVAILABLE_NOW).awaitTermination()
    folders = [_run_trend(spark, data_dir), authors,
               _run_state_ranking(spark, data_dir, "stream_state_ranking", False)]
    return read_outbox(spark, *[f"{folder}/outbox" for folder in folders])


def posting_trend_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole trend job on the topic stream: per-bucket score with its channel message."""
    d = FeedData(spark, data_dir)
    folder = _folder(spark, "posting_trend_board", data_dir, tables.FEED_MESSAGES)

    q = jobs.start_trend(_message_stream(spark, data_dir), _dated_messages, folder,
                         f"{folder}/checkpoint", states=d.states, trigger=AVAILABLE_NOW)
    q.awaitTermination()
    jobs.announce_rest(spark, folder)
    scores = jobs.trend_result(spark, folder)
    from jobpulse.operators.trend import trend_message
    return scores.withColumn("message", trend_message(F.col("probability"), F.col("n")))


def author_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole author job on the topic stream: top five per batch and per trailing minute."""
    folder = _folder(spark, "author_leaderboard", data_dir, tables.FEED_MESSAGES)

    q = jobs.start_author_leaderboard(_message_stream(spark, data_dir), _dated_messages, folder,
                                      f"{folder}/checkpoint", trigger=AVAILABLE_NOW)
    q.awaitTermination()
    return jobs.author_leaderboard_result(spark, folder)


def windowed_counts_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-mode 5-second counts with a 10-second watermark over the post stream."""
    folder = _folder(spark, "windowed_counts", data_dir, tables.POST_FEED)
    posts = _admitted_posts(_post_stream(spark, data_dir))
    q = jobs.start_windowed_counts(posts, f"{folder}/out", f"{folder}/checkpoint",
                                   trigger=AVAILABLE_NOW)
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/out")


def _learn(spark: SparkSession, data_dir: str, job: str, from_messages: bool) -> stream_learning.LearningStream:
    """Runs the learning stream over all landed files and then closes the epochs still open."""
    d = FeedData(spark, data_dir)
    folder = _folder(spark, job, data_dir, tables.FEED_MESSAGES if from_messages else tables.POST_FEED)
    learning = stream_learning.LearningStream(VocabularyHistory(spark, f"{folder}/learned", d.vocab), from_messages)
    stream = _message_stream(spark, data_dir) if from_messages else _post_stream(spark, data_dir)
    prepare = _tagged_messages(d) if from_messages else _tagged_posts(d)
    stream_learning.start_vocabulary_learning(stream, prepare, learning, f"{folder}/checkpoint",
                                              trigger=AVAILABLE_NOW).awaitTermination()
    learning.close_all()
    return learning


def vocabulary_learn_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary learned from the post stream: epochs close as the watermark passes them, and
    the remaining epochs once all landed files are read.  Ends with the same vocabulary as the
    table job."""
    return _learn(spark, data_dir, "vocabulary_learn_stream", False).history.vocabulary()


def state_ranking_with_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-state category ranking of the topic's posts, counted with the vocabulary as it was when each post
    was written.  Each closing counts only the epochs it closes and publishes every state's ranking."""
    return _learn(spark, data_dir, "state_ranking_learning", True).ranking()
