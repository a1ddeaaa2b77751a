"""The vocabulary learner on a stream: stage each batch's tags, learn epochs as they close.

Every micro-batch stages its posts' epochs, tags and states under its batch id, so that a replay
rewrites the same folder.  When the watermark (greatest event time seen, less the allowed lateness)
passes the end of epochs, these are closed: the stored
:class:`~jobpulse.operators.learner.VocabularyHistory` goes on from the last closed epoch, reading only
the posts after it.  A post that comes after its epoch has closed takes the history back to that epoch,
so the vocabulary never depends on how the feed was split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobpulse.operators import clusters
from jobpulse.operators.learner import VocabularyHistory, epoch_posts, state_counts_with_learning
from jobpulse.operators.terms import tag_stems, tags_of
from jobpulse.session import materialize
from jobpulse.sources.versions import VersionedTable
from jobpulse.streaming.jobs import RANKING_CHANNEL, credible_time
from jobpulse.streaming.sinks import publish

STAGED_SCHEMA = "e bigint, tags array<string>, state string, batch_id bigint, day bigint"
EPOCH_COUNTS_SCHEMA = "state string, cluster string, e bigint, n bigint, step int"
PROGRESS_SCHEMA = "max_micros bigint, closed bigint"


class LearningStream:
    """What a learning stream keeps below ``history.folder``.  With ``count_states``, the posts of closed
    epochs are also counted per state and category, with the vocabulary valid when they were written,
    and every seen state's ranking is published."""

    def __init__(self, history: VocabularyHistory, count_states: bool = False, publisher=None):
        self.history, self.count_states, self.publisher = history, count_states, publisher
        self.spark, self.folder = history.spark, history.folder
        self.progress = VersionedTable(self.spark, f"{self.folder}/progress")
        self.epochs_a_day = max(1, 86_400 // history.seconds)

    def stage(self, posts: DataFrame, batch_id: int) -> None:
        state = "state" if self.count_states else F.lit(None).cast("string").alias("state")
        rows = epoch_posts(posts, state, origin=self.history.origin, seconds=self.history.seconds)
        (rows.withColumn("day", F.floor(F.col("e") / self.epochs_a_day)).write.mode("overwrite")
         .partitionBy("day").parquet(f"{self.folder}/staged/batch_id={batch_id}"))

    def close(self, first: int | None, last: int, batch_id: int) -> None:
        """Learns the staged epochs from ``first`` (default: the first there is) to ``last``."""
        rows = (self.spark.read.schema(STAGED_SCHEMA).parquet(f"{self.folder}/staged")
                .where((F.col("batch_id") <= batch_id) & (F.col("e") <= last)))
        if first is not None:
            rows = rows.where((F.col("day") >= first // self.epochs_a_day) & (F.col("e") >= first))
        step = self.history.learn(rows, first)
        if step is None or not self.count_states:
            return
        names = materialize(self.spark, tag_stems(tags_of(rows)))
        (state_counts_with_learning(rows, names, self.history.known(last))
         .write.mode("overwrite").parquet(f"{self.folder}/state_counts/step={step}"))
        publish(clusters.ranking_messages(self.ranking()), "message", RANKING_CHANNEL, self.publisher, batch_id,
                f"{self.folder}/outbox")

    def ranking(self) -> DataFrame:
        """(state, cluster, n, rank) over all closed epochs, with every category learned so far.  Each
        epoch's counts come from the last step that learned it."""
        after = Window.orderBy("step").rowsBetween(1, Window.unboundedFollowing)
        steps = self.history.steps().withColumn("redone", F.min("first").over(after))
        if steps.isEmpty():
            return clusters.ranked_counts(self.spark.createDataFrame([], EPOCH_COUNTS_SCHEMA), self.history.known())
        counts = (self.spark.read.schema(EPOCH_COUNTS_SCHEMA).parquet(f"{self.folder}/state_counts")
                  .join(steps, "step").where(F.col("redone").isNull() | (F.col("e") < F.col("redone"))))
        return clusters.ranked_counts(counts, self.history.known())

    def close_all(self) -> None:
        """Closes every staged epoch, as at the end of a replay; a stream that resumes later goes on."""
        last = self.progress.latest()
        if last is None:
            return
        top = self.spark.read.schema(STAGED_SCHEMA).parquet(f"{self.folder}/staged").agg(F.max("e")).first()[0]
        state = self.progress.read(last, PROGRESS_SCHEMA).first()
        if top is not None and (state.closed is None or top > state.closed):
            self.close(None if state.closed is None else state.closed + 1, top, last + 1)
            self.progress.write(self.spark.createDataFrame([(state.max_micros, top)], PROGRESS_SCHEMA), last + 1)


def start_vocabulary_learning(stream: DataFrame, prepare, learning: LearningStream, checkpoint: str,
                              lateness_seconds: int = 3600, trigger: dict | None = None) -> StreamingQuery:
    """Learn the vocabulary from a stream of posts; ``prepare`` gives ``event_time`` and ``tags``, and
    ``state`` if states are counted."""
    history, progress = learning.history, learning.progress
    size, start = history.seconds * 1_000_000, int(history.origin.timestamp() * 1_000_000)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = progress.read(progress.latest(below=batch_id), PROGRESS_SCHEMA).first()
        closed_before = before.closed if before else None
        posts = prepare(batch)
        used = {"event_time", "received_at", "arrival_time", "tags", *(["state"] if learning.count_states else [])}
        posts = posts.select(*[c for c in posts.columns if c in used]).persist()
        learning.stage(posts, batch_id)
        epochs = epoch_posts(posts, credible_time(posts).alias("t"), origin=history.origin, seconds=history.seconds)
        seen, first = epochs.agg(F.max(F.unix_micros("t")), F.min("e")).first()
        posts.unpersist()
        latest = max((t for t in (seen, before.max_micros if before else None) if t is not None), default=None)
        closed = closed_before
        if latest is not None:
            # Last epoch whose end is at or before the watermark.
            passed = (latest - lateness_seconds * 1_000_000 - start) // size - 1
            closed = passed if closed_before is None else max(passed, closed_before)
        late = closed_before is not None and first is not None and first <= closed_before
        if closed != closed_before or late:
            since = None if closed_before is None else min(first, closed_before + 1) if late else closed_before + 1
            learning.close(since, closed, batch_id)
        progress.write(learning.spark.createDataFrame([(latest, closed)], PROGRESS_SCHEMA), batch_id)

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "20 seconds"})).start())
