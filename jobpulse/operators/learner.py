"""The vocabulary learner over many epochs, with a stored history that can be continued.

Run naively, the learner is a loop over epochs (20 s each, so about 4,300 a day), each reading the
vocabulary that the one before it left.  Here a span of epochs is learned at once:

1. Posts are reduced to two tables per epoch: the occurrences of every unknown term, and the sum over
   posts of (its occurrences) x (occurrences of u) for every term u that is or may become known.
2. Given a timeline of promotions (which term joins which category after which epoch), a term's
   counters are running sums over its epochs, and its promotion is the first epoch whose counters the
   rule does not hold.  The timeline found is fed back in until it no longer changes.  A decision only
   depends on promotions in earlier epochs, so the result is that of the loop, and each pass settles
   at least the earliest difference.

:class:`VocabularyHistory` stores what a span leaves: the vocabulary, the log of promotions and the
pool of unknown terms with their counters, each row with the epochs in which it holds.  So all three can
be read as they were after any epoch, and learning goes on after any epoch from the counters stored
there, without the posts before it.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobpulse.operators.learning import (MIN_SUPPORT, RATIO, decide, epoch_counts, epoch_pairs,
                                         unknown_tags)
from jobpulse.operators.terms import STOP_TERMS, tag_stems, tags_of
from jobpulse.session import materialize, work_dir
from jobpulse.sources.versions import VersionedTable

DEFAULT_ORIGIN = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
EPOCH_SECONDS = 20
ALWAYS, OPEN = -(2 ** 62), 2 ** 62
POSTS_A_TASK = 20_000

STEPS_SCHEMA = "step int, first bigint"
KNOWN_SCHEMA = "cluster string, term string, since bigint"
CHANGES_SCHEMA = ("term string, epoch bigint, action string, cluster string, n bigint, total bigint, "
                  "best_co bigint")
TERMS_SCHEMA = "term string, n bigint, since bigint, until bigint"
PAIRS_SCHEMA = "term string, cluster string, co bigint, since bigint, until bigint"
MARKS_SCHEMA = "e bigint, posts bigint, digest decimal(38,0)"


def epoch_of(ts, origin: dt.datetime, seconds: int):
    """Epoch index of timestamp column ``ts``: floor((ts - origin) / seconds)."""
    size = seconds * 1_000_000
    delta = F.unix_micros(ts) - F.lit(int(origin.timestamp() * 1_000_000))
    return ((delta - F.pmod(delta, F.lit(size))) / F.lit(size)).cast("bigint")


def epoch_end(epoch, origin: dt.datetime, seconds: int):
    """End time of epoch column ``epoch``."""
    return F.timestamp_micros(F.lit(int(origin.timestamp() * 1_000_000))
                              + (epoch + 1) * F.lit(seconds * 1_000_000))


def epoch_posts(posts: DataFrame, *keep: str, origin: dt.datetime = DEFAULT_ORIGIN,
                seconds: int = EPOCH_SECONDS) -> DataFrame:
    """(e, tags) and ``keep`` of posts with ``event_time`` and ``tags``."""
    return posts.select(epoch_of(F.col("event_time"), origin, seconds).alias("e"), "tags", *keep)


def _met(w: DataFrame, members: DataFrame, before: DataFrame) -> DataFrame:
    """(term, cluster, e, co): co-occurrence per epoch with the categories as they were in that epoch."""
    return (w.join(members.select(F.col("term").alias("u"), "cluster", "since"), "u")
            .where(F.col("since") < F.col("e"))
            .groupBy("term", "cluster", "e").agg(F.sum("w").cast("bigint").alias("co")).unionByName(before))


def _promotions(counts: DataFrame, w: DataFrame, before: DataFrame, members: DataFrame, support: int,
                ratio: float) -> DataFrame:
    """Each term's first promotion, given who is known in which epoch (``members``).

    A category's running co-occurrence only grows, so the largest (co, cluster) seen so far is the best
    category now (ties: greatest name), and the total is the running sum of all increments.
    """
    order = Window.partitionBy("term", "cluster").orderBy("e")
    met = _met(w, members, before)
    steps = (met.select("term", "e", "cluster", F.lit(0).alias("n"), "co", F.sum("co").over(order).alias("sum"))
             .unionByName(counts.select("term", "e", F.lit(None).cast("string").alias("cluster"), "n",
                                        F.lit(0).alias("co"), F.lit(None).cast("bigint").alias("sum"))))
    so_far = Window.partitionBy("term").orderBy("e").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    scored = (steps.select("term", "e", "cluster", F.sum("n").over(so_far).alias("n"),
                           F.sum("co").over(so_far).cast("bigint").alias("total"),
                           F.max(F.struct("sum", "cluster")).over(so_far).alias("best"))
              .where(F.col("cluster").isNull())
              .withColumn("best_co", F.coalesce("best.sum", F.lit(0)).cast("bigint")))
    action = decide(F.col("n"), F.col("total"), F.col("best_co"), support, ratio)
    decided = scored.withColumn("action", action).where(F.col("action") != "hold")
    first = Window.partitionBy("term").orderBy("e")
    return (decided.withColumn("_k", F.row_number().over(first)).where(F.col("_k") == 1)
            .select("term", F.col("e").alias("epoch"), "action",
                    F.when(F.col("action") == "new", F.col("term")).otherwise(F.col("best.cluster")).alias("cluster"),
                    F.col("n").cast("bigint").alias("n"), "total", "best_co"))


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows, in one job."""
    marked = a.withColumn("_s", F.lit(1)).unionByName(b.withColumn("_s", F.lit(-1)))
    return marked.groupBy(*a.columns).agg(F.sum("_s").alias("_d")).where(F.col("_d") != 0).isEmpty()


class VocabularyHistory:
    """The learned vocabulary, its log and its pool after every epoch, stored under ``folder``.

    ``seed`` is (cluster, term).  :meth:`learn` adds a step, which replaces whatever earlier steps say
    about its epochs; a step that fails is never listed.
    """

    def __init__(self, spark: SparkSession, folder: str, seed: DataFrame,
                 origin: dt.datetime = DEFAULT_ORIGIN, seconds: int = EPOCH_SECONDS,
                 support: int = MIN_SUPPORT, ratio: float = RATIO, stop_terms=STOP_TERMS):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.seed = seed.select("cluster", "term").distinct().withColumn("since", F.lit(ALWAYS))
        self.origin, self.seconds = origin, seconds
        self.support, self.ratio, self.stop_terms = support, ratio, list(stop_terms)
        self._steps = VersionedTable(spark, f"{self.folder}/steps")
        self._marks = VersionedTable(spark, f"{self.folder}/marks")
        self._sources = VersionedTable(spark, f"{self.folder}/sources")

    def steps(self) -> DataFrame:
        """(step, first): every step and the first epoch it holds for."""
        return self._steps.read_latest(STEPS_SCHEMA)

    def _table(self, name: str, schema: str, epoch: int | None) -> DataFrame | None:
        steps = self.steps() if epoch is None else self.steps().where(F.col("first") <= epoch)
        step = steps.agg(F.max("step")).first()[0]
        return None if step is None else self.spark.read.schema(schema).parquet(self._path(step, name))

    def _path(self, step: int, name: str) -> str:
        return f"{self.folder}/{name}/step={step}"

    def known(self, epoch: int | None = None) -> DataFrame:
        """(cluster, term, since) after ``epoch`` (default: the last one); a pair counts in the epochs
        after ``since``."""
        found = self._table("known", KNOWN_SCHEMA, epoch)
        return self.seed if found is None else found.where(F.col("since") <= F.lit(OPEN if epoch is None else epoch))

    def vocabulary(self, epoch: int | None = None) -> DataFrame:
        """(cluster, term, valid_from) after ``epoch``: seed pairs since 1970, learned ones from the end of
        the epoch that promoted them."""
        end = F.when(F.col("since") == ALWAYS, F.timestamp_seconds(F.lit(0))).otherwise(
            epoch_end(F.col("since"), self.origin, self.seconds))
        return self.known(epoch).select("cluster", "term", end.alias("valid_from"))

    def changes(self, epoch: int | None = None) -> DataFrame:
        """The log up to ``epoch``: one row per promoted term with the counters behind the decision."""
        found = self._table("changes", CHANGES_SCHEMA, epoch)
        if found is None:
            found = self.spark.createDataFrame([], CHANGES_SCHEMA)
        return found.where(F.col("epoch") <= F.lit(OPEN if epoch is None else epoch)).select(
            "term", epoch_end(F.col("epoch"), self.origin, self.seconds).alias("epoch_end"), "action", "cluster",
            "n", "total", "best_co")

    def _held(self, name: str, schema: str, epoch: int | None) -> DataFrame:
        found = self._table(name, schema, epoch)
        if found is None:
            return self.spark.createDataFrame([], schema)
        at = F.lit(OPEN - 1 if epoch is None else epoch)
        return found.where((F.col("since") <= at) & (at < F.col("until")))

    def pool(self, epoch: int | None = None) -> DataFrame:
        """(term, cluster, n, co): the terms still held after ``epoch`` with their counters, one row per
        category met, or one with a null cluster and co 0."""
        terms = self._held("terms", TERMS_SCHEMA, epoch).select("term", "n")
        pairs = self._held("pairs", PAIRS_SCHEMA, epoch).select("term", "cluster", "co")
        return terms.join(pairs, "term", "left").select("term", "cluster", "n",
                                                        F.coalesce("co", F.lit(0)).cast("bigint").alias("co"))

    def learn(self, posts: DataFrame, first: int | None = None) -> int | None:
        """Learns the epochs from ``first`` on anew from ``posts`` (e, tags), which are all posts of these
        epochs, going on from the state stored after the epoch before; returns the new step's number.
        By default ``first`` is the first epoch of the posts."""
        spark = self.spark
        start, n_posts = posts.agg(F.min("e"), F.count(F.lit(1))).first()
        first = start if first is None else first
        if first is None:
            return None
        last = self._steps.latest()
        step = 0 if last is None else last + 1
        known = self.known(first - 1)
        before = F.lit(first - 1).cast("bigint").alias("e")
        held = self._held("terms", TERMS_SCHEMA, first - 1).select("term", before, "n")
        met = self._held("pairs", PAIRS_SCHEMA, first - 1).select("term", "cluster", before, "co")

        # Only distinct tags are stemmed; everything below joins stored small tables with them.
        names = materialize(spark, tag_stems(tags_of(posts)))
        # Stored tags are so compact that one file split can hold millions of posts.  Dealt by epoch in small
        # parts, they are summed where they are, and a task's memory does not grow with the feed.
        posts = posts.repartition(1 + n_posts // POSTS_A_TASK, "e")
        unknown = unknown_tags(names, known, self.stop_terms)
        counts = materialize(spark, epoch_counts(posts, unknown).unionByName(held))
        promotable = materialize(spark, counts.groupBy("term").agg(F.sum("n").alias("n"))
                                 .where(F.col("n") > self.support).select("term"))
        partners = materialize(spark, names.join(known.select("term").union(promotable).distinct(), "term"))
        w = materialize(spark, epoch_pairs(posts, unknown, partners))

        def few(table: DataFrame) -> DataFrame:
            return table.join(promotable, "term", "left_semi")

        timeline = spark.createDataFrame([], CHANGES_SCHEMA)
        while True:
            joined = timeline.select("cluster", "term", F.col("epoch").alias("since"))
            members = known.unionByName(joined)
            found = materialize(spark, _promotions(few(counts), few(w), few(met), members, self.support, self.ratio))
            if _same(found, timeline):
                break
            timeline = found

        gone = timeline.select("term", F.col("epoch").alias("gone"))
        changes = self._table("changes", CHANGES_SCHEMA, first - 1)
        if changes is not None:
            timeline = changes.where(F.col("epoch") < first).unionByName(timeline)
        for name, table in {"known": members, "changes": timeline,
                            "terms": self._spans(counts, gone, "n", "term"),
                            "pairs": self._spans(_met(w, members, met), gone, "co", "term", "cluster")}.items():
            table.write.mode("overwrite").parquet(self._path(step, name))
        self._steps.write(self.steps().union(spark.createDataFrame([(step, first)], STEPS_SCHEMA)).coalesce(1), step)
        return step

    @staticmethod
    def _spans(increments: DataFrame, gone: DataFrame, count: str, *key: str) -> DataFrame:
        """Running sums with the epochs in which they hold; a promoted term's end with its promotion."""
        order = Window.partitionBy(*key).orderBy("e")
        return (increments.select(*key, F.sum(count).over(order).cast("bigint").alias(count), F.col("e").alias("since"),
                                  F.lead("e", 1, OPEN).over(order).alias("until"))
                .join(gone, "term", "left").where(F.col("gone").isNull() | (F.col("since") < F.col("gone")))
                .withColumn("until", F.least("until", "gone")).drop("gone"))

    def follow(self, posts: DataFrame, source: str) -> None:
        """Brings the history up to date with ``posts`` (e, tags), all posts there are now: learning goes on
        from the first epoch whose posts are not those learned from before.  ``source`` names the state of
        their files; while it stays the same, nothing is read."""
        done = self._sources.read_latest("source string").first()
        if done and done.source == source:
            return
        # The filter comes after the write: before it, the optimizer would extract every post's tags twice.
        posts = materialize(self.spark, posts).where(F.size("tags") > 0)
        marks = materialize(self.spark, posts.groupBy("e").agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum(F.xxhash64("tags").cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest")))
        first = (marks.union(self._marks.read_latest(MARKS_SCHEMA)).groupBy("e", "posts", "digest")
                 .agg(F.count(F.lit(1)).alias("k")).where(F.col("k") == 1).agg(F.min("e")).first()[0])
        if first is not None:
            self.learn(posts.where(F.col("e") >= first), first)
            self._marks.replace(marks)
        self._sources.replace(self.spark.createDataFrame([(source,)], "source string"))


# Version of the layout of stored job state; part of every state folder's name, so state
# written in another layout is never read back.
STATE_LAYOUT = 4


def run_folder(spark: SparkSession, job: str, *key) -> str:
    """A folder under the session's work folder, named by the job, the state layout and ``key`` (the job's
    inputs and parameters), so that a rerun with the same key resumes and any other run starts afresh."""
    digest = hashlib.sha1(repr((STATE_LAYOUT,) + key).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/{job}/{digest}"


def state_counts_with_learning(posts: DataFrame, names: DataFrame, known: DataFrame,
                               stop_terms=STOP_TERMS) -> DataFrame:
    """(state, cluster, e, n) of posts (e, state, tags), each occurrence counted with the vocabulary
    ``known`` (cluster, term, since) in its epoch, plus a null-cluster row wherever a state was seen.
    ``names`` is the (tag, term) dictionary of their tags."""
    per_tag = (posts.select("state", "e", F.explode_outer("tags").alias("tag"))
               .groupBy("state", "tag", "e").agg(F.count(F.lit(1)).alias("c")))
    keyed = per_tag.join(names.where(~F.col("term").isin(list(stop_terms))), "tag", "left")
    matched = keyed.join(known, (keyed.term == known.term) & (known.since < keyed.e), "left")
    return matched.groupBy("state", "cluster", "e").agg(F.sum("c").cast("bigint").alias("n"))
