"""The post archive: every post of the topic once, and none that its author has withdrawn.

A batch only appends: its posts as delivered, and the ids that its delete notices name.  A notice acts on
its post wherever either stands in the topic, so also on deliveries still to come.  :func:`settle` turns what
has been appended into the archive table, a new version of which then holds each post once and no longer
holds the withdrawn ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobpulse.sources.messages import parse_messages
from jobpulse.sources.versions import VersionedTable

ARCHIVE_SCHEMA = ("id bigint, msg_offset bigint, post_id string, event_time timestamp, author string, text string, "
                  "lang string, country_code string, coordinates array<double>")
WITHDRAWN_SCHEMA = "id bigint"
_BATCH = ", batch_id bigint"


def _first_deliveries(posts: DataFrame) -> DataFrame:
    """Of the rows with equal id the one with the lowest offset."""
    row = F.struct("msg_offset", *[c for c in posts.columns if c not in ("id", "msg_offset")])
    return posts.groupBy("id").agg(F.min_by(row, "msg_offset").alias("post")).select("id", "post.*")


def start_archive(messages: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends each batch's posts and withdrawals below ``folder``; a replayed batch rewrites its own."""
    columns = [c.split()[0] for c in ARCHIVE_SCHEMA.split(", ")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch).select(*columns, "withdrawn_id").persist()
        (parsed.where(F.col("id").isNotNull()).select(*columns)
         .write.mode("overwrite").parquet(f"{folder}/posts/batch_id={batch_id}"))
        (parsed.where(F.col("withdrawn_id").isNotNull()).select(F.col("withdrawn_id").alias("id")).distinct()
         .write.mode("overwrite").parquet(f"{folder}/withdrawn/batch_id={batch_id}"))
        parsed.unpersist()

    return (messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def settle(spark: SparkSession, folder: str) -> DataFrame:
    """The archive table after all batches so far: the last version with the posts of later batches, less
    everything withdrawn.  Versions are numbered by their last batch."""
    table = VersionedTable(spark, f"{folder}/archive")
    done, last = table.latest(), _last_batch(spark, folder)
    if last == done:
        return table.read(done, ARCHIVE_SCHEMA)
    withdrawn = (spark.read.schema(WITHDRAWN_SCHEMA + _BATCH).parquet(f"{folder}/withdrawn")
                 .where(F.col("batch_id") <= last))
    later = (spark.read.schema(ARCHIVE_SCHEMA + _BATCH).parquet(f"{folder}/posts")
             .where((F.col("batch_id") > (-1 if done is None else done)) & (F.col("batch_id") <= last)))
    posts = _first_deliveries(table.read(done, ARCHIVE_SCHEMA).unionByName(later.drop("batch_id")))
    return table.write(posts.join(withdrawn, "id", "left_anti"), last)


def _last_batch(spark: SparkSession, folder: str) -> int | None:
    """The last batch that is complete; its withdrawals are written last."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/withdrawn/batch_id=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return max((int(s.getPath().getParent().getName().split("=")[1]) for s in found or []), default=None)
