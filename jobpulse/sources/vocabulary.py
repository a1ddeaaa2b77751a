"""The category vocabulary: loading the seed table, flattening it, and exporting its file form."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED_VALID_FROM = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def load_vocabulary(seed: DataFrame) -> DataFrame:
    """(cluster, term, valid_from): one row per distinct pair of the seed, valid since 1970."""
    return (seed.select("cluster", F.explode("terms").alias("term"))
            .where(F.col("term").isNotNull())
            .dropDuplicates(["cluster", "term"])
            .withColumn("valid_from", F.lit(SEED_VALID_FROM).cast("timestamp")))


def vocabulary_terms(seed: DataFrame) -> DataFrame:
    """Every listed term, repeats kept: the known-term list of the learner."""
    return (seed.select(F.explode("terms").alias("term"))
            .where(F.col("term").isNotNull()))


def export_vocabulary(vocab: DataFrame) -> DataFrame:
    """One row, ``vocab_json``: {cluster: [terms]} with keys and terms ascending, compact.

    The vocabulary is a small dimension, so the final object is assembled in one row.
    """
    per_cluster = vocab.groupBy("cluster").agg(
        F.array_sort(F.collect_set("term")).alias("terms"))
    return per_cluster.agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("cluster", "terms")))))
        .alias("vocab_json"))


def write_vocabulary_file(vocab: DataFrame, path: str) -> str:
    """Write the exported JSON object as a text file in a new folder below ``path`` and return it.

    Every export has a folder of its own, named by time, so an earlier version stays readable
    whatever happens to a later write.  The newest folder with a ``_SUCCESS`` file is current.
    """
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    folder = f"{path.rstrip('/')}/version={now}"
    export_vocabulary(vocab).coalesce(1).write.text(folder)
    return folder
