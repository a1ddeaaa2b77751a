"""Documents beside their labels, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` has a value of ``label``, with that value as ``label``.

    Labels without an id or value are left out, and of several labels of a document the largest holds.
    """
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")))
    return docs.join(known, "doc_id")
