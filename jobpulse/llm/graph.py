"""Connected components of large graphs."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.session import materialize


def _stars(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edges of each batch as stars around the smallest node, which keeps what they connect."""
    for frame in frames:
        above: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := above.get(x, x)) != x:
                above[x] = x = above.get(up, up)
            return x

        for a, b in zip(frame["a"].tolist(), frame["b"].tolist()):
            a, b = root(a), root(b)
            if a != b:
                above[max(a, b)] = min(a, b)
        yield pd.DataFrame([(x, root(x)) for x in above], columns=["a", "b"]).astype("int64")


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge to another; the component is its smallest node.

    ``edges`` has the long columns ``a`` and ``b``.  Alternating star operations connect every node
    to the smallest of its neighbours until only stars are left, which takes a number of rounds
    that grows with the logarithm of the graph; each round's edges are stored.
    """
    edges = materialize(spark, edges.filter("a <> b").mapInPandas(_stars, "a long, b long").distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = materialize(spark, small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .filter("a <> b").union(least.select("a", "least")).distinct()
                            .mapInPandas(_stars, "a long, b long").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
