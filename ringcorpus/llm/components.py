"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringcorpus.session import materialize


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node it is connected with) for each node of ``edges``
    (columns a, b) but the least of each component.

    Two steps alternate until nothing changes: every node links its larger neighbours to its least
    neighbour, then its smaller ones (the star method). The number of edges never grows, and a node
    with very many edges only takes part in joins and minima, which Spark can split."""
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = materialize(edges)  # read several times below; every reading must see the same edges
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(small.union(least).distinct())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
