"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.tables import store


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node of its component, for every node but the roots.

    ``edges`` holds ``a`` and ``b``.  Large-star and small-star steps by turns
    hang every node ever closer to the smallest one it is tied to, until the
    edges no longer change; their number never grows, and a node with very many
    edges is only ever a key of an aggregate and of a join.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").union(smallest)
        edges = store(small.distinct(), "links")
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.toDF("node", "root")
