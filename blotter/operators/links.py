"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import stored


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for links (``a``, ``b``): the least node that can be reached.

    Nodes are values of any type with an order, structs included. Each round ties every
    node's greater neighbours, then its lesser ones, to the least of them; the number of
    rounds grows with the logarithm of the longest path. Nodes without links to others
    don't appear.
    """

    def tied(edges: DataFrame, greater: bool) -> DataFrame:
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))) if greater else edges
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        joined = both.join(least, "a")
        if greater:
            out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        return out.where("a > b").distinct()

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    last = None
    while True:
        edges = stored(tied(tied(edges, greater=True), greater=False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        last = now
