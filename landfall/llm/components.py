"""Connected components of a graph given as links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import settled


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node of its component.

    Each round links every node's larger neighbours to its smallest one, then its smaller ones
    (large star, small star), which ends in stars after a number of rounds that grows with the
    logarithm of the nodes. The links never leave the cluster.
    """
    edges = settled(links.select("a", "b").where("a <> b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        stars = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        down = stars.where("a <> b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("root"))
        stars = down.join(least, "a")
        edges = settled(stars.select(F.col("b").alias("a"), F.col("root").alias("b"))
                        .unionByName(stars.select("a", F.col("root").alias("b"))).where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
