"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links (``a``, ``b``) with the smallest node it reaches.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to its smallest neighbour. Each step is an aggregation and a join, and the number of
    rounds grows with the logarithm of the longest chain. Self-links and nulls
    are ignored. Returns (``node``, ``component``), without the nodes that are
    their own component.
    """
    tall = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    tall = materialize(tall)
    state = None
    while True:
        both = tall.union(tall.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("link")).select("link.*").where("a <> b").distinct()
        tall = materialize(small)
        now = tall.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return tall.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
