"""Following parent links to the top of a hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.session import materialize


def levels(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Depth, root and number of descendants of every node.

    ``parent`` names another node by its ``key``, which is unique. A node
    without a known parent is a root of depth 0. Nodes on a circle, and those
    below one, get NULLs. Returns (``key``, ``level``, ``top``, ``below``).

    Every pass doubles the distance that each node looks up, so the number of
    passes grows with the logarithm of the depth. After the pass for distance
    d, nodes less than 2d deep know their root; a pass that settles no node
    leaves only circles.
    """
    parents = nodes.select(F.col(key).alias("_up"))
    linked = nodes.select(F.col(key).alias("id"), F.col(parent).alias("_up")).join(
        parents.withColumn("_known", F.lit(True)), "_up", "left")
    root = F.col("_known").isNull()
    state = materialize(linked.select(
        "id", F.when(~root, F.col("_up")).alias("up"), F.when(root, F.col("id")).alias("top"),
        F.when(root, F.lit(0)).cast("bigint").alias("level"), F.lit(1).cast("bigint").alias("size")))
    distance, before, open_nodes = 1, None, state.where("up IS NOT NULL").count()
    while open_nodes and open_nodes != before:
        climbing = state.where("up IS NOT NULL")
        above = state.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("top").alias("_top"),
                             (F.col("level") + distance).alias("_level"))
        moved = climbing.join(above, "up").select(
            "id", F.col("_up").alias("up"), F.col("_top").alias("top"), F.col("_level").alias("level"), "size")
        gained = climbing.groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("_gained"))
        state = materialize(state.where("up IS NULL").unionByName(moved).join(gained, "id", "left").select(
            "id", "up", "top", "level", (F.col("size") + F.coalesce("_gained", F.lit(0))).alias("size")))
        distance, before, open_nodes = 2 * distance, open_nodes, state.where("up IS NOT NULL").count()
    return state.select(F.col("id").alias(key), F.col("level").cast("int").alias("level"), "top",
                        F.when(F.col("up").isNull(), F.col("size") - 1).alias("below"))
