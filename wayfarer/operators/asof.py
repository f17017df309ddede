"""As-of join: each row with the latest earlier row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.session import materialize


def latest_before(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                  tie: str) -> DataFrame:
    """``left`` plus a struct ``match``: the ``right`` row of the same ``key``
    with the latest ``right_time`` not after ``left_time`` (the greatest
    ``tie`` among equals), or NULL. Every left row comes back once; a NULL key
    or time matches nothing.

    Both tables are stacked and ordered together, hour by hour, so that a key
    with very many rows is spread over its hours. What an hour inherits from
    earlier ones comes from a summary with one row per key and hour.
    """
    found = F.struct(*right.columns)
    both = left.select(
        F.col(key).alias("_k"), F.col(left_time).alias("_t"), F.lit(1).alias("_side"), F.struct(*left.columns).alias("_row"),
    ).unionByName(right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_k"), F.col(right_time).alias("_t"), F.lit(0).alias("_side"), F.col(tie).alias("_tie"),
        found.alias("_found")), allowMissingColumns=True)
    both = materialize(both.withColumn("_hour", F.struct(F.to_date("_t").alias("d"), F.hour("_t").alias("h"))))

    place = F.when(F.col("_side") == 0, F.struct("_t", "_tie"))
    hours = both.where("_t IS NOT NULL").groupBy("_k", "_hour").agg(F.max_by("_found", place).alias("_last"))
    earlier = Window.partitionBy("_k").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("_k", "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_inherited"))

    so_far = Window.partitionBy("_k", "_hour").orderBy("_t", "_side", "_tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = both.withColumn("_here", F.last("_found", ignorenulls=True).over(so_far)).where("_side = 1")
    return matched.join(hours, ["_k", "_hour"], "left").select(
        "_row.*", F.coalesce("_here", "_inherited").alias("match"))
