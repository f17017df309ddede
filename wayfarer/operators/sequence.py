"""Per-key ordered sequences: predecessors, deltas, running counts, firsts.

All helpers take a ``WindowSpec`` partitioned by the sequence key and ordered
by the sequence order. Windows that share one spec are evaluated over a single
exchange and sort, so chaining them adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wayfarer.functions.columns import col_


def ordered(key: str | Sequence[str], order: Sequence[str | Column]) -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(*order)


def before(w: WindowSpec) -> WindowSpec:
    """All rows strictly before the current one."""
    return w.rowsBetween(Window.unboundedPreceding, -1)


def running(w: WindowSpec) -> WindowSpec:
    """All rows up to and including the current one."""
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def previous_where(w: WindowSpec, condition: Column, value: Column) -> Column:
    """``value`` of the nearest earlier row where ``condition`` holds.

    ``value`` is wrapped in a struct, so a NULL inside it is still returned;
    the result is NULL only when no earlier row qualifies.
    """
    wrapped = F.when(condition, F.struct(value.alias("v")))
    return F.last(wrapped, ignorenulls=True).over(before(w))["v"]


def count_before(w: WindowSpec, condition: Column) -> Column:
    """Number of earlier rows where ``condition`` is true."""
    return F.coalesce(F.count_if(condition).over(before(w)), F.lit(0))


def count_through(w: WindowSpec, condition: Column) -> Column:
    """Number of rows up to and including this one where ``condition`` is true."""
    return F.count_if(condition).over(running(w))


def value_at_rank(partition: WindowSpec, rank: Column, wanted: int, value: Column) -> Column:
    """``value`` of the row whose ``rank`` equals ``wanted`` in the partition
    (NULL if none). ``partition`` must be an unordered spec, so the frame is
    the whole partition and is evaluated once per partition."""
    wrapped = F.when(rank == wanted, F.struct(value.alias("v")))
    return F.first(wrapped, ignorenulls=True).over(partition)["v"]


def deltas(df: DataFrame, key: str, order: Sequence[str | Column],
           columns: Sequence[str], prefix: str = "d_") -> DataFrame:
    """Difference of each column from the previous row; NULL on the first."""
    w = ordered(key, order)
    return df.withColumns({f"{prefix}{c}": F.col(c) - F.lag(c).over(w) for c in columns})


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The first row of each key in ``order``.

    Written as a ``min_by`` aggregation rather than ``row_number() == 1``:
    the aggregation combines partial results map-side, so a key holding a
    large share of the rows is reduced before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[col_(o) for o in order]))
    return df.groupBy(*keys).agg(best.alias("_first")).select(*keys, "_first.*")


def speed_zero_filled(df: DataFrame, key: str, order: Sequence[str | Column],
                      time: str, distance: str, out: str = "speed") -> DataFrame:
    """Speed from the previous row without validation: unrounded, and 0 when a
    difference is NULL or the time step is not positive. The first row of a
    key takes the second row's value; a one-row key gets 0."""
    w = ordered(key, order)
    dt = F.col(time) - F.lag(time).over(w)
    dx = F.col(distance) - F.lag(distance).over(w)
    raw = F.when(dt > 0, F.try_divide(dx, dt)).otherwise(F.lit(0.0))
    step = df.withColumn("_raw", F.coalesce(raw, F.lit(0.0))).withColumn("_rn", F.row_number().over(w))
    second = value_at_rank(Window.partitionBy(key), F.col("_rn"), 2, F.col("_raw"))
    return (step.withColumn(out, F.when(F.col("_rn") == 1, F.coalesce(second, F.lit(0.0)))
                            .otherwise(F.col("_raw")))
            .drop("_raw", "_rn"))
