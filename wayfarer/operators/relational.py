"""Relational helpers: guarded broadcasts, file-order sequence numbers and
last-wins deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables with at most this many rows are broadcast to every task.
BROADCAST_ROWS = 100_000


class LookupTooLarge(ValueError):
    pass


def bounded_lookup(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast after checking its size.

    The check reads only the lookup (one small count). Above ``max_rows`` the
    table is returned unmarked, so joins fall back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where NULL equals NULL; the keys appear once."""
    renamed = {k: f"_right_{k}" for k in keys}
    same = F.lit(True)
    for k, r in renamed.items():
        same = same & F.col(k).eqNullSafe(F.col(r))
    return left.join(right.withColumnsRenamed(renamed), same, how).drop(*renamed.values())


def with_file_order(df: DataFrame, column: str = "_seq") -> DataFrame:
    """Add each row's place in the stored table: its file's path, then its row in it.

    For lookup files the stored row order carries meaning ("the last
    duplicate wins"). ``df`` must come straight from a Parquet scan.
    """
    return df.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias(column))


def last_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the largest ``order`` for each key (a ``max_by``
    aggregation, combined map-side)."""
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.col(order))
    return df.groupBy(*keys).agg(best.alias("_last")).select(*keys, "_last.*")
