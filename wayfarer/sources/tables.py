"""Readers for the Parquet input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``, optionally projecting columns.

    Projection here is only a convenience: Catalyst prunes unused columns into
    the scan's ``ReadSchema`` either way.
    """
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df
