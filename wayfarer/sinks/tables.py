"""Replay-safe table writers on plain files (Parquet or JSON Lines).

- ``bulk_load``: recreate a table from a typed frame, refusing the whole load
  when a key repeats or a value failed to parse.
- ``insert_if_absent``: append only rows whose key the target lacks, never
  updating; the anti join is written to a staging folder first, so the
  append never reads the table it is changing.
- ``dated_archive``: write records partitioned by a date column with dynamic
  partition overwrite, so rerunning a date replaces only that date.
- ``replace_partition``: idempotent fact loading keyed by a batch id.
- ``append_unseen``: append only rows whose key no other load brought.
- ``replace_parts``: rewrite some partitions of a table, also those that become empty.
- ``write_snapshot``: replace a whole table by adding a new version of it, so
  that a writer which stops halfway leaves the previous version readable.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayfarer.operators.relational import null_safe_join
from wayfarer.session import materialize


class LoadRefused(RuntimeError):
    """A load was refused as a whole; the target holds nothing from it."""


# Tables that are looked up by key are partitioned by a hash of it.
KEY_PART = "key_part"
KEY_PARTS = 32

# Fact tables name the load that brought each row.
BATCH = "load_batch"

# Times in JSON files keep their microseconds.
JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str | None = None,
                   fmt: str = "parquet") -> DataFrame | None:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.load(path)
        df.schema  # resolves the path now
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def write_table(df: DataFrame, path: str, mode: str = "append", fmt: str = "parquet",
                partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode(mode).format(fmt)
    if fmt == "json":
        writer = writer.option("timestampFormat", JSON_TIME)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def key_violations(df: DataFrame, key: Sequence[str], bad_row=None) -> tuple[int, int]:
    """(number of repeated keys, number of rows flagged by ``bad_row``) from
    one grouped pass; only two scalars reach the driver."""
    flag = F.lit(0) if bad_row is None else F.when(bad_row, 1).otherwise(0)
    per_key = df.groupBy(*key).agg(F.count("*").alias("_n"), F.sum(flag).alias("_bad"))
    row = per_key.agg(F.count_if(F.col("_n") > 1).alias("dups"),
                      F.coalesce(F.sum("_bad"), F.lit(0)).alias("bad")).first()
    return int(row["dups"]), int(row["bad"])


def bulk_load(df: DataFrame, target: str, key: Sequence[str], bad_row=None, fmt: str = "parquet") -> int:
    """Drop and recreate ``target`` from ``df``. A repeated key or a row
    flagged by ``bad_row`` refuses the whole load: the table is recreated
    empty and ``LoadRefused`` is raised. Returns the rows loaded."""
    payload = df.drop("_bad") if "_bad" in df.columns else df
    dups, bad = key_violations(df, key, bad_row)
    if dups or bad:
        write_table(payload.filter(F.lit(False)), target, mode="overwrite", fmt=fmt)
        raise LoadRefused(f"load refused: {dups} repeated keys, {bad} unparsable rows")
    write_table(payload, target, mode="overwrite", fmt=fmt)
    return df.sparkSession.read.format(fmt).load(target).count()


def with_key_part(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.withColumn(KEY_PART, F.pmod(F.xxhash64(*key), F.lit(KEY_PARTS)).cast("int"))


def create_keyed_table(df: DataFrame, target: str, key: Sequence[str], fmt: str = "parquet") -> None:
    """Store ``df`` partitioned by a hash of its key, unless the table exists."""
    write_table(with_key_part(df, key).repartition(KEY_PART), target, mode="ignore", fmt=fmt, partition_by=[KEY_PART])


def in_parts_of(table: DataFrame, batch: DataFrame, part: str) -> DataFrame:
    """The rows of ``table`` in the partitions that ``batch`` has rows for; no others are read."""
    # As many values as the batch touches folders of the table.
    values = [row[0] for row in batch.select(part).distinct().collect()]
    wanted = F.col(part).isin([v for v in values if v is not None])
    return table.where(wanted | F.col(part).isNull() if None in values else wanted)


def insert_if_absent(batch: DataFrame, target: str, key: Sequence[str], staging: str,
                     fmt: str = "parquet") -> DataFrame:
    """Append the rows of ``batch`` whose key is not in ``target`` and return
    them (read back from ``staging``). Running it again inserts nothing.

    A table made by ``create_keyed_table``, or by this function, is read only
    where the batch's keys can lie. Assumes a single writer per target. The
    batch is expected to hold one row per key.
    """
    spark, columns = batch.sparkSession, batch.columns
    existing = read_if_exists(spark, target, fmt=fmt)
    split = existing is None or KEY_PART in existing.columns
    new = materialize(with_key_part(batch, key)) if split else batch
    if existing is not None:
        stored = in_parts_of(existing, new, KEY_PART) if split else existing
        new = null_safe_join(new, stored.select(*key), key, "left_anti")
    write_table(new, staging, mode="overwrite", fmt=fmt)
    staged = spark.read.schema(new.schema).format(fmt).load(staging)
    write_table(staged, target, mode="append", fmt=fmt, partition_by=[KEY_PART] if split else ())
    return staged.select(*columns)


def dated_archive(df: DataFrame, root: str, date_col: str, fmt: str = "json") -> None:
    """Write records under ``root/<date_col>=<date>/``; rerunning a date
    replaces that date's records and leaves the others alone."""
    write_table(df, root, mode="overwrite", fmt=fmt, partition_by=[date_col])


def replace_partition(df: DataFrame, root: str, batch_col: str, fmt: str = "parquet") -> None:
    """Idempotent append: rows are written under their batch id with dynamic
    partition overwrite, so replaying a batch rewrites it instead of adding
    to it."""
    write_table(df, root, mode="overwrite", fmt=fmt, partition_by=[batch_col])


def replace_parts(df: DataFrame, table: str, partition_by: Sequence[str], emptied: Sequence[tuple] = ()) -> None:
    """Make ``df`` the whole content of the partitions that its rows belong to.

    ``emptied`` names partitions that keep no rows; each gets an empty file.
    ``df`` must not come from the table itself.
    """
    write_table(df.repartition(*partition_by), table, mode="overwrite", partition_by=partition_by)
    nothing = df.drop(*partition_by).where(F.lit(False))
    for part in emptied:
        folder = "/".join(f"{name}={value}" for name, value in zip(partition_by, part))
        nothing.write.mode("overwrite").parquet(f"{table}/{folder}")


def append_unseen(df: DataFrame, target: str, key: Sequence[str], day: str, batch_id: str) -> None:
    """Append the rows of ``df`` whose key no other batch of ``target`` holds.

    Rows with one key have one ``day``, and the table is partitioned by it, so
    only the days of these rows are compared. Loading the same input again
    adds nothing; naming the same batch again replaces that batch. ``df`` is
    read more than once and should be stored.
    """
    part = [BATCH, day]
    batch = df.withColumn(BATCH, F.lit(str(batch_id)))
    loaded, emptied = read_if_exists(df.sparkSession, target, batch.schema), []
    if loaded is not None:
        others = in_parts_of(loaded.where(F.col(BATCH) != str(batch_id)), batch, day)
        batch = materialize(batch.join(others.select(*key), list(key), "left_anti").select(*batch.columns))
        before = loaded.where(F.col(BATCH) == str(batch_id)).select(*part).distinct()
        emptied = [tuple(r) for r in before.join(batch.select(*part).distinct(), part, "left_anti").collect()]
    replace_parts(batch, target, part, emptied)


def latest_version(spark: SparkSession, table: str) -> int:
    """Number of the newest snapshot of ``table``; 0 when there is none."""
    stored = read_if_exists(spark, table)
    versions = [] if stored is None else re.findall(r"/version=(\d+)/", "\n".join(stored.inputFiles()))
    return max(map(int, versions), default=0)


def read_snapshot(spark: SparkSession, table: str) -> DataFrame | None:
    version = latest_version(spark, table)
    return spark.read.parquet(f"{table}/version={version}") if version else None


def write_snapshot(df: DataFrame, table: str) -> None:
    """Store ``df`` as the table's next version. Assumes a single writer."""
    version = latest_version(df.sparkSession, table) + 1
    write_table(df, f"{table}/version={version}", mode="overwrite")
