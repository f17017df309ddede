"""Publishing rows as JSON messages to a topic folder.

A message is one UTF-8 JSON object per row; NULL values are written as JSON
``null`` instead of being dropped. A topic is a folder of records with a
``key`` and a ``value`` column, the same shape a Kafka sink takes, so the
format is a parameter and a Kafka connector can be dropped in where one is
installed. By default it holds compressed Parquet files, since the field names
that every message repeats make up most of its text.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_message(columns: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def publish(df: DataFrame, key: Column, value: Column, topic: str, fmt: str = "parquet") -> str:
    """Write one record per row to ``topic`` and return the folder that holds what
    this call published. Readers of the topic folder see every publish."""
    publish_id = uuid.uuid4().hex
    records = df.select(key.alias("key"), value.alias("value"))
    folder = f"{topic}/publish_id={publish_id}"
    writer = records.write.mode("append").format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    writer.save(folder)
    return folder
