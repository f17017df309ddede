"""Fetching one HTTP resource per key of a key table.

``fetch_by_key`` spreads the keys over ``partitions`` tasks and calls a
transport for each key inside ``mapInPandas``: the only place where the
package talks to the outside world. A failing key yields a row with its
status (or none) and the error text; it never stops the other keys. The
transport is injected, so tests need no network; ``replay`` answers requests
from stored responses with a join. Write the
result once (for example with ``wayfarer.sinks.tables.dated_archive``)
before using it twice, so that no key is fetched again on recomputation.

``fetch_with_ledger`` keeps every outcome in a table. A run that was stopped
goes on with the keys that have no answer yet, and failed ones are asked again.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.session import materialize, ship_package
from wayfarer.sinks.tables import read_if_exists

LEDGER_SCHEMA = "key STRING, attempt INT, asked_at TIMESTAMP, status INT, body STRING, error STRING"

# A key with one of these answers is not asked for again.
SETTLED = (200, 404)
MAX_REQUESTS = 3

Transport = Callable[[str], tuple]


class HttpTransport:
    """GET with a timeout; returns (status, body, error)."""

    def __init__(self, timeout: float = 10.0):
        self.timeout = timeout

    def __call__(self, url: str) -> tuple:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, f"HTTP {exc.code}"
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"


def clean_key(column: str) -> F.Column:
    """Key text without surrounding spaces, tabs or line breaks."""
    return F.regexp_replace(F.col(column), r"^\s+|\s+$", "")


def requests(keys: DataFrame, key_col: str, url_template: str) -> DataFrame:
    """One (key, url) row per distinct key that is not blank; ``url_template`` holds ``{key}``."""
    before, after = url_template.split("{key}")
    distinct = keys.select(clean_key(key_col).alias("key")).filter(F.col("key") != "").distinct()
    return distinct.withColumn("url", F.concat(F.lit(before), "key", F.lit(after)))


def send(asked: DataFrame, transport: Transport) -> DataFrame:
    """Send the request of each row's ``url`` and add its status, body and error.

    The result has no ``url``; every other column stays. An exception of the transport counts as a failed request.
    """
    ship_package(asked.sparkSession)
    kept = [c for c in asked.columns if c != "url"]

    def answer(url: str) -> tuple:
        try:
            return transport(url)
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(list(map(answer, batch["url"])), columns=["status", "body", "error"], index=batch.index)
            yield pd.concat([batch[kept], found.astype({"status": "Int64"})], axis=1)

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in asked.schema if f.name != "url")
    return asked.mapInPandas(fetch, f"{types}, status INT, body STRING, error STRING")


def fetch_by_key(keys: DataFrame, key_col: str, url_template: str, transport: Transport,
                 partitions: int | None = None) -> DataFrame:
    """Send one request per distinct key from ``partitions`` tasks (by default
    one per core of the cluster)."""
    tasks = partitions or keys.sparkSession.sparkContext.defaultParallelism
    asked = requests(keys, key_col, url_template).repartition(tasks, "key")
    return send(asked.withColumn("_url", F.col("url")), transport).select("key", F.col("_url").alias("url"), "status", "body", "error")


def outcomes(spark: SparkSession, ledger: str) -> DataFrame:
    """One row per request that was answered or failed, with its number ``attempt`` among the key's requests.

    A task that ran twice may have stored two outcomes of one attempt; the first one counts.
    """
    stored = read_if_exists(spark, ledger, LEDGER_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    first = F.min_by(F.struct("asked_at", "status", "body", "error"), F.struct("asked_at", "status", "body", "error"))
    return stored.groupBy("key", "attempt").agg(first.alias("_o")).select("key", "attempt", "_o.*")


def last_outcomes(spark: SparkSession, ledger: str) -> DataFrame:
    """The last outcome of every key; its ``attempt`` is the number of requests made."""
    found = outcomes(spark, ledger)
    return found.groupBy("key").agg(F.max_by(F.struct(*found.columns[1:]), "attempt").alias("_o")).select("key", "_o.*")


def fetch_with_ledger(keys: DataFrame, address: Callable[[DataFrame], DataFrame], transport: Transport, ledger: str,
                      max_requests: int = MAX_REQUESTS, keys_per_task: int = 100) -> DataFrame:
    """Ask for every ``key`` until it is settled, ``max_requests`` times at most; returns the last outcomes.

    ``address`` adds the ``url`` to rows of (key, attempt). A status in
    ``SETTLED`` settles a key. Each task stores its outcomes when it ends, so a
    run that is stopped loses those of the tasks at work and no others; the
    next run asks for what is left. Run one at a time for a ledger.
    """
    spark = keys.sparkSession
    for _ in range(max_requests):
        # Only the keys and numbers of the ledger are read here.
        done = last_outcomes(spark, ledger).select("key", "attempt", "status")
        left = keys.select("key").distinct().join(done, "key", "left").where(
            F.col("attempt").isNull() | ((F.col("attempt") < max_requests) & ~F.coalesce(F.col("status").isin(*SETTLED), F.lit(False))))
        asked = materialize(left.select("key", (F.coalesce("attempt", F.lit(0)) + 1).alias("attempt")))
        n = asked.count()
        if not n:
            break
        tasks = address(asked).select("key", "attempt", "url").repartition(-(-n // keys_per_task), "key")
        answers = send(tasks, transport).withColumn("asked_at", F.current_timestamp())
        # Version 2 of the committer publishes the files of each task as it ends.
        answers.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(ledger)
    return last_outcomes(spark, ledger)


def replay(asked: DataFrame, stored: DataFrame, on: Sequence[str] = ("key",)) -> DataFrame:
    """Answer the requests from a table of stored responses instead of the web.

    ``stored`` holds the ``on`` columns, ``status``, ``error`` and whatever
    was received; several rows for one request all come back. A request
    without any gets status 404.
    """
    answered = asked.join(stored.withColumn("_stored", F.lit(True)), list(on), "left")
    missing = F.col("_stored").isNull()
    return answered.withColumns({
        "status": F.when(missing, F.lit(404)).otherwise(F.col("status")),
        "error": F.when(missing, F.lit("not found")).otherwise(F.col("error")),
    }).drop("_stored")
