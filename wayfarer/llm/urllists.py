"""Judging web captures by the URL lists that were in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Lower-case host name of a URL, without user, port and final dot; null where there is none."""
    found = F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(found, F.lit(".")), F.lit(""))


def entry_key(pattern: Column) -> Column:
    """A list entry with its host in lower case, and its path, if any, without empty segments."""
    parts = F.split(pattern, "/")
    return F.array_join(F.concat(F.array(F.lower(parts[0])), F.filter(F.slice(parts, 2, F.size(parts)), lambda s: s != "")), "/")


def url_keys(url: Column, depths: list[int]) -> Column:
    """Everything a list entry for this URL can say: the host, its parent domains, and the host with leading path segments.

    ``depths`` are the numbers of path segments that entries have.
    """
    labels = F.split(host(url), r"\.")
    n = F.size(labels)
    domains = F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(labels, i, n), "."))
    path = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1)
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    named = F.filter(F.array(*map(F.lit, depths)).cast("array<int>"), lambda i: i <= F.size(segments))
    paths = F.transform(named, lambda i: F.concat_ws("/", host(url), F.slice(segments, 1, i)))
    return F.array_distinct(F.concat(domains, paths))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list changes into the intervals in which an entry is listed.

    ``entries`` has ``list``, ``pattern`` (a domain, or a host and path, whose case counts),
    ``listed`` (true: added, false: taken off) and ``changed_at``. An entry
    holds from its change until the next one for the same pattern and list. Of
    changes at the same time, a removal wins. Rows with a null are left out.
    """
    changes = (entries.select("list", entry_key(F.col("pattern")).alias("pattern"), "listed", "changed_at").dropna()
               .groupBy("list", "pattern", "changed_at").agg(F.min("listed").alias("listed")))
    order = Window.partitionBy("list", "pattern").orderBy("changed_at")
    return (changes.withColumn("valid_to", F.lead("changed_at").over(order)).where("listed")
            .select("list", "pattern", F.col("changed_at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """List the entries that were in force for each capture when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``; equal rows count
    once and other columns are ignored. Returns these columns, ``blocked`` and ``matches`` (list and
    pattern of each entry in force, sorted). A capture without host or fetch
    time matches nothing. The join is on the pattern, so a host with very many
    captures is split by adaptive execution, which leaves its few intervals whole.
    """
    depth = F.size(F.split(entry_key(F.col("pattern")), "/")) - 1
    depths = sorted(r[0] for r in entries.where("pattern IS NOT NULL").select(depth).distinct().collect() if r[0] > 0)
    keyed = captures.select("page_id", "url", "fetched_at", F.explode_outer(url_keys(F.col("url"), depths)).alias("pattern"))
    listed = validity_intervals(entries).withColumnRenamed("pattern", "entry")
    in_force = ((keyed.pattern == listed.entry) & (keyed.fetched_at >= listed.valid_from)
                & (listed.valid_to.isNull() | (keyed.fetched_at < listed.valid_to)))
    return (keyed.join(listed, in_force, "left").groupBy("page_id", "url", "fetched_at")
            .agg(F.array_sort(F.collect_set(F.when(F.col("entry").isNotNull(), F.struct("list", "entry")))).alias("matches"))
            .select("page_id", "url", "fetched_at", (F.size("matches") > 0).alias("blocked"), "matches"))
