"""Table synthesis and perturbation as column operators.

Every draw comes from ``wayfarer.functions.random``, hashed from a seed, a
salt and the row key, so a generated table is the same under any
partitioning and across task retries. Lookups (weights, role lists, salary
bands) are small tables attached by broadcast joins or scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions import random as rnd

NINE_DIGITS = 900_000_000
ID_MULTIPLIER = 100_000_007          # coprime with 900,000,000
SSN_SPACE = 1_000_000_000
SSN_MULTIPLIER = 1_000_003           # coprime with 10^9


def unique_ids(key: str | Column, seed: int) -> Column:
    """Distinct nine-digit numbers for keys spanning fewer than 9e8 values."""
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("id")), F.lit(NINE_DIGITS))
    return (F.lit(100_000_000) + rnd.permuted(key, NINE_DIGITS, ID_MULTIPLIER, offset)).cast("bigint")


def unique_ssns(key: str | Column, seed: int) -> Column:
    """Distinct ``ddd-dd-dddd`` texts (same key-span condition)."""
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("ssn")), F.lit(SSN_SPACE))
    v = rnd.permuted(key, SSN_SPACE, SSN_MULTIPLIER, offset)
    return F.format_string("%03d-%02d-%04d", F.floor(v / 1_000_000).cast("int"),
                           F.floor(F.pmod(v, F.lit(1_000_000)) / 10_000).cast("int"),
                           F.pmod(v, F.lit(10_000)).cast("int"))


def weighted_choice(u: Column, options: Column) -> Column:
    """Pick from ``options`` (``ARRAY<STRUCT<value, weight>>``, weights summing
    to 1): the first option whose cumulative weight reaches ``u``."""
    cumulative = F.transform(options, lambda o, i: F.struct(
        o["value"].alias("value"),
        F.aggregate(F.slice(options, 1, i + 1), F.lit(0.0).cast("double"),
                    lambda acc, x: acc + x["weight"]).alias("cum")))
    hits = F.filter(cumulative, lambda o: o["cum"] >= u)
    return F.coalesce(F.get(hits, 0)["value"], F.get(options, F.size(options) - 1)["value"])


def triangular(u: Column, lo: Column, hi: Column, mode: Column) -> Column:
    """Inverse CDF of the triangular distribution on [lo, hi] with ``mode``."""
    span = hi - lo
    cut = F.try_divide(mode - lo, span)
    left = lo + F.sqrt(u * span * (mode - lo))
    right = hi - F.sqrt((1 - u) * span * (hi - mode))
    return F.when(span <= 0, lo).when(u < cut, left).otherwise(right)


def uniform_day(u: Column, start: Column, end: Column) -> Column:
    """A date uniform over [start, end] inclusive."""
    days = F.datediff(end, start)
    return F.date_add(start, rnd.below(u, days + 1))


def efraimidis_key(u: Column, weight: Column) -> Column:
    """Sort key for weighted sampling without replacement: taking the n
    smallest ``-ln(u) / w`` draws each next row with probability proportional
    to its weight among the rows not yet drawn (Efraimidis and Spirakis)."""
    return -F.ln(u) / weight


def weighted_sample(df: DataFrame, n: int, weight: Column, key: str, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement. The top-n selection
    keeps n candidates per task and merges them, so no global sort runs."""
    k = efraimidis_key(rnd.uniform(seed, "sample", key), weight)
    return df.withColumn("_k", k).orderBy("_k", key).limit(n).drop("_k")


def gaussian_noise(value: Column, scale: Column, seed: int, key: str | Column) -> Column:
    """``value`` plus a normal draw with deviation ``scale``, rounded
    half-even to an integer; NULL stays NULL."""
    return F.bround(value + rnd.normal(seed, "noise", key) * scale, 0).cast("bigint")
