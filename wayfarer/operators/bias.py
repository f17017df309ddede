"""Significance tests of per-entity bias, as distributed aggregations.

``binomial_bias``: exact two-sided binomial test of each entity's success
count against the overall success share. The p-value sums P(X = i) over every
i whose probability is at most P(X = k) * (1 + 1e-7). Terms are generated in
fixed-size chunks of i that are spread across tasks. By Bernstein's inequality
the terms further than ``reach`` from the mean add up to less than the smallest
double, so only those nearer are visited, and a hot entity with a huge n is split across the
cluster instead of enumerated by one task.

``mean_bias_ttest``: pooled-variance two-sample t-test of each entity against
all other rows. Group moments come from one aggregation; the "rest" moments
are derived from the totals by the parallel-variance identity, so no
per-entity rescan is needed. The p-value is the regularized incomplete beta
function from the Commons Math library bundled with Spark.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.mathx import log_choose
from wayfarer.session import materialize

CHUNK = 50_000
# exp(-TAIL) is below the smallest double.
TAIL = 746.0


def binomial_bias(df: DataFrame, by: str, success: Column, alpha: float = 0.05,
                  chunk: int = CHUNK) -> DataFrame:
    """(by, n, k, p_value) for entities with p_value < alpha."""
    flagged = df.select(by, F.when(success, 1).otherwise(0).alias("_s"))
    # Per-entity totals: one row per entity, written once to the checkpoint
    # folder because both the overall share and the test read them.
    groups = materialize(flagged.groupBy(by).agg(F.count("*").alias("n"), F.sum("_s").alias("k")))
    share = groups.agg(F.try_divide(F.sum("k"), F.sum("n")).cast("double").alias("p0"))
    groups = groups.withColumn("_p0", share.scalar())
    p0, n = F.col("_p0"), F.col("n")
    trivial = (p0 <= 0) | (p0 >= 1)
    reach = TAIL / 3 + F.sqrt(F.lit((TAIL / 3) ** 2) + 2 * TAIL * n * p0 * (1 - p0))
    lo = F.greatest(F.lit(0), F.floor(n * p0 - reach - 1).cast("bigint"))
    hi = F.least(n, F.ceil(n * p0 + reach + 1).cast("bigint"))

    def log_pmf(i: Column) -> Column:
        return log_choose(n, i) + i * F.ln(p0) + (n - i) * F.ln(1 - p0)

    ranged = groups.withColumns({"_lo": F.when(trivial, F.lit(0).cast("bigint")).otherwise(lo),
                                 "_hi": F.when(trivial, F.lit(0).cast("bigint")).otherwise(hi),
                                 "_lk": F.when(~trivial, log_pmf(F.col("k")))})
    starts = ranged.select(by, "n", "k", "_p0", "_lk", "_hi",
                           F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.lit(chunk).cast("bigint")))
                           .alias("_start"))
    spread = starts.repartition(by, "_start")
    terms = spread.select(by, "n", "k", "_p0", "_lk", F.explode(F.sequence(
        F.col("_start"), F.least(F.col("_start") + chunk - 1, F.col("_hi")))).alias("_i"))
    lp = F.when(~trivial, log_pmf(F.col("_i")))
    tol = math.log1p(1e-7)
    mass = terms.groupBy(by, "n", "k", "_p0").agg(
        F.sum(F.when(lp <= F.col("_lk") + tol, F.exp(lp)).otherwise(0.0)).alias("_p"))
    p_value = F.when(trivial, F.lit(1.0)).otherwise(F.least(F.col("_p"), F.lit(1.0)))
    return mass.select(by, "n", "k", p_value.alias("p_value")).filter(F.col("p_value") < alpha)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                     x.cast("double"), a.cast("double"), b.cast("double")).cast("double")


def mean_bias_ttest(df: DataFrame, by: str, value: str, alpha: float = 0.005) -> DataFrame:
    """(by, n, mean, t_stat, p_value) for entities whose mean differs from
    all other rows with p_value < alpha. Rows with a NULL value are dropped;
    rows with a NULL entity belong to every "rest" group and are never
    tested."""
    rows = df.filter(F.col(value).isNotNull())
    v = F.col(value)
    m2 = F.coalesce(F.var_samp(v) * (F.count(v) - 1), F.lit(0.0))
    # One pass: per-entity moments and the grand total from a rollup, written
    # once (one row per entity) because both the totals and the test read it.
    moments = materialize(rows.rollup(by).agg(
        F.count(v).alias("n1"), F.avg(v).alias("m1"), m2.alias("ss1"), F.grouping_id().alias("_gid")))
    # The grand total is a single row of three numbers; it is fetched once and
    # enters the test as literals instead of a subquery repeated per use.
    total = moments.filter(F.col("_gid") == 1).select("n1", "m1", "ss1").first()
    if total is None or not total["n1"]:
        return moments.select(by, F.col("n1").alias("n"), F.col("m1").alias("mean"),
                              F.lit(None).cast("double").alias("t_stat"),
                              F.lit(None).cast("double").alias("p_value")).filter(F.lit(False))
    groups = moments.filter((F.col("_gid") == 0) & F.col(by).isNotNull())
    n1, m1, ss1 = F.col("n1"), F.col("m1"), F.col("ss1")
    big_n = F.lit(total["n1"]).cast("bigint")
    n2 = big_n - n1
    m2_mean = F.try_divide(big_n * F.lit(total["m1"]) - n1 * m1, n2)
    ss2 = F.lit(total["ss1"]) - ss1 - (n1 * n2 / big_n) * F.pow(m1 - m2_mean, 2)
    dof = n1 + n2 - 2
    s2 = (ss1 + F.greatest(ss2, F.lit(0.0))) / dof
    stat = (m1 - m2_mean) / F.sqrt(s2 * (1.0 / n1 + 1.0 / n2))
    out = groups.withColumns({"_n2": n2, "_df": dof, "_s2": s2}).filter(
        (F.col("n1") >= 2) & (F.col("_n2") >= 2) & (F.col("_s2") > 0))
    out = out.withColumn("t_stat", stat)
    p = regularized_beta(F.col("_df") / (F.col("_df") + F.col("t_stat") ** 2), F.col("_df") / 2, F.lit(0.5))
    return out.select(by, F.col("n1").alias("n"), F.col("m1").alias("mean"), "t_stat",
                      p.alias("p_value")).filter(F.col("p_value") < alpha)
