"""Statistics jobs against direct NumPy/pandas computations on the same rows."""

import math

import numpy as np
import pandas as pd
import pytest

from wayfarer.plans import staff


def close(a, b, rel=1e-9):
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return a is None and (b is None or math.isnan(b))
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


def test_staff_profile(spark, small):
    pdf = pd.read_parquet(f"{small}/staff.parquet")
    got = {r.column_name: r for r in staff.staff_describe_all(spark, small).collect()}
    for col in pdf.columns:
        s = pdf[col].dropna()
        r = got[col]
        assert r["count"] == len(s) and r.distinct == s.nunique()
    for col in ["eid", "reports_to", "salary"]:
        s = pdf[col].dropna().astype(float).to_numpy()
        r = got[col]
        assert close(r.mean, s.mean()) and close(r.q25, np.percentile(s, 25)) and close(r.q75, np.percentile(s, 75))
    counts = pdf.city.value_counts()
    top = sorted(c for c, n in counts.items() if n == counts.max())[0]
    assert got["city"].top == top and got["city"].freq == counts.max()


def test_rare_outcome_keeps_its_p_value(spark):
    # One entity of 20 rows with 3 successes among a million rows without.
    from pyspark.sql import functions as F

    from wayfarer.operators.bias import binomial_bias
    rows = spark.range(1_000_020).select(F.when(F.col("id") < 20, 1).otherwise(2).alias("g"), (F.col("id") < 3).alias("hit"))
    share = 3 / 1_000_020
    want = sum(math.comb(20, i) * share**i * (1 - share) ** (20 - i) for i in range(3, 21))
    found = {r.g: r.p_value for r in binomial_bias(rows, "g", F.col("hit")).collect()}
    assert math.isclose(found[1], want, rel_tol=1e-6)
