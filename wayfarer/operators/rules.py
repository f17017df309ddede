"""Row rules: named Boolean columns, where NULL counts as a failure.

A rule set is an ordered list of ``(name, predicate)`` pairs. ``first_failure``
names the first rule a row breaks, so accepted and rejected rows are two
filters over one pass, and a report of reasons is a single aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.columns import col_, has_text

Rule = tuple[str, Column]


def holds(predicate: Column) -> Column:
    """True only when the predicate is true; NULL becomes False."""
    return F.coalesce(predicate, F.lit(False))


def all_present(columns: Sequence[str | Column]) -> Column:
    pred = F.lit(True)
    for c in columns:
        pred = pred & col_(c).isNotNull()
    return pred


def strictly_between(column: str | Column, lo: float, hi: float) -> Column:
    c = col_(column)
    return (c > F.lit(lo)) & (c < F.lit(hi))


def all_non_blank(columns: Sequence[str | Column]) -> Column:
    pred = F.lit(True)
    for c in columns:
        pred = pred & has_text(c)
    return pred


def first_failure(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that does not hold, or NULL when all hold."""
    expr = F.lit(None).cast("string")
    for name, predicate in reversed(list(rules)):
        expr = F.when(~holds(predicate), F.lit(name)).otherwise(expr)
    return expr


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of every rule that does not hold."""
    names = F.array(*[F.when(~holds(p), F.lit(n)) for n, p in rules])
    return F.filter(names, lambda x: x.isNotNull())


def violation_counts(df: DataFrame, rules: Sequence[Rule], name_col: str = "rule",
                     count_col: str = "violations") -> DataFrame:
    """One row per rule with the number of rows breaking it, from a single
    aggregation (partial counts are combined map-side)."""
    aggs = [F.count_if(~holds(p)).alias(f"_r{i}") for i, (_, p) in enumerate(rules)]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{n}', _r{i}" for i, (n, _) in enumerate(rules))
    return wide.selectExpr(f"stack({len(rules)}, {stack}) as ({name_col}, {count_col})")
