"""Column functions, statistics and tests on hand-worked values."""

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from wayfarer.functions import columns as C
from wayfarer.functions.mathx import log_gamma
from wayfarer.operators.bias import binomial_bias, mean_bias_ttest


def one(spark, expr, schema="x STRING", rows=(("",),)):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr.alias("v")).collect()]


def test_service_timestamp(spark):
    out = one(spark, C.service_timestamp(F.lit("15FEB2023:00:00:00"), F.lit(90000)))
    assert out == [dt.datetime(2023, 2, 16, 1, 0, 0)]
    assert one(spark, C.service_timestamp(F.lit("31FEB2024:00:00:00"), F.lit(1))) == [None]


def test_duration_minutes(spark):
    rows = [("36:30",), ("1:02:15",), ("DNF",), (None,)]
    assert one(spark, C.duration_minutes("x"), rows=rows) == [36.5, 62.25, None, None]


def test_money_and_percent(spark):
    assert one(spark, C.parse_money(F.lit("$85,000"))) == [85000.0]
    assert one(spark, C.parse_percent(F.lit("12.5%"))) == [0.125]


def test_age_on_leap_birthday(spark):
    birth = F.lit(dt.date(2000, 2, 29))
    assert one(spark, C.age_years(birth, F.lit(dt.date(2023, 2, 28)))) == [22]
    assert one(spark, C.age_years(birth, F.lit(dt.date(2023, 3, 1)))) == [23]


def test_decode_is_exact(spark):
    rows = [("W",), ("M",), ("S",), ("U",), ("w",), (" W",)]
    codes = {"W": "Weekday", "M": "Weekday", "S": "Saturday", "U": "Sunday"}
    assert one(spark, C.decode("x", codes), rows=rows) == ["Weekday", "Weekday", "Saturday", "Sunday", None, None]


def test_log_gamma_matches_math(spark):
    xs = [1.0, 2.0, 3.5, 10.0, 171.0, 1e6]
    got = one(spark, log_gamma(F.col("x")), "x DOUBLE", [(x,) for x in xs])
    for x, g in zip(xs, got):
        assert math.isclose(g, math.lgamma(x), rel_tol=1e-13, abs_tol=1e-12)


def _boardings(spark, groups):
    rows = []
    for vehicle, n, k in groups:
        rows += [(vehicle, 1 if i < k else 0) for i in range(n)]
    return spark.createDataFrame(rows, "vehicle BIGINT, ons BIGINT")


@pytest.mark.parametrize("groups,vehicle,expected", [
    ([(1, 10, 9), (2, 10, 1)], 1, 22 / 1024),
    ([(1, 4, 0), (2, 4, 2)], 1, 148 / 256),
])
def test_binomial_p_values(spark, groups, vehicle, expected):
    out = binomial_bias(_boardings(spark, groups), "vehicle", F.col("ons") >= 1, alpha=1.01, chunk=3)
    p = {r.vehicle: r.p_value for r in out.collect()}
    assert math.isclose(p[vehicle], expected, rel_tol=1e-9)


def test_binomial_degenerate_share(spark):
    out = binomial_bias(_boardings(spark, [(1, 5, 0), (2, 3, 0)]), "vehicle", F.col("ons") >= 1, alpha=1.01)
    assert {r.vehicle: r.p_value for r in out.collect()} == {1: 1.0, 2: 1.0}


def test_pooled_t_test(spark):
    rows = [(1, 1.0), (1, 2.0), (1, 3.0), (2, 4.0), (2, 5.0), (2, 6.0), (None, None), (3, None)]
    out = mean_bias_ttest(spark.createDataFrame(rows, "vehicle BIGINT, relpos DOUBLE"), "vehicle", "relpos", 1.0)
    r = {x.vehicle: x for x in out.collect()}[1]
    assert r.n == 3 and r.mean == 2.0
    assert math.isclose(r.t_stat, -3.674235, rel_tol=1e-6)
    assert math.isclose(r.p_value, 0.021312, rel_tol=1e-4)


def test_null_entity_rows_join_every_rest_group(spark):
    rows = [(1, 1.0), (1, 2.0), (None, 10.0), (None, 11.0), (2, 3.0), (2, 4.0)]
    out = mean_bias_ttest(spark.createDataFrame(rows, "vehicle BIGINT, relpos DOUBLE"), "vehicle", "relpos", 1.0)
    assert sorted(r.vehicle for r in out.collect()) == [1, 2]
