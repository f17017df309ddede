"""Properties of the generated and perturbed tables, and the binomial test
against a direct computation."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wayfarer.operators.bias import binomial_bias
from wayfarer.plans import stops, synthetic

AS_OF = dt.date(2024, 3, 17)


@pytest.fixture(scope="module")
def people(spark, data_root):
    root = f"{data_root}/sf0.1"
    return synthetic.synthetic_staff(spark, root, seed=7, as_of=AS_OF).toPandas(), root


def test_ids_are_distinct_and_well_formed(people):
    df, _ = people
    assert df.employee_id.is_unique and df.ssid.is_unique
    assert df.employee_id.between(100_000_000, 999_999_999).all()
    assert df.ssid.str.fullmatch(r"\d{3}-\d{2}-\d{4}").all()
    assert (df.name.str.len() > 0).all() and (df.phone.str.len() > 0).all() and (df.email.str.len() > 0).all()


def test_date_constraints(people):
    df, _ = people
    birth = pd.to_datetime(df.birthdate)
    hire = pd.to_datetime(df.hiredate)
    as_of = pd.Timestamp(AS_OF)
    assert (birth >= as_of - pd.Timedelta(days=int(365.25 * 65))).all()
    assert (birth <= as_of - pd.Timedelta(days=int(365.25 * 20))).all()
    twentieth = birth + pd.DateOffset(years=20)
    start = twentieth.where(twentieth > pd.Timestamp(2010, 1, 1), pd.Timestamp(2010, 1, 1))
    assert (hire <= as_of).all()
    assert ((hire >= start) | (hire == as_of)).all()


def test_roles_and_salaries_follow_the_bands(spark, people):
    df, root = people
    bands = synthetic.salary_bands(spark, root).toPandas()
    merged = df.merge(bands, on=["department", "role"], how="left")
    known = merged.role != "Unknown"
    assert merged[known].lower.notna().all()
    assert (merged[known].salary >= merged[known].lower).all() and (merged[known].salary <= merged[known].upper).all()
    assert merged[~known].salary.isna().all()
    # only departments without any role get the Unknown role
    assert set(merged[~known].department).isdisjoint(set(bands.department))


def test_same_seed_same_rows(spark, people):
    df, root = people
    again = synthetic.synthetic_staff(spark, root, seed=7, as_of=AS_OF).toPandas()
    pd.testing.assert_frame_equal(df.sort_values("eid").reset_index(drop=True),
                                  again.sort_values("eid").reset_index(drop=True))


def test_shares_follow_the_weights(spark, people):
    df, root = people
    n = len(df)
    tolerance = 4 * math.sqrt(0.25 / n)       # four standard errors at this size
    assert abs((df.country_of_birth == "USA").mean() - 0.6) < tolerance
    for gender, p in synthetic.GENDER_WEIGHTS.items():
        assert abs((df.gender == gender).mean() - p) < tolerance
    shares = synthetic.department_shares(spark, root).toPandas()
    for row in shares.itertuples():
        assert abs((df.department == row.department).mean() - row.share) < tolerance


def test_weighted_sample(spark, data_root):
    root = f"{data_root}/sf0.1"
    a = synthetic.staff_age_weighted_sample(spark, root, seed=3).toPandas()
    b = synthetic.staff_age_weighted_sample(spark, root, seed=3).toPandas()
    assert len(a) == 500 and a.eid.is_unique
    assert sorted(a.eid) == sorted(b.eid)
    assert ((a.sample_weight == 3) == a.age.between(40, 49)).all()
    everyone = spark.read.parquet(f"{root}/staff.parquet").count()
    assert a.sample_weight.eq(3).mean() > 0.15 if everyone > 1000 else True


def test_salary_noise_tolerances(spark, data_root):
    root = f"{data_root}/sf0.1"
    df = synthetic.staff_salary_noise(spark, root, seed=11).toPandas()
    sd = df.salary.std(ddof=1)
    ok = df.salary.notna()
    diff = df.perturbed_salary[ok] - df.salary[ok]
    assert df.perturbed_salary[~ok].isna().all()
    assert abs(diff.mean()) <= 4 * 0.10 * sd / math.sqrt(ok.sum())
    assert abs(diff.std(ddof=1) / (0.10 * sd) - 1) <= 0.05


def exact_binomial_p(n, k, p0):
    if p0 <= 0 or p0 >= 1:
        return 1.0

    def log_pmf(i):
        return (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                + i * math.log(p0) + (n - i) * math.log(1 - p0))
    limit = log_pmf(k) + math.log1p(1e-7)
    return min(1.0, sum(math.exp(log_pmf(i)) for i in range(n + 1) if log_pmf(i) <= limit))


def test_binomial_matches_direct_sum(spark, data_root):
    root = f"{data_root}/sf0.1"
    events = stops.stop_positional_tables(spark, root).toPandas()
    p0 = (events.ons >= 1).mean()
    tested = binomial_bias(stops.stop_positional_tables(spark, root), "vehicle_number", F.col("ons") >= 1,
                           alpha=1.01)
    got = {r.vehicle_number: r.p_value for r in tested.collect()}
    for vehicle, part in events.groupby("vehicle_number"):
        want = exact_binomial_p(len(part), int((part.ons >= 1).sum()), p0)
        assert math.isclose(got[vehicle], want, rel_tol=1e-6, abs_tol=1e-12), vehicle


def incomplete_beta(x, a, b):
    """Regularized incomplete beta by the classic continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1.0 - incomplete_beta(1 - x, b, a)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x)) / a
    c, d, f = 1.0, 0.0, 1.0
    for i in range(400):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            num = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + num / (c if abs(c) > 1e-300 else 1e-300)
        f *= c * d
        if abs(1.0 - c * d) < 1e-15:
            break
    return front * (f - 1.0)


def test_offset_ttest_matches_direct_computation(spark, data_root):
    root = f"{data_root}/sf0.1"
    offsets = spark.read.parquet(f"{root}/stop_offsets.parquet").select("vehicle_number", "relpos").toPandas()
    offsets = offsets[offsets.relpos.notna()]
    got = {r.vehicle_number: r for r in stops.offset_bias_ttest(spark, root, alpha=1.01).collect()}
    checked = 0
    for vehicle, part in offsets[offsets.vehicle_number.notna()].groupby("vehicle_number"):
        rest = offsets[offsets.vehicle_number != vehicle].relpos
        n1, n2 = len(part), len(rest)
        pooled = ((n1 - 1) * part.relpos.var(ddof=1) + (n2 - 1) * rest.var(ddof=1)) / (n1 + n2 - 2)
        if n1 < 2 or n2 < 2 or not pooled > 0:
            assert vehicle not in got
            continue
        t = (part.relpos.mean() - rest.mean()) / math.sqrt(pooled * (1 / n1 + 1 / n2))
        dof = n1 + n2 - 2
        p = incomplete_beta(dof / (dof + t * t), dof / 2, 0.5)
        row = got[vehicle]
        assert row.n == n1 and math.isclose(row.mean_relpos, part.relpos.mean(), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.t_stat, t, rel_tol=1e-6, abs_tol=1e-9), vehicle
        assert math.isclose(row.p_value, p, rel_tol=1e-6, abs_tol=1e-12), vehicle
        checked += 1
    assert checked == len(got) > 0
