"""Synthetic employee tables, weighted sampling and salary perturbation.

The generator gives every staff row (the ``eid`` is only its identity) a
synthetic employee: distinct ids and SSN-shaped strings, a birth country
drawn 60% USA, a name from that country's vocabulary, gender, birth and hire
dates under the company's constraints, a department drawn by the department
shares, a role of that department and a triangular salary inside the role's
band. Parameters ``seed`` and ``as_of`` fix the output exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions import random as rnd
from wayfarer.functions.columns import age_years, parse_iso_date, parse_money, parse_percent
from wayfarer.operators import synth
from wayfarer.operators.relational import bounded_lookup, last_per_key, with_file_order
from wayfarer.plans.staff import DEFAULT_AS_OF, read_staff
from wayfarer.sources.tables import read_table

DEFAULT_SEED = 42
COMPANY_START = dt.date(2010, 1, 1)
UNKNOWN_ROLE = "Unknown"

# Birth-country weights: USA 0.6; the other countries share 0.4 in these proportions.
OTHER_COUNTRY_WEIGHTS = {"India": 6, "China": 5, "Mexico": 5, "Philippines": 3, "Canada": 3, "South Korea": 2, "Taiwan": 1}
GENDER_WEIGHTS = {"male": 0.49, "female": 0.49, "nonbinary": 0.02}

# Small name vocabularies per birth country: (first names, last names).
NAMES = {
    "USA": (["James", "Mary", "Robert", "Linda", "Michael", "Susan"], ["Smith", "Johnson", "Brown", "Miller", "Davis", "Wilson"]),
    "India": (["Aarav", "Priya", "Rohan", "Ananya", "Vikram", "Kavya"], ["Sharma", "Patel", "Iyer", "Reddy", "Gupta", "Nair"]),
    "China": (["Wei", "Fang", "Jun", "Li", "Hao", "Mei"], ["Wang", "Li", "Zhang", "Liu", "Chen", "Yang"]),
    "Canada": (["Liam", "Emma", "Noah", "Olivia", "Lucas", "Chloe"], ["Tremblay", "Roy", "Gagnon", "Martin", "Lee", "Wilson"]),
    "South Korea": (["Min-jun", "Seo-yeon", "Ji-ho", "Ha-eun", "Do-yun", "Su-bin"], ["Kim", "Lee", "Park", "Choi", "Jung", "Kang"]),
    "Philippines": (["Jose", "Maria", "Juan", "Angel", "Mark", "Grace"], ["Santos", "Reyes", "Cruz", "Bautista", "Garcia", "Mendoza"]),
    "Taiwan": (["Chia-hao", "Yu-ting", "Chih-ming", "Shu-fen", "Chun-hung", "Mei-ling"], ["Chen", "Lin", "Huang", "Chang", "Wu", "Tsai"]),
    "Mexico": (["Santiago", "Sofia", "Mateo", "Valentina", "Diego", "Camila"], ["Hernandez", "Garcia", "Martinez", "Lopez", "Gonzalez", "Perez"]),
}
EMAIL_DOMAINS = ["example.com", "example.org", "example.net", "mail.example.com"]


def country_weights() -> dict[str, float]:
    scale = 0.4 / sum(OTHER_COUNTRY_WEIGHTS.values())
    return {"USA": 0.6, **{c: w * scale for c, w in OTHER_COUNTRY_WEIGHTS.items()}}


def options(weights: dict[str, float]) -> Column:
    return F.array(*[F.struct(F.lit(v).alias("value"), F.lit(float(w)).alias("weight"))
                     for v, w in weights.items()])


def name_vocab(part: int) -> Column:
    pairs = []
    for country, names in NAMES.items():
        pairs.extend([F.lit(country), F.array(*[F.lit(n) for n in names[part]])])
    return F.create_map(*pairs)


def department_shares(spark: SparkSession, root: str) -> DataFrame:
    shares = with_file_order(read_table(spark, root, "dept_shares"))
    return shares.select("department", parse_percent("percentage").alias("share"), "_seq")


def salary_bands(spark: SparkSession, root: str) -> DataFrame:
    """Parsed bands; for a repeated (department, role) the last row in table
    order wins."""
    bands = with_file_order(read_table(spark, root, "role_bands"))
    parsed = bands.select("department", "role", parse_money("lower").alias("lower"),
                          parse_money("upper").alias("upper"),
                          parse_money("average_salary").alias("average_salary"), "_seq")
    return last_per_key(parsed, ["department", "role"], "_seq")


def role_lists_of(spark: SparkSession, root: str) -> DataFrame:
    """Each department's roles in table order, duplicates kept."""
    bands = with_file_order(read_table(spark, root, "role_bands"))
    ordered = F.sort_array(F.collect_list(F.struct("_seq", "role")))
    return bands.groupBy("department").agg(ordered.alias("_r")).select(
        "department", F.transform("_r", lambda x: x["role"]).alias("roles"))


def synthesize(keys: DataFrame, shares: DataFrame, roles: DataFrame, bands: DataFrame,
               seed: int = DEFAULT_SEED, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    key = "eid"

    def u(salt: str) -> Column:
        return rnd.uniform(seed, salt, key)

    dept_options = shares.agg(F.sort_array(F.collect_list(F.struct("_seq", "department", "share"))).alias("_d"))
    dept_options = dept_options.select(F.transform("_d", lambda x: F.struct(
        x["department"].alias("value"), x["share"].alias("weight"))).alias("o"))
    as_of_c = F.lit(as_of)
    country = synth.weighted_choice(u("country"), options(country_weights()))
    first = F.element_at(name_vocab(0), country)
    last = F.element_at(name_vocab(1), country)
    birth = synth.uniform_day(u("birth"), F.date_sub(as_of_c, int(365.25 * 65)), F.date_sub(as_of_c, int(365.25 * 20)))
    # A scalar subquery may not sit inside a higher-order function, so the
    # department options are attached as a column first.
    keys = keys.withColumn("_dept_options", dept_options.scalar())
    people = keys.select(
        key,
        synth.unique_ids(key, seed).alias("employee_id"),
        country.alias("country_of_birth"),
        F.concat_ws(" ", F.get(first, rnd.below(u("first"), F.size(first))),
                    F.get(last, rnd.below(u("last"), F.size(last)))).alias("name"),
        F.format_string("(%03d) %03d-%04d", 200 + rnd.below(u("area"), 800), rnd.below(u("exchange"), 1000),
                        rnd.below(u("line"), 10000)).alias("phone"),
        F.format_string("user%06d@%s", rnd.below(u("mailbox"), 1_000_000),
                        F.get(F.array(*[F.lit(d) for d in EMAIL_DOMAINS]),
                              rnd.below(u("domain"), len(EMAIL_DOMAINS)))).alias("email"),
        synth.weighted_choice(u("gender"), options(GENDER_WEIGHTS)).alias("gender"),
        birth.alias("birthdate"),
        synth.weighted_choice(u("department"), F.col("_dept_options")).alias("department"),
        synth.unique_ssns(key, seed).alias("ssid"),
    )
    start = F.greatest(F.add_months("birthdate", 240), F.lit(COMPANY_START))
    people = people.withColumn("hiredate", F.when(start >= as_of_c, as_of_c)
                               .otherwise(synth.uniform_day(u("hire"), start, as_of_c)))
    people = people.join(bounded_lookup(roles), "department", "left")
    role = F.coalesce(F.get("roles", rnd.below(u("role"), F.size("roles"))), F.lit(UNKNOWN_ROLE))
    people = people.withColumn("role", role).drop("roles")
    people = people.join(bounded_lookup(bands.drop("_seq")), ["department", "role"], "left")
    salary = synth.triangular(u("salary"), F.col("lower"), F.col("upper"), F.col("average_salary"))
    people = people.withColumn("salary", F.floor(salary).cast("bigint"))
    return people.select("eid", "employee_id", "country_of_birth", "name", "phone", "email", "gender",
                         "birthdate", "hiredate", "department", "role", "salary", "ssid")


# Jobs of (spark, root) ---------------------------------------------------------------------------

def synthetic_staff(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    keys = read_staff(spark, root).select("eid")
    return synthesize(keys, department_shares(spark, root), role_lists_of(spark, root),
                      salary_bands(spark, root), seed, as_of)


def synthetic_staff_shares(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of each birth country, gender and department in the synthetic
    table, for checking it against its weights (one unpivot and one grouped
    count)."""
    people = synthetic_staff(spark, root, seed, as_of)
    attrs = ["country_of_birth", "gender", "department"]
    long = people.select(*attrs).unpivot([], attrs, "attribute", "value")
    counts = long.groupBy("attribute", "value").agg(F.count("*").alias("employees"))
    total = people.agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.col("employees") / total.scalar())


def staff_age_weighted_sample(spark: SparkSession, root: str, n: int = 500, seed: int = DEFAULT_SEED,
                              as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Exactly min(n, eligible) staff without replacement, ages 40 to 49
    weighted three times as heavily."""
    birth = parse_iso_date("birth_date")
    staff = read_staff(spark, root).filter(birth.isNotNull()).select(
        "eid", age_years(birth, F.lit(as_of)).alias("age"))
    staff = staff.withColumn("sample_weight", F.when(F.col("age").between(40, 49), 3).otherwise(1))
    return synth.weighted_sample(staff, n, F.col("sample_weight"), "eid", seed).select(
        "eid", "age", "sample_weight")


def staff_salary_noise(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, fraction: float = 0.10) -> DataFrame:
    """Salaries plus independent normal noise with deviation ``fraction`` of
    their sample deviation, rounded to integers (never clipped)."""
    staff = read_staff(spark, root)
    sd = staff.agg(F.stddev_samp("salary").alias("sd")).scalar()
    noisy = synth.gaussian_noise(F.col("salary"), F.lit(fraction) * sd, seed, "eid")
    return staff.select("eid", "salary", noisy.alias("perturbed_salary"))


def role_lists(spark: SparkSession, root: str) -> DataFrame:
    return role_lists_of(spark, root)


def salary_bands_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Department shares and role bands as numbers; departments without roles
    get one row with a NULL role."""
    shares = department_shares(spark, root).drop("_seq")
    bands = salary_bands(spark, root).drop("_seq")
    with_roles = bands.join(shares, "department", "left")
    roleless = shares.join(bands.select("department"), "department", "left_anti").select(
        "department", "share", F.lit(None).cast("string").alias("role"),
        *[F.lit(None).cast("double").alias(c) for c in ("lower", "upper", "average_salary")])
    return with_roles.select("department", "share", "role", "lower", "upper", "average_salary").unionByName(roleless)
