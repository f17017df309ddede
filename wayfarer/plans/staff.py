"""Staff table: data-quality audits and descriptive reports.

Audits list or count rows breaking one rule each: a missing name, a hire
year in a flagged range, a birth after the hire date, a manager who is not on
the staff, and a city with a single resident. Dates are ``yyyy-MM-dd`` text
and are compared as real dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.columns import age_years, parse_iso_date
from wayfarer.operators import stats
from wayfarer.operators.hierarchy import levels
from wayfarer.operators.rules import violation_counts
from wayfarer.session import materialize
from wayfarer.sinks.tables import write_table
from wayfarer.sources.files import csv_scan
from wayfarer.sources.tables import read_table

STAFF_COLUMNS = ["eid", "name", "birth_date", "hire_date", "reports_to", "city", "salary"]
DEFAULT_AS_OF = dt.date(2024, 3, 17)

# Weekday names, Monday first (ISO numbering 1..7).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Right-closed age bands as (lower, upper].
AGE_EDGES = [0, 29, 39, 49, 59, 69]


def read_staff(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staff")


def known_managers(staff: DataFrame) -> DataFrame:
    return staff.select(F.col("eid").alias("_mgr")).distinct()


def unknown_manager_rows(staff: DataFrame) -> DataFrame:
    """Rows whose ``reports_to`` is NULL or names nobody: an anti join, in
    which NULL keys never match."""
    return staff.join(known_managers(staff), staff["reports_to"] == F.col("_mgr"), "left_anti")


def singleton_city_rows(staff: DataFrame) -> DataFrame:
    """(city, eid) for every city value held by exactly one row."""
    return (staff.groupBy("city").agg(F.count("*").alias("_n"), F.min("eid").alias("eid"))
            .filter(F.col("_n") == 1).select("city", "eid"))


def staff_audit(staff: DataFrame, lo: int = 2016, hi: int = 2025) -> DataFrame:
    """Violations per rule, five rows. An unparsable date violates the rules that
    use it. The manager and city rules need the whole table, so their flags
    come from one anti join and one grouped count joined back on ``eid``."""
    birth, hire = parse_iso_date("birth_date"), parse_iso_date("hire_date")
    bad_dates = birth.isNull() | hire.isNull()
    orphans = unknown_manager_rows(staff).select("eid", F.lit(True).alias("_orphan"))
    singles = singleton_city_rows(staff).select("eid", F.lit(True).alias("_single"))
    flagged = staff.join(orphans, "eid", "left").join(singles, "eid", "left")
    rules = [
        ("null_name", F.col("name").isNotNull()),
        ("hire_year_2016_2025", hire.isNotNull() & ~F.year(hire).between(lo, hi)),
        ("born_after_hire", ~bad_dates & ~(birth > hire)),
        ("unknown_manager", F.col("_orphan").isNull()),
        ("singleton_city", F.col("_single").isNull()),
    ]
    return violation_counts(flagged, rules)


def load_staff_files(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load a folder of headed staff CSV files into the typed table
    ``<target>/staff`` and return it.

    Records whose birth or hire date is not a real ``yyyy-MM-dd`` date, or
    whose numbers do not parse, go whole and as text to ``<target>/quarantine``.
    Empty fields are NULL; other text is kept exactly, line breaks included.
    """
    text = csv_scan(spark, folder, schema=", ".join(f"{c} STRING" for c in STAFF_COLUMNS), multi_line=True)
    text = text.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in STAFF_COLUMNS])
    kinds = {"eid": "bigint", "birth_date": "date", "hire_date": "date", "reports_to": "bigint", "salary": "double"}
    ok = F.lit(True)
    for c, kind in kinds.items():
        parsed = F.col(c).try_cast(kind).isNotNull()
        if kind == "date":
            ok = ok & F.coalesce(parsed & F.col(c).rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit(False))
        else:
            ok = ok & (parsed | F.col(c).isNull())
    records = materialize(text.withColumn("_ok", ok))
    write_table(records.where("NOT _ok").drop("_ok"), f"{target}/quarantine", mode="overwrite")
    typed = [F.col(c).try_cast(kinds[c]).alias(c) if c in kinds else F.col(c) for c in STAFF_COLUMNS]
    write_table(records.where("_ok").select(*typed), f"{target}/staff", mode="overwrite")
    return spark.read.parquet(f"{target}/staff")


# Jobs of (spark, root) ---------------------------------------------------------------------------

def staff_audit_report(spark: SparkSession, root: str) -> DataFrame:
    return staff_audit(read_staff(spark, root))


def staff_org_levels(spark: SparkSession, root: str) -> DataFrame:
    """Level, top manager and team size of everyone; NULLs where reporting
    lines run in circles."""
    return levels(read_staff(spark, root), "eid", "reports_to").select(
        "eid", "level", F.col("top").alias("top_eid"), F.col("below").alias("team"))


def staff_missing_names(spark: SparkSession, root: str) -> DataFrame:
    return read_staff(spark, root).filter(F.col("name").isNull())


def staff_hire_year_range(spark: SparkSession, root: str, lo: int = 2016, hi: int = 2025) -> DataFrame:
    return read_staff(spark, root).filter(F.year(parse_iso_date("hire_date")).between(lo, hi))


def staff_birth_after_hire(spark: SparkSession, root: str) -> DataFrame:
    return read_staff(spark, root).filter(parse_iso_date("birth_date") > parse_iso_date("hire_date"))


def staff_unknown_manager(spark: SparkSession, root: str) -> DataFrame:
    return unknown_manager_rows(read_staff(spark, root)).select(*STAFF_COLUMNS)


def staff_singleton_cities(spark: SparkSession, root: str) -> DataFrame:
    return singleton_city_rows(read_staff(spark, root))


def staff_salary_summary(spark: SparkSession, root: str) -> DataFrame:
    s = F.col("salary")
    return read_staff(spark, root).agg(
        F.count("*").alias("rows"), F.count(s).alias("salaries"),
        F.min(s).alias("min_salary"), F.max(s).alias("max_salary"), F.avg(s).alias("mean_salary"),
        F.sum(s).alias("payroll"), F.stddev_samp(s).alias("sd_salary"))


def staff_salary_kde(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    return stats.kde(read_staff(spark, root), "salary", points)


def staff_salary_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    return stats.histogram(read_staff(spark, root), "salary", bins)


def staff_birth_year_counts(spark: SparkSession, root: str) -> DataFrame:
    born = read_staff(spark, root).select(parse_iso_date("birth_date").alias("d")).filter(F.col("d").isNotNull())
    return born.groupBy(F.year("d").alias("year")).agg(F.count("*").alias("births"))


def staff_hire_year_counts(spark: SparkSession, root: str) -> DataFrame:
    hired = read_staff(spark, root).select(parse_iso_date("hire_date").alias("d")).filter(F.col("d").isNotNull())
    return hired.groupBy(F.year("d").alias("year")).agg(F.count("*").alias("hires"))


def staff_hire_weekday_counts(spark: SparkSession, root: str) -> DataFrame:
    hired = read_staff(spark, root).select(parse_iso_date("hire_date").alias("d")).filter(F.col("d").isNotNull())
    counts = hired.groupBy(F.weekday("d").alias("_wd")).agg(F.count("*").alias("hires"))
    domain = spark.createDataFrame([(i, i + 1, name) for i, name in enumerate(WEEKDAYS)],
                                   "_wd INT, weekday_no INT, weekday STRING")
    return (stats.zero_filled_counts(counts, domain, ["_wd"], "hires")
            .select("weekday_no", "weekday", "hires"))


def staff_city_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.value_counts(read_staff(spark, root), "city")


def staff_ages(staff: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    birth = parse_iso_date("birth_date")
    return staff.withColumn("age", F.when(birth.isNotNull(), age_years(birth, F.lit(as_of))))


def staff_age_buckets(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    aged = staff_ages(read_staff(spark, root), as_of)
    band = None
    for lo, hi in zip(AGE_EDGES, AGE_EDGES[1:]):
        cond = (F.col("age") > lo) & (F.col("age") <= hi)
        band = F.when(cond, F.lit(lo)) if band is None else band.when(cond, F.lit(lo))
    counts = aged.select(band.alias("lower")).filter(F.col("lower").isNotNull()).groupBy("lower").agg(
        F.count("*").alias("count"))
    domain = spark.createDataFrame(list(zip(AGE_EDGES, AGE_EDGES[1:])), "lower INT, upper INT")
    return stats.zero_filled_counts(counts, domain, ["lower"], "count").select("lower", "upper", "count")


def staff_describe_all(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column: non-null and distinct counts, most frequent
    value (ties: smallest text) and, for numeric columns, moments and
    quartiles.

    Columns are unpivoted into (column_name, value) pairs so that one grouped
    aggregation profiles all of them; the most frequent value comes from a
    ``min_by`` over per-value counts, never from a sort of the table.
    """
    staff = read_staff(spark, root)
    numeric = ["eid", "reports_to", "salary"]
    texts = staff.select(*[F.col(c).cast("string").alias(c) for c in STAFF_COLUMNS])
    long = texts.unpivot([], STAFF_COLUMNS, "column_name", "value").filter(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.count("*").alias("_c"))
    profile = per_value.groupBy("column_name").agg(
        F.sum("_c").alias("count"), F.count("*").alias("distinct"),
        F.min_by(F.struct("value", "_c"), F.struct(-F.col("_c"), F.col("value"))).alias("_top"))
    profile = profile.select("column_name", "count", "distinct", F.col("_top.value").alias("top"),
                             F.col("_top._c").alias("freq"))
    nums = staff.select(*[F.col(c).cast("double").alias(c) for c in numeric]).unpivot(
        [], numeric, "column_name", "v")
    described = stats.describe(nums, "v", "column_name").select(
        "column_name", "mean", "std", "min", "q25", "q50", "q75", "max")
    names = spark.createDataFrame([(c,) for c in STAFF_COLUMNS], "column_name STRING")
    out = names.join(profile, "column_name", "left").join(described, "column_name", "left")
    return out.select("column_name",
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                      F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
                      "top", "freq", "mean", "std", "min", "q25", "q50", "q75", "max")


# Checking SQL (DuckDB dialect) for the staff reports; tests compare the jobs
# with it over the same tables.
_BIRTH = "try_strptime(birth_date, '%Y-%m-%d')"
_HIRE = "try_strptime(hire_date, '%Y-%m-%d')"

MISSING_NAMES_SQL = "SELECT * FROM staff WHERE name IS NULL"

HIRE_YEAR_RANGE_SQL = f"SELECT * FROM staff WHERE year({_HIRE}) BETWEEN 2016 AND 2025"

BIRTH_AFTER_HIRE_SQL = f"SELECT * FROM staff WHERE {_BIRTH} > {_HIRE}"

UNKNOWN_MANAGER_SQL = """
SELECT * FROM staff s WHERE s.reports_to IS NULL
   OR NOT EXISTS (SELECT 1 FROM staff m WHERE m.eid = s.reports_to)
"""

SINGLETON_CITIES_SQL = "SELECT city, min(eid) AS eid FROM staff GROUP BY city HAVING count(*) = 1"

AUDIT_REPORT_SQL = f"""
SELECT 'null_name' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM staff
UNION ALL SELECT 'hire_year_2016_2025', count(*) FILTER (WHERE {_HIRE} IS NULL
                                                     OR year({_HIRE}) BETWEEN 2016 AND 2025) FROM staff
UNION ALL SELECT 'born_after_hire', count(*) FILTER (WHERE {_BIRTH} IS NULL OR {_HIRE} IS NULL
                                                 OR {_BIRTH} > {_HIRE}) FROM staff
UNION ALL SELECT 'unknown_manager', (SELECT count(*) FROM ({UNKNOWN_MANAGER_SQL}))
UNION ALL SELECT 'singleton_city', (SELECT count(*) FROM ({SINGLETON_CITIES_SQL}))
"""

SALARY_SUMMARY_SQL = """
SELECT count(*) AS rows, count(salary) AS salaries, min(salary) AS min_salary, max(salary) AS max_salary,
       avg(salary) AS mean_salary, sum(salary) AS payroll, stddev_samp(salary) AS sd_salary FROM staff
"""

BIRTH_YEAR_COUNTS_SQL = f"""
SELECT year({_BIRTH})::INT AS year, count(*) AS births FROM staff WHERE {_BIRTH} IS NOT NULL GROUP BY 1
"""

HIRE_YEAR_COUNTS_SQL = f"""
SELECT year({_HIRE})::INT AS year, count(*) AS hires FROM staff WHERE {_HIRE} IS NOT NULL GROUP BY 1
"""

HIRE_WEEKDAY_COUNTS_SQL = f"""
WITH d(weekday_no, weekday) AS (VALUES {", ".join(f"({i + 1}, '{n}')" for i, n in enumerate(WEEKDAYS))})
SELECT d.weekday_no, d.weekday, count(s.eid) AS hires
FROM d LEFT JOIN staff s ON isodow({_HIRE}) = d.weekday_no
GROUP BY d.weekday_no, d.weekday
"""

CITY_COUNTS_SQL = "SELECT city, count(*) AS count, count(*) / (SELECT count(*) FROM staff) AS share FROM staff GROUP BY city"

AGE_BUCKETS_SQL = f"""
WITH a AS (
  SELECT date_diff('year', {_BIRTH}::DATE, DATE '{DEFAULT_AS_OF}')
         - CASE WHEN strftime({_BIRTH}, '%m%d') > '{DEFAULT_AS_OF:%m%d}' THEN 1 ELSE 0 END AS age
  FROM staff WHERE {_BIRTH} IS NOT NULL
), b(lower, upper) AS (VALUES {", ".join(f"({lo}, {hi})" for lo, hi in zip(AGE_EDGES, AGE_EDGES[1:]))})
SELECT b.lower, b.upper, count(a.age) AS count FROM b LEFT JOIN a ON a.age > b.lower AND a.age <= b.upper
GROUP BY b.lower, b.upper
"""

SALARY_HISTOGRAM_SQL = """
WITH v AS (SELECT salary FROM staff WHERE salary IS NOT NULL),
s AS (SELECT min(salary) AS lo, max(salary) AS hi, count(*) AS n, (max(salary) - min(salary)) / 20 AS w FROM v),
g0 AS (SELECT v.salary, s.lo, s.w, least(floor((v.salary - s.lo) / s.w), 19) AS guess FROM v, s WHERE s.w > 0),
c AS (SELECT CASE WHEN salary < lo + guess * w THEN guess - 1
                  WHEN guess < 19 AND salary >= lo + (guess + 1) * w THEN guess + 1 ELSE guess END AS bin,
             count(*) AS cnt
      FROM g0 GROUP BY 1
      UNION ALL SELECT 0, count(*) FROM v, s WHERE s.w = 0 HAVING count(*) > 0)
SELECT g.bin::INT AS bin, s.lo + g.bin * s.w AS lower,
       CASE WHEN g.bin = 19 THEN s.hi ELSE s.lo + (g.bin + 1) * s.w END AS upper,
       coalesce(c.cnt, 0) AS count,
       CASE WHEN s.w > 0 THEN coalesce(c.cnt, 0) / (s.n * s.w) WHEN g.bin > 0 THEN 0.0 END AS density
FROM s, range(20) g(bin) LEFT JOIN c ON c.bin = g.bin
"""
