"""Census tables: the all-or-nothing bulk load of the tract file, and county
rows rolled up from tracts where the county table has gaps."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.session import run_folder
from wayfarer.sinks.tables import bulk_load
from wayfarer.sources.tables import read_table

log = logging.getLogger(__name__)

INT_COLUMNS = {"total_pop", "men", "women", "employed"}
TEXT_COLUMNS = {"state", "county"}

# Target column names of the census table, in the tract file's column order.
CENSUS_COLUMNS = [
    "census_tract", "state", "county", "total_pop", "men", "women", "hispanic", "white", "black", "native",
    "asian", "pacific", "citizen", "income", "income_err", "income_per_cap", "income_per_cap_err",
    "poverty", "child_poverty", "professional", "service", "office", "construction", "production",
    "drive", "carpool", "transit", "walk", "other_transp", "work_at_home", "mean_commute", "employed",
    "private_work", "public_work", "self_employed", "family_work", "unemployment",
]


def census_type(name: str) -> str:
    if name == "census_tract":
        return "decimal(20,0)"
    if name in TEXT_COLUMNS:
        return "string"
    if name in INT_COLUMNS:
        return "int"
    return "decimal(18,4)"


def typed_tracts(raw: DataFrame) -> DataFrame:
    """Columns renamed by position and cast to the table's types. Empty text
    becomes NULL; ``_bad`` flags a row where a non-empty value did not parse."""
    renamed = raw.toDF(*CENSUS_COLUMNS)
    cols, bad = [], F.lit(False)
    for name in CENSUS_COLUMNS:
        text = F.nullif(F.col(name), F.lit(""))
        typed = text if census_type(name) == "string" else text.try_cast(census_type(name))
        cols.append(typed.alias(name))
        bad = bad | (text.isNotNull() & typed.isNull())
    return renamed.select(*cols, bad.alias("_bad"))


def load_census(spark: SparkSession, root: str, target: str) -> int:
    """Recreate ``target`` and bulk-load the tract file; returns rows loaded.
    Raises ``LoadRefused`` on a repeated tract or an unparsable value."""
    typed = typed_tracts(read_table(spark, root, "census_tracts"))
    return bulk_load(typed, target, ["census_tract"], bad_row=F.col("_bad"))


def census_bulk_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the tract file into a fresh census table and return the table."""
    target = target or f"{run_folder(spark, 'census_bulk_load')}/censusdata"
    log.info("census rows loaded: %d", load_census(spark, root, target))
    return spark.read.parquet(target)


# Checking SQL: the completed county table.
COMPLETE_COUNTIES_SQL = """
WITH t AS (
  SELECT state, county, TRY_CAST(total_pop AS BIGINT) p, TRY_CAST(men AS BIGINT) men, TRY_CAST(women AS BIGINT) women,
         TRY_CAST(income_per_cap AS DOUBLE) i, TRY_CAST(poverty AS DOUBLE) v, TRY_CAST(unemployment AS DOUBLE) u
  FROM census_tracts
)
SELECT state, county, total_pop, men, women, income_per_cap, poverty, unemployment, false FROM county_census
UNION ALL
SELECT state, county, sum(p)::BIGINT, sum(men)::BIGINT, sum(women)::BIGINT,
       sum(i * p) FILTER (p > 0) / sum(p) FILTER (p > 0 AND i IS NOT NULL),
       sum(v * p) FILTER (p > 0) / sum(p) FILTER (p > 0 AND v IS NOT NULL),
       sum(u * p) FILTER (p > 0) / sum(p) FILTER (p > 0 AND u IS NOT NULL), true
FROM t WHERE (state, county) NOT IN (SELECT (state, county) FROM county_census)
GROUP BY state, county
"""


def number(text: str) -> Column:
    """Text as a number; NULL when it is empty or anything else (NaN included)."""
    return F.when(F.col(text).try_cast("decimal(38,10)").isNotNull(), F.col(text).try_cast("double"))


def counties_from_tracts(tracts: DataFrame) -> DataFrame:
    """County totals of the tracts, and means weighted by tract population."""
    counts, means = ["total_pop", "men", "women"], ["income_per_cap", "poverty", "unemployment"]
    typed = tracts.select("state", "county", *[number(c).alias(c) for c in counts + means])

    def weighted_mean(measure: str) -> Column:
        weight = F.when(F.col(measure).isNotNull() & (F.col("total_pop") > 0), F.col("total_pop"))
        return F.try_divide(F.sum(F.col(measure) * weight), F.sum(weight)).alias(measure)

    return typed.groupBy("state", "county").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts],
                                                *[weighted_mean(c) for c in means])


def county_census_complete(spark: SparkSession, root: str) -> DataFrame:
    """The county table unchanged, plus a row from the tracts for every county it lacks."""
    tracts = counties_from_tracts(read_table(spark, root, "census_tracts"))
    counties = read_table(spark, root, "county_census").select(*tracts.columns)
    lacking = tracts.join(counties, ["state", "county"], "left_anti")
    return counties.withColumn("from_tracts", F.lit(False)).unionByName(
        lacking.withColumn("from_tracts", F.lit(True)))
