"""County case, death and census integration.

Cases and deaths are cumulative weekly counts per county, keyed by a county
name that carries a trailing space and a two-letter state code. Cleaning
trims the name, drops the per-state "Statewide Unallocated" rows and turns the
code into the full state name used by the census table, so the three sources
join on (county, state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.columns import decode, rstrip_space
from wayfarer.operators import stats
from wayfarer.sources.tables import read_table

# Two-letter postal codes of the 50 states, the District of Columbia and the
# territories, with their full names as the census table spells them.
STATE_NAMES = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas", "CA": "California",
    "CO": "Colorado", "CT": "Connecticut", "DE": "Delaware", "FL": "Florida", "GA": "Georgia",
    "HI": "Hawaii", "ID": "Idaho", "IL": "Illinois", "IN": "Indiana", "IA": "Iowa",
    "KS": "Kansas", "KY": "Kentucky", "LA": "Louisiana", "ME": "Maine", "MD": "Maryland",
    "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota", "MS": "Mississippi", "MO": "Missouri",
    "MT": "Montana", "NE": "Nebraska", "NV": "Nevada", "NH": "New Hampshire", "NJ": "New Jersey",
    "NM": "New Mexico", "NY": "New York", "NC": "North Carolina", "ND": "North Dakota", "OH": "Ohio",
    "OK": "Oklahoma", "OR": "Oregon", "PA": "Pennsylvania", "RI": "Rhode Island", "SC": "South Carolina",
    "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas", "UT": "Utah", "VT": "Vermont",
    "VA": "Virginia", "WA": "Washington", "WV": "West Virginia", "WI": "Wisconsin", "WY": "Wyoming",
    "DC": "District of Columbia",
    "AS": "American Samoa", "GU": "Guam", "MP": "Northern Mariana Islands", "PR": "Puerto Rico",
    "UM": "United States Minor Outlying Islands", "VI": "Virgin Islands, U.S.",
}

UNALLOCATED = "Statewide Unallocated"
WEEKS = ["d20230702", "d20230709", "d20230716", "d20230723"]
LATEST_WEEK = "d20230723"
MEASURES = ["cases", "deaths", "total_pop", "income_per_cap", "poverty", "unemployment",
            "cases_per_cap", "deaths_per_cap"]


def clean_county_counts(df: DataFrame) -> DataFrame:
    """Trim the county name, drop unallocated rows and unknown state codes,
    and replace the code with the full state name."""
    out = df.withColumn("county", rstrip_space("county_name")).filter(F.col("county") != UNALLOCATED)
    out = out.withColumn("state_code", F.col("state")).withColumn("state", decode("state_code", STATE_NAMES))
    return out.filter(F.col("state").isNotNull())


def integrate(cases: DataFrame, deaths: DataFrame, census: DataFrame, week: str = LATEST_WEEK) -> DataFrame:
    """Cleaned cases, left-joined to deaths and then to census on (county,
    state); repeated keys multiply rows and unmatched rows keep NULLs."""
    c = clean_county_counts(cases).select("county", "state", F.col(week).alias("cases"))
    d = clean_county_counts(deaths).select("county", "state", F.col(week).alias("deaths"))
    k = census.select("county", "state", "total_pop", "income_per_cap", "poverty", "unemployment")
    joined = c.join(d, ["county", "state"], "left").join(k, ["county", "state"], "left")
    return joined.select(
        "county", "state", "cases", "deaths", "total_pop", "income_per_cap", "poverty", "unemployment",
        F.try_divide(F.col("cases"), F.col("total_pop")).cast("double").alias("cases_per_cap"),
        F.try_divide(F.col("deaths"), F.col("total_pop")).cast("double").alias("deaths_per_cap"),
    )


def read_sources(spark: SparkSession, root: str):
    return (read_table(spark, root, "county_cases"), read_table(spark, root, "county_deaths"),
            read_table(spark, root, "county_census"))


def weekly_counts(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """New cases and deaths per week of every county, state and the country, from cumulative counts.

    A week's count is missing where either end is; corrections stay negative.
    """
    def weekly(df: DataFrame, name: str) -> DataFrame:
        weeks = F.array(*[F.struct(F.to_date(F.lit(end), "'d'yyyyMMdd").alias("week_end"), (F.col(end) - F.col(start)).alias(name))
                          for start, end in zip(WEEKS, WEEKS[1:])])
        return df.select("state", rstrip_space("county_name").alias("county"), F.inline(weeks))

    both = weekly(cases, "new_cases").unionByName(weekly(deaths, "new_deaths"), allowMissingColumns=True)
    week, state, county = F.col("week_end"), F.col("state"), F.col("county")
    level = F.when(F.grouping("state") == 1, "country").when(F.grouping("county") == 1, "state").otherwise("county")
    return both.groupingSets([[week, state, county], [week, state], [week]], week, state, county).agg(
        level.alias("level"), F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")).select(
        "level", "state", "county", "week_end", "new_cases", "new_deaths")


# Jobs of (spark, root) ---------------------------------------------------------------------------

def county_integration(spark: SparkSession, root: str) -> DataFrame:
    return integrate(*read_sources(spark, root))


def county_correlation(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlation_matrix(county_integration(spark, root), MEASURES)


def county_clean_counts(spark: SparkSession, root: str, name: str = "Washington County") -> DataFrame:
    """Rows per source, rows left after dropping unallocated rows, and rows
    whose trimmed county name equals ``name`` in any state."""
    def counts(table: str, source: str) -> DataFrame:
        county = rstrip_space("county_name")
        return read_table(spark, root, table).agg(
            F.count("*").alias("rows"),
            F.count_if(county != UNALLOCATED).alias("left"),
            F.count_if(county == name).alias("matches"),
        ).select(F.lit(source).alias("source"), "rows", "left", "matches")
    return counts("county_cases", "cases").unionByName(counts("county_deaths", "deaths"))


def county_cases_summary(spark: SparkSession, root: str) -> DataFrame:
    cleaned = clean_county_counts(read_table(spark, root, "county_cases"))
    long = cleaned.select(*WEEKS).unpivot([], WEEKS, "week", "v")
    v = F.col("v")
    return long.groupBy("week").agg(
        F.count("*").alias("rows"), F.count(v).alias("non_null"), F.min(v).alias("min"),
        F.max(v).alias("max"), F.avg(v).alias("mean"), F.sum(v).alias("total"), F.stddev_samp(v).alias("std"))


def county_weekly_new(spark: SparkSession, root: str) -> DataFrame:
    return weekly_counts(read_table(spark, root, "county_cases"), read_table(spark, root, "county_deaths"))


def _state_case_sql() -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in STATE_NAMES.items())
    return f"CASE state {whens} END"


# Checking SQL (DuckDB dialect) for the integrated county table.
COUNTY_INTEGRATION_SQL = f"""
WITH c AS (
  SELECT regexp_replace(county_name, '\\s+$', '') AS county, {_state_case_sql()} AS state, {LATEST_WEEK} AS cases
  FROM county_cases
), d AS (
  SELECT regexp_replace(county_name, '\\s+$', '') AS county, {_state_case_sql()} AS state, {LATEST_WEEK} AS deaths
  FROM county_deaths
)
SELECT c.county, c.state, c.cases, d.deaths, k.total_pop, k.income_per_cap, k.poverty, k.unemployment,
       CASE WHEN k.total_pop <> 0 THEN c.cases / k.total_pop END AS cases_per_cap,
       CASE WHEN k.total_pop <> 0 THEN d.deaths / k.total_pop END AS deaths_per_cap
FROM c
LEFT JOIN (SELECT * FROM d WHERE county <> '{UNALLOCATED}' AND state IS NOT NULL) d
  ON c.county = d.county AND c.state = d.state
LEFT JOIN county_census k ON c.county = k.county AND c.state = k.state
WHERE c.county <> '{UNALLOCATED}' AND c.state IS NOT NULL
"""

CLEAN_COUNTS_SQL = f"""
SELECT 'cases' AS source, count(*) AS rows,
       count(*) FILTER (WHERE regexp_replace(county_name, '\\s+$', '') <> '{UNALLOCATED}') AS "left",
       count(*) FILTER (WHERE regexp_replace(county_name, '\\s+$', '') = 'Washington County') AS matches
FROM county_cases
UNION ALL
SELECT 'deaths', count(*),
       count(*) FILTER (WHERE regexp_replace(county_name, '\\s+$', '') <> '{UNALLOCATED}'),
       count(*) FILTER (WHERE regexp_replace(county_name, '\\s+$', '') = 'Washington County')
FROM county_deaths
"""

CASES_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{w}' AS week, count(*) AS rows, count({w}) AS non_null, min({w}) AS min, max({w}) AS max,
       avg({w}) AS mean, sum({w})::BIGINT AS total, stddev_samp({w}) AS std
FROM county_cases WHERE regexp_replace(county_name, '\\s+$', '') <> '{UNALLOCATED}' AND {_state_case_sql()} IS NOT NULL"""
    for w in WEEKS)

WEEKLY_NEW_SQL = """
WITH weekly AS (""" + " UNION ALL ".join(
    f"""SELECT state, regexp_replace(county_name, '\\s+$', '') AS county, strptime('{end}', 'd%Y%m%d')::DATE AS week_end,
       {f"{end} - {start}" if table == "county_cases" else "NULL"} AS c, {f"{end} - {start}" if table == "county_deaths" else "NULL"} AS d
FROM {table}""" for table in ("county_cases", "county_deaths") for start, end in zip(WEEKS, WEEKS[1:])) + """)
SELECT CASE WHEN grouping(state) = 1 THEN 'country' WHEN grouping(county) = 1 THEN 'state' ELSE 'county' END AS level,
       state, county, week_end, sum(c)::BIGINT AS new_cases, sum(d)::BIGINT AS new_deaths
FROM weekly GROUP BY GROUPING SETS ((week_end, state, county), (week_end, state), (week_end))
"""
