"""Jobs compared with checking SQL run by DuckDB over the same tables."""

import pytest
from wayfarer.plans import breadcrumbs as bc
from wayfarer.plans import staff

TABLES = ["breadcrumbs", "trip_registry", "staff", "county_cases", "county_deaths", "county_census"]


def test_birth_dates_do_not_touch_the_hire_year_rule(spark):
    """Made-up staff: one impossible birth date, one impossible hire date, one flagged year."""
    rows = [(1, "1990-02-30", "2015-01-05"), (2, "1990-02-03", "2015-13-05"), (3, "1990-02-03", "2016-01-05")]
    people = spark.createDataFrame(rows, "eid BIGINT, birth_date STRING, hire_date STRING").selectExpr(
        "eid", "'A' AS name", "birth_date", "hire_date", "1L AS reports_to", "'X' AS city", "1.0D AS salary")
    found = {r.rule: r.violations for r in staff.staff_audit(people).collect()}
    assert (found["hire_year_2016_2025"], found["born_after_hire"]) == (2, 2)
