"""Service reports against plain Python over the rows that other jobs extract."""

import pytest

from wayfarer.plans import breadcrumbs as bc
from wayfarer.plans import payloads
from wayfarer.session import run_folder
from wayfarer.sources.tables import read_table


def event_order(e):
    return (e.tstamp, e.location_id or "", e.ons, e.offs, e.vehicle_number)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_fetched_readings_load_once(spark, root):
    target = run_folder(spark, "fetched-test")
    first = payloads.fetched_readings_load(spark, root, target).collect()
    again = payloads.fetched_readings_load(spark, root, target).collect()
    assert sorted(first, key=lambda r: r[:2]) == sorted(again, key=lambda r: r[:2])
    # The same readings numbered in the order of their response and place, cleaned as feed messages.
    readings = sorted(payloads.fetch_route_responses(spark, root).collect(), key=lambda r: (r.request_id, r.pos))
    known = {r.trip_id for r in read_table(spark, root, "trip_registry").collect()}
    if readings:
        fields = bc.READING_COLUMNS
        schema = bc.read_breadcrumbs(spark, root).select("msg_id", *fields).schema
        numbered = spark.createDataFrame([(i, *[r[c] for c in fields]) for i, r in enumerate(readings)], schema)
        want = {(*readings[r.msg_id][:2], *r[1:], r.trip_id in known) for r in bc.clean_breadcrumbs(numbered).collect()}
        assert {tuple(r) for r in first} == want and len(first) == len(want)
