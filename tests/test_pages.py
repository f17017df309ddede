"""HTML extraction on small hand-built pages with the dirt real pages carry.

All page content below is made up for the tests.
"""

import datetime as dt
import html
from html.entities import html5

import pytest

from helpers import write_tables
from wayfarer.functions.html import decode_entities
from wayfarer.plans import stops

HEADER = ["vehicle_number", "leave_time", "train", "route_number", "direction", "service_key", "trip_number",
          "stop_time", "arrive_time", "dwell", "location_id", "door", "lift", "ons", "offs", "estimated_load",
          "maximum_speed", "train_mileage", "pattern_distance", "location_distance", "x_coordinate",
          "y_coordinate", "data_source", "schedule_status"]


def row(vehicle="4001", route="12", direction="0", key="W", arrive="3600", location="77", ons="1", offs="0"):
    cells = dict(vehicle_number=vehicle, leave_time="3590", train="1", route_number=route, direction=direction,
                 service_key=key, trip_number="5", stop_time="3580", arrive_time=arrive, dwell="3",
                 location_id=location, door="0", lift="0", ons=ons, offs=offs)
    values = [cells.get(h, "0") for h in HEADER]
    return "<tr>" + "".join(f"<td>{v}</td>" for v in values) + "</tr>"


def table(*rows):
    head = "<tr>" + "".join(f"<th>{h}</th>" for h in HEADER) + "</tr>"
    return "<table>" + head + "".join(rows) + "</table>"


PAGE_1 = (
    "<html><head><script>var s = '</p><table><h2>Stop events for BUS_TRIP 9</h2>';</script></head><body>"
    "<h1>Fleet CAD/AVL stop data for 2024-03-05</h1>"
    "<!-- <h2>Stop events for BUS_TRIP 1</h2> -->"
    "<h2>Stop events for BUS_TRIP 100</h2>" + table(row(), row(vehicle="<b>4001</b>", ons="n/a"),
                                                    "<tr><td>short</td></tr>", row(key="w")) +
    "<h2>Stop events for BUS_TRIP -7</h2>" + table(row(vehicle=" 4001 ", location="A&amp;B")) +
    "<h2>Stop events for BUS_TRIP 200</h2>"
    "<h2>Stop events for BUS_TRIP 300</h2>" + table(row(route="", direction="1", key="S"), row(direction="2"))
    + "</body></html>")
PAGE_NO_BANNER = "<html><body><h2>Stop events for BUS_TRIP 400</h2>" + table(row()) + "</body></html>"


@pytest.fixture(scope="module")
def root(spark):
    pages = spark.createDataFrame(
        [(1, "4001", dt.datetime(2024, 3, 6, 7), PAGE_1), (2, "4002", dt.datetime(2024, 3, 6, 8), PAGE_NO_BANNER)],
        "page_id BIGINT, vehicle_key STRING, fetched_at TIMESTAMP, html STRING")
    return write_tables(spark, {"stop_pages": pages})


def test_sections_pair_headings_with_next_table(spark, root):
    rows = stops.stop_section_tables(spark, root).orderBy("section", "row_no").collect()
    got = [(r.trip_number, r.section, r.row_no, r.vehicle_number, r.service_key) for r in rows]
    # trip 100 keeps its full rows; -7 does not match; 200 and 300 share the last table
    assert got == [(100, 1, 2, "4001", "W"), (100, 1, 3, "4001", "W"), (100, 1, 5, "4001", "w"),
                   (200, 2, 2, "4001", "S"), (200, 2, 3, "4001", "W"),
                   (300, 3, 2, "4001", "S"), (300, 3, 3, "4001", "W")]
    assert all(r.service_date == dt.date(2024, 3, 5) for r in rows)


def test_record_rejects_reasons(spark, root):
    got = {(r.section, r.row_no): r.reason for r in stops.stop_record_rejects(spark, root).collect()}
    assert got == {(1, 5): "service_key", (2, 2): "blank", (2, 3): "direction", (3, 2): "blank", (3, 3): "direction"}


def test_trips_decoded_first_wins(spark, root):
    got = [tuple(r) for r in stops.stop_pages_to_trips(spark, root).collect()]
    assert got == [(100, 12, 4001, "Weekday", "Out")]


def test_headers_are_looked_up_once_per_table(spark, root):
    plan = stops.stop_pages_to_trips(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    per_row, per_table = plan.split("Generate explode(", 1)
    assert "array_position" not in per_row and per_table.count("array_position") >= 4
    assert per_table.count("<th\\b") == 1


def test_absent_repeated_and_empty_headers(spark):
    names = ["route_number", "vehicle_number", "direction", "service_key", "route_number", ""]
    head = "<tr>" + "".join(f"<th>{name}</th>" for name in names) + "</tr>"
    cells = "<tr>" + "".join(f"<td>{text}</td>" for text in ["1", "4001", "0", "W", "2", "x"]) + "</tr>"
    page = ("<h1>stop data for 2024-03-05</h1><h2>Stop events for BUS_TRIP 1</h2><table>" + head + cells + "</table>"
            "<h2>Stop events for BUS_TRIP 2</h2><table><tr></tr><tr></tr></table>")
    pages = spark.createDataFrame([(1, "4001", dt.datetime(2024, 3, 6), page), (2, None, None, None), (3, "4001", None, "")],
                                  "page_id BIGINT, vehicle_key STRING, fetched_at TIMESTAMP, html STRING")
    rows = stops.section_table(stops.section_rows(pages)).orderBy("section").collect()
    # The later of two equal headers counts; a table without headers has rows without cells.
    assert [(r.trip_number, r.route_number, r.vehicle_number, r.arrive_time) for r in rows] == [(1, "2", "4001", None), (2, None, None, None)]
    assert [tuple(r) for r in stops.pages_to_trips(pages).collect()] == [(1, 2, 4001, "Weekday", "Out")]


def test_positional_rows(spark, root):
    rows = stops.stop_positional_tables(spark, root).orderBy("section", "row_no").collect()
    got = [(r.section, r.row_no, r.trip_id, r.vehicle_number, r.location_id, r.ons) for r in rows]
    # the n/a row and the short row are dropped; the negative trip is kept; pairs are positional
    assert got == [(1, 2, 100, 4001, "77", 1), (1, 5, 100, 4001, "77", 1), (2, 2, -7, 4001, "A&B", 1),
                   (3, 2, 200, 4001, "77", 1), (3, 3, 200, 4001, "77", 1)]
    assert rows[0].tstamp == dt.datetime(2024, 3, 5, 1, 0, 0)


RACE_PAGE = (
    "<html><head><title> Spring 10K &amp; Relay </title><script>var t = '<title>x</title><a href=\"no\">';"
    "</script></head><body><!-- <a href=\"old\">old</a> --><a href='https://r.example/p1'>p1</a>"
    "<a href=\"#top\">top</a><table><tr><th>Place</th><th>Bib</th><th>Name</th><th>Gender</th><th>City</th>"
    "<th>Time</th><th>Pace</th><th>Team</th></tr>"
    "<tr><td>1</td><td>7</td><td>A B</td><td>F</td><td>C</td><td>36:30</td><td>3:39</td><td></td></tr>"
    "<tr><td>2</td><td>8</td><td>D E</td><td>M</td><td>C</td><td>1:02:15</td><td>6:13</td><td>Pacers</td></tr>"
    "<tr><td>x</td><td>9</td><td>G H</td><td>M</td><td>C</td><td>DNF</td><td>-</td><td>Pacers</td></tr>"
    "<tr><td>4</td><td>9</td></tr></table></body></html>")


@pytest.fixture(scope="module")
def race_root(spark):
    log = spark.createDataFrame(
        [(1, "race_results", "race-1", dt.datetime(2024, 3, 6), 200, RACE_PAGE, None)],
        "request_id BIGINT, source STRING, request_key STRING, requested_at TIMESTAMP, status INT, body STRING, "
        "error STRING")
    return write_tables(spark, {"fetch_log": log})


def test_character_references_decode_as_in_browsers(spark):
    texts = ["&eacute;&#8217;&#x2019; &amp;lt; &bogus; & &; &&amp;", "&#128;&#0;&#xD800;&#99999999;&#x1F600;&#0039;&Tab;x", "AT&T;", "", None,
             *(f"<{name}&{name}" for name in html5 if name.endswith(";"))]
    frame = spark.createDataFrame([(text,) for text in texts], "t STRING")
    for row in frame.select("t", decode_entities("t").alias("decoded")).collect():
        assert row.decoded == (None if row.t is None else html.unescape(row.t))
