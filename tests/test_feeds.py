"""Jobs that join feeds or read raw files, against plain Python over the same rows."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import BREADCRUMB_SCHEMA, duck, same_rows
from wayfarer.operators.hierarchy import levels
from wayfarer.operators.relational import last_per_key, with_file_order
from wayfarer.plans import breadcrumbs as bc
from wayfarer.plans import census, loading, payloads, staff, stops
from wayfarer.sources.fetch import fetch_by_key, replay, requests
from wayfarer.sources.tables import read_table
from wayfarer.streaming.positions import last_positions, start_positions


def fresh():
    return tempfile.mkdtemp(prefix="wayfarer-test-")


def write_files(files: dict) -> str:
    folder = fresh()
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_completed_counties_match_their_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    expected = duck(root, ["county_census", "census_tracts"]).execute(census.COMPLETE_COUNTIES_SQL).fetchall()
    assert same_rows([tuple(r) for r in census.county_census_complete(spark, root).collect()], expected)


def walk(parent: dict) -> dict:
    """Level, top and team of everyone, one step at a time."""
    out, team = {}, dict.fromkeys(parent, 0)
    for who in parent:
        line, at = [], who
        while parent[at] in parent and at not in line:
            line.append(at)
            at = parent[at]
        out[who] = None if at in line else (len(line), at)
        if out[who]:
            for boss in [*line[1:], at] if line else []:
                team[boss] += 1
    return {who: (*v, team[who]) if v else (None, None, None) for who, v in out.items()}


def test_levels_of_chains_trees_and_circles(spark, odd):
    # A chain of 40, a circle of three with a tail, someone reporting to themselves, an unknown manager.
    parent = {i: i - 1 for i in range(1, 41)} | {0: None, 50: 51, 51: 52, 52: 50, 53: 50, 54: 53, 60: 60, 70: 999, 71: 70}
    people = spark.createDataFrame(list(parent.items()), "eid BIGINT, reports_to BIGINT")
    assert {r[0]: tuple(r)[1:] for r in levels(people, "eid", "reports_to").collect()} == walk(parent)
    assert levels(people.limit(0), "eid", "reports_to").count() == 0
    real = {r.eid: r.reports_to for r in staff.read_staff(spark, odd).collect()}
    assert {r[0]: tuple(r)[1:] for r in staff.staff_org_levels(spark, odd).collect()} == walk(real)


def test_staff_files_keep_text_exactly_and_set_bad_dates_aside(spark):
    # Made-up staff records.
    head = "eid,name,birth_date,hire_date,reports_to,city,salary\n"
    folder = write_files({
        "a.csv": head + '1," Ann ""A"", Lee\r\nJr ",1990-02-28,2015-01-05,,null,10.5\n2,,1990-02-30,2015-01-05,1,NA,\n',
        "b.csv": head + '3,"",1990-2-3,2015-01-05,1,X,1\n4,Žoë,2000-02-29,2020-12-31,1,NA,\n'})
    target = fresh()
    rows = sorted(tuple(r) for r in staff.load_staff_files(spark, folder, target).collect())
    assert rows == [(1, ' Ann "A", Lee\r\nJr ', dt.date(1990, 2, 28), dt.date(2015, 1, 5), None, "null", 10.5),
                    (4, "Žoë", dt.date(2000, 2, 29), dt.date(2020, 12, 31), 1, "NA", None)]
    aside = sorted(tuple(r) for r in spark.read.parquet(f"{target}/quarantine").collect())
    assert aside == [("2", None, "1990-02-30", "2015-01-05", "1", "NA", None),
                     ("3", None, "1990-2-3", "2015-01-05", "1", "X", "1")]


def test_archive_replay_reads_cut_files_and_names_unreadable_ones(spark, odd):
    raw = bc.read_breadcrumbs(spark, odd).where("event_no_trip % 7 = 0")
    records = [r.j for r in raw.select(F.to_json(F.struct("*")).alias("j")).collect()]
    half = len(records) // 2
    folder = write_files({"day=1/a.json": "[" + ",\n".join(records[:half]) + "]",
                          "day=2/b.json": "[" + ", ".join(records[half:]) + ', {"msg_id": 99999999, "vehic',
                          "day=3/c.json": "<html>busy</html>", "day=4/d.json": "[]"})
    target = fresh()
    got = loading.replay_archive(spark, folder, target).select(*bc.CLEAN_COLUMNS)
    assert sorted(map(str, got.collect())) == sorted(map(str, bc.clean_breadcrumbs(raw).collect()))
    unreadable = {os.path.basename(r.file): r.piece for r in spark.read.parquet(f"{target}/unreadable").collect()}
    assert unreadable == {"b.json": '{"msg_id": 99999999, "vehic', "c.json": "<html>busy</html>"}


def test_failure_history_by_hand(spark):
    # Made-up log lines.
    folder = write_files({"fetch_date=2024-02-28/a.txt": "7 - x\n7 - x\n8 - a - b\n", "fetch_date=2024-02-29/a.txt": "7 - b\n",
                          "fetch_date=2024-03-01/a.txt": "7 - \n", "fetch_date=2024-03-05/a.txt": "7 - x\n8 - B\n"})
    got = {r[0]: tuple(r)[1:] for r in payloads.failure_history(spark, folder).collect()}
    assert got == {"7": (5, 4, 3, dt.date(2024, 3, 5), ["", "b", "x"]), "8": (2, 2, 1, dt.date(2024, 3, 5), ["B", "a - b"])}


def test_last_positions_survive_late_readings_and_a_restart(spark, odd):
    raw = bc.read_breadcrumbs(spark, odd)
    want = {}
    for r in bc.prepared(raw).where(bc.first_failure(bc.row_rules()).isNull() & F.col("vehicle_id").isNotNull()).collect():
        want[r.vehicle_id] = max(want.get(r.vehicle_id, (dt.datetime.min, 0)), (r.tstamp, r.msg_id))
    assert {r.vehicle_id: (r.tstamp, r.msg_id) for r in last_positions(raw).collect()} == want
    base = fresh()
    for part in ("act_time >= 40000", "act_time < 40000 OR act_time IS NULL", "act_time % 2 = 0"):  # late rows, then copies
        raw.where(part).write.mode("append").parquet(f"{base}/inbox")
        stream = spark.readStream.schema(raw.schema).parquet(f"{base}/inbox")
        start_positions(stream, f"{base}/positions", f"{base}/checkpoint").awaitTermination()
    assert {r.vehicle_id: (r.tstamp, r.msg_id) for r in spark.read.parquet(f"{base}/positions").collect()} == want


def test_fetched_pages_are_published_and_failures_logged(spark, odd):
    stored = read_table(spark, odd, "stop_pages").withColumns({
        "fetch_date": loading.utc_date(F.col("fetched_at")), "status": F.lit(200), "error": F.lit(None).cast("string")})
    keys = stored.select("vehicle_key").unionByName(spark.createDataFrame([("nobody",)], "vehicle_key STRING"))
    asked = stops.page_requests(keys, stored.select("fetch_date"))
    target = fresh()
    rows = stops.load_fetched_pages(replay(asked, stored, ["vehicle_key", "fetch_date"]), target).collect()
    days = stored.select("fetch_date").distinct().count()
    assert len(rows) == days * keys.distinct().count()
    assert sum(r.pages for r in rows) == stored.count()
    assert sum(r.events for r in rows) == stops.stop_events_publish(spark, odd).count() > 0
    assert {(r.status, r.pages, r.events) for r in rows if r.vehicle_key == "nobody"} == {(404, 0, 0)}
    failed = spark.read.json(f"{target}/errors")
    assert failed.count() == sum(r.status != 200 for r in rows) and failed.first().reason == "not found"


def test_each_key_is_fetched_once_and_failures_do_not_stop_the_rest(spark):
    keys = spark.createDataFrame([(" 1",), ("1 ",), ("2",), ("",), (None,)], "k STRING")

    def answer(url):
        return (200, url[-1], None) if url.endswith("1") else (None, None, "timed out")
    got = sorted(tuple(r) for r in fetch_by_key(keys, "k", "http://host/{key}", answer, 2).collect())
    assert got == [("1", "http://host/1", 200, "1", None), ("2", "http://host/2", None, None, "timed out")]
    stored = spark.createDataFrame([("1", 500, "x", "broken")], "key STRING, status INT, body STRING, error STRING")
    replayed = {r.key: (r.status, r.error) for r in replay(requests(keys, "k", "http://host/{key}"), stored).collect()}
    assert replayed == {"1": (500, "broken"), "2": (404, "not found")}


def test_last_duplicate_wins_over_several_files(spark):
    folder = fresh() + "/lookup"
    for i in (1, 2):
        spark.createDataFrame([("a", i)], "k STRING, v INT").coalesce(1).write.parquet(f"{folder}/part={i}")
    assert last_per_key(with_file_order(spark.read.parquet(folder)), ["k"], "_seq").first().v == 2


def test_reading_messages_of_an_earlier_publish_are_not_decoded_again(spark, odd):
    topic = fresh() + "/topic"
    counts = [loading.readings_decode(spark, odd, topic).count() for _ in range(2)]
    assert counts[0] == counts[1] == bc.distinct_messages(spark.read.schema(BREADCRUMB_SCHEMA).parquet(
        f"{odd}/breadcrumbs.parquet")).count()
