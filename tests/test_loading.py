"""Replay safety of the writers and the loading jobs."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import write_tables
from wayfarer.plans import breadcrumbs as bc
from wayfarer.plans import census, loading
from wayfarer.sinks.tables import (KEY_PART, LoadRefused, create_keyed_table, in_parts_of, insert_if_absent,
                                   with_key_part)


def fresh():
    return tempfile.mkdtemp(prefix="wayfarer-test-")


def test_insert_if_absent_is_idempotent(spark):
    target = fresh() + "/trip"
    spark.createDataFrame([(1, "a")], "k BIGINT, v STRING").write.parquet(target)
    batch = spark.createDataFrame([(1, "x"), (2, "b"), (3, "c")], "k BIGINT, v STRING")
    first = insert_if_absent(batch, target, ["k"], fresh())
    assert sorted(r.k for r in first.collect()) == [2, 3]
    again = insert_if_absent(batch, target, ["k"], fresh())
    assert again.count() == 0
    table = {r.k: r.v for r in spark.read.parquet(target).collect()}
    assert table == {1: "a", 2: "b", 3: "c"}


def test_small_load_reads_a_small_part_of_a_keyed_table(spark):
    target = fresh() + "/trip"
    create_keyed_table(spark.range(5000).selectExpr("id AS k", "'old' AS v"), target, ["k"])
    batch = spark.createDataFrame([(7, "new"), (9000, "new"), (9001, "new")], "k BIGINT, v STRING")
    read = in_parts_of(spark.read.parquet(target), with_key_part(batch, ["k"]), KEY_PART)
    assert f"PartitionFilters: [{KEY_PART}" in read._jdf.queryExecution().executedPlan().treeString().replace("isnotnull(", "")
    assert 0 < read.count() < 5000 / 8 and read.where("k = 7").count() == 1
    assert sorted(r.k for r in insert_if_absent(batch, target, ["k"], fresh()).collect()) == [9000, 9001]
    assert insert_if_absent(batch, target, ["k"], fresh()).count() == 0
    assert spark.read.parquet(target).where("v = 'new'").count() == 2


def test_fact_load_compares_only_the_days_it_brings(spark):
    """Made-up facts of two days; the stored copy of a reading is found, the repeated batch is replaced."""
    target = fresh() + "/facts"

    def facts(*rows):
        return spark.createDataFrame(rows, "msg_id BIGINT, day STRING").selectExpr("msg_id", "CAST(day AS TIMESTAMP_NTZ) AS tstamp")

    loading.append_readings(facts((1, "2024-03-04"), (2, "2024-03-05")), target, "a")
    loading.append_readings(facts((2, "2024-03-05"), (3, "2024-03-05")), target, "b")
    loading.append_readings(facts((1, "2024-03-04")), target, "a")
    stored = spark.read.parquet(target)
    assert sorted((r.load_batch, r.msg_id) for r in stored.collect()) == [("a", 1), ("b", 3)]


def test_census_load_types_and_counts(spark, odd):
    target = fresh() + "/censusdata"
    loaded = census.load_census(spark, odd, target)
    assert loaded == spark.read.parquet(f"{odd}/census_tracts.parquet").count()
    schema = dict((f.name, f.dataType.simpleString()) for f in spark.read.parquet(target).schema.fields)
    assert schema["census_tract"] == "decimal(20,0)" and schema["total_pop"] == "int"
    assert schema["citizen"] == "decimal(18,4)" and list(schema)[12] == "citizen"


def test_census_load_refuses_duplicate_tract(spark, odd):
    tracts = spark.read.parquet(f"{odd}/census_tracts.parquet")
    doubled = tracts.unionByName(tracts.limit(1))
    root = write_tables(spark, {"census_tracts": doubled})
    target = fresh() + "/censusdata"
    with pytest.raises(LoadRefused):
        census.load_census(spark, root, target)
    assert spark.read.parquet(target).count() == 0


def test_archive_rerun_replaces_only_that_date(spark, odd):
    archive = fresh() + "/archive"
    raw = bc.read_breadcrumbs(spark, odd)
    loading.archive_raw(raw, archive)
    before = {r.ingest_date: r.messages for r in loading.archive_summary(
        loading.read_archive(spark, archive, raw.schema)).collect()}
    first_day = min(before)
    one_day = raw.filter(loading.utc_date(F.col("publish_ts")) == F.lit(first_day)).limit(5)
    loading.archive_raw(one_day, archive)
    after = {r.ingest_date: r.messages for r in loading.archive_summary(
        loading.read_archive(spark, archive, raw.schema)).collect()}
    assert after[first_day] == 5
    assert {d: n for d, n in after.items() if d != first_day} == {d: n for d, n in before.items() if d != first_day}
    assert sum(before.values()) == raw.count()


def test_fact_load_rerun_adds_nothing(spark, small):
    target = fresh()
    first = loading.breadcrumb_fact_load(spark, small, target).count()
    second = loading.breadcrumb_fact_load(spark, small, target).count()
    facts = loading.breadcrumb_fact_load(spark, small, fresh()).count()
    orphans = bc.orphan_readings(spark, small).count()
    assert first == second == facts
    assert facts + orphans == bc.breadcrumb_clean(spark, small).count()


def test_fact_dim_load_rerun_inserts_nothing(spark, small):
    target = fresh()
    inserted = loading.fact_dim_load(spark, small, target)
    trips = {r.trip_id for r in inserted.collect()}
    registry = {r.trip_id for r in spark.read.parquet(f"{small}/trip_registry.parquet").collect()}
    clean_trips = {r.trip_id for r in bc.breadcrumb_clean(spark, small).select("trip_id").distinct().collect()}
    assert trips == clean_trips - registry
    assert loading.fact_dim_load(spark, small, target).count() == 0
    assert spark.read.parquet(f"{target}/breadcrumb").count() == bc.breadcrumb_clean(spark, small).count()


def test_published_messages_round_trip(spark, odd):
    out = loading.readings_publish(spark, odd, fresh() + "/topic")
    raw = {r.msg_id: r for r in bc.distinct_messages(bc.read_breadcrumbs(spark, odd)).collect()}
    rows = out.collect()
    assert len(rows) == len(raw)
    for r in rows[:500]:
        message = json.loads(r.message)
        assert set(message) == set(bc.READING_COLUMNS)
        assert all(message[c] == raw[r.msg_id][c] for c in bc.READING_COLUMNS)


def test_decoded_messages_equal_the_published_readings(spark, odd):
    dead_letter = fresh() + "/dead"
    out = loading.readings_decode(spark, odd, fresh() + "/topic", dead_letter)
    raw = {r.msg_id: r for r in bc.distinct_messages(bc.read_breadcrumbs(spark, odd)).collect()}
    rows = out.collect()
    assert len(rows) == len(raw)
    assert {r.msg_id for r in rows} == set(raw)
    for r in rows:
        assert all(getattr(r, c) == getattr(raw[r.msg_id], c) for c in bc.READING_COLUMNS), r
    assert spark.read.parquet(dead_letter).count() == 0


def test_a_topic_takes_far_less_room_than_the_text_of_its_messages(spark, small):
    topic = fresh() + "/topic"
    text = loading.readings_publish(spark, small, topic).selectExpr("sum(length(message))").first()[0]
    stored = sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(topic) for f in files)
    assert stored < text / 4


def test_messages_are_decoded_once(spark, small):
    out = loading.readings_decode(spark, small)
    assert out.count() == bc.distinct_messages(bc.read_breadcrumbs(spark, small)).count()
    assert all("/decoded/" in file for file in out.inputFiles())


def test_malformed_messages_go_to_dead_letters(spark):
    # Made-up messages for the test: one well-formed, one per dead-letter reason.
    good = {c: 1 for c in bc.READING_COLUMNS} | {"opd_date": "04MAR2024:00:00:00", "gps_hdop": 0.5,
                                                 "meters": None}
    records = [
        (10, json.dumps(good)),
        (None, json.dumps(good)),
        (11, "{truncated"),
        (12, "[1, 2]"),
        (13, json.dumps({k: v for k, v in good.items() if k != "act_time"})),
        (14, json.dumps(good | {"vehicle_id": "3901"})),
        (15, json.dumps(good | {"gps_satellites": 2.5})),
    ]
    df = spark.createDataFrame(records, "key BIGINT, value STRING")
    readings, dead = loading.decode_readings(df)
    ok = readings.collect()
    assert [r.msg_id for r in ok] == [10]
    assert ok[0].meters is None and ok[0].gps_hdop == 0.5 and ok[0].opd_date == "04MAR2024:00:00:00"
    reasons = {r.key: r.reason for r in dead.collect()}
    assert reasons == {None: "no_key", 11: "not_json", 12: "not_object", 13: "missing_field",
                       14: "bad_type", 15: "bad_type"}


def test_second_input_adds_its_facts_and_archives_keep_microseconds(spark, small):
    target, archive = fresh() + "/facts", fresh() + "/archive"
    clean = loading.bc.breadcrumb_clean(spark, small)
    trips = clean.select("trip_id").distinct()
    halves = [clean.where("msg_id % 2 = 0"), clean.where("msg_id % 2 = 1")]
    for half in (*halves, halves[0]):
        tables = loading.load_facts(half, trips, target)
    assert spark.read.parquet(tables.facts).count() == clean.where("trip_id IS NOT NULL").count()
    raw = spark.sql("SELECT 1L AS msg_id, timestamp'2024-03-05 01:02:03.123456' AS publish_ts")
    loading.archive_raw(raw, archive)
    assert loading.read_archive(spark, archive, raw.schema).first().publish_ts.microsecond == 123456
