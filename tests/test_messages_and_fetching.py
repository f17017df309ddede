"""Fetching that goes on after a stop, and a subscriber that neither loses nor repeats a message."""

import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from wayfarer.plans.payloads import READING_FIELDS, load_vehicle_answers
from wayfarer.sources.fetch import fetch_by_key, fetch_with_ledger, outcomes


def fresh():
    return tempfile.mkdtemp(prefix="wayfarer-test-")


def service(notes, stops_at=None):
    """Made-up web service that notes each request in a folder; a key fails until the request that its last digit names."""
    def get(url):
        key, attempt = url.split("/")
        if key == stops_at:
            time.sleep(3)  # the other tasks go on meanwhile
            os._exit(1)  # the worker dies, as when a machine is lost
        with open(f"{notes}/{key}-{attempt}", "a") as f:
            f.write("x")
        if int(attempt) < int(key[-1]):
            raise TimeoutError("busy")
        return (404, None, "HTTP 404") if key == "k41" else (200, json.dumps([{"VEHICLE_ID": 7}] * int(attempt)), None)
    return get


def test_stopped_fetch_goes_on_without_asking_again(spark):
    keys = spark.createDataFrame([(f"k{i}{i % 5}",) for i in range(1, 9)] + [("k41",)], "key STRING")
    notes, base = fresh(), fresh()

    def address(asked):
        return asked.withColumn("url", F.concat("key", F.lit("/"), "attempt"))

    with pytest.raises(Exception):
        fetch_with_ledger(keys, address, service(notes, stops_at="k83"), f"{base}/ledger", keys_per_task=1)
    answered = [f"{r.key}-{r.attempt}" for r in outcomes(spark, f"{base}/ledger").collect()]
    assert answered
    last = fetch_with_ledger(keys, address, service(notes), f"{base}/ledger", keys_per_task=1)
    found = {r.vehicle_key: (r.requests, r.status, r.readings) for r in load_vehicle_answers(last, base).collect()}
    assert found["k41"] == (1, 404, 0) and found["k22"] == (2, 200, 2) and found["k44"] == (3, None, 0)
    assert {name for name in os.listdir(notes)} == {f"{key}-{n}" for key, (asked, _, _) in found.items() for n in range(1, asked + 1)}
    assert all(os.path.getsize(f"{notes}/{name}") == 1 for name in answered)
    stored = {f"{r.key}-{r.attempt}" for r in outcomes(spark, f"{base}/ledger").collect()}
    assert stored == set(os.listdir(notes))
    errors = {r.request_key: r.reason for r in spark.read.parquet(f"{base}/errors").collect()}
    assert errors == {"k41": "http", "k44": "transport"}

    before = {name: os.path.getsize(f"{notes}/{name}") for name in os.listdir(notes)}
    fetch_with_ledger(keys, address, service(notes), f"{base}/ledger")
    assert before == {name: os.path.getsize(f"{notes}/{name}") for name in os.listdir(notes)}


def test_fetch_by_key_reports_failures_per_key(spark):
    keys = spark.createDataFrame([(" a1 ",), ("a1",), ("b2",), ("",)], "k STRING")
    rows = fetch_by_key(keys, "k", "{key}/1", service(fresh())).collect()
    assert sorted((r.key, r.url, r.status, r.error) for r in rows if r.status) == [("a1", "a1/1", 200, None)]
    assert [(r.key, r.error) for r in rows if not r.status] == [("b2", "TimeoutError: busy")]


# Made-up messages and what is wrong with them.
GOOD = {key: None for key, _, _ in READING_FIELDS} | {"VEHICLE_ID": 3901, "GPS_HDOP": 1}
MESSAGES = [(json.dumps(GOOD), None), (json.dumps(GOOD)[:-5], "not_json"), (json.dumps(GOOD) + "{}", "not_json"), ("", "not_json"),
            ("[]", "not_object"), ("3", "not_object"), ("{}", "missing"), (json.dumps({k: GOOD[k] for k in list(GOOD)[1:]} | {"METERS": "x"}), "missing"),
            (json.dumps(GOOD | {"METERS": "12"}), "wrong_type"), (json.dumps(GOOD | {"ACT_TIME": 1.5}), "wrong_type"),
            (json.dumps(GOOD | {"GPS_SATELLITES": 1 << 40}), "wrong_type"), (json.dumps(GOOD | {"OPD_DATE": 'a "{" b'}), None)]
