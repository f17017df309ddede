"""Hand-worked cleaning cases: each trip is a list of (act_time, meters)
readings in arrival order, with valid coordinates."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import BREADCRUMB_SCHEMA
from wayfarer.operators.sequence import speed_zero_filled
from wayfarer.plans import breadcrumbs as bc

CASES = {
    "normal": ([(10, 100), (15, 150), (20, 210)], [10, 10, 12], [1, 2, 3]),
    "one_reading": ([(10, 100)], [None], []),
    "tied_times": ([(10, 100), (10, 110), (15, 160)], [None, None, 10], [3]),
    "opening_jump": ([(10, 100), (110, 1600), (115, 1650)], [15, 15, 10], [1, 3]),
    "first_good_row_exempt": ([(10, 100), (15, 100), (115, 1600)], [0, 0, 15], [3]),
    "strict_bounds": ([(10, 100), (15, 150), (20, 340), (120, 1340)], [10, 10, 38, 10], [1, 2]),
    "rejected_predecessor": ([(10, 100), (15, 150), (20, 140), (25, 190)], [10, 10, -2, 10], [1, 2, 4]),
    "half_even_rounding": ([(10, 100), (18, 101)], [0.12, 0.12], [1, 2]),
}


def reading(msg_id, trip, act_time, meters, lon=-122.5, lat=45.5, date="15FEB2023:00:00:00"):
    return (msg_id, dt.datetime(2023, 2, 16, 6), trip, trip + 1, date, 3000, meters, act_time, lon, lat, 9, 1.0)


@pytest.fixture(scope="module")
def scored(spark):
    rows = []
    for t, (readings, _, _) in enumerate(CASES.values()):
        for i, (act, met) in enumerate(readings):
            rows.append(reading(t * 100 + i + 1, t, act, met))
    df = spark.createDataFrame(rows, BREADCRUMB_SCHEMA)
    return {r.msg_id: r for r in bc.score_readings(df).collect()}


@pytest.mark.parametrize("name", list(CASES))
def test_speeds_and_kept_rows(scored, name):
    t = list(CASES).index(name)
    readings, speeds, kept = CASES[name]
    ids = [t * 100 + i + 1 for i in range(len(readings))]
    assert [scored[i].speed for i in ids] == speeds
    assert [i - t * 100 for i in ids if scored[i].outcome == "accepted"] == kept


def test_bounds_are_strict(spark):
    rows = [reading(1, 1, 10, 100, lon=-124.0), reading(2, 2, 10, 100, lon=-121.0),
            reading(3, 3, 10, 100, lat=44.0), reading(4, 4, 10, 100, lat=47.0),
            reading(5, 5, 0, 100), reading(6, 6, 10, 0),
            reading(7, 7, 10, 100, date="31FEB2024:00:00:00"), reading(8, 8, None, 100)]
    out = {r.msg_id: r.outcome for r in bc.score_readings(spark.createDataFrame(rows, BREADCRUMB_SCHEMA)).collect()}
    assert out == {1: "range", 2: "range", 3: "range", 4: "range", 5: "range", 6: "range", 7: "bad_date",
                   8: "missing"}


def test_copies_count_once_and_failures_are_never_predecessors(spark):
    rows = [reading(1, 1, 10, 100), reading(1, 1, 10, 100),          # a redelivered copy
            reading(2, 1, 12, 5000, lon=0.0),                          # dropped by the range rule
            reading(3, 1, 15, 150)]
    out = bc.score_readings(spark.createDataFrame(rows, BREADCRUMB_SCHEMA)).collect()
    by_id = {r.msg_id: r for r in out}
    assert len(out) == 3
    assert by_id[3].speed == 10.0 and by_id[1].speed == 10.0
    assert by_id[2].outcome == "range"


def test_timestamp_rolls_into_next_day(spark):
    rows = [reading(1, 1, 90000, 100), reading(2, 1, 90005, 150)]
    out = bc.score_readings(spark.createDataFrame(rows, BREADCRUMB_SCHEMA)).orderBy("msg_id").collect()
    assert out[0].tstamp == dt.datetime(2023, 2, 16, 1, 0, 0)


def test_outcome_counts_are_zero_filled(spark):
    rows = [reading(1, 1, 10, 100), reading(2, 1, 15, 150)]
    counts = {r.outcome: (r.readings, r.share) for r in
              bc.outcome_counts(bc.score_readings(spark.createDataFrame(rows, BREADCRUMB_SCHEMA))).collect()}
    assert counts["accepted"] == (2, 1.0)
    assert set(counts) == set(bc.OUTCOMES) and counts["step"] == (0, 0.0)


def test_zero_filled_speed_variant(spark):
    df = spark.createDataFrame([(1, 1, 10, 100), (2, 1, 10, 110), (3, 1, 15, 160), (4, 2, 5, 10)],
                               "msg_id BIGINT, trip BIGINT, t BIGINT, m BIGINT")
    out = speed_zero_filled(df, "trip", [F.col("t").asc_nulls_last(), F.col("msg_id")], "t", "m")
    assert {r.msg_id: r.speed for r in out.collect()} == {1: 0.0, 2: 0.0, 3: 10.0, 4: 0.0}


def test_partitioning_does_not_change_results(spark, small):
    raw = bc.read_breadcrumbs(spark, small)
    a = sorted(tuple(r) for r in bc.clean_breadcrumbs(raw).collect())
    b = sorted(tuple(r) for r in bc.clean_breadcrumbs(raw.repartition(7, "msg_id")).collect())
    assert a == b


def test_accepted_and_refused_partition_the_messages(spark, odd):
    scored = bc.score_readings(bc.read_breadcrumbs(spark, odd))
    distinct = bc.read_breadcrumbs(spark, odd).select("msg_id").distinct().count()
    assert bc.accepted(scored).count() + bc.refused(scored).count() == distinct


def test_hot_trip_segments_give_the_same_hand_results(spark):
    rows = []
    for t, (readings, _, _) in enumerate(CASES.values()):
        for i, (act, met) in enumerate(readings):
            rows.append(reading(t * 100 + i + 1, t, act, met))
    rows.append(reading(1, 0, 10, 100))  # a redelivered copy inside a hot trip
    df = spark.createDataFrame(rows, BREADCRUMB_SCHEMA)
    plain = {r.msg_id: (r.speed, r.outcome) for r in bc.score_readings(df).collect()}
    split = {r.msg_id: (r.speed, r.outcome) for r in bc.score_readings(df, hot_trip_rows=1, segments=3).collect()}
    assert split == plain


@pytest.mark.parametrize("hot_rows,segments", [(20, 5), (200, 64)])
def test_hot_trip_segments_match_plain_cleaning(spark, odd, hot_rows, segments):
    raw = bc.read_breadcrumbs(spark, odd)
    plain = sorted(tuple(r) for r in bc.score_readings(raw).collect())
    split = sorted(tuple(r) for r in bc.score_readings(raw, hot_trip_rows=hot_rows, segments=segments).collect())
    assert split == plain


def test_hot_trip_segments_match_plain_zero_filled_speeds(spark, odd):
    raw = bc.read_breadcrumbs(spark, odd)
    plain = sorted(tuple(r) for r in bc.zero_filled_speeds(raw).collect())
    split = sorted(tuple(r) for r in bc.zero_filled_speeds(raw, hot_trip_rows=25, segments=6).collect())
    assert split == plain


def test_zero_filled_speeds_carry_kept_columns_on_both_paths(spark, odd):
    raw = bc.read_breadcrumbs(spark, odd)
    vehicle = {r.msg_id: r.vehicle_id for r in bc.distinct_messages(raw).collect()}
    plain = sorted(tuple(r) for r in bc.zero_filled_speeds(raw).collect())
    for hot_rows in (None, 25):
        kept = bc.zero_filled_speeds(raw, hot_trip_rows=hot_rows, segments=6, keep=["vehicle_id"]).collect()
        assert all(r.vehicle_id == vehicle[r.msg_id] for r in kept)
        assert sorted((r.msg_id, r.trip_id, r.speed) for r in kept) == plain


def test_vehicle_speed_comparison_counts_every_reading(spark, odd):
    raw = bc.read_breadcrumbs(spark, odd)
    rows = bc.vehicle_speed_comparison(spark, odd).collect()
    distinct = bc.distinct_messages(raw).collect()
    accepted = bc.breadcrumb_clean(spark, odd).collect()
    assert len({r.vehicle_id for r in rows}) == len(rows)
    assert Counter({r.vehicle_id: r.readings for r in rows}) == Counter(r.vehicle_id for r in distinct)
    assert sum(r.accepted_readings for r in rows) == len(accepted)
    for r in rows:
        mine = [a.speed for a in accepted if a.vehicle_id == r.vehicle_id]
        assert r.accepted_readings == len(mine)
        if mine:
            assert r.validated_max_speed == max(mine)
            assert r.validated_avg_speed == pytest.approx(sum(mine) / len(mine))
        else:
            assert r.validated_avg_speed is None and r.validated_max_speed is None


@pytest.mark.parametrize("hot_rows,segments", [(1, 3), (20, 7)])
def test_hot_trip_segments_match_plain_gap_report(spark, odd, hot_rows, segments):
    scored = bc.score_readings(bc.read_breadcrumbs(spark, odd), keep=("act_time", "meters"))
    rows = scored.filter("outcome = 'accepted'").select("trip_id", "msg_id", "vehicle_id", "act_time", "meters")
    plain = Counter(tuple(r) for r in bc.trip_gaps(rows).collect())
    split = Counter(tuple(r) for r in bc.trip_gaps(rows, hot_trip_rows=hot_rows, segments=segments).collect())
    assert split == plain


def test_gap_report_by_hand(spark):
    rows = [(1, 10, 7, 100, 1000), (2, 10, 8, 130, 1200), (3, 10, 7, 105, 1010), (4, 11, 9, 50, 500)]
    df = spark.createDataFrame(rows, "msg_id BIGINT, trip_id BIGINT, vehicle_id BIGINT, act_time BIGINT, "
                                     "meters BIGINT")
    for hot in (None, 1):
        got = {r.trip_id: tuple(r) for r in bc.trip_gaps(df, hot_trip_rows=hot, segments=2).collect()}
        assert got == {10: (10, 7, 3, 25, 190), 11: (11, 9, 1, None, None)}
