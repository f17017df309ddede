"""Streams equal batch: any cut of the input into micro-batches, including a
stop and a restart from the checkpoint, gives the batch results."""

import tempfile

from pyspark.sql import functions as F

from wayfarer.plans import loading, stops
from wayfarer.sinks.tables import create_keyed_table
from wayfarer.sources.tables import read_table
from wayfarer.streaming import trips as stream_trips
from wayfarer.streaming.speeds import current_speeds, start_speeds
from wayfarer.streaming.trips import start_trip_dimension


def stage(df, time_col, files, inbox, parts=None):
    """Write ``df`` in time order as ``files`` files (only the files whose
    index is in ``parts`` when given), one write after another so that file
    order is arrival order. Exact quantiles make the cuts repeatable."""
    t = F.unix_micros(F.col(time_col).cast("timestamp"))
    bounds = df.select(t.alias("t")).approxQuantile("t", [i / files for i in range(1, files)], 0.0)
    edges = [None, *bounds, None]
    for n, (lo, hi) in enumerate(zip(edges, edges[1:])):
        if parts is not None and n not in parts:
            continue
        cond = F.lit(True)
        if lo is not None:
            cond &= t > F.lit(int(lo))
        if hi is not None:
            cond &= t <= F.lit(int(hi))
        df.filter(cond).coalesce(1).write.mode("append").parquet(inbox)


def source(spark, inbox, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def readings(spark, rows):
    """Made-up readings of one trip each: (msg_id, trip, publish time, seconds, meters)."""
    return spark.createDataFrame(rows, "msg_id BIGINT, event_no_trip BIGINT, publish_ts STRING, act_time BIGINT, meters BIGINT").selectExpr(
        "msg_id", "CAST(publish_ts AS TIMESTAMP) AS publish_ts", "event_no_trip", "1L AS event_no_stop", "'04MAR2024:00:00:00' AS opd_date",
        "7L AS vehicle_id", "meters", "act_time", "-122.6D AS gps_longitude", "45.5D AS gps_latitude", "9 AS gps_satellites",
        "1.0D AS gps_hdop").coalesce(1)


def test_speeds_equal_the_batch_job_and_old_trips_leave_the_state(spark, odd):
    base = tempfile.mkdtemp(prefix="wayfarer-test-")
    raw = read_table(spark, odd, "breadcrumbs")
    held = []
    for parts in (range(0, 3), range(3, 6)):
        stage(raw, "publish_ts", 6, f"{base}/inbox", parts=parts)
        query = start_speeds(source(spark, f"{base}/inbox", raw.schema), f"{base}/speeds", f"{base}/_chk")
        query.awaitTermination()
        held += [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    scored = loading.bc.score_readings(raw).where("trip_id IS NOT NULL AND speed IS NOT NULL")
    assert rows(current_speeds(spark, f"{base}/speeds"), ["msg_id", "speed"]) == rows(scored, ["msg_id", "speed"])
    trips = raw.select("event_no_trip").distinct().count()
    assert held[-1] < max(held) < trips


def test_trip_dimension_stream_equals_insert_if_absent(spark, small):
    base = tempfile.mkdtemp(prefix="wayfarer-test-")
    pages = read_table(spark, small, "stop_pages")
    stage(pages, "fetched_at", 3, f"{base}/inbox")
    trip_table = f"{base}/trip"
    create_keyed_table(read_table(spark, small, "trip_registry").select(*stops.TRIP_COLUMNS), trip_table, ["trip_id"])
    start_trip_dimension(source(spark, f"{base}/inbox", pages.schema), trip_table, base,
                         f"{base}/_chk").awaitTermination()
    inserted = stops.trip_insert_if_absent(spark, small, tempfile.mkdtemp(prefix="wayfarer-test-"))
    expected = read_table(spark, small, "trip_registry").select(*stops.TRIP_COLUMNS).unionByName(inserted)
    assert rows(spark.read.parquet(trip_table), stops.TRIP_COLUMNS) == rows(expected, stops.TRIP_COLUMNS)


def test_pages_of_a_batch_are_parsed_by_all_cores(spark, small, monkeypatch):
    base, seen = tempfile.mkdtemp(prefix="wayfarer-test-"), []
    monkeypatch.setattr(stream_trips, "pages_to_trips", lambda p: seen.append(p.rdd.getNumPartitions()) or stops.pages_to_trips(p))
    pages = read_table(spark, small, "stop_pages").coalesce(1)
    stream_trips.load_page_batch(pages, 0, f"{base}/trip", base)
    assert seen == [spark.sparkContext.defaultParallelism]
    assert spark.read.parquet(f"{base}/trip").count() == stops.pages_to_trips(pages).count()
