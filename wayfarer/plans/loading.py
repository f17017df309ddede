"""Loading cleaned readings: raw archive, fact and orphan tables, trip
dimension, and publishing readings as messages and decoding them again.

Every writer is replay-safe: archives and fact tables are written under a
date or batch partition with dynamic overwrite, and the trip dimension is
insert-if-absent. Default targets live in a fresh folder under the shared
``spark.checkpoint.dir`` of the session.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import sequence as seq
from wayfarer.functions import json as js
from wayfarer.plans import breadcrumbs as bc
from wayfarer.session import materialize, run_folder
from wayfarer.sinks import messages
from wayfarer.sinks.tables import BATCH, append_unseen, create_keyed_table, dated_archive, insert_if_absent, write_table
from wayfarer.sources.files import json_array_scan
from wayfarer.sources.tables import read_table

log = logging.getLogger(__name__)

FACT_COLUMNS = ["msg_id", "tstamp", "latitude", "longitude", "speed", "trip_id"]
TRIP_COLUMNS = ["trip_id", "route_id", "vehicle_id", "service_key", "direction", "loaded_at"]
SERVICE_DAY = "service_day"
ARCHIVE_SCHEMA = ("msg_id BIGINT, publish_ts TIMESTAMP, event_no_trip BIGINT, event_no_stop BIGINT, opd_date STRING, "
                  "vehicle_id BIGINT, meters BIGINT, act_time BIGINT, gps_longitude DOUBLE, gps_latitude DOUBLE, "
                  "gps_satellites INT, gps_hdop DOUBLE")


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


# Archive ---------------------------------------------------------------------------------------

def archive_raw(raw: DataFrame, archive: str, ts_col: str = "publish_ts") -> None:
    """Store raw messages unchanged as JSON, one folder per UTC receive date."""
    dated_archive(raw.withColumn("ingest_date", utc_date(F.col(ts_col))), archive, "ingest_date")


def read_archive(spark: SparkSession, archive: str, raw_schema) -> DataFrame:
    schema = raw_schema.add("ingest_date", "date")
    return spark.read.schema(schema).json(archive)


def archive_summary(archived: DataFrame) -> DataFrame:
    return archived.groupBy("ingest_date").agg(F.count("*").alias("messages"),
                                               F.count_distinct("msg_id").alias("distinct_messages"))


def replay_archive(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Rebuild the fact table ``<target>/breadcrumb`` from archived readings
    alone, and return it.

    ``folder`` holds files with one JSON array of raw messages each. Complete
    records of a file that was cut off count; what could not be read is kept
    in ``<target>/unreadable`` and its files are named in the log. One trip's
    readings may lie in several files, so all records are cleaned together.
    """
    records = read_arrays(spark, folder, ARCHIVE_SCHEMA, target)
    write_table(bc.clean_breadcrumbs(records.drop("file")), f"{target}/breadcrumb", mode="overwrite")
    return spark.read.parquet(f"{target}/breadcrumb")


def read_arrays(spark: SparkSession, folder: str, schema: str, target: str) -> DataFrame:
    """The records of JSON-array files; unreadable pieces go to ``<target>/unreadable``."""
    records, rejects = json_array_scan(spark, folder, schema)
    write_table(rejects, f"{target}/unreadable", mode="overwrite")
    for row in spark.read.parquet(f"{target}/unreadable").select("file").distinct().toLocalIterator():
        log.warning("unreadable text in archive file: %s", row.file)
    return records


# Facts and orphans -----------------------------------------------------------------------------

@dataclass
class FactLoad:
    facts: str
    orphans: str


def split_by_registry(clean: DataFrame, trips: DataFrame) -> DataFrame:
    """Accepted rows tagged ``_known`` when their trip is registered. A left
    join against the distinct trip ids keeps one output row per reading."""
    known = trips.select("trip_id").distinct().withColumn("_known", F.lit(True))
    return clean.join(known, "trip_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))


def append_readings(readings: DataFrame, target: str, batch_id: str) -> None:
    """Append the readings whose msg_id no other load of ``target`` brought."""
    append_unseen(readings.withColumn(SERVICE_DAY, F.to_date("tstamp")), target, ["msg_id"], SERVICE_DAY, batch_id)


def load_facts(clean: DataFrame, trips: DataFrame, target: str, batch_id: str | None = None) -> FactLoad:
    """Write registered readings to ``<target>/breadcrumb`` and the others to
    ``<target>/orphan_readings``, both under ``load_batch=<batch_id>``.

    The cleaning plan runs once: its tagged output is written to a staging
    folder, and both tables are cut from it by partition pruning.
    """
    batch_id = batch_id or uuid.uuid4().hex
    staging = f"{target}/_staging/{BATCH}={batch_id}"
    tagged = split_by_registry(clean, trips)
    write_table(tagged, staging, mode="overwrite", partition_by=["_known"])
    staged = clean.sparkSession.read.schema(tagged.schema).parquet(staging)
    out = FactLoad(f"{target}/breadcrumb", f"{target}/orphan_readings")
    append_readings(staged.filter(F.col("_known")).select(*FACT_COLUMNS), out.facts, batch_id)
    append_readings(staged.filter(~F.col("_known")).select(*bc.CLEAN_COLUMNS), out.orphans, batch_id)
    return out


# Jobs of (spark, root) ---------------------------------------------------------------------------

def breadcrumb_archive(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """Archive every raw message by UTC receive date; returns per-date counts."""
    archive = archive or f"{run_folder(spark, 'breadcrumb_archive')}/archive"
    raw = bc.read_breadcrumbs(spark, root)
    archive_raw(raw, archive)
    return archive_summary(read_archive(spark, archive, raw.schema))


def breadcrumb_fact_load(spark: SparkSession, root: str, target: str | None = None,
                         batch_id: str | None = None) -> DataFrame:
    """Load accepted readings of registered trips into the fact table and park
    the rest as orphans; returns the fact table."""
    target = target or run_folder(spark, "breadcrumb_fact_load")
    clean = bc.breadcrumb_clean(spark, root)
    trips = read_table(spark, root, "trip_registry")
    tables = load_facts(clean, trips, target, batch_id)
    return spark.read.parquet(tables.facts).select(*FACT_COLUMNS)


def fact_dim_load(spark: SparkSession, root: str, target: str | None = None,
                  batch_id: str | None = None) -> DataFrame:
    """Insert a trip row (trip_id, vehicle_id from the trip's first accepted
    reading) for every new trip, then append all accepted readings as facts.
    Returns the inserted trip rows; a rerun inserts none and adds no fact."""
    target = target or run_folder(spark, "fact_dim_load")
    trip_table, fact_table = f"{target}/trip", f"{target}/breadcrumb"
    registry = read_table(spark, root, "trip_registry").select(*TRIP_COLUMNS)
    # The trip table starts as the registry, unless it exists.
    create_keyed_table(registry, trip_table, ["trip_id"])
    batch_id = batch_id or uuid.uuid4().hex
    staging = f"{target}/_staging/{BATCH}={batch_id}"
    write_table(bc.breadcrumb_clean(spark, root), staging, mode="overwrite")
    clean = spark.read.parquet(staging)
    firsts = seq.first_per_key(clean.select("trip_id", "vehicle_id", "tstamp", "msg_id"),
                               "trip_id", ["tstamp", "msg_id"])
    new_trips = firsts.select(
        "trip_id", F.lit(None).cast("bigint").alias("route_id"), "vehicle_id",
        F.lit(None).cast("string").alias("service_key"), F.lit(None).cast("string").alias("direction"),
        F.lit(None).cast("timestamp").alias("loaded_at"))
    inserted = insert_if_absent(new_trips, trip_table, ["trip_id"], f"{target}/_inserted/{BATCH}={batch_id}")
    log.info("trips inserted: %d", inserted.count())
    append_readings(clean.select(*FACT_COLUMNS), fact_table, batch_id)
    return inserted.select("trip_id", "vehicle_id")


def readings_publish(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """Publish each distinct reading as one JSON message keyed by msg_id;
    returns (msg_id, message) as published."""
    topic = topic or f"{run_folder(spark, 'readings_publish')}/topic"
    return published_readings(spark, root, topic).select(F.col("key").alias("msg_id"), F.col("value").alias("message"))


def published_readings(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Publish the distinct readings; the (key, value) records of this publish alone."""
    readings = bc.distinct_messages(bc.read_breadcrumbs(spark, root))
    sent = messages.publish(readings, F.col("msg_id"), messages.json_message(bc.READING_COLUMNS), topic)
    log.info("messages published to %s", sent)
    return spark.read.schema("key BIGINT, value STRING").parquet(sent)


# Checking SQL: every distinct reading, as a subscriber should decode it.
DECODED_READINGS_SQL = """
SELECT DISTINCT msg_id, event_no_trip, event_no_stop, opd_date, vehicle_id, meters, act_time,
       gps_longitude, gps_latitude, gps_satellites, gps_hdop
FROM breadcrumbs
"""

# Each reading field of a message and how strictly it is typed when decoded.
READING_KINDS = {"event_no_trip": "long", "event_no_stop": "long", "opd_date": "string",
                 "vehicle_id": "long", "meters": "long", "act_time": "long",
                 "gps_longitude": "double", "gps_latitude": "double", "gps_satellites": "int",
                 "gps_hdop": "double"}

# Dead-letter reasons, in the order they are tested.
DECODE_REASONS = ["no_key", "not_json", "not_object", "missing_field", "bad_type"]


def judged_readings(records: DataFrame) -> DataFrame:
    """Every ``(key, value)`` reading message with its typed reading columns and
    the ``reason`` that makes it a dead letter, or null.

    A message is decoded when its key is set and its value is one JSON object
    with every reading field, each either JSON ``null`` or of the field's
    type; anything else is a dead letter with the first reason it fails. Works
    on batch and streaming frames alike: it is projections and a one-row
    generator.
    """
    v = F.col("_v")
    kinds = {c: F.col(f"_t_{c}") for c in bc.READING_COLUMNS}
    present = [kinds[c].isNotNull() for c in bc.READING_COLUMNS]
    wrong = [(kinds[c] != "VOID") & F.col(c).isNull() for c in bc.READING_COLUMNS]
    checks = [F.col("key").isNull(), v.isNull(), ~js.is_object(v),
              ~F.coalesce(*[F.when(~p, F.lit(False)) for p in present], F.lit(True)),
              F.coalesce(*[F.when(w, F.lit(True)) for w in wrong], F.lit(False))]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(list(zip(DECODE_REASONS, checks))):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    # Parse once, then take each field's JSON type and value once; the reason comes
    # out of a one-row generator so that filters on it stay above it: pushed under
    # the parse, they would re-parse the message for every check.
    parsed = records.select("key", "value", js.parse("value").alias("_v"))
    typed = parsed.select("*", *[js.json_type(v, f"$.{c}").alias(f"_t_{c}") for c in bc.READING_COLUMNS]).select(
        "*", *[js.field(v, f"$.{c}", kind, kinds[c]).alias(c) for c, kind in READING_KINDS.items()])
    return typed.select("*", F.explode(F.array(reason)).alias("reason")).select("key", "value", "reason", *bc.READING_COLUMNS)


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The typed readings ``(msg_id, <reading columns>)`` and the dead letters ``(key, value, reason)``."""
    return (judged.where("reason IS NULL").select(F.col("key").cast("bigint").alias("msg_id"), *bc.READING_COLUMNS),
            judged.where("reason IS NOT NULL").select("key", "value", "reason"))


def decode_readings(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reading messages into typed readings and dead letters, see ``judged_readings``."""
    return split_judged(judged_readings(records))


def readings_decode(spark: SparkSession, root: str, topic: str | None = None,
                    dead_letter: str | None = None) -> DataFrame:
    """Subscriber side of ``readings_publish``: publish the distinct readings,
    read the topic back and decode every message; malformed messages are
    written to ``dead_letter``. Returns the decoded readings.

    Messages are decoded once: both results are cut from the stored outcome,
    which keeps the text of malformed messages only.
    """
    base = run_folder(spark, "readings_decode")
    topic = topic or f"{base}/topic"
    dead_letter = dead_letter or f"{base}/dead_letter"
    judged = judged_readings(published_readings(spark, root, topic))
    write_table(judged.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))), f"{base}/decoded")
    readings, dead = split_judged(spark.read.parquet(f"{base}/decoded"))
    dead.write.mode("overwrite").parquet(dead_letter)
    log.info("dead letters: %d", spark.read.parquet(dead_letter).count())
    return readings
