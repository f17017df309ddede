"""Stored HTTP fetches: routing vehicle API responses, an error log, and
flattening weather, forecast, media, book and profile payloads.

``fetch_log`` holds one row per request with its status, body and error.
Bodies are parsed once into ``VARIANT`` values and typed strictly per field
(see ``wayfarer.functions.json``); arrays become rows with ``posexplode``.
Each job filters on ``source`` first, so the Parquet scan skips the rest.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions import json as js
from wayfarer.functions.columns import split_to_columns
from wayfarer.plans import breadcrumbs as bc
from wayfarer.plans.loading import SERVICE_DAY, read_arrays, split_by_registry, utc_date
from wayfarer.session import materialize, run_folder
from wayfarer.sinks.tables import append_unseen, dated_archive, read_if_exists, write_table
from wayfarer.sources.tables import read_table

log = logging.getLogger(__name__)

# Reading fields of the vehicle API: (JSON key, column, strict kind).
READING_FIELDS = [
    ("EVENT_NO_TRIP", "event_no_trip", "long"), ("EVENT_NO_STOP", "event_no_stop", "long"),
    ("OPD_DATE", "opd_date", "string"), ("VEHICLE_ID", "vehicle_id", "long"),
    ("METERS", "meters", "long"), ("ACT_TIME", "act_time", "long"),
    ("GPS_LONGITUDE", "gps_longitude", "double"), ("GPS_LATITUDE", "gps_latitude", "double"),
    ("GPS_SATELLITES", "gps_satellites", "int"), ("GPS_HDOP", "gps_hdop", "double"),
]
RAIN_WORDS = ["rain", "rainy", "raining"]


def fetches(spark: SparkSession, root: str, source: str) -> DataFrame:
    return read_table(spark, root, "fetch_log").filter(F.col("source") == source)


def successful_json(df: DataFrame) -> DataFrame:
    return js.with_parsed(df.filter(F.col("status") == 200), "body").filter(F.col("_v").isNotNull())


def explode_array(df: DataFrame, path: str, keep: list[str]) -> DataFrame:
    """One row per element of the array at ``path`` with its 0-based ``pos``."""
    return df.select(*keep, F.posexplode(js.elements(F.col("_v"), path)).alias("pos", "_e")).withColumn(
        "pos", F.col("pos").cast("int"))


# Vehicle responses -----------------------------------------------------------------------------

def route_responses(log_rows: DataFrame) -> DataFrame:
    """Array bodies of successful vehicle fetches, one record per object element."""
    ok = successful_json(log_rows).filter(js.is_array(F.col("_v")))
    items = explode_array(ok, "$", ["request_id", "requested_at"]).filter(js.is_object(F.col("_e")))
    fields = [js.field(F.col("_e"), f"$.{key}", kind).alias(name) for key, name, kind in READING_FIELDS]
    return items.select("request_id", "pos", *fields, "requested_at")


def failed_fetches(log_rows: DataFrame) -> DataFrame:
    """Failed fetches with a reason: transport (no status), http (status is
    not 200) or body (status 200 but the body is not a JSON array)."""
    is_arr = js.is_array(js.parse("body"))
    reason = (F.when(F.col("status").isNull(), F.lit("transport"))
               .when(F.col("status") != 200, F.lit("http"))
               .when(~is_arr, F.lit("body")))
    # The reason comes out of a one-row generator so the filter does not
    # parse the body a second time.
    return log_rows.select("request_id", "request_key", utc_date(F.col("requested_at")).alias("fetch_date"),
                           "status", F.explode(F.array(reason)).alias("reason")).filter(F.col("reason").isNotNull())


def fetch_route_responses(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """Reading records from stored vehicle responses, archived as JSON under
    the UTC fetch date; returns the archived records."""
    archive = archive or f"{run_folder(spark, 'fetch_route_responses')}/archive"
    records = route_responses(fetches(spark, root, "breadcrumbs"))
    dated = records.withColumn("fetch_date", utc_date(F.col("requested_at"))).drop("requested_at")
    dated_archive(dated, archive, "fetch_date")
    schema = dated.schema
    return spark.read.schema(schema).json(archive).drop("fetch_date")


def fetch_error_log(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Failed vehicle fetches, written as a log partitioned by fetch date (a
    rerun replaces that date's log); returns the log."""
    target = target or f"{run_folder(spark, 'fetch_error_log')}/errors"
    errors = failed_fetches(fetches(spark, root, "breadcrumbs"))
    dated_archive(errors, target, "fetch_date")
    return spark.read.schema(errors.schema).json(target).select(
        "request_id", "request_key", "fetch_date", "status", "reason")


def fetched_readings_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the readings of stored vehicle responses; returns both tables, with ``loaded`` for the facts.

    Tables under ``target``: ``archive`` (raw readings by fetch date), ``errors``
    (failed fetches), ``breadcrumb`` (readings of registered trips) and
    ``orphan_readings`` (the others). A reading is known by its response and
    its place there; loading the same responses again adds nothing.
    """
    target = target or run_folder(spark, "fetched_readings_load")
    key, batch = ["request_id", "pos"], uuid.uuid4().hex
    readings = fetch_route_responses(spark, root, f"{target}/archive")
    fetch_error_log(spark, root, f"{target}/errors")
    clean = bc.clean_breadcrumbs(readings.withColumn("msg_id", F.struct(*key)))
    tagged = materialize(split_by_registry(clean, read_table(spark, root, "trip_registry")).select(
        "msg_id.*", *bc.CLEAN_COLUMNS[1:], F.to_date("tstamp").alias(SERVICE_DAY), "_known"))
    tables = {f"{target}/breadcrumb": True, f"{target}/orphan_readings": False}
    for table, known in tables.items():
        append_unseen(tagged.where(F.col("_known") == known).drop("_known"), table, key, SERVICE_DAY, batch)
    facts, orphans = (read_if_exists(spark, table, tagged.drop("_known").schema) for table in tables)
    stored = [df.select(*key, *bc.CLEAN_COLUMNS[1:], F.lit(known).alias("loaded"))
              for df, known in ((facts, True), (orphans, False)) if df is not None]
    return reduce(DataFrame.unionByName, stored) if stored else tagged.drop(SERVICE_DAY).withColumnRenamed("_known", "loaded")


def load_vehicle_answers(last: DataFrame, target: str) -> DataFrame:
    """Write what the vehicles' last outcomes hold: ``<target>/readings`` and, for failed requests, ``<target>/errors``.

    Returns one row per vehicle with its number of requests and readings.
    """
    spark = last.sparkSession
    rows = last.select(F.col("key").alias("request_id"), F.col("key").alias("request_key"), F.col("asked_at").alias("requested_at"),
                       "status", "body")
    write_table(route_responses(rows).withColumnRenamed("request_id", "vehicle_key"), f"{target}/readings", mode="overwrite")
    write_table(failed_fetches(rows).drop("request_id"), f"{target}/errors", mode="overwrite")
    counts = spark.read.parquet(f"{target}/readings").groupBy("vehicle_key").agg(F.count("*").alias("readings"))
    return last.select(F.col("key").alias("vehicle_key"), F.col("attempt").alias("requests"), "status").join(
        counts, "vehicle_key", "left").fillna(0, "readings")


RESPONSE_ARCHIVE = ("request STRUCT<request_id: BIGINT, source: STRING, request_key: STRING, requested_at: TIMESTAMP>, "
                    "response STRUCT<status: INT, body: STRING, error: STRING>")


def restore_responses(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Restore the log of fetched responses from JSON-array files into ``<target>/fetch_log``.

    Unreadable pieces go to ``<target>/unreadable`` with the name of their file.
    """
    write_table(read_arrays(spark, folder, RESPONSE_ARCHIVE, target).select("request.*", "response.*"), f"{target}/fetch_log", mode="overwrite")
    return spark.read.parquet(f"{target}/fetch_log")


def failure_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which keys keep failing, for how many days running and why.

    ``folder`` holds text logs as ``fetch_date=<date>/*`` with one line
    ``KEY - REASON`` per failure; a line is split at its first `` - ``.
    """
    lines = spark.read.schema("value STRING, fetch_date DATE").text(folder).where(F.contains("value", F.lit(" - "))).select(
        *split_to_columns("value", " - ", ["vehicle_key", "reason"]), "fetch_date")
    daily = lines.groupBy("vehicle_key", "fetch_date").agg(F.count("*").alias("_n"), F.collect_set("reason").alias("_why"))
    # Successive days share the difference between the date and its rank.
    rank = F.row_number().over(Window.partitionBy("vehicle_key").orderBy("fetch_date"))
    runs = daily.withColumn("_run", F.date_sub("fetch_date", rank)).groupBy("vehicle_key", "_run").agg(
        F.sum("_n").alias("_n"), F.count("*").alias("_days"), F.max("fetch_date").alias("_last"),
        F.array_distinct(F.flatten(F.collect_list("_why"))).alias("_why"))
    return runs.groupBy("vehicle_key").agg(
        F.sum("_n").alias("failures"), F.sum("_days").alias("failed_days"), F.max("_days").alias("longest_run"),
        F.max("_last").alias("last_day"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_why")))).alias("reasons"))


# Other payloads --------------------------------------------------------------------------------

def cod_ok(v: Column) -> Column:
    """The payload's ``cod`` is 200, sent as a number or as text."""
    return js.field(v, "$.cod", "text") == "200"


def weather_now_fields(spark: SparkSession, root: str) -> DataFrame:
    rows = successful_json(fetches(spark, root, "weather")).filter(cod_ok(F.col("_v")))
    v = F.col("_v")
    return rows.select(
        "request_id", F.col("request_key").alias("city"),
        js.field(v, "$.main.temp", "double").alias("temp"),
        js.field(v, "$.main.pressure", "double").alias("pressure"),
        js.field(v, "$.main.humidity", "double").alias("humidity"),
        js.field(v, "$.weather[0].main", "text").alias("condition"),
        js.field(v, "$.weather[0].description", "text").alias("description"),
    )


def first_match_within(entries: Column, as_of: Column, horizon_hours: int) -> tuple[Column, Column]:
    """(any, first) over forecast entries in list order: an entry counts when
    its time is at or before ``as_of + horizon`` and its first weather
    condition is rain."""
    def when_of(e):
        return F.try_to_timestamp(F.concat(F.try_variant_get(e, "$.dt_txt", "string"), F.lit("Z")),
                                  F.lit("yyyy-MM-dd HH:mm:ssX"))

    def counts(e):
        cond = F.lower(F.try_variant_get(e, "$.weather[0].main", "string")).isin(*RAIN_WORDS)
        return F.coalesce(cond & (when_of(e) <= as_of + F.expr(f"INTERVAL {horizon_hours} HOURS")), F.lit(False))

    hits = F.filter(F.coalesce(entries, F.array().cast("array<variant>")), counts)
    return F.size(hits) > 0, when_of(F.get(hits, 0))


def forecast_rain_within(spark: SparkSession, root: str, horizon_days: int = 3) -> DataFrame:
    rows = successful_json(fetches(spark, root, "forecast")).filter(cod_ok(F.col("_v")))
    rain, first = first_match_within(js.elements(F.col("_v"), "$.list"), F.col("requested_at"), 24 * horizon_days)
    return rows.select("request_id", F.col("request_key").alias("city"), rain.alias("rain"),
                       first.alias("first_rain"))


def media_list_flatten(spark: SparkSession, root: str) -> DataFrame:
    items = explode_array(successful_json(fetches(spark, root, "gifs")), "$.data", ["request_id"])
    e = F.col("_e")
    return items.select("request_id", "pos",
                        js.field(e, "$.title", "text").alias("title"),
                        js.field(e, "$.url", "text").alias("url"),
                        js.field(e, "$.trending_datetime", "text").alias("trending_datetime"))


def book_list_flatten(spark: SparkSession, root: str) -> DataFrame:
    items = explode_array(successful_json(fetches(spark, root, "books")), "$.items",
                          ["request_id", "request_key"])
    e = F.col("_e")

    def text(path):
        return F.coalesce(js.field(e, path, "text"), F.lit(""))
    return items.select("request_id", F.col("request_key").alias("query"), "pos",
                        text("$.volumeInfo.title").alias("title"),
                        text("$.volumeInfo.publishedDate").alias("published_date"),
                        text("$.volumeInfo.description").alias("description"))


def profile_fields(spark: SparkSession, root: str) -> DataFrame:
    rows = successful_json(fetches(spark, root, "profile")).filter(js.is_object(F.col("_v")))
    v = F.col("_v")
    return rows.select("request_id",
                       js.field(v, "$.login", "text").alias("login"),
                       js.field(v, "$.name", "text").alias("name"),
                       js.field(v, "$.total_private_repos", "long").alias("total_private_repos"))
