"""Stop-event pages: extraction, checks, the trip dimension and boarding
analyses.

A page holds a banner with the service date, then trip headings
("Stop events for BUS_TRIP n") and tables. Two extraction modes exist:

- sections: each heading with a non-negative trip number is paired with the
  first table after it (even past other headings); rows are named by the
  table's ``<th>`` texts and kept when they have exactly as many cells.
- positional: the i-th heading is paired with the i-th table; rows with at
  least 15 cells give typed vehicle, arrival, location and passenger counts.

Both run inside the page's row with array functions: headings and tables are
cut out as ordered tokens and paired without any shuffle, then exploded.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions import html
from wayfarer.functions.columns import decode, has_text, strict_int
from wayfarer.operators.bias import binomial_bias, mean_bias_ttest
from wayfarer.operators.rules import first_failure
from wayfarer.session import materialize, run_folder
from wayfarer.sinks import messages
from wayfarer.sinks.tables import create_keyed_table, dated_archive, insert_if_absent
from wayfarer.sources.tables import read_table

log = logging.getLogger(__name__)

BANNER = r"stop data for (\d{4}-\d{2}-\d{2})"
SECTION_HEADING = r"^Stop events for BUS_TRIP (\d+)$"
POSITIONAL_HEADING = r"BUS_TRIP (-?\d+)"
SECTION_CELLS = ["vehicle_number", "route_number", "direction", "service_key", "arrive_time", "location_id",
                 "ons", "offs"]
# Zero-based cell positions read by the positional extraction.
POSITIONS = {"vehicle_number": 0, "arrive": 8, "location_id": 10, "ons": 13, "offs": 14}
MIN_POSITIONAL_CELLS = 15

# Service-key and direction codes of the trip loader.
SERVICE_KEYS = {"W": "Weekday", "M": "Weekday", "S": "Saturday", "U": "Sunday"}
DIRECTIONS = {"0": "Out", "1": "Back"}
TRIP_COLUMNS = ["trip_id", "route_id", "vehicle_id", "service_key", "direction"]


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "stop_pages"))


def spread(pages: DataFrame) -> DataFrame:
    """Pages are few, large rows whose parsing is CPU-bound. When the scan
    yields fewer partitions than the cluster can run at once (a file with a
    single row group is one task), spread the pages round-robin first."""
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < parallelism:
        return pages.repartition(parallelism)
    return pages


def with_banner(pages: DataFrame, *keep: str) -> DataFrame:
    """Pages as visible text with their banner service date (NULL when the
    banner is missing). Pages are not filtered here: a filter on a computed
    column is pushed below its projection and would clean each page twice, so
    callers drop banner-less pages inside the arrays they explode."""
    cleaned = pages.select("page_id", *keep, html.visible("html").alias("_page"))
    date = F.try_to_date(F.regexp_extract(F.col("_page"), BANNER, 1), "yyyy-MM-dd")
    return cleaned.withColumn("service_date", date)


def _is_table(token: Column) -> Column:
    return F.lower(F.substring(token, 1, 6)) == "<table"


def kept_rows(table: Column, names: Column, keep) -> Column:
    """``ARRAY<STRUCT<row_no, cells>>`` of the table's rows after the first,
    1-based ``row_no`` over all rows, filtered by ``keep(cells, names)``
    inside the array so no row is exploded only to be dropped."""
    rows = F.transform(html.table_rows(table), lambda r, i: F.struct(
        (i + 1).cast("int").alias("row_no"), html.row_cells(r).alias("cells")))
    return F.filter(rows, lambda x: (x["row_no"] > 1) & keep(x["cells"], names))


def section_rows(pages: DataFrame) -> DataFrame:
    """One row per kept table row of each matching section, with the table's
    header names, the ``places`` of ``SECTION_CELLS`` among them, and the row's
    cells (all of them). Headers are looked up once per table, not per row."""
    dated = with_banner(pages, "fetched_at")
    tokens = F.regexp_extract_all(F.col("_page"), F.lit(r"(?is)(<h2\b[^>]*>.*?</h2\s*>|<table\b.*?</table\s*>)"), 1)
    dated = dated.select("page_id", "fetched_at", "service_date", tokens.alias("_tok"))
    dated = dated.withColumn("_kind", F.transform("_tok", _is_table))

    # Pair each heading with the first table after it. Only the small array of
    # token kinds is sliced, never the (large) table texts themselves.
    def pair(tok: Column, i: Column) -> Column:
        kinds = F.col("_kind")
        later = F.array_position(F.slice(kinds, i + 2, F.greatest(F.size(kinds), F.lit(1))), True)
        heading = F.when(~_is_table(tok), F.regexp_extract(html.cell_text(tok), SECTION_HEADING, 1))
        return F.struct(heading.alias("trip"),
                        F.when(later > 0, F.get(F.col("_tok"), (i + later).cast("int"))).alias("table"))

    sections = F.filter(F.transform(F.col("_tok"), pair),
                        lambda s: s["trip"].isNotNull() & (s["trip"] != "") & s["table"].isNotNull())
    per_section = dated.select("page_id", "fetched_at", "service_date",
                               F.posexplode(F.when(F.col("service_date").isNotNull(), sections)).alias("_s", "_sec"))
    per_section = per_section.select(
        "page_id", "fetched_at", "service_date", (F.col("_s") + 1).cast("int").alias("section"),
        F.col("_sec.trip").try_cast("bigint").alias("trip_number"), F.col("_sec.table").alias("_table"),
        html.header_names(F.col("_sec.table")).alias("names"))
    placed = per_section.withColumn("places", html.header_places(F.col("names"), SECTION_CELLS))
    rows = placed.select(
        "page_id", "fetched_at", "service_date", "section", "trip_number", "names", "places",
        F.explode(kept_rows(F.col("_table"), F.col("names"), lambda c, n: F.size(c) == F.size(n))).alias("_row"))
    return rows.select("page_id", "fetched_at", "service_date", "section", "trip_number", "names", "places",
                       "_row.row_no", "_row.cells")


def section_table(rows: DataFrame) -> DataFrame:
    named = [html.named_cell(F.col("places"), F.col("cells"), c).alias(c) for c in SECTION_CELLS]
    return rows.select("page_id", "trip_number", "service_date", "section", "row_no", *named)


def positional_rows(pages: DataFrame) -> DataFrame:
    """Typed stop events by cell position (see module docstring)."""
    return dated_events(pages).drop("service_date")


def dated_events(pages: DataFrame) -> DataFrame:
    """``positional_rows`` with the ``service_date`` of their page."""
    dated = with_banner(pages)
    heads = html.elements(F.col("_page"), "h2")
    tables = F.regexp_extract_all(F.col("_page"), F.lit(r"(?is)<table\b.*?</table\s*>"), 0)
    n = F.least(F.size(heads), F.size(tables))
    pairs = F.arrays_zip(F.slice(heads, 1, F.greatest(n, F.lit(1))), F.slice(tables, 1, F.greatest(n, F.lit(1))))
    numbered = F.transform(pairs, lambda p, i: F.struct(
        (i + 1).cast("int").alias("section"),
        F.regexp_extract(html.cell_text(p.getField("0")), POSITIONAL_HEADING, 1).alias("trip"),
        p.getField("1").alias("table")))
    matching = F.filter(numbered, lambda p: p["trip"] != "")
    per_pair = dated.select("page_id", "service_date", F.explode(
        F.when(F.col("service_date").isNotNull() & (n > 0), matching)).alias("_p"))
    rows = per_pair.select(
        "page_id", "service_date", F.col("_p.section").alias("section"),
        F.col("_p.trip").try_cast("bigint").alias("trip_id"),
        F.explode(kept_rows(F.col("_p.table"), F.lit(None),
                            lambda c, _: F.size(c) >= MIN_POSITIONAL_CELLS)).alias("_row"))
    cell = {k: F.get(F.col("_row.cells"), i) for k, i in POSITIONS.items()}
    typed = rows.select(
        "page_id", "section", F.col("_row.row_no").alias("row_no"), "trip_id", "service_date",
        strict_int(cell["vehicle_number"]).alias("vehicle_number"),
        strict_int(cell["arrive"]).alias("_arrive"),
        cell["location_id"].alias("location_id"),
        strict_int(cell["ons"]).alias("ons"),
        strict_int(cell["offs"]).alias("offs"))
    typed = typed.dropna(subset=["vehicle_number", "_arrive", "ons", "offs"])
    tstamp = F.timestamp_add("SECOND", F.col("_arrive"), F.col("service_date").cast("timestamp_ntz"))
    return typed.select("page_id", "section", "row_no", "trip_id", "vehicle_number", tstamp.alias("tstamp"),
                        "location_id", "ons", "offs", "service_date")


# Trip loader checks ----------------------------------------------------------------------------

def trip_rules() -> list[tuple[str, Column]]:
    return [
        ("blank", has_text("route_number") & has_text("vehicle_number") & has_text("service_key")
         & has_text("direction")),
        ("service_key", F.col("service_key").isin(*SERVICE_KEYS)),
        ("direction", F.col("direction").isin(*DIRECTIONS)),
        ("number", strict_int("route_number").isNotNull() & strict_int("vehicle_number").isNotNull()),
    ]


def checked_sections(pages: DataFrame) -> DataFrame:
    """Section rows with the named cells and ``reason``, the first trip-loader
    check they fail (NULL when they pass)."""
    rows = section_rows(pages)
    named = [html.named_cell(F.col("places"), F.col("cells"), c).alias(c) for c in SECTION_CELLS]
    return (rows.select("page_id", "fetched_at", "trip_number", "section", "row_no", *named)
            .withColumn("reason", first_failure(trip_rules())))


def pages_to_trips(pages: DataFrame) -> DataFrame:
    """One decoded trip row per trip number; when records disagree the first
    by (fetched_at, page_id, section, row_no) wins."""
    ok = checked_sections(pages).filter(F.col("reason").isNull())
    decoded = ok.select(
        F.col("trip_number").alias("trip_id"),
        strict_int("route_number").alias("route_id"),
        strict_int("vehicle_number").alias("vehicle_id"),
        decode("service_key", SERVICE_KEYS).alias("service_key"),
        decode("direction", DIRECTIONS).alias("direction"),
        "fetched_at", "page_id", "section", "row_no")
    best = F.min_by(F.struct(*TRIP_COLUMNS[1:]), F.struct("fetched_at", "page_id", "section", "row_no"))
    return decoded.groupBy("trip_id").agg(best.alias("_t")).select("trip_id", "_t.*")


# Jobs of (spark, root) ---------------------------------------------------------------------------

def stop_section_tables(spark: SparkSession, root: str) -> DataFrame:
    return section_table(section_rows(read_pages(spark, root)))


def stop_record_rejects(spark: SparkSession, root: str) -> DataFrame:
    checked = checked_sections(read_pages(spark, root))
    return checked.filter(F.col("reason").isNotNull()).select("page_id", "section", "row_no", "reason")


def stop_pages_to_trips(spark: SparkSession, root: str) -> DataFrame:
    return pages_to_trips(read_pages(spark, root))


def trip_insert_if_absent(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Insert unseen trips into the trip table (seeded with the registry);
    returns the inserted rows, none on a rerun."""
    target = target or run_folder(spark, "trip_insert_if_absent")
    trip_table = f"{target}/trip"
    create_keyed_table(read_table(spark, root, "trip_registry").select(*TRIP_COLUMNS), trip_table, ["trip_id"])
    inserted = insert_if_absent(stop_pages_to_trips(spark, root), trip_table, ["trip_id"],
                                f"{target}/_inserted")
    log.info("trips inserted: %d", inserted.count())
    return inserted


def stop_positional_tables(spark: SparkSession, root: str) -> DataFrame:
    return positional_rows(read_pages(spark, root))


def publish_stop_events(pages: DataFrame, topic: str) -> DataFrame:
    """Publish one JSON message per kept section row: header names to cell
    texts (later duplicates win), plus trip_number and service_date. Returns
    the messages with the rows they came from."""
    rows = section_rows(pages)
    names = F.array_except(F.col("names"), F.array(F.lit("trip_number"), F.lit("service_date")))
    cells = F.transform(names, lambda n: F.get(
        F.col("cells"), (F.size(F.col("names")) - F.array_position(F.reverse(F.col("names")), n)).cast("int")))
    body = F.map_concat(F.map_from_arrays(names, cells),
                        F.create_map(F.lit("trip_number"), F.col("trip_number").cast("string"),
                                     F.lit("service_date"), F.date_format("service_date", "yyyy-MM-dd")))
    text = F.to_json(body)
    # trip_number is a JSON number: rewrite its quoted value.
    text = F.regexp_replace(text, r'"trip_number":"(-?\d+)"', r'"trip_number":$1')
    keyed = rows.select(F.struct("page_id", "section", "row_no").alias("_k"), text.alias("_m"))
    sent = messages.publish(keyed, F.to_json(F.col("_k")), F.col("_m"), topic)
    log.info("messages published to %s", sent)
    back = pages.sparkSession.read.schema("key STRING, value STRING").parquet(sent)
    k = F.from_json("key", "page_id BIGINT, section INT, row_no INT")
    return back.select(k["page_id"].alias("page_id"), k["section"].alias("section"), k["row_no"].alias("row_no"),
                       F.col("value").alias("message"))


def page_requests(vehicle_keys: DataFrame, days: DataFrame) -> DataFrame:
    """One (vehicle_key, fetch_date) request per distinct key and day. The
    days are calendar dates, so their list is short."""
    dates = [r[0] for r in days.distinct().collect() if r[0] is not None]
    listed = F.array(*map(F.lit, sorted(dates))).cast("array<date>")
    return vehicle_keys.where("vehicle_key IS NOT NULL").distinct().select("vehicle_key", F.explode(listed).alias("fetch_date"))


def load_fetched_pages(answers: DataFrame, target: str) -> DataFrame:
    """Publish the stop events of fetched pages to ``<target>/topic`` and log
    failed requests to ``<target>/errors``; returns pages and events per request.

    ``answers`` holds vehicle_key, fetch_date, status, error and, one row per
    page received, page_id, fetched_at and html (all NULL where none came).
    """
    request = ["vehicle_key", "fetch_date"]
    answers = materialize(answers)
    failed = answers.where("status IS NULL OR status <> 200").select(*request, "status", F.col("error").alias("reason"))
    dated_archive(failed, f"{target}/errors", "fetch_date")
    received = answers.where("status = 200 AND page_id IS NOT NULL")
    published = publish_stop_events(spread(received), f"{target}/topic").groupBy("page_id").agg(
        F.count("*").alias("_events"))
    events = published.join(received.select("page_id", *request).distinct(), "page_id").groupBy(*request).agg(
        F.sum("_events").alias("events"))
    log.info("failed requests: %d", failed.count())
    return answers.groupBy(*request).agg(F.max("status").alias("status"), F.count("page_id").alias("pages")).join(
        events, request, "left").select(*request, "status", "pages", F.coalesce("events", F.lit(0)).alias("events"))


def stop_events_publish(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    topic = topic or f"{run_folder(spark, 'stop_events_publish')}/topic"
    return publish_stop_events(read_pages(spark, root), topic)


def _boarding_measures() -> list[Column]:
    return [F.count("*").alias("events"), F.count_if(F.col("ons") >= 1).alias("boardings")]


def boarding_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of events with a boarding per vehicle, plus an overall row
    (vehicle_number NULL) from the same rollup aggregation."""
    events = stop_positional_tables(spark, root)
    out = events.rollup("vehicle_number").agg(*_boarding_measures())
    return out.withColumn("share", F.col("boardings") / F.col("events"))


def stop_vehicle_profile(spark: SparkSession, root: str) -> DataFrame:
    events = stop_positional_tables(spark, root)
    return events.rollup("vehicle_number").agg(
        F.count("*").alias("events"), F.count_distinct("location_id").alias("stops"),
        F.count_distinct("trip_id").alias("trips"), F.sum("ons").alias("total_ons"),
        F.sum("offs").alias("total_offs"),
        (100.0 * F.count_if(F.col("ons") >= 1) / F.count("*")).alias("pct_boarding"))


def stop_location_profile(spark: SparkSession, root: str) -> DataFrame:
    events = stop_positional_tables(spark, root)
    return events.groupBy("location_id").agg(
        F.count("*").alias("events"), F.count_distinct("vehicle_number").alias("vehicles"),
        (100.0 * F.count_if(F.col("ons") >= 1) / F.count("*")).alias("pct_boarding"))


def stop_events_overview(spark: SparkSession, root: str) -> DataFrame:
    events = stop_positional_tables(spark, root)
    boarded = F.count_if(F.col("ons") >= 1)
    return events.agg(
        F.count("*").alias("events"), F.count_distinct("vehicle_number").alias("vehicles"),
        F.count_distinct("location_id").alias("locations"), F.min("tstamp").alias("first_tstamp"),
        F.max("tstamp").alias("last_tstamp"), boarded.alias("boarding_events"),
        F.coalesce(F.try_divide(100.0 * boarded, F.count("*")), F.lit(0.0)).cast("double").alias("pct_boarding"))


def boarding_bias_binomial(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    events = stop_positional_tables(spark, root)
    return binomial_bias(events, "vehicle_number", F.col("ons") >= 1, alpha)


def offset_bias_ttest(spark: SparkSession, root: str, alpha: float = 0.005) -> DataFrame:
    """Vehicles whose mean schedule offset differs from all other readings."""
    offsets = read_table(spark, root, "stop_offsets")
    out = mean_bias_ttest(offsets, "vehicle_number", "relpos", alpha)
    return out.withColumnRenamed("mean", "mean_relpos")
