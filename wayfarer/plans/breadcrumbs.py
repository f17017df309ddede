"""Vehicle GPS readings ("breadcrumbs"): cleaning, reports and loading.

The cleaning job turns raw feed messages into fact rows with a derived
timestamp and speed. Its steps and their order matter:

1. Redelivered copies of a message (same ``msg_id``) count once.
2. Row rules: coordinates, odometer and clock present; strict bounds on
   longitude, latitude, clock and odometer; a parsable service date. Rows
   failing here are dropped and are never anyone's predecessor.
3. Each trip's surviving rows are ordered by ``(act_time, msg_id)``; ``dx`` and
   ``dt`` are differences from the previous survivor.
4. ``speed = dx / dt`` rounded half-even to 2 places when ``dt > 0``, else
   NULL; the trip's first survivor takes the second survivor's speed.
5. A row is accepted when ``0 < speed < max_speed`` and it is either the
   trip's first row meeting that or its odometer step is in ``(0, max_step)``.
   Speeds are not recomputed after rejections.

Every refused message gets exactly one reason, the first that applies.

Plan shape: one hash exchange on the trip id and one sort feed a chain of
windows. Redelivered copies share trip, clock and ``msg_id``, so they are
adjacent in the window order and are dropped there with a ``lag``; no
separate deduplication shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.columns import service_timestamp
from wayfarer.operators import sequence as seq
from wayfarer.operators.rules import all_present, first_failure, holds, strictly_between
from wayfarer.operators.relational import BROADCAST_ROWS, null_safe_join
from wayfarer.session import materialize
from wayfarer.sources.tables import read_table

READING_COLUMNS = ["event_no_trip", "event_no_stop", "opd_date", "vehicle_id", "meters", "act_time",
                   "gps_longitude", "gps_latitude", "gps_satellites", "gps_hdop"]

# Outcomes of one cleaning run, in report order: acceptance, then the refusal
# reasons in the order they are tested.
OUTCOMES = ["accepted", "missing", "range", "bad_date", "no_speed", "speed", "step"]

CLEAN_COLUMNS = ["msg_id", "trip_id", "vehicle_id", "tstamp", "latitude", "longitude", "speed"]


def read_breadcrumbs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "breadcrumbs")


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per ``msg_id``. Copies repeat the whole reading (only the
    publish time may differ), so a ``distinct`` over the reading columns is a
    hash aggregation that combines copies map-side."""
    return raw.select("msg_id", *READING_COLUMNS).distinct()


def without_copies(df: DataFrame, w) -> DataFrame:
    """Drop redelivered copies inside a trip window ordered by (..., msg_id):
    a row whose predecessor has the same ``msg_id`` is a copy."""
    copy = F.coalesce(F.lag("msg_id").over(w) == F.col("msg_id"), F.lit(False))
    return df.withColumn("_copy", copy).filter(~F.col("_copy")).drop("_copy")


def row_rules(lon_bounds=(-124.0, -121.0), lat_bounds=(44.0, 47.0)) -> list[tuple[str, Column]]:
    return [
        ("missing", all_present(["gps_longitude", "gps_latitude", "meters", "act_time"])),
        ("range", strictly_between("gps_longitude", *lon_bounds)
         & strictly_between("gps_latitude", *lat_bounds)
         & (F.col("act_time") > 0) & (F.col("meters") > 0)),
        ("bad_date", F.col("tstamp").isNotNull()),
    ]


TRIP = "event_no_trip"
ORDER = ["act_time", "msg_id"]
# A trip with more readings than this is processed in segments. Real trips
# hold at most a few thousand readings; the split exists so that a single
# pathological key can never pin one task.
HOT_TRIP_ROWS = 2_000_000
SEGMENTS = 256


def prepared(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The columns the cleaning needs, with the service timestamp parsed
    before any shuffle (a fixed-width value instead of the date text)."""
    used = ["msg_id", TRIP, "vehicle_id", "meters", "act_time", "gps_longitude", "gps_latitude"]
    return raw.select(*used, *[c for c in keep if c not in used],
                      service_timestamp("opd_date", "act_time").alias("tstamp"))


def score_readings(raw: DataFrame, max_speed: float = 38.0, max_step: int = 1000,
                   lon_bounds=(-124.0, -121.0), lat_bounds=(44.0, 47.0),
                   hot_trip_rows: int | None = HOT_TRIP_ROWS, segments: int = SEGMENTS,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Every distinct message with its derived values and its ``outcome``:
    ``accepted`` or the first refusal reason (see ``OUTCOMES``). ``keep``
    names raw reading columns (such as ``meters``) to carry along.

    A first pass counts readings per trip (one column, combined map-side).
    Without hot trips the whole job is one exchange on the trip id and one
    sort. Hot trips are split into segments and cleaned by
    ``score_segmented``; the two parts are stacked. ``hot_trip_rows=None``
    skips the first pass (for inputs already bounded per trip).
    """
    readings = prepared(raw, keep)
    rules = row_rules(lon_bounds, lat_bounds)
    hot, small = hot_trips(readings, hot_trip_rows) if hot_trip_rows is not None else (None, True)
    if hot is None:
        return finish(score_trips(readings, rules, max_speed, max_step), keep)
    lookup = F.broadcast(hot) if small else hot
    normal = null_safe_join(readings, lookup, [TRIP], "left_anti")
    heavy = null_safe_join(readings, lookup, [TRIP], "left_semi")
    return finish(score_trips(normal, rules, max_speed, max_step), keep).unionByName(
        finish(score_segmented(heavy, rules, max_speed, max_step, segments, small), keep))


def hot_trips(readings: DataFrame, max_rows: int, key: str = TRIP):
    """(trip ids with more than ``max_rows`` readings, whether that set is
    small enough to broadcast), or (None, True) when there is none. Readings
    without a trip count as one trip, whose id is NULL.

    The per-trip counts are one column combined map-side. At most
    ``BROADCAST_ROWS + 1`` ids come back to the driver; a larger set (only
    possible with a tiny ``max_rows``) is checkpointed and joined normally.
    """
    counts = readings.groupBy(key).agg(F.count("*").alias("_n"))
    hot = counts.filter(F.col("_n") > max_rows).select(key)
    ids = [r[0] for r in hot.limit(BROADCAST_ROWS + 1).collect()]
    if not ids:
        return None, True
    if len(ids) <= BROADCAST_ROWS:
        return readings.sparkSession.createDataFrame([(i,) for i in ids], f"{key} BIGINT"), True
    return materialize(hot), False


def with_row_reason(readings: DataFrame, rules) -> DataFrame:
    return readings.withColumn("_row_reason", first_failure(rules))


def score_trips(readings: DataFrame, rules, max_speed: float, max_step: int) -> DataFrame:
    """Cleaning with one window partition per trip."""
    w = seq.ordered(TRIP, ORDER)
    readings = with_row_reason(without_copies(readings, w), rules)
    survives = F.col("_row_reason").isNull()
    prev = seq.previous_where(w, survives, F.struct("act_time", "meters"))
    step = readings.withColumns({
        "_dt": F.when(survives, F.col("act_time") - prev["act_time"]),
        "_dx": F.when(survives, F.col("meters") - prev["meters"]),
        "_rank": F.when(survives, seq.count_through(w, survives)),
    })
    step = step.withColumn("_own_speed", own_speed())
    second = seq.value_at_rank(Window.partitionBy(TRIP), F.col("_rank"), 2, F.col("_own_speed"))
    step = step.withColumn("speed", F.when(F.col("_rank") == 1, second).otherwise(F.col("_own_speed")))
    step = step.withColumn("_ok", survives & speed_ok(max_speed))
    first_ok = F.col("_ok") & (seq.count_before(w, F.col("_ok")) == 0)
    return step.withColumn("outcome", outcome(first_ok, max_speed, max_step))


def score_segmented(heavy: DataFrame, rules, max_speed: float, max_step: int, segments: int,
                    small: bool) -> DataFrame:
    """Cleaning of hot trips, each cut into up to ``segments`` pieces at
    approximate quantiles of ``act_time`` (equal clock values stay together,
    so the order inside a segment is the trip order).

    Windows run per (trip, segment). What crosses a segment boundary comes
    from small summaries joined back: the last survivor and survivor count of
    earlier segments (an aggregation over the rows), the speed of the trip's
    second survivor and the position of its first acceptable reading (one row
    per trip each).
    """
    cuts = [i / segments for i in range(1, segments)]
    bounds = heavy.groupBy(TRIP).agg(F.percentile_approx("act_time", cuts, 10_000).alias("_b"))
    rows = null_safe_join(heavy, F.broadcast(bounds) if small else bounds, [TRIP])
    rows = rows.withColumn("_seg", F.size(F.filter("_b", lambda x: x < F.col("act_time")))).drop("_b")
    rows = with_row_reason(rows, rules)
    survives = F.col("_row_reason").isNull()

    summary = rows.filter(survives).groupBy(TRIP, "_seg").agg(
        F.max_by(F.struct("act_time", "meters"), F.struct("act_time", "msg_id")).alias("_last"),
        F.count_distinct("msg_id").alias("_n"))
    earlier = seq.before(Window.partitionBy(TRIP).orderBy("_seg"))
    summary = summary.select(TRIP, "_seg", F.last("_last", ignorenulls=True).over(earlier).alias("_prev_seg"),
                             F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_surv_before"))

    w = seq.ordered([TRIP, "_seg"], ORDER)
    rows = without_copies(rows, w)
    rows = rows.withColumns({
        "_prev_in": seq.previous_where(w, survives, F.struct("act_time", "meters")),
        "_rank_in": F.when(survives, seq.count_through(w, survives)),
    })
    rows = null_safe_join(rows, summary, [TRIP, "_seg"], "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_seg"))
    step = rows.withColumns({
        "_dt": F.when(survives, F.col("act_time") - prev["act_time"]),
        "_dx": F.when(survives, F.col("meters") - prev["meters"]),
        "_rank": F.coalesce(F.col("_surv_before"), F.lit(0)) + F.col("_rank_in"),
    }).withColumn("_own_speed", own_speed())

    def per_trip(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    second = step.filter(F.col("_rank") == 2).select(TRIP, F.col("_own_speed").alias("_second"))
    step = null_safe_join(step, per_trip(second), [TRIP], "left").withColumn(
        "speed", F.when(F.col("_rank") == 1, F.col("_second")).otherwise(F.col("_own_speed")))
    step = step.withColumn("_ok", survives & speed_ok(max_speed))
    first = step.filter(F.col("_ok")).groupBy(TRIP).agg(F.min(F.struct(*ORDER)).alias("_first_ok"))
    step = null_safe_join(step, per_trip(first), [TRIP], "left")
    first_ok = F.col("_ok") & (F.struct(*ORDER) == F.col("_first_ok"))
    return step.withColumn("outcome", outcome(first_ok, max_speed, max_step))


def own_speed() -> Column:
    """dx / dt rounded half-even to 2 places when dt > 0."""
    return F.when(F.col("_dt") > 0, F.bround(F.try_divide(F.col("_dx"), F.col("_dt")), 2))


def speed_ok(max_speed: float) -> Column:
    return holds((F.col("speed") > 0) & (F.col("speed") < max_speed))


def outcome(first_ok: Column, max_speed: float, max_step: int) -> Column:
    survives = F.col("_row_reason").isNull()
    in_step = holds((F.col("_dx") > 0) & (F.col("_dx") < max_step))
    return (F.when(~survives, F.col("_row_reason"))
             .when(F.col("speed").isNull(), F.lit("no_speed"))
             .when(~speed_ok(max_speed), F.lit("speed"))
             .when(first_ok | in_step, F.lit("accepted"))
             .otherwise(F.lit("step")))


def finish(step: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return step.select(
        "msg_id",
        F.col(TRIP).alias("trip_id"),
        "vehicle_id", "tstamp",
        F.col("gps_latitude").alias("latitude"),
        F.col("gps_longitude").alias("longitude"),
        "speed",
        "outcome",
        *[c for c in keep if c not in (TRIP, "msg_id", "vehicle_id", "tstamp")],
    )


def accepted(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("outcome") == "accepted").select(*CLEAN_COLUMNS)


def refused(scored: DataFrame) -> DataFrame:
    return (scored.filter(F.col("outcome") != "accepted")
            .select("msg_id", "trip_id", F.col("outcome").alias("reason")))


def outcome_counts(scored: DataFrame) -> DataFrame:
    """Seven rows, zero-filled: readings per outcome and their share."""
    counts = scored.agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES],
                        F.count("*").alias("_total"))
    stack = ", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    return counts.selectExpr(f"stack({len(OUTCOMES)}, {stack}) as (outcome, readings)", "_total").select(
        "outcome", "readings", F.try_divide(F.col("readings"), F.col("_total")).cast("double").alias("share"))


def clean_breadcrumbs(raw: DataFrame, **params) -> DataFrame:
    return accepted(score_readings(raw, **params))


# Jobs of (spark, root) ---------------------------------------------------------------------------

def breadcrumb_clean(spark: SparkSession, root: str) -> DataFrame:
    """Accepted fact rows of one cleaning run."""
    return clean_breadcrumbs(read_breadcrumbs(spark, root))


def breadcrumb_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every refused message with the first rule it broke."""
    return refused(score_readings(read_breadcrumbs(spark, root)))


def breadcrumb_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality report: readings per outcome and share of all messages."""
    return outcome_counts(score_readings(read_breadcrumbs(spark, root)))


def trip_speed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per trip: accepted readings and their speed range and mean."""
    clean = breadcrumb_clean(spark, root)
    return clean.groupBy("trip_id").agg(
        F.count("*").alias("readings"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        F.avg("speed").alias("avg_speed"),
    )


def trip_first_readings(spark: SparkSession, root: str) -> DataFrame:
    """First accepted reading of each trip by (tstamp, msg_id)."""
    clean = breadcrumb_clean(spark, root)
    first = seq.first_per_key(clean, "trip_id", ["tstamp", "msg_id"])
    return first.select("trip_id", "msg_id", "vehicle_id", "tstamp", "latitude", "longitude", "speed")


def slowest_reading(spark: SparkSession, root: str) -> DataFrame:
    """The accepted reading with the lowest speed (ties: smallest msg_id).

    A global ``min_by`` is a partial aggregation: each task keeps one
    candidate, so no sort of the whole table is needed.
    """
    clean = breadcrumb_clean(spark, root)
    best = clean.agg(F.min_by(F.struct(*CLEAN_COLUMNS), F.struct("speed", "msg_id")).alias("r"))
    return best.filter(F.col("r").isNotNull()).select("r.*")


def zero_filled_order() -> list[Column]:
    """File order of the zero-filled variant: clock with NULLs last, then msg_id."""
    return [F.col("act_time").asc_nulls_last(), F.col("msg_id")]


def zero_filled_speeds(readings: DataFrame, hot_trip_rows: int | None = HOT_TRIP_ROWS,
                       segments: int = SEGMENTS, keep: Sequence[str] = ()) -> DataFrame:
    """Per-reading speed in file order without validation (see
    ``operators.sequence.speed_zero_filled``), with hot trips split into
    segments as in the cleaning job. ``keep`` names reading columns carried
    through to the output."""
    readings = readings.select("msg_id", TRIP, "meters", "act_time", *keep)
    hot, small = hot_trips(readings, hot_trip_rows) if hot_trip_rows is not None else (None, True)
    if hot is None:
        return zero_filled_trips(readings, keep)
    lookup = F.broadcast(hot) if small else hot
    return zero_filled_trips(null_safe_join(readings, lookup, [TRIP], "left_anti"), keep).unionByName(
        zero_filled_segmented(null_safe_join(readings, lookup, [TRIP], "left_semi"), segments, small, keep))


def zero_filled_trips(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    readings = without_copies(readings, seq.ordered(TRIP, zero_filled_order()))
    out = seq.speed_zero_filled(readings, TRIP, zero_filled_order(), "act_time", "meters")
    return out.select("msg_id", F.col(TRIP).alias("trip_id"), "speed", *keep)


def zero_filled_segmented(heavy: DataFrame, segments: int, small: bool,
                          keep: Sequence[str] = ()) -> DataFrame:
    """Zero-filled speeds of hot trips cut into act_time segments (readings
    without a clock sort last, so they form the final segment). The previous
    row across a boundary and the trip's second row come from summaries."""
    cuts = [i / segments for i in range(1, segments)]
    bounds = heavy.groupBy(TRIP).agg(F.percentile_approx("act_time", cuts, 10_000).alias("_b"))
    rows = null_safe_join(heavy, F.broadcast(bounds) if small else bounds, [TRIP])
    seg = F.when(F.col("act_time").isNull(), F.lit(segments)).otherwise(
        F.size(F.filter("_b", lambda x: x < F.col("act_time"))))
    rows = rows.withColumn("_seg", seg).drop("_b")

    summary = rows.groupBy(TRIP, "_seg").agg(
        F.max_by(F.struct("act_time", "meters"),
                 F.struct(F.col("act_time").isNull(), "act_time", "msg_id")).alias("_last"),
        F.count_distinct("msg_id").alias("_n"))
    earlier = seq.before(Window.partitionBy(TRIP).orderBy("_seg"))
    summary = summary.select(TRIP, "_seg", F.last("_last", ignorenulls=True).over(earlier).alias("_prev_seg"),
                             F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))

    w = seq.ordered([TRIP, "_seg"], zero_filled_order())
    rows = without_copies(rows, w).withColumns({
        "_prev_in": F.lag(F.struct("act_time", "meters")).over(w),
        "_rank_in": F.row_number().over(w),
    })
    rows = null_safe_join(rows, summary, [TRIP, "_seg"], "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_seg"))
    dt = F.col("act_time") - prev["act_time"]
    dx = F.col("meters") - prev["meters"]
    step = rows.withColumns({
        "_raw": F.coalesce(F.when(dt > 0, F.try_divide(dx, dt)).otherwise(F.lit(0.0)), F.lit(0.0)),
        "_rank": F.coalesce(F.col("_before"), F.lit(0)) + F.col("_rank_in"),
    })
    second = step.filter(F.col("_rank") == 2).select(TRIP, F.col("_raw").alias("_second"))
    step = null_safe_join(step, F.broadcast(second) if small else second, [TRIP], "left")
    speed = F.when(F.col("_rank") == 1, F.coalesce(F.col("_second"), F.lit(0.0))).otherwise(F.col("_raw"))
    return step.select("msg_id", F.col(TRIP).alias("trip_id"), speed.alias("speed"), *keep)


def speed_zero_filled_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-reading speed in file order without validation (zero-filled variant)."""
    return zero_filled_speeds(read_breadcrumbs(spark, root))


def vehicle_speed_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle: the zero-filled speed variant over every distinct reading
    next to the validated speeds of its accepted readings, to show how much
    the validation changes each vehicle's speed profile.

    Both inputs are tagged and stacked so one aggregation (partial on the map
    side, so a vehicle holding a large share of rows is combined before the
    shuffle) produces every column.
    """
    raw = read_breadcrumbs(spark, root)
    filled = zero_filled_speeds(raw, keep=["vehicle_id"]).select(
        "vehicle_id", "speed", F.lit(True).alias("_filled"))
    validated = breadcrumb_clean(spark, root).select("vehicle_id", "speed", F.lit(False).alias("_filled"))
    both = filled.unionByName(validated)

    def of(filled_side: bool, value: Column) -> Column:
        return F.when(F.col("_filled") == F.lit(filled_side), value)
    return both.groupBy("vehicle_id").agg(
        F.count(of(True, F.lit(1))).alias("readings"),
        F.count(of(True, F.when(F.col("speed") == 0, F.lit(1)))).alias("zero_speed_readings"),
        F.avg(of(True, F.col("speed"))).alias("zero_filled_avg_speed"),
        F.max(of(True, F.col("speed"))).alias("zero_filled_max_speed"),
        F.count(of(False, F.lit(1))).alias("accepted_readings"),
        F.avg(of(False, F.col("speed"))).alias("validated_avg_speed"),
        F.max(of(False, F.col("speed"))).alias("validated_max_speed"),
    )


def route_speed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Observed speed per route: accepted readings joined to the trip table.

    The trip table grows with the data, so no broadcast is forced; adaptive
    execution converts the join to a broadcast when the measured size allows.
    """
    clean = breadcrumb_clean(spark, root)
    trips = read_table(spark, root, "trip_registry").select("trip_id", "route_id").filter(
        F.col("route_id").isNotNull())
    joined = clean.join(trips, "trip_id", "inner")
    return joined.groupBy("route_id").agg(
        F.count_distinct("trip_id").alias("trips"),
        F.count("*").alias("readings"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
    )


def speed_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of speed per vehicle.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches map-side, so the busiest vehicle costs no more memory than any
    other. Rank error is at most ``n / accuracy``.
    """
    clean = breadcrumb_clean(spark, root)
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return clean.groupBy("vehicle_id").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "vehicle_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def orphan_readings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted readings whose trip is not registered, kept for a later retry."""
    clean = breadcrumb_clean(spark, root)
    trips = read_table(spark, root, "trip_registry").select("trip_id")
    return clean.join(trips, "trip_id", "left_anti").select(*CLEAN_COLUMNS)


GAP_ORDER = ["act_time", "msg_id"]


def trip_gaps(rows: DataFrame, hot_trip_rows: int | None = HOT_TRIP_ROWS, segments: int = SEGMENTS,
              counted: DataFrame | None = None) -> DataFrame:
    """(trip_id, vehicle_id, readings, max_gap_s, max_jump_m) per trip of
    ``rows`` (trip_id, msg_id, vehicle_id, act_time, meters): the vehicle of
    the trip's first row and the largest clock and odometer differences
    between consecutive rows in ``(act_time, msg_id)`` order. A one-row trip
    has NULL differences.

    One window per trip feeds an aggregation on the same key, so the plan has
    a single exchange. Trips with more than ``hot_trip_rows`` rows are cut
    into act_time segments (see ``trip_gaps_segmented``). ``counted`` may name
    a cheaper table with at least these rows' trip ids to find such trips in.
    """
    counted = rows if counted is None else counted
    hot, small = hot_trips(counted, hot_trip_rows, "trip_id") if hot_trip_rows is not None else (None, True)
    if hot is None:
        return trip_gaps_plain(rows)
    lookup = F.broadcast(hot) if small else hot
    return trip_gaps_plain(null_safe_join(rows, lookup, ["trip_id"], "left_anti")).unionByName(
        trip_gaps_segmented(null_safe_join(rows, lookup, ["trip_id"], "left_semi"), segments, small))


def _steps(rows: DataFrame, w) -> DataFrame:
    return rows.withColumns({"_dt": F.col("act_time") - F.lag("act_time").over(w),
                             "_dx": F.col("meters") - F.lag("meters").over(w)})


def trip_gaps_plain(rows: DataFrame) -> DataFrame:
    steps = _steps(rows, seq.ordered("trip_id", GAP_ORDER))
    return steps.groupBy("trip_id").agg(
        F.min_by("vehicle_id", F.struct(*GAP_ORDER)).alias("vehicle_id"),
        F.count("*").alias("readings"),
        F.max("_dt").alias("max_gap_s"),
        F.max("_dx").alias("max_jump_m"))


def trip_gaps_segmented(heavy: DataFrame, segments: int, small: bool) -> DataFrame:
    """Gaps of hot trips: differences inside each (trip, segment) window,
    plus the boundary differences between one segment's last row and the
    next segment's first, taken from one summary row per segment."""
    cuts = [i / segments for i in range(1, segments)]
    bounds = heavy.groupBy("trip_id").agg(F.percentile_approx("act_time", cuts, 10_000).alias("_b"))
    rows = null_safe_join(heavy, F.broadcast(bounds) if small else bounds, ["trip_id"])
    rows = rows.withColumn("_seg", F.size(F.filter("_b", lambda x: x < F.col("act_time")))).drop("_b")
    steps = _steps(rows, seq.ordered(["trip_id", "_seg"], GAP_ORDER))
    order = F.struct(*GAP_ORDER)
    pieces = steps.groupBy("trip_id", "_seg").agg(
        F.min_by(F.struct("act_time", "meters", "vehicle_id"), order).alias("_first"),
        F.max_by(F.struct("act_time", "meters"), order).alias("_last"),
        F.count("*").alias("_n"), F.max("_dt").alias("_dt"), F.max("_dx").alias("_dx"))
    prev = F.lag("_last").over(Window.partitionBy("trip_id").orderBy("_seg"))
    pieces = pieces.withColumns({"_bdt": F.col("_first.act_time") - prev["act_time"],
                                 "_bdx": F.col("_first.meters") - prev["meters"]})
    return pieces.groupBy("trip_id").agg(
        F.min_by(F.col("_first.vehicle_id"), F.col("_seg")).alias("vehicle_id"),
        F.sum("_n").alias("readings"),
        F.greatest(F.max("_dt"), F.max("_bdt")).alias("max_gap_s"),
        F.greatest(F.max("_dx"), F.max("_bdx")).alias("max_jump_m"))


def trip_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per trip, the largest clock gap (seconds) and odometer jump (meters)
    between consecutive accepted readings: the figures to look at when
    tuning the cleaning job's step and speed limits."""
    raw = read_breadcrumbs(spark, root)
    scored = score_readings(raw, keep=("act_time", "meters"))
    rows = scored.filter(F.col("outcome") == "accepted").select("trip_id", "msg_id", "vehicle_id",
                                                               "act_time", "meters")
    return trip_gaps(rows, counted=raw.select(F.col(TRIP).alias("trip_id")))


# Checking SQL (DuckDB dialect) stating what the cleaning run computes: every
# distinct message with its derived values and outcome. Tests compare the jobs
# with it over the same tables.
SCORED_READINGS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (msg_id) msg_id, event_no_trip, vehicle_id, opd_date, meters, act_time,
         gps_longitude, gps_latitude
  FROM breadcrumbs ORDER BY msg_id
), r AS (
  SELECT *,
    CASE WHEN gps_longitude IS NULL OR gps_latitude IS NULL OR meters IS NULL OR act_time IS NULL THEN 'missing'
         WHEN NOT (gps_longitude > -124 AND gps_longitude < -121 AND gps_latitude > 44 AND gps_latitude < 47
                   AND act_time > 0 AND meters > 0) THEN 'range'
         WHEN try_strptime(opd_date, '%d%b%Y:%H:%M:%S') IS NULL THEN 'bad_date' END AS row_reason,
    CAST(try_strptime(opd_date, '%d%b%Y:%H:%M:%S') AS TIMESTAMP) + act_time * INTERVAL 1 SECOND AS tstamp
  FROM d
), s AS (
  SELECT *, row_number() OVER w AS rk,
         meters - lag(meters) OVER w AS dx, act_time - lag(act_time) OVER w AS dt
  FROM r WHERE row_reason IS NULL
  WINDOW w AS (PARTITION BY event_no_trip ORDER BY act_time, msg_id)
), sp AS (
  SELECT *, CASE WHEN dt > 0 THEN round_even(100.0::DOUBLE * dx / dt, 0) / 100 END AS own FROM s
), sp2 AS (
  SELECT *, CASE WHEN rk = 1 THEN max(CASE WHEN rk = 2 THEN own END) OVER (PARTITION BY event_no_trip)
                 ELSE own END AS speed
  FROM sp
), ok AS (
  SELECT *, coalesce(speed > 0 AND speed < 38, false) AS ok FROM sp2
), fin AS (
  SELECT *, coalesce(sum(ok::INT) OVER (PARTITION BY event_no_trip ORDER BY act_time, msg_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ok_before
  FROM ok
)
SELECT msg_id, event_no_trip AS trip_id, vehicle_id, tstamp, gps_latitude AS latitude,
       gps_longitude AS longitude, speed,
       CASE WHEN speed IS NULL THEN 'no_speed' WHEN NOT ok THEN 'speed'
            WHEN ok_before = 0 OR (dx > 0 AND dx < 1000) THEN 'accepted' ELSE 'step' END AS outcome,
       act_time, meters
FROM fin
UNION ALL
SELECT msg_id, event_no_trip, vehicle_id, tstamp, gps_latitude, gps_longitude, NULL, row_reason, act_time, meters
FROM r WHERE row_reason IS NOT NULL
"""

ACCEPTED_READINGS_SQL = f"""
SELECT msg_id, trip_id, vehicle_id, tstamp, latitude, longitude, speed
FROM ({SCORED_READINGS_SQL}) WHERE outcome = 'accepted'
"""

REFUSED_READINGS_SQL = f"""
SELECT msg_id, trip_id, outcome AS reason FROM ({SCORED_READINGS_SQL}) WHERE outcome <> 'accepted'
"""

OUTCOME_COUNTS_SQL = f"""
WITH s AS ({SCORED_READINGS_SQL}),
o(outcome) AS (VALUES {", ".join(f"('{o}')" for o in OUTCOMES)})
SELECT o.outcome, count(s.msg_id) AS readings, count(s.msg_id) / (SELECT count(*) FROM s) AS share
FROM o LEFT JOIN s ON s.outcome = o.outcome GROUP BY o.outcome
"""

TRIP_SPEED_SUMMARY_SQL = f"""
SELECT trip_id, count(*) AS readings, min(speed) AS min_speed, max(speed) AS max_speed, avg(speed) AS avg_speed
FROM ({ACCEPTED_READINGS_SQL}) GROUP BY trip_id
"""

TRIP_FIRST_READINGS_SQL = f"""
SELECT trip_id, msg_id, vehicle_id, tstamp, latitude, longitude, speed FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY tstamp, msg_id) AS rn
  FROM ({ACCEPTED_READINGS_SQL})) WHERE rn = 1
"""

SLOWEST_READING_SQL = f"""
SELECT msg_id, trip_id, vehicle_id, tstamp, latitude, longitude, speed
FROM ({ACCEPTED_READINGS_SQL}) ORDER BY speed, msg_id LIMIT 1
"""

ZERO_FILLED_SPEED_SQL = """
WITH d AS (SELECT DISTINCT ON (msg_id) msg_id, event_no_trip, meters, act_time FROM breadcrumbs ORDER BY msg_id),
s AS (
  SELECT *, row_number() OVER w AS rn,
         CASE WHEN act_time - lag(act_time) OVER w > 0
              THEN coalesce((meters - lag(meters) OVER w) / (act_time - lag(act_time) OVER w), 0)
              ELSE 0 END AS raw
  FROM d WINDOW w AS (PARTITION BY event_no_trip ORDER BY act_time ASC NULLS LAST, msg_id)
)
SELECT msg_id, event_no_trip AS trip_id,
       CASE WHEN rn = 1 THEN coalesce(max(CASE WHEN rn = 2 THEN raw END) OVER (PARTITION BY event_no_trip), 0)
            ELSE raw END AS speed
FROM s
"""

VEHICLE_SPEED_COMPARISON_SQL = f"""
WITH v AS (SELECT DISTINCT msg_id, vehicle_id FROM breadcrumbs),
filled AS (
  SELECT v.vehicle_id, count(*) AS readings, count(*) FILTER (WHERE z.speed = 0) AS zero_speed_readings,
         avg(z.speed) AS zero_filled_avg_speed, max(z.speed) AS zero_filled_max_speed
  FROM ({ZERO_FILLED_SPEED_SQL}) z JOIN v USING (msg_id) GROUP BY v.vehicle_id
),
validated AS (
  SELECT vehicle_id, count(*) AS accepted_readings, avg(speed) AS validated_avg_speed,
         max(speed) AS validated_max_speed
  FROM ({ACCEPTED_READINGS_SQL}) c GROUP BY vehicle_id
)
SELECT f.vehicle_id, f.readings, f.zero_speed_readings, f.zero_filled_avg_speed, f.zero_filled_max_speed,
       coalesce(a.accepted_readings, 0) AS accepted_readings, a.validated_avg_speed, a.validated_max_speed
FROM filled f LEFT JOIN validated a ON f.vehicle_id IS NOT DISTINCT FROM a.vehicle_id
"""

ROUTE_SPEED_SUMMARY_SQL = f"""
SELECT t.route_id, count(DISTINCT c.trip_id) AS trips, count(*) AS readings, avg(c.speed) AS avg_speed,
       max(c.speed) AS max_speed
FROM ({ACCEPTED_READINGS_SQL}) c JOIN trip_registry t ON c.trip_id = t.trip_id
WHERE t.route_id IS NOT NULL GROUP BY t.route_id
"""

ORPHAN_READINGS_SQL = f"""
SELECT * FROM ({ACCEPTED_READINGS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM trip_registry t WHERE t.trip_id = c.trip_id)
"""

FACT_ROWS_SQL = f"""
SELECT msg_id, tstamp, latitude, longitude, speed, trip_id FROM ({ACCEPTED_READINGS_SQL}) c
WHERE EXISTS (SELECT 1 FROM trip_registry t WHERE t.trip_id = c.trip_id)
"""

TRIP_GAP_REPORT_SQL = f"""
WITH a AS (SELECT * FROM ({SCORED_READINGS_SQL}) WHERE outcome = 'accepted'),
s AS (
  SELECT trip_id, act_time - lag(act_time) OVER w AS dt, meters - lag(meters) OVER w AS dx,
         first_value(vehicle_id) OVER w AS first_vehicle
  FROM a WINDOW w AS (PARTITION BY trip_id ORDER BY act_time, msg_id)
)
SELECT trip_id, min(first_vehicle) AS vehicle_id, count(*) AS readings, max(dt) AS max_gap_s,
       max(dx) AS max_jump_m
FROM s GROUP BY trip_id
"""
