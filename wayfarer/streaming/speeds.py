"""Speeds of readings as they arrive, from a bounded memory of each trip.

A trip's readings stay in keyed state, in order, for as long as more of the
trip can arrive. A reading gets its speed from the one before it, the first
of a trip from the second: it waits in the state until that one has come. A
late reading takes its place in the order and changes the speed of the one
after it, which is then reported again.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wayfarer.operators.rules import first_failure
from wayfarer.plans import breadcrumbs as bc
from wayfarer.session import ship_package
from wayfarer.sinks.tables import replace_partition

BATCH = "batch_id"
LATENESS = "3 days"
SPEEDS = f"msg_id BIGINT, {bc.TRIP} BIGINT, speed DOUBLE"
HELD = "msg_id ARRAY<BIGINT>, act_time ARRAY<BIGINT>, meters ARRAY<BIGINT>"


def speeds(readings: list[tuple[int, int, int]]) -> dict[int, float | None]:
    """Speed by msg_id of (act_time, msg_id, meters) in order, rounded half-even to two places."""
    found: list[float | None] = []
    for (t0, _, m0), (t1, _, m1) in zip(readings, readings[1:]):
        exact = Decimal((m1 - m0) / (t1 - t0)) if t1 > t0 else None
        found.append(None if exact is None else float(Decimal(repr(float(exact))).quantize(Decimal("0.01"), ROUND_HALF_EVEN)))
    return dict(zip((r[1] for r in readings), [*found[:1], *found])) if found else {}


def hold_trip(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add readings to a trip and report every speed that is new or has changed.

    When no more of the trip can arrive, its readings leave the state.
    """
    if state.hasTimedOut:
        state.remove()
        return
    held = sorted(zip(*(state.get[i] for i in (1, 0, 2)))) if state.exists else []
    before, last = speeds(held), 0
    readings = set(held)
    for batch in batches:
        readings.update(zip(batch["act_time"].tolist(), batch["msg_id"].tolist(), batch["meters"].tolist()))
        last = max(last, int(batch["publish_ts"].max().timestamp() * 1000))
    times, ids, meters = map(list, zip(*sorted(readings)))
    state.update((ids, times, meters))
    state.setTimeoutTimestamp(max(last, state.getCurrentWatermarkMs()) + 1)
    changed = [(i, key[0], v) for i, v in speeds(sorted(readings)).items() if v is not None and before.get(i) != v]
    yield pd.DataFrame(changed, columns=["msg_id", bc.TRIP, "speed"]).astype({"msg_id": "int64", bc.TRIP: "int64", "speed": "float64"})


def trip_speeds(raw_stream: DataFrame) -> DataFrame:
    """New and changed speeds of the readings that pass the row rules and have a trip.

    The watermark trails the newest message by ``LATENESS``; a trip leaves the
    state once it has passed the trip's last message.
    """
    ship_package(raw_stream.sparkSession)
    valid = bc.prepared(raw_stream, ["publish_ts"]).where(first_failure(bc.row_rules()).isNull() & F.col(bc.TRIP).isNotNull())
    return (valid.select("msg_id", bc.TRIP, "act_time", "meters", "publish_ts").withWatermark("publish_ts", LATENESS)
            .groupBy(bc.TRIP).applyInPandasWithState(hold_trip, SPEEDS, HELD, "append", GroupStateTimeout.EventTimeTimeout))


def start_speeds(raw_stream: DataFrame, target: str, checkpoint: str, **trigger):
    """Append every batch's speeds to ``target``; a repeated batch replaces itself."""
    def each(batch: DataFrame, batch_id: int) -> None:
        replace_partition(batch.withColumn(BATCH, F.lit(batch_id)), target, BATCH)
    return (trip_speeds(raw_stream).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def current_speeds(spark: SparkSession, target: str) -> DataFrame:
    """The last reported speed of each reading, and how often it was reported."""
    return spark.read.parquet(target).groupBy("msg_id", F.col(bc.TRIP).alias("trip_id")).agg(
        F.max_by("speed", BATCH).alias("speed"), F.max(BATCH).alias(BATCH), F.count("*").alias("reports"))
