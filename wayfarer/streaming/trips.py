"""Streaming trip dimension: stop-event pages in, new trips inserted.

Each non-empty micro-batch archives its raw pages under their UTC fetch date
and batch id, then extracts, checks, decodes and deduplicates the batch's
trips (``wayfarer.plans.stops.pages_to_trips``) and inserts those absent from
the trip table. Insert-if-absent makes a replayed batch a no-op, and a trip
seen again in a later batch keeps its first batch's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.plans.loading import utc_date
from wayfarer.plans.stops import pages_to_trips, spread
from wayfarer.sinks.tables import insert_if_absent, write_table


def load_page_batch(batch: DataFrame, batch_id: int, trip_table: str, target: str) -> None:
    if batch.isEmpty():
        return
    archived = batch.withColumns({"ingest_date": utc_date(F.col("fetched_at")), "batch_id": F.lit(batch_id)})
    write_table(archived, f"{target}/archive", mode="overwrite", fmt="json", partition_by=["ingest_date", "batch_id"])
    insert_if_absent(pages_to_trips(spread(batch)), trip_table, ["trip_id"], f"{target}/_inserted/batch_id={batch_id}")


def start_trip_dimension(pages_stream: DataFrame, trip_table: str, target: str, checkpoint: str, **trigger):
    trigger = trigger or {"availableNow": True}

    def each(batch: DataFrame, batch_id: int) -> None:
        load_page_batch(batch, batch_id, trip_table, target)
    return (pages_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())
