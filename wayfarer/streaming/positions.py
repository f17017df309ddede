"""Latest known position of every vehicle, kept up to date from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.rules import first_failure
from wayfarer.plans import breadcrumbs as bc


def last_positions(readings: DataFrame) -> DataFrame:
    """Per vehicle, the newest reading that passes the row rules (the greatest
    msg_id among equal times). Speed is not judged: a standing bus has a place too."""
    valid = bc.prepared(readings).where(first_failure(bc.row_rules()).isNull() & F.col("vehicle_id").isNotNull())
    place = F.struct("msg_id", F.col(bc.TRIP).alias("trip_id"), "tstamp", F.col("gps_latitude").alias("latitude"),
                     F.col("gps_longitude").alias("longitude"))
    return valid.groupBy("vehicle_id").agg(F.max_by(place, F.struct("tstamp", "msg_id")).alias("_p")).select(
        "vehicle_id", "_p.*")


def start_positions(readings: DataFrame, target: str, checkpoint: str, **trigger):
    """Rewrite the position table at ``target`` after every micro-batch.

    The state holds one row per vehicle and lives in the checkpoint, so late
    readings, copies and restarts never bring an older position back.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)
    return (last_positions(readings).writeStream.outputMode("complete").foreachBatch(each)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
