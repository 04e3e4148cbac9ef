"""Alerts for trips that run very late, kept current while updates stream in.

Of a trip run's severe updates, the earliest makes its alert.  The earliest of
two alerts is the same whichever came first and however often each came, so a
batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlens.functions.timeconv import NETWORK_TZ, delay_minutes
from transitlens.sources.storage import TableStore

TABLE = "severe_delay_alerts"
ALERTS = "start_date date, trip_id string, raised_at timestamp, delay_minutes long, stop_sequence long"


def first_alerts(severe: DataFrame) -> DataFrame:
    """One alert for each trip run: its earliest severe update, there the greatest delay, there the first stop."""
    first = F.min(F.struct("raised_at", (-F.col("delay_minutes")).alias("early"), "stop_sequence")).alias("first")
    return severe.groupBy("start_date", "trip_id").agg(first).select(
        "start_date", "trip_id", "first.raised_at", (-F.col("first.early")).alias("delay_minutes"), "first.stop_sequence")


def severe_updates(log: DataFrame, arrivals_due: DataFrame, minutes: int, tz: str = NETWORK_TZ) -> DataFrame:
    """Updates of the typed ``log`` that report a trip ``minutes`` or more late at a stop."""
    late = delay_minutes(F.col("start_date"), F.col("arrival_time"), F.col("scheduled_arrival_seconds"), tz)
    return log.where("trip_update_timestamp is not null").join(arrivals_due, ["trip_id", "stop_sequence", "stop_id"]).select(
        "start_date", "trip_id", F.col("trip_update_timestamp").alias("raised_at"), late.alias("delay_minutes"), "stop_sequence"
    ).where(F.col("delay_minutes") >= minutes)


def keep_alerts(log: DataFrame, arrivals_due: DataFrame, store: TableStore, checkpoint: str,
                minutes: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Start raising alerts from the streamed, typed ``log`` into the store's table of alerts.

    The table is partitioned by service date.  A batch rewrites only the dates
    that it has an alert of, so its cost doesn't grow with the alerts' history.
    """
    if not store.exists(TABLE):
        store.overwrite(TABLE, log.sparkSession.createDataFrame([], ALERTS), partition_by=["start_date"])

    def add(batch: DataFrame, batch_id: int) -> None:
        new = first_alerts(severe_updates(batch, arrivals_due, minutes)).persist()
        try:
            # One value for each service date in the batch.
            dates = [r.start_date for r in new.select("start_date").distinct().collect()]
            if dates:
                known = store.read(TABLE).where(F.col("start_date").isin(dates))
                store.replace_partitions(TABLE, first_alerts(known.unionByName(new)).repartition("start_date"), "start_date")
        finally:
            new.unpersist()

    writer = log.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()
