"""Keep the realtime tables current as the update log grows.

A late or repeated update can change its neighbour's added delay or
remove a row, so per-batch results cannot be added up.  Each micro-batch
is only a signal: the staged table, delay fact and delay mart are
recomputed over the whole retained window from the stored log, and each
replaces its previous version atomically (see ``TableStore``).  The result
is idempotent: rerunning a batch after a restart writes the same tables.
The window is bounded (one replay day, or since local yesterday), so the
work per batch does not grow with the log's history.  The number of batches
must not grow with the number of files either, which ingest leaves in each day's
folder: read the log with ``log_stream_reader``, which cuts batches by size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from transitlens.plans.model import RealtimeModel, StaticModel

REALTIME_TABLES = ["latest_stop_updates", "rt_delay_fact", "delay_propagation"]
#: Size of the log files that one batch takes at most.
BATCH_BYTES = 1 << 30


def log_stream_reader(spark: SparkSession) -> DataStreamReader:
    """A reader of the stored log whose batches are bounded by size, however many files hold it."""
    return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)


def rebuild_realtime(static: StaticModel, log: DataFrame, **window) -> dict[str, DataFrame]:
    rt = RealtimeModel(static, log, **window)
    return {name: rt.materialize(name) for name in REALTIME_TABLES}


def refresh_delay_marts(
    log_stream: DataFrame,
    read_log: Callable[[], DataFrame],
    static: StaticModel,
    checkpoint: str,
    trigger: dict | None = None,
    **window,
) -> StreamingQuery:
    """Start the refresh: after every non-empty batch of new log rows, rebuild the window."""

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rebuild_realtime(static, read_log(), **window)

    w = log_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).queryName("delay_refresh")
    return w.trigger(**(trigger or {"processingTime": "5 minutes"})).start()
