"""Continuous ingest of the two topics into day-partitioned logs.

Each topic has one streaming query, which decodes every message once and
writes log rows and rejects to one Parquet sink, split by ``outcome`` and day.
The sink commits a batch's files and its offsets together (its metadata log
plus the query checkpoint), so a log and its rejects can't drift apart and every
message's rows appear exactly once, whatever the batch sizes and wherever a
run stops.  Batches are bounded by size (``maxOffsetsPerTrigger`` /
``maxFilesPerTrigger``) and by age (the processing-time trigger).

Read the sink's folder with the functions below, never a folder inside it: only
the metadata log at its root knows which files were committed.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from transitlens.functions.timeconv import NETWORK_TZ
from transitlens.sources.schemas import POLL_STATUS_SCHEMA, UPDATE_LOG_SCHEMA
from transitlens.streaming.flatten import ACCEPTED, REJECTED, message_outcomes
from transitlens.streaming.metadata import DEFAULT_AS_OF
from transitlens.streaming.status import poll_outcomes

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}
RESTART_PAUSE_SECONDS = 5
# Storage and network errors that pass by themselves.
TEMPORARY_FAILURE = re.compile(
    r"java\.net\.\w*(Timeout|Connect|NoRouteToHost|UnknownHost|Socket)\w*Exception|StandbyException|RetriableException"
    r"|SafeModeException|SlowDown|Service ?Unavailable|Too ?Many ?Requests")


def _sink(df: DataFrame, path: str, checkpoint: str, day: str, trigger: dict | None) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return w.partitionBy("outcome", day).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def ingest_trip_updates(
    messages: DataFrame, path: str, checkpoint: str, as_of: str = DEFAULT_AS_OF, tz: str = NETWORK_TZ, trigger: dict | None = None
) -> StreamingQuery:
    """Start the trip-update ingest: update-log rows and rejects by ``ingested_date``."""
    return _sink(message_outcomes(messages, as_of, tz), path, checkpoint, "ingested_date", trigger)


def ingest_feed_status(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the feed-status ingest: polls and rejects by ``polled_date``."""
    return _sink(poll_outcomes(messages), path, checkpoint, "polled_date", trigger)


def _with_outcome(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("outcome", StringType())])


def update_log(reader, path: str) -> DataFrame:
    """The ingested update log; ``reader`` is ``spark.read`` or ``spark.readStream``, with any options."""
    rows = reader.schema(_with_outcome(UPDATE_LOG_SCHEMA)).parquet(path)
    return rows.where(F.col("outcome") == ACCEPTED).select(*UPDATE_LOG_SCHEMA.names)


def status_log(spark: SparkSession, path: str) -> DataFrame:
    """The ingested polls."""
    rows = spark.read.schema(_with_outcome(POLL_STATUS_SCHEMA)).parquet(path)
    return rows.where(F.col("outcome") == ACCEPTED).select(*POLL_STATUS_SCHEMA.names)


def rejected(spark: SparkSession, path: str) -> DataFrame:
    """Messages of either topic that could not be read, with the reason."""
    rows = spark.read.schema("topic string, partition int, offset bigint, reason string, outcome string").parquet(path)
    return rows.where(F.col("outcome") == REJECTED).select("topic", "partition", "offset", "reason")


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to drain their input, raising a query's error."""
    for q in queries:
        q.awaitTermination()


def is_temporary(error: Exception) -> bool:
    return bool(TEMPORARY_FAILURE.search(str(error)))


def keep_running(workers: dict[str, Callable[[], StreamingQuery]], pause: float = RESTART_PAUSE_SECONDS) -> None:
    """Run streaming queries side by side until all have ended.

    A query that stops with a temporary failure is started again, after
    ``pause`` seconds, and goes on from its checkpoint; the others run on
    meanwhile.  Any other error ends its query and is raised when the rest has ended.
    """
    running = {name: start() for name, start in workers.items()}
    due: dict[str, float] = {}
    errors: list[Exception] = []
    while running or due:
        for name in [n for n, at in due.items() if at <= time.monotonic()]:
            del due[name]
            running[name] = workers[name]()
        for name, query in list(running.items()):
            try:
                if query.awaitTermination(1):
                    del running[name]
            except StreamingQueryException as error:
                del running[name]
                if is_temporary(error):
                    due[name] = time.monotonic() + pause
                else:
                    errors.append(error)
        if not running and due:
            time.sleep(0.1)
    if errors:
        raise errors[0]
