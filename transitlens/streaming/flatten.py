"""Flatten decoded trip updates into the update log's rows (one per stop update)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.sources.schemas import UPDATE_LOG_SCHEMA

ACCEPTED, REJECTED = "accepted", "rejected"
#: Seconds whose microseconds still fit a timestamp.
LATEST_SECOND = (1 << 63) // 1_000_000 - 1


def _blank_to_null(c):
    return F.when(F.col(c) != "", F.col(c))


def _instant(c):
    return F.when(F.col(c) != 0, F.timestamp_seconds(F.col(c)))


def dashed_date(c):
    """yyyyMMdd text to yyyy-MM-dd text; empty or null gives null."""
    col = F.col(c)
    return F.when(
        col != "", F.concat(F.substring(col, 1, 4), F.lit("-"), F.substring(col, 5, 2), F.lit("-"), F.substring(col, 7, 2))
    )


_META = ["ingested_date", "ingested_at", "feed_timestamp", "source_gcs_uri", "fetched_date", "fetched_at"]


def _log_columns() -> list[Column]:
    """The update log's columns from a decoded entity and one of its stop updates ``u``."""
    derived = {
        "trip_id": _blank_to_null("trip_id"),
        "route_id": _blank_to_null("route_id"),
        "start_date": dashed_date("start_date"),
        "vehicle_id": _blank_to_null("vehicle_id"),
        "vehicle_label": _blank_to_null("vehicle_label"),
        "trip_update_timestamp": _instant("trip_update_timestamp"),
        "stop_sequence": F.col("u.stop_sequence"),
        "stop_id": _blank_to_null("u.stop_id"),
        "arrival_time": _instant("u.arrival_time"),
    }
    return [derived.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in UPDATE_LOG_SCHEMA.fields]


def message_outcomes(messages: DataFrame, as_of: str, tz: str) -> DataFrame:
    """Decode each message once: one row per stop update, or one with the reason for rejecting it.

    ``outcome`` tells them apart.  Metadata is computed from the headers first
    and carried through the decoder on the same rows, so this also works on a
    stream (no join).  Entities without stop updates give no row; those with a
    time that no timestamp can hold are rejected.
    """
    from transitlens.streaming.gtfs_rt import decode_messages

    with_meta = messages.select("*", *[c.alias(n) for c, n in zip(_metadata_columns(as_of, tz), _META)])
    decoded = decode_messages(with_meta, keep=_META)
    times = F.concat(F.array("trip_update_timestamp"), F.col("stop_time_updates.arrival_time"))
    unfit = F.col("ok") & F.exists(times, lambda t: F.coalesce(~t.between(-LATEST_SECOND, LATEST_SECOND), F.lit(False)))
    decoded = decoded.withColumn("error", F.when(unfit, "time out of range").otherwise(F.col("error"))).withColumn("ok", F.col("error").isNull())
    no_update = F.array(F.lit(None).cast(decoded.schema["stop_time_updates"].dataType.elementType))
    updates = F.when(~F.col("ok"), no_update).when(F.col("has_trip_update"), F.col("stop_time_updates"))
    return decoded.withColumn("u", F.explode(updates)).select(
        *_log_columns(), "topic", "partition", "offset", F.col("error").alias("reason"),
        F.when(F.col("ok"), ACCEPTED).otherwise(REJECTED).alias("outcome"))


def flatten_messages(messages: DataFrame, as_of: str, tz: str) -> tuple[DataFrame, DataFrame]:
    """(update-log rows, rejects) of a message table."""
    outcomes = message_outcomes(messages, as_of, tz)
    return (outcomes.where(F.col("outcome") == ACCEPTED).select(*UPDATE_LOG_SCHEMA.names),
            outcomes.where(F.col("outcome") == REJECTED).select("topic", "partition", "offset", "reason"))


def _metadata_columns(as_of: str, tz: str):
    from transitlens.streaming.metadata import metadata_columns

    m = metadata_columns(as_of, tz)
    return [m[n] for n in _META]
