"""Producer side: split landed feed snapshots into per-entity messages, publish poll outcomes."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.timeconv import NETWORK_TZ
from transitlens.sources.schemas import HEADER_TYPE
from transitlens.streaming.status import iso_local

SPLIT_SCHEMA = "snapshot_path string, entity_index bigint, entity_id string, trip_id string, value binary, header_timestamp bigint, ok boolean"


def _split_batches(batches):
    from transitlens.streaming.gtfs_rt import message_classes

    feed_cls = message_classes()["FeedMessage"]
    for batch in batches:
        out = {k: [] for k in ("snapshot_path", "entity_index", "entity_id", "trip_id", "value", "header_timestamp", "ok")}
        for path, blob in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            feed = feed_cls()
            try:
                feed.ParseFromString(blob)
                entities = list(feed.entity)
                ts = feed.header.timestamp if feed.header.HasField("timestamp") else None
                ok = True
            except Exception:
                entities, ts, ok = [], None, False
            if not ok:
                for k, v in zip(out, (path, None, None, None, None, None, False)):
                    out[k].append(v)
                continue
            for i, ent in enumerate(entities):
                trip = ent.trip_update.trip if ent.HasField("trip_update") else None
                trip_id = trip.trip_id if trip is not None and trip.HasField("trip_id") and trip.trip_id else None
                for k, v in zip(out, (path, i, ent.id if ent.HasField("id") else None, trip_id, ent.SerializeToString(), ts, True)):
                    out[k].append(v)
        yield pa.RecordBatch.from_pydict({
            "snapshot_path": pa.array(out["snapshot_path"], pa.string()),
            "entity_index": pa.array(out["entity_index"], pa.int64()),
            "entity_id": pa.array(out["entity_id"], pa.string()),
            "trip_id": pa.array(out["trip_id"], pa.string()),
            "value": pa.array(out["value"], pa.binary()),
            "header_timestamp": pa.array(out["header_timestamp"], pa.int64()),
            "ok": pa.array(out["ok"], pa.bool_()),
        })


def split_feed_snapshots(snapshots: DataFrame, tz: str = NETWORK_TZ) -> tuple[DataFrame, DataFrame]:
    """Snapshots (path, content, fetched_at instant) -> (messages, undecodable snapshots).

    One message per entity, keyed ``trip_<trip id>`` when the entity names a
    trip, else by its entity id.  Headers carry the fetch time under the new
    and the legacy name, and the feed time in epoch seconds.
    """
    split = snapshots.select("path", "content").mapInArrow(_split_batches, SPLIT_SCHEMA)
    fetched = snapshots.select(F.col("path").alias("snapshot_path"), "fetched_at")
    j = split.join(fetched, "snapshot_path")
    good = j.where(F.col("ok"))
    fetch_text = F.encode(iso_local(F.col("fetched_at"), tz), "UTF-8")
    headers = F.array(
        F.struct(F.lit("fetched_at").alias("key"), fetch_text.alias("value")),
        F.struct(F.lit("fetch_time_adelaide").alias("key"), fetch_text.alias("value")),
        F.struct(F.lit("feed_timestamp").alias("key"), F.encode(F.coalesce(F.col("header_timestamp"), F.lit(0)).cast("string"), "UTF-8").alias("value")),
    ).cast(HEADER_TYPE)
    key = F.encode(F.when(F.col("trip_id").isNotNull(), F.concat(F.lit("trip_"), F.col("trip_id"))).otherwise(F.col("entity_id")), "UTF-8")
    messages = good.select("snapshot_path", "entity_index", key.alias("key"), "value", headers.alias("headers"))
    failed = j.where(~F.col("ok")).select("snapshot_path", "fetched_at")
    return messages, failed


def snapshot_poll_outcomes(snapshots: DataFrame, failures: DataFrame | None = None, feed_name: str = "trip_updates") -> DataFrame:
    """One poll row per snapshot: success with its entity count, or a failure for an undecodable one.

    ``failures`` are polls that landed no snapshot, such as network errors: rows of the same columns, kept as they are.
    """
    split = snapshots.select("path", "content").mapInArrow(_split_batches, SPLIT_SCHEMA)
    per = split.groupBy("snapshot_path").agg(
        F.count("entity_index").alias("entity_count"),
        F.bool_and("ok").alias("ok"),
        F.max("header_timestamp").alias("header_timestamp"),
    )
    j = per.join(snapshots.select(F.col("path").alias("snapshot_path"), "fetched_at"), "snapshot_path")
    polls = j.select(
        F.to_date(F.substring(iso_local(F.col("fetched_at")), 1, 10)).alias("polled_date"),
        F.col("fetched_at").alias("polled_at"),
        F.lit(feed_name).alias("feed_name"),
        F.when(F.col("ok") & (F.col("header_timestamp") != 0), F.timestamp_seconds("header_timestamp")).alias("feed_timestamp"),
        F.when(F.col("ok"), F.col("entity_count")).otherwise(F.lit(0)).cast("bigint").alias("entity_count"),
        F.col("ok").alias("http_success"),
        F.when(~F.col("ok"), F.lit("undecodable feed snapshot")).alias("error_message"),
    )
    return polls if failures is None else polls.unionByName(failures)
