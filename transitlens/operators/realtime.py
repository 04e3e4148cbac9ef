"""Realtime: the update window, latest stop updates, delays and delay propagation.

The update log is append-only and may hold repeats, late snapshots and
ties; the latest update per key is chosen here, never at ingest time.
"Latest" picks are aggregations (``max`` of an ordered struct) rather
than ``row_number`` windows: hash/sort aggregation combines map-side, so a
key holding a large share of the rows is reduced before the shuffle
instead of being sorted whole in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.numeric import round_ratio
from transitlens.functions.timeconv import NETWORK_TZ, delay_minutes, local_date, service_datetime

REPLAY = "replay"
LIVE = "live"
DEFAULT_REPLAY_DATE = "2026-10-05"
DEFAULT_AS_OF = "2026-10-06T02:00:00Z"

_UPDATE_COLUMNS = [
    "ingested_date",
    "fetched_date",
    "entity_id",
    "trip_id",
    "route_id",
    "direction_id",
    "feed_timestamp",
    "start_date",
    "schedule_relationship",
    "vehicle_id",
    "vehicle_label",
    "trip_update_timestamp",
    "stop_sequence",
    "stop_id",
    "arrival_time",
]


def as_of_instant(as_of: str):
    """An ISO-8601 instant string as a timestamp literal column."""
    return F.to_timestamp(F.lit(as_of))


def rt_log_window(
    typed: DataFrame,
    mode: str = REPLAY,
    replay_date: str = DEFAULT_REPLAY_DATE,
    as_of: str = DEFAULT_AS_OF,
    tz: str = NETWORK_TZ,
    prune_ingest_dates: bool = False,
) -> DataFrame:
    """Rows a delay rebuild reads: one replay day, or everything fetched since local yesterday.

    Replay filters the partition column itself, so only that day's folder is
    scanned.  Live filters the filled-in fetch date, which is not a partition
    column.  For logs whose fetch and ingest dates agree (the ingest in
    ``transitlens.streaming`` writes them equal), ``prune_ingest_dates`` adds
    the same bound on ``ingested_date`` so that old day folders are skipped.
    """
    if mode == REPLAY:
        return typed.where(F.col("ingested_date") == F.lit(replay_date).cast("date"))
    if mode == LIVE:
        since = F.date_sub(local_date(as_of_instant(as_of), tz), 1)
        rows = typed.where(F.col("fetched_date") >= since)
        return rows.where(F.col("ingested_date") >= since) if prune_ingest_dates else rows
    raise ValueError(f"unknown realtime mode {mode!r}")


def latest_stop_updates(window: DataFrame) -> DataFrame:
    """Newest update per (start_date, trip_id, stop_sequence, stop_id).

    Order: update time, feed time, fetch time, each with null lowest; the
    remaining columns break exact ties so the pick is deterministic.  Chosen
    before any arrival filter: a newer update without an arrival hides an
    older one with an arrival.
    """
    keys = ["start_date", "trip_id", "stop_sequence", "stop_id"]
    rest = [c for c in _UPDATE_COLUMNS if c not in keys]
    order = ["trip_update_timestamp", "feed_timestamp", "fetched_at"] + [c for c in rest if c not in ("trip_update_timestamp", "feed_timestamp")]
    best = window.groupBy(*keys).agg(F.max(F.struct(*order)).alias("w"))
    return best.select(*[F.col(f"w.{c}").alias(c) if c not in keys else F.col(c) for c in _UPDATE_COLUMNS])


def rt_delay_fact(latest: DataFrame, stop_events: DataFrame, tz: str = NETWORK_TZ) -> DataFrame:
    """Latest updates joined (left, on trip, sequence, stop) to scheduled stop events."""
    u = latest.where(F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull())
    e = stop_events.select(
        F.col("trip_id").alias("_trip_id"),
        F.col("stop_sequence").alias("_stop_sequence"),
        F.col("stop_id").alias("_stop_id"),
        "route_short_name",
        "route_type",
        "route_type_name",
        "stop_name",
        "scheduled_arrival_seconds",
    )
    # The window holds a day or two of updates while the stop-event fact spans
    # the whole timetable.  A semi-join with the window's distinct join keys
    # filters the fact down to rows that can match before the left join; when
    # that key set is small, AQE broadcasts it and the fact is only scanned,
    # never shuffled.
    keys_seen = u.select(
        F.col("trip_id").alias("_trip_id"), F.col("stop_sequence").alias("_stop_sequence"), F.col("stop_id").alias("_stop_id")
    ).distinct()
    e = e.join(keys_seen, ["_trip_id", "_stop_sequence", "_stop_id"], "left_semi")
    cond = (u["trip_id"] == e["_trip_id"]) & (u["stop_sequence"] == e["_stop_sequence"]) & (u["stop_id"] == e["_stop_id"])
    j = u.join(e, cond, "left")
    return j.select(
        *[c for c in _UPDATE_COLUMNS if c != "arrival_time"],
        F.col("arrival_time").alias("actual_arrival_time"),
        "route_short_name",
        "route_type",
        "route_type_name",
        "stop_name",
        "scheduled_arrival_seconds",
        service_datetime(F.col("start_date"), F.col("scheduled_arrival_seconds")).alias("scheduled_arrival_datetime"),
        delay_minutes(F.col("start_date"), F.col("arrival_time"), F.col("scheduled_arrival_seconds"), tz).alias(
            "delay_minutes"
        ),
    )


def reported_stops(delays: DataFrame, *also: str) -> DataFrame:
    """One row per trip run and stop sequence that has a delay: its latest update, with columns ``also``."""
    have = delays.where(F.col("actual_arrival_time").isNotNull() & F.col("delay_minutes").isNotNull())
    keys = ["start_date", "trip_id", "stop_sequence"]
    best = have.groupBy(*keys).agg(
        F.max(
            F.struct(
                "trip_update_timestamp",
                "feed_timestamp",
                "delay_minutes",
                "route_short_name",
                "stop_name",
                "stop_id",
                "actual_arrival_time",
                *also,
            )
        ).alias("w")
    )
    return best.select(*keys, "w.*")


def trip_delay_steps(delays: DataFrame) -> DataFrame:
    """Delay per reported stop of a trip run and the delay added since the previous one."""
    run = Window.partitionBy("start_date", "trip_id").orderBy("stop_sequence")
    added = F.coalesce(F.col("delay_minutes") - F.lag("delay_minutes").over(run), F.lit(0)).cast("bigint")
    return reported_stops(delays).select(
        "start_date",
        "trip_id",
        "route_short_name",
        "stop_sequence",
        "stop_name",
        "delay_minutes",
        added.alias("delay_added_minutes"),
        "trip_update_timestamp",
    )


def delay_by_local_hour(delays: DataFrame) -> DataFrame:
    """Per route and local hour in which a stop was due: trip runs seen and mean delay.

    Runs are summed up first, so that counting them needs no second copy of the rows.
    """
    due_hour = F.pmod(F.floor(F.col("scheduled_arrival_seconds") / 3600), F.lit(24)).alias("scheduled_hour")
    runs = reported_stops(delays, "scheduled_arrival_seconds").groupBy("route_short_name", due_hour, "start_date", "trip_id").agg(
        F.sum("delay_minutes").alias("minutes"), F.count(F.lit(1)).alias("stops"))
    return runs.groupBy("route_short_name", "scheduled_hour").agg(
        F.count(F.lit(1)).alias("trips_seen"), round_ratio(F.sum("minutes"), F.sum("stops")).alias("avg_delay_mins"))


def delay_propagation(steps: DataFrame) -> DataFrame:
    """Per route, sequence and stop: trip runs seen, mean delay, mean added delay."""
    g = steps.groupBy("route_short_name", "stop_sequence", "stop_name").agg(
        F.count_distinct(F.when(F.col("start_date").isNotNull(), F.struct("start_date", "trip_id"))).alias(
            "total_trips_analyzed"
        ),
        F.sum("delay_minutes").alias("_sd"),
        F.sum("delay_added_minutes").alias("_sa"),
        F.count(F.lit(1)).alias("_n"),
        F.max("trip_update_timestamp").alias("data_as_of"),
    )
    return g.select(
        "route_short_name",
        "stop_sequence",
        "stop_name",
        "total_trips_analyzed",
        round_ratio(F.col("_sd"), F.col("_n")).alias("avg_delay_mins"),
        round_ratio(F.col("_sa"), F.col("_n")).alias("delay_added_mins"),
        "data_as_of",
    )


def route_punctuality(delays: DataFrame, early_minutes: int = 1, late_minutes: int = 5) -> DataFrame:
    """Per route, the share of reported arrivals that were on time.

    Over delay-fact rows with an arrival and a delay: ``on_time`` counts
    delays from ``-early_minutes`` to ``late_minutes`` inclusive, ``early`` and
    ``late`` the rest.  ``on_time_pct`` is rounded half away from zero to 2
    places.  Routes are the timetable's short names (null pooled).
    """
    have = delays.where(F.col("actual_arrival_time").isNotNull() & F.col("delay_minutes").isNotNull())
    d = F.col("delay_minutes")
    g = have.groupBy("route_short_name").agg(
        F.count(F.lit(1)).alias("reported_arrivals"),
        F.count_if(d.between(-early_minutes, late_minutes)).alias("on_time"),
        F.count_if(d < -early_minutes).alias("early"),
        F.count_if(d > late_minutes).alias("late"),
    )
    return g.withColumn("on_time_pct", round_ratio(F.col("on_time") * F.lit(100), F.col("reported_arrivals")))
