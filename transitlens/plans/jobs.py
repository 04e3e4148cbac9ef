"""Jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the landed input tables (one Parquet dataset per
table: ``gtfs_routes``, ``gtfs_stop_times``, ``zone_features``,
``rt_update_log``, ``feed_status_messages`` and so on).  Jobs whose output
is a stored model table write it to the model store - under the shared
``spark.checkpoint.dir`` unless ``transitlens.store`` is set - replacing the
previous version atomically, and return the stored table read back.
Parameters default to the network's usual values; the underlying
operators take them as arguments.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import feed_health, forecast, insights, journeys, marts, quality, realtime, riders, service_days, staging
from transitlens.operators.realtime import LIVE, REPLAY
from transitlens.plans import checks
from transitlens.plans.model import RealtimeModel, StaticModel, realtime_model
from transitlens.session import job
from transitlens.sources.storage import TableStore, ensure_checkpoint_dir, shared_dir, stored_copy
from transitlens.sources.tables import stream_table
from transitlens.streaming import alerts
from transitlens.streaming.status import parse_poll_status

DEFAULT_POLL_AS_OF = checks.DEFAULT_POLL_AS_OF


def model_store(spark: SparkSession, tables_dir: str) -> TableStore:
    """The store for the model built from ``tables_dir``."""
    root = spark.conf.get("transitlens.store", None)
    if not root:
        tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
        root = f"{shared_dir(spark)}/transitlens-model/{tag}"
    return TableStore(spark, root)


def _static(spark: SparkSession, tables_dir: str, store: bool = False, reuse: bool = False) -> StaticModel:
    return StaticModel(spark, tables_dir, model_store(spark, tables_dir) if store else None, reuse=reuse)


def _stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return _static(spark, tables_dir, store=True).materialize(name)


def _rt(spark: SparkSession, tables_dir: str, **window) -> RealtimeModel:
    """The realtime model, on the stored stop events if they are current."""
    static = _static(spark, tables_dir, store=True)
    static.use_current("stop_event_fact")
    return realtime_model(static, **window)


def _delay_mart(spark: SparkSession, tables_dir: str, **window) -> DataFrame:
    """The delay mart behind the delay reports: built once, then read until an input changes."""
    return _rt(spark, tables_dir, **window).current("delay_propagation")


# staging -------------------------------------------------------------------
@job
def stage_routes(spark, tables_dir):
    return _stored(spark, tables_dir, "stage_routes")


@job
def stage_stops(spark, tables_dir):
    return _stored(spark, tables_dir, "stage_stops")


@job
def stage_trips(spark, tables_dir):
    return _stored(spark, tables_dir, "stage_trips")


@job
def stage_stop_times(spark, tables_dir):
    return _stored(spark, tables_dir, "stage_stop_times")


@job
def stage_calendar(spark, tables_dir):
    return _stored(spark, tables_dir, "stage_calendar")


@job
def stage_shapes(spark, tables_dir):
    return _stored(spark, tables_dir, "stage_shapes")


# dimensions ----------------------------------------------------------------
@job
def route_dim(spark, tables_dir):
    return _stored(spark, tables_dir, "route_dim")


@job
def service_dim(spark, tables_dir):
    return _stored(spark, tables_dir, "service_dim")


@job
def trip_dim(spark, tables_dir):
    return _stored(spark, tables_dir, "trip_dim")


@job
def shape_dim(spark, tables_dir):
    return _stored(spark, tables_dir, "shape_dim")


@job
def zone_boundary_clean(spark, tables_dir):
    from transitlens.operators.dimensions import zone_boundary_clean as clean

    return clean(_static(spark, tables_dir).zone_features)


@job
def zone_dim(spark, tables_dir):
    return _stored(spark, tables_dir, "zone_dim")


@job
def stop_dim(spark, tables_dir):
    return _stored(spark, tables_dir, "stop_dim")


# facts and marts -------------------------------------------------------------
@job
def service_times(spark, tables_dir):
    return _static(spark, tables_dir).service_times.drop("shape_dist_traveled")


@job
def stop_event_fact(spark, tables_dir):
    return _stored(spark, tables_dir, "stop_event_fact")


@job
def route_segments(spark, tables_dir):
    return _stored(spark, tables_dir, "route_segments")


@job
def corridor_tagging(spark, tables_dir):
    return _static(spark, tables_dir).corridor_tagging


@job
def corridor_speed(spark, tables_dir):
    return _stored(spark, tables_dir, "corridor_speed")


@job
def stop_visit_map(spark, tables_dir):
    return _stored(spark, tables_dir, "stop_visit_map")


@job
def route_trip_counts(spark, tables_dir):
    return _stored(spark, tables_dir, "route_trip_counts")


@job
def route_lengths(spark, tables_dir):
    return _stored(spark, tables_dir, "route_lengths")


@job
def zone_service(spark, tables_dir):
    return _stored(spark, tables_dir, "zone_service")


@job
def trip_starts_by_hour(spark, tables_dir):
    return _static(spark, tables_dir).trip_starts_by_hour


@job
def network_kpi(spark, tables_dir):
    return StaticModel(spark, tables_dir, model_store(spark, tables_dir), reuse=True).materialize("network_kpi")


@job
def stop_headway_gaps(spark, tables_dir, first_date: str = "2026-10-05", last_date: str = "2026-10-11"):
    """Where service is thin: per date, stop and hour, the longest wait for the next departure."""
    m = _static(spark, tables_dir)
    return service_days.stop_headway_gaps(m.service_times, m.stage_trips, m.service_dim, first_date, last_date)


@job
def fleet_requirement(spark, tables_dir, first_date: str = "2026-10-05", last_date: str = "2026-10-11"):
    """How many vehicles the timetable needs: per date and mode, the most trips under way at once."""
    m = _static(spark, tables_dir)
    return service_days.fleet_requirement(m.trip_dim, m.service_times, m.service_dim, first_date, last_date)


@job
def earliest_arrivals(spark, tables_dir, from_stop_id: str = "10000", service_date: str = "2026-10-07",
                      depart_seconds: int = 8 * 3600, walk_metres: float = 400):
    """Where passengers can get from a stop on a date, and how soon."""
    m = _static(spark, tables_dir)
    running = m.stage_trips.join(service_days.running_services(m.service_dim, service_date, service_date), "service_id")
    visits = m.service_times.join(running, "trip_id", "left_semi").select(
        "trip_id", "stop_sequence", "stop_id", F.col("scheduled_arrival_seconds").alias("arrival"), F.col("scheduled_departure_seconds").alias("departure"))
    return journeys.earliest_arrivals(visits, journeys.walks(m.stage_stops, walk_metres), from_stop_id, depart_seconds)


# selections ------------------------------------------------------------------
@job
def stop_explorer(spark, tables_dir, route_type: int = 3, zone: str | None = None):
    m = _static(spark, tables_dir)
    return insights.stop_explorer(m.stop_visit_map, m.stop_dim, route_type, zone)


@job
def top_stops(spark, tables_dir, k: int = 10):
    return insights.top_stops(stop_explorer(spark, tables_dir), k)


@job
def busiest_bus_stops(spark, tables_dir):
    """From the raw timetable to the ten busiest bus stops, in one plan."""
    return insights.busiest_stops(stop_explorer(spark, tables_dir, route_type=3), 10)


@job
def top_zones(spark, tables_dir, metric: str = "scheduled_stop_visits", k: int = 15):
    return insights.top_zones(_static(spark, tables_dir).zone_service, metric, k)


@job
def route_search(spark, tables_dir, mode: str | None = None, text: str | None = "city"):
    return insights.route_search(_static(spark, tables_dir).route_lengths, mode, text)


@job
def longest_routes(spark, tables_dir, k: int = 15):
    return insights.longest_routes(route_search(spark, tables_dir, None, None), k)


@job
def corridor_select(spark, tables_dir, names=None):
    return insights.corridor_select(_static(spark, tables_dir).corridor_speed, names)


@job
def corridor_speed_matrix(spark, tables_dir):
    return insights.corridor_speed_matrix(corridor_select(spark, tables_dir))


@job
def corridor_summary(spark, tables_dir):
    return insights.corridor_summary(corridor_select(spark, tables_dir))


@job
def stop_extent(spark, tables_dir):
    return insights.stop_extent(stop_explorer(spark, tables_dir))


@job
def filter_options(spark, tables_dir):
    m = _static(spark, tables_dir, reuse=True)
    rt = realtime_model(m)
    zones = insights.stop_explorer_all(m.stop_visit_map, m.stop_dim).select("lga_name")
    modes = insights.route_search(m.route_lengths, None, None).select("transport_type")
    corridors = m.corridor_speed.select("corridor_name")
    routes = rt.delay_propagation.select("route_short_name")
    return insights.filter_options(zones, modes, corridors, routes)


# realtime --------------------------------------------------------------------
@job
def rt_log_typed(spark, tables_dir):
    return _rt(spark, tables_dir).rt_log_typed


@job
def rt_log_window(spark, tables_dir, mode: str = REPLAY, **window):
    return _rt(spark, tables_dir, mode=mode, **window).rt_log_window


@job
def latest_stop_updates(spark, tables_dir, mode: str = REPLAY, **window):
    return _rt(spark, tables_dir, mode=mode, **window).materialize("latest_stop_updates")


@job
def rt_delay_fact(spark, tables_dir, mode: str = REPLAY, **window):
    return _rt(spark, tables_dir, mode=mode, **window).materialize("rt_delay_fact")


@job
def trip_delay_steps(spark, tables_dir, mode: str = REPLAY, **window):
    return _rt(spark, tables_dir, mode=mode, **window).trip_delay_steps


@job
def delay_propagation(spark, tables_dir, mode: str = REPLAY, **window):
    return _rt(spark, tables_dir, mode=mode, **window).materialize("delay_propagation")


@job
def live_delay_propagation(spark, tables_dir, as_of: str = "2026-10-06T02:00:00Z"):
    return _rt(spark, tables_dir, mode=LIVE, as_of=as_of).delay_propagation


@job
def route_punctuality(spark, tables_dir, mode: str = REPLAY, **window):
    """Share of reported arrivals per route within one minute early to five minutes late."""
    return _rt(spark, tables_dir, mode=mode, **window).route_punctuality


@job
def delay_by_local_hour(spark, tables_dir, mode: str = REPLAY, **window):
    """When delay peaks: per route and local hour in which stops were due."""
    return realtime.delay_by_local_hour(_rt(spark, tables_dir, mode=mode, **window).rt_delay_fact)


@job
def observed_corridor_speed(spark, tables_dir, max_kmh: int = 80):
    """How fast city corridors are really travelled, over the whole update log."""
    m = _static(spark, tables_dir, reuse=True)
    segments = stored_copy(marts.corridor_segments(m.route_segments), "corridor-segments")
    # Only updates at corridor stops matter, and all updates of a stop stay together.
    ends = [segments.select("trip_id", F.col(f"{end}_stop_sequence").alias("stop_sequence"), F.col(f"{end}_stop_id").alias("stop_id"))
            for end in ("from", "to")]
    log = realtime_model(m).rt_log_typed.join(ends[0].union(ends[1]).distinct(), ["trip_id", "stop_sequence", "stop_id"], "left_semi")
    delays = realtime.rt_delay_fact(realtime.latest_stop_updates(log), m.stop_event_fact, m.tz)
    return marts.observed_corridor_speed(segments, stored_copy(delays, "corridor-delays"), max_kmh)


@job
def service_delivery_report(spark, tables_dir, first_date: str = "2026-09-28", last_date: str = "2026-10-11"):
    """Planned against delivered trips per service date and route."""
    m = _static(spark, tables_dir)
    return service_days.service_delivery_report(m.stage_trips, m.service_dim, realtime_model(m).rt_log_typed, first_date, last_date)


@job
def arrival_prediction_accuracy(spark, tables_dir):
    """How far riders can trust predicted arrivals, over the whole update log."""
    return riders.arrival_prediction_accuracy(realtime_model(_static(spark, tables_dir)).rt_log_typed)


@job
def passenger_wait_time(spark, tables_dir):
    """What uneven running costs passengers: mean waits per route, as run and as planned, over the whole update log."""
    m = _static(spark, tables_dir)
    return riders.passenger_wait_time(realtime_model(m).rt_log_typed, riders.scheduled_arrivals(m.service_times, m.stage_trips))


@job
def delay_forecast(spark, tables_dir, first_date: str = "2026-10-08"):
    """How late trips from ``first_date`` on will be at the second half of their stops, learned from the days before."""
    rt = _rt(spark, tables_dir)
    delays = realtime.rt_delay_fact(realtime.latest_stop_updates(rt.rt_log_typed), rt.static.stop_event_fact, rt.static.tz)
    return forecast.delay_forecast(realtime.trip_delay_steps(delays), first_date)


@job
def severe_delay_alerts(spark, tables_dir, minutes: int = 10):
    """One alert for each trip run that an update reports ``minutes`` or more late.

    Reads the update log as a stream.  A later call goes on from where the last one
    stopped, unless the timetable or ``minutes`` has changed: then it starts anew.
    """
    m = _static(spark, tables_dir)
    state = hashlib.sha1(f"{minutes} {m.origin()}".encode()).hexdigest()[:12]
    store = TableStore(spark, f"{model_store(spark, tables_dir).root}/alerts-{state}")
    ensure_checkpoint_dir(spark)
    # Every batch needs the arrivals, and none needs the rest of the timetable.
    due = riders.scheduled_arrivals(m.service_times, m.stage_trips).distinct().checkpoint()
    log = staging.rt_log_typed(stream_table(spark, tables_dir, "rt_update_log"))
    alerts.keep_alerts(log, due, store, f"{store.root}/progress", minutes, {"availableNow": True}).awaitTermination()
    return store.read(alerts.TABLE)


@job
def data_as_of(spark, tables_dir, **window):
    return insights.data_as_of(_delay_mart(spark, tables_dir, **window))


@job
def route_delay_summary(spark, tables_dir, route: str | None = None, **window):
    return insights.route_delay_summary(_delay_mart(spark, tables_dir, **window), route)


@job
def route_delay_profile(spark, tables_dir, route: str = "T100", **window):
    return insights.route_delay_profile(_delay_mart(spark, tables_dir, **window), route)


@job
def top_delay_increases(spark, tables_dir, route: str = "T100", k: int = 10, **window):
    return insights.top_delay_increases(_delay_mart(spark, tables_dir, **window), route, k)


# checks ----------------------------------------------------------------------
@job
def not_null_checks(spark, tables_dir):
    return checks.not_null_report(_static(spark, tables_dir, reuse=True))


@job
def unique_checks(spark, tables_dir):
    return checks.unique_report(_static(spark, tables_dir, reuse=True))


@job
def unique_key_checks(spark, tables_dir):
    m = _static(spark, tables_dir)
    return checks.event_key_report(m).unionByName(checks.update_key_report(realtime_model(m)))


def poll_status(spark, tables_dir) -> DataFrame:
    accepted, _ = parse_poll_status(_static(spark, tables_dir).raw("feed_status_messages"))
    return accepted


@job
def poll_freshness_check(spark, tables_dir, mode: str = LIVE, as_of: str = DEFAULT_POLL_AS_OF):
    return quality.poll_freshness(poll_status(spark, tables_dir), mode, as_of)


@job
def source_freshness_check(spark, tables_dir, mode: str = LIVE, as_of: str = DEFAULT_POLL_AS_OF):
    return quality.source_freshness(poll_status(spark, tables_dir), mode, as_of)


@job
def replay_rows_check(spark, tables_dir, mode: str = REPLAY, replay_date: str = "2026-10-05"):
    return quality.replay_has_rows(_static(spark, tables_dir).raw("rt_update_log"), mode, replay_date)


@job
def feed_header_check(spark, tables_dir):
    return quality.feed_header_check(_static(spark, tables_dir).raw("feed_header_lines"))


@job
def timetable_reference_check(spark, tables_dir):
    return checks.reference_report(_static(spark, tables_dir))


@job
def shape_distance_check(spark, tables_dir):
    return quality.shape_distance_check(_static(spark, tables_dir).stage_shapes)


@job
def feed_outages(spark, tables_dir, minutes: int = 3, as_of: str = DEFAULT_POLL_AS_OF):
    return feed_health.feed_outages(poll_status(spark, tables_dir), as_of, minutes)


@job
def timetable_quality(spark, tables_dir):
    return checks.timetable_report(_static(spark, tables_dir, reuse=True))


@job
def realtime_quality(spark, tables_dir, mode: str = REPLAY):
    rt = _rt(spark, tables_dir, mode=mode)
    return checks.realtime_report(rt, poll_status(spark, tables_dir), mode)


# builds ----------------------------------------------------------------------
@job
def timetable_build(spark, tables_dir):
    """Rebuild and store the whole static model; (table_name, row_count) per stored table."""
    from transitlens.plans.builds import timetable_build as build

    counts, _report = build(_static(spark, tables_dir, store=True))
    return counts


@job
def full_model_build(
    spark, tables_dir, mode: str = REPLAY, replay_date: str = "2026-10-05", as_of: str = "2026-10-06T02:00:00Z"
):
    """The scheduled batch run: static and realtime tables, then every check."""
    from transitlens.plans.builds import full_model_build as build

    m = _static(spark, tables_dir, store=True)
    rt = realtime_model(m, mode=mode, replay_date=replay_date, as_of=as_of)
    return build(m, rt, poll_status(spark, tables_dir), mode)


# messages --------------------------------------------------------------------
def _messages(spark, tables_dir):
    return _static(spark, tables_dir).raw("trip_update_messages")


@job
def trip_update_decode(spark, tables_dir):
    """Decoded entities; undecodable payloads are stored in the rejects table."""
    from transitlens.streaming.gtfs_rt import decode_messages

    store = model_store(spark, tables_dir)
    decoded = store.overwrite("trip_update_decoded", decode_messages(_messages(spark, tables_dir)))
    store.overwrite("trip_update_rejects", decoded.where(~F.col("ok")).select("topic", "partition", "offset", F.col("error").alias("reason")))
    return decoded.where(F.col("ok")).drop("ok", "error")


@job
def message_metadata(spark, tables_dir, as_of: str = "2026-10-12T00:00:00Z"):
    from transitlens.streaming.metadata import message_metadata as meta

    return meta(_messages(spark, tables_dir), as_of)


@job
def stop_update_flatten(spark, tables_dir, as_of: str = "2026-10-12T00:00:00Z"):
    from transitlens.functions.timeconv import NETWORK_TZ
    from transitlens.streaming.flatten import flatten_messages

    rows, _rejects = flatten_messages(_messages(spark, tables_dir), as_of, NETWORK_TZ)
    return rows


@job
def poll_status_parse(spark, tables_dir):
    """Accepted poll rows; rejected messages are stored in the rejects table."""
    store = model_store(spark, tables_dir)
    accepted, rejects = parse_poll_status(_static(spark, tables_dir).raw("feed_status_messages"))
    store.overwrite("feed_status_rejects", rejects)
    return accepted


@job
def poll_status_publish(spark, tables_dir):
    """One keyed JSON status message per accepted poll row."""
    from transitlens.streaming.status import poll_status_messages

    return poll_status_messages(poll_status(spark, tables_dir))


@job
def result_csv_export(spark, tables_dir):
    """Write the top stops as CSV files with a header, then read them back."""
    from transitlens.sources.storage import export_csv, fresh_dir, read_exported_csv

    result = top_stops(spark, tables_dir)
    path = fresh_dir(spark, "top_stops_csv")
    export_csv(result, path)
    return read_exported_csv(spark, path, result.schema)
