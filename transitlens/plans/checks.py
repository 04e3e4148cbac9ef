"""Check reports over the model: which checks run on which tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from transitlens.operators import quality
from transitlens.plans.model import RealtimeModel, StaticModel

DEFAULT_POLL_AS_OF = "2026-10-11T13:32:00Z"


def not_null_report(m: StaticModel) -> DataFrame:
    return (
        quality.not_null_counts(m.route_dim, "route_dim", ["route_id"])
        .unionByName(quality.not_null_counts(m.shape_dim, "shape_dim", ["shape_id"]))
        .unionByName(quality.not_null_counts(m.stop_dim, "stop_dim", ["stop_id"]))
        .unionByName(quality.not_null_counts(m.trip_dim, "trip_dim", ["trip_id"]))
        .unionByName(quality.not_null_counts(m.zone_service, "zone_service", ["lga_name"]))
        .unionByName(quality.not_null_counts(m.stop_event_fact, "stop_event_fact", ["trip_id", "stop_id", "stop_sequence"]))
    )


def unique_report(m: StaticModel) -> DataFrame:
    return (
        quality.unique_counts(m.route_dim, "route_dim", "route_id")
        .unionByName(quality.unique_counts(m.shape_dim, "shape_dim", "shape_id"))
        .unionByName(quality.unique_counts(m.stop_dim, "stop_dim", "stop_id"))
        .unionByName(quality.unique_counts(m.trip_dim, "trip_dim", "trip_id"))
        .unionByName(quality.unique_counts(m.zone_service, "zone_service", "lga_name"))
    )


def event_key_report(m: StaticModel) -> DataFrame:
    return quality.unique_key_groups(m.stop_event_fact, "unique_key:stop_event_fact", ["trip_id", "stop_sequence"])


def update_key_report(rt: RealtimeModel) -> DataFrame:
    return quality.unique_key_groups(
        rt.latest_stop_updates, "unique_key:latest_stop_updates", ["start_date", "trip_id", "stop_sequence", "stop_id"]
    )


def timetable_report(m: StaticModel) -> DataFrame:
    headers = quality.header_checks(quality.feed_header_check(m.raw("feed_header_lines")))
    return not_null_report(m).unionByName(unique_report(m)).unionByName(event_key_report(m)).unionByName(headers)


def realtime_report(rt: RealtimeModel, status: DataFrame, mode: str) -> DataFrame:
    return (
        quality.poll_freshness(status, mode, DEFAULT_POLL_AS_OF)
        .unionByName(quality.source_freshness(status, mode, DEFAULT_POLL_AS_OF))
        .unionByName(quality.replay_has_rows(rt.log, mode, rt.replay_date))
        .unionByName(update_key_report(rt))
    )


def reference_report(m: StaticModel) -> DataFrame:
    """Timetable rows that point to nothing, which the model's joins drop or leave blank."""
    trips, visits = m.stage_trips, m.stage_stop_times
    references = [
        (trips, "trips", "route_id", m.stage_routes),
        (trips, "trips", "service_id", m.stage_calendar),
        (trips, "trips", "shape_id", m.stage_shapes),
        (visits, "stop_times", "trip_id", trips),
        (visits, "stop_times", "stop_id", m.stage_stops),
        (trips, "trips", "trip_id", visits),
    ]
    return reduce(DataFrame.unionByName, [quality.missing_references(*r) for r in references])
