"""Reference SQL for the queries, for testing them against an independent engine.

Each ``operators/sql/NAME.sql`` file is one SELECT computing table or
answer ``NAME`` from the landed input tables and from other such names.
``oracle_sql(name)`` chains a file with everything it reads (found after
FROM/JOIN) into one ``WITH`` statement, in dependency order, so the text
runs as a single query over views named after the input tables.  The SQL
is written for DuckDB.  Stop events have no SQL: what builds on them reads
them as one more table, ``stop_event_fact``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

_READS = re.compile(r"\b(?:FROM|JOIN)\s+([A-Za-z_][A-Za-z0-9_]*)", re.IGNORECASE)


@lru_cache(maxsize=1)
def _files() -> dict[str, str]:
    folder = resources.files("transitlens.operators") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}


def _order(name: str, files: dict[str, str]) -> list[str]:
    seen: list[str] = []
    stack: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        if n in stack:
            raise ValueError(f"cyclic reference SQL at {n}")
        stack.add(n)
        for dep in _READS.findall(files[n]):
            if dep in files and dep != n:
                visit(dep)
        stack.discard(n)
        seen.append(n)

    visit(name)
    return seen


def oracle_sql(name: str) -> str:
    files = _files()
    chain = _order(name, files)
    ctes = ",\n".join(f"{n} AS (\n{files[n].strip()}\n)" for n in chain)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def available() -> list[str]:
    return sorted(_files())


# Queries whose answer the reference SQL states; helper files are not listed.
QUERIES_WITH_SQL = [
    "stage_routes", "stage_stops", "stage_trips", "stage_stop_times", "stage_calendar", "stage_shapes",
    "route_dim", "service_dim", "trip_dim", "shape_dim", "zone_boundary_clean", "zone_dim", "stop_dim",
    "service_times", "route_segments", "corridor_tagging", "corridor_speed",
    "stop_visit_map", "route_trip_counts", "route_lengths", "zone_service", "trip_starts_by_hour",
    "stop_explorer", "top_stops", "busiest_bus_stops", "top_zones", "route_search", "longest_routes",
    "corridor_select", "corridor_speed_matrix", "corridor_summary", "stop_extent", "filter_options",
    "rt_log_typed", "rt_log_window", "latest_stop_updates", "rt_delay_fact", "trip_delay_steps",
    "delay_propagation", "live_delay_propagation", "data_as_of", "route_delay_summary", "route_delay_profile",
    "top_delay_increases", "route_punctuality", "not_null_checks", "unique_checks", "unique_key_checks", "replay_rows_check",
    "feed_header_check", "timetable_reference_check", "stop_headway_gaps", "service_delivery_report", "delay_by_local_hour",
    "shape_distance_check", "fleet_requirement", "arrival_prediction_accuracy", "passenger_wait_time",
    "severe_delay_alerts",
]


class _Lazy(dict):
    def __missing__(self, key):
        if key not in QUERIES_WITH_SQL:
            raise KeyError(key)
        self[key] = oracle_sql(key)
        return self[key]


def all_oracles() -> dict[str, str]:
    """The SQL that reads nothing but landed input tables."""
    texts = {n: oracle_sql(n) for n in QUERIES_WITH_SQL}
    return {n: sql for n, sql in texts.items() if "stop_event_fact" not in _READS.findall(sql)}


ORACLE_SQL = _Lazy()
