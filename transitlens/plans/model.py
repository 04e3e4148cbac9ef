"""The transit model as lazily built DataFrames.

``StaticModel`` derives every staging, dimension, fact and static mart
table from the six raw timetable tables and the boundary features;
``RealtimeModel`` adds the realtime window, latest updates, delays and
delay marts.  Each attribute is a lazy plan; nothing runs until an action
or a write.  A ``TableStore`` may be attached: then each table the model
is asked to *materialize* is written once and later tables read the
stored copy, which cuts lineage and lets a rebuild survive lost executors
without recomputing from raw input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlens import __version__
from transitlens.functions.timeconv import NETWORK_TZ
from transitlens.operators import dimensions, facts, geo, marts, realtime, staging
from transitlens.sources.storage import files_state, stored_copy
from transitlens.sources.tables import RAW_TIMETABLE, read_table, table_path

# Layout keys of the stored tables that grow with the network: rows are
# range-partitioned and sorted by these, so Parquet statistics prune files for
# the common lookups.  The last key has many values, so that a busy route or
# zone fills several ranges.  Staged tables are read whole.  Small fixed-size tables (calendar, routes, zones, shape
# lengths) are written as they are.
CLUSTER_KEYS = {
    "stop_dim": ["lga_name", "stop_id"],
    "trip_dim": ["route_id", "service_id", "trip_id"],
}

# The largest tables are only sorted by such keys within each file: a range
# shuffle of all their columns would cost more than the rest of their build, and
# finding the ranges would run the joins below it a second time.
SORT_KEYS = {
    "rt_delay_fact": ["route_id", "stop_id", "trip_id"],
    "stop_event_fact": ["route_id", "stop_id", "trip_id"],
    "route_segments": ["route_id", "from_stop_id", "trip_id"],
}

# Stop events leave their joins dealt out by trip.  Stored in buckets by trip they
# stay so, and the segments, which follow each trip, need no shuffle.
BUCKET_KEYS = {"stop_event_fact": "trip_id"}

PARTITION_KEYS = {
    "latest_stop_updates": ["ingested_date"],
    "rt_delay_fact": ["ingested_date"],
}


# Tables several reports read; with ``reuse=True`` each is computed once and
# stored (under the shared ``spark.checkpoint.dir``) instead of recomputed per report.
REUSED = ("stop_dim", "trip_dim", "stop_event_fact")


class StaticModel:
    def __init__(self, spark: SparkSession, tables_dir: str, store=None, tz: str = NETWORK_TZ, reuse: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        self.store = store
        self.tz = tz
        self.reuse = reuse
        self._stored: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def _get(self, name: str, build) -> DataFrame:
        if name in self._stored:
            return self._stored[name]
        if self.reuse and name in REUSED:
            self._stored[name] = stored_copy(build(), name)
            return self._stored[name]
        return build()

    def origin(self, *more: str) -> str:
        """What this model's tables are built from: the input files as they are now, and the package's version."""
        paths = [table_path(self.tables_dir, t) for t in (*RAW_TIMETABLE, "zone_features", *more)]
        return f"{__version__} {self.tz} {files_state(self.spark, paths)}"

    def materialize(self, name: str) -> DataFrame:
        """Write table ``name`` to the store (replacing it whole); later tables read it."""
        if self.store is None:
            raise RuntimeError("materialize needs a TableStore")
        # Inputs that change during the build make the table outdated, so they are looked at first.
        origin = self.origin()
        df = getattr(self, name)
        self._stored[name] = self.store.overwrite(
            name, df, partition_by=PARTITION_KEYS.get(name), cluster_by=CLUSTER_KEYS.get(name), origin=origin, sort_by=SORT_KEYS.get(name),
            bucket_by=BUCKET_KEYS.get(name),
        )
        return self._stored[name]

    def use_current(self, name: str) -> DataFrame | None:
        """Read table ``name`` from the store from now on, if it is there and no input has changed since."""
        found = self.store.read_if_built_from(name, self.origin())
        if found is not None:
            self._stored[name] = found
        return found

    # staging
    @property
    def stage_routes(self) -> DataFrame:
        return self._get("stage_routes", lambda: staging.stage_routes(self.raw("gtfs_routes")))

    @property
    def stage_stops(self) -> DataFrame:
        return self._get("stage_stops", lambda: staging.stage_stops(self.raw("gtfs_stops")))

    @property
    def stage_trips(self) -> DataFrame:
        return self._get("stage_trips", lambda: staging.stage_trips(self.raw("gtfs_trips")))

    @property
    def stage_stop_times(self) -> DataFrame:
        return self._get("stage_stop_times", lambda: staging.stage_stop_times(self.raw("gtfs_stop_times")))

    @property
    def stage_calendar(self) -> DataFrame:
        return self._get("stage_calendar", lambda: staging.stage_calendar(self.raw("gtfs_calendar")))

    @property
    def stage_shapes(self) -> DataFrame:
        return self._get("stage_shapes", lambda: staging.stage_shapes(self.raw("gtfs_shapes")))

    # dimensions
    @property
    def route_dim(self) -> DataFrame:
        return self._get("route_dim", lambda: dimensions.route_dim(self.stage_routes))

    @property
    def service_dim(self) -> DataFrame:
        return self._get("service_dim", lambda: dimensions.service_dim(self.stage_calendar))

    @property
    def zone_features(self) -> DataFrame:
        return self.raw("zone_features")

    @property
    def zone_dim(self) -> DataFrame:
        return self._get("zone_dim", lambda: dimensions.zone_dim(self.zone_features))

    @property
    def shape_dim(self) -> DataFrame:
        return self._get("shape_dim", lambda: dimensions.shape_dim(self.stage_shapes))

    @property
    def stop_dim(self) -> DataFrame:
        return self._get("stop_dim", lambda: geo.stop_dim(self.stage_stops, self.zone_dim))

    @property
    def trip_dim(self) -> DataFrame:
        return self._get("trip_dim", lambda: dimensions.trip_dim(self.stage_trips, self.route_dim, self.service_dim))

    # facts
    @property
    def service_times(self) -> DataFrame:
        return facts.service_times(self.stage_stop_times)

    @property
    def stop_event_fact(self) -> DataFrame:
        return self._get(
            "stop_event_fact", lambda: facts.stop_event_fact(self.stage_stop_times, self.trip_dim, self.stop_dim)
        )

    @property
    def route_segments(self) -> DataFrame:
        def build() -> DataFrame:
            events = self.stop_event_fact
            # Fresh events come from the trip join and lie by trip already, as do those in buckets just stored:
            # Spark then leaves this step out.  Events stored by an earlier run are dealt out once.
            return facts.route_segments(events.repartition("trip_id") if "stop_event_fact" in self._stored else events)

        return self._get("route_segments", build)

    # marts
    @property
    def stop_visit_map(self) -> DataFrame:
        return self._get("stop_visit_map", lambda: marts.stop_visit_map(self.stop_event_fact))

    @property
    def route_trip_counts(self) -> DataFrame:
        return self._get("route_trip_counts", lambda: marts.route_trip_counts(self.trip_dim))

    @property
    def route_lengths(self) -> DataFrame:
        return self._get("route_lengths", lambda: marts.route_lengths(self.trip_dim, self.shape_dim, self.route_dim))

    @property
    def zone_service(self) -> DataFrame:
        return self._get("zone_service", lambda: marts.zone_service(self.stop_event_fact, self.zone_dim))

    @property
    def corridor_tagging(self) -> DataFrame:
        return marts.corridor_tagging(self.route_segments)

    @property
    def corridor_speed(self) -> DataFrame:
        return self._get("corridor_speed", lambda: marts.corridor_speed(self.corridor_tagging))

    @property
    def trip_starts_by_hour(self) -> DataFrame:
        return marts.trip_starts_by_hour(self.stop_event_fact)

    @property
    def network_kpi(self) -> DataFrame:
        return self._get(
            "network_kpi",
            lambda: marts.network_kpi(self.stop_visit_map, self.route_trip_counts, self.route_dim, self.trip_starts_by_hour),
        )


class RealtimeModel:
    """Realtime tables over an update log, for one window (replay day or live)."""

    def __init__(
        self,
        static: StaticModel,
        log: DataFrame,
        mode: str = realtime.REPLAY,
        replay_date: str = realtime.DEFAULT_REPLAY_DATE,
        as_of: str = realtime.DEFAULT_AS_OF,
        prune_ingest_dates: bool = False,
        log_table: str | None = None,
    ):
        self.static = static
        self.log_table = log_table
        self.log = log
        self.mode = mode
        self.replay_date = replay_date
        self.as_of = as_of
        self.prune_ingest_dates = prune_ingest_dates
        self._stored: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        return self._stored[name] if name in self._stored else build()

    def origin(self) -> str | None:
        """What the window's tables are built from, if the log is an input table and not any other DataFrame."""
        if self.log_table is None:
            return None
        window = self.replay_date if self.mode == realtime.REPLAY else self.as_of
        return f"{self.mode} {window} {self.prune_ingest_dates} {self.static.origin(self.log_table)}"

    def materialize(self, name: str) -> DataFrame:
        store = self.static.store
        origin = self.origin()
        df = getattr(self, name)
        self._stored[name] = store.overwrite(
            name, df, partition_by=PARTITION_KEYS.get(name), cluster_by=CLUSTER_KEYS.get(name), origin=origin, sort_by=SORT_KEYS.get(name),
        )
        return self._stored[name]

    def current(self, name: str) -> DataFrame:
        """The stored table ``name`` if no input has changed since it was built, else a new one."""
        found = self.static.store.read_if_built_from(name, self.origin())
        return self.materialize(name) if found is None else found

    @property
    def rt_log_typed(self) -> DataFrame:
        return staging.rt_log_typed(self.log)

    @property
    def rt_log_window(self) -> DataFrame:
        return realtime.rt_log_window(
            self.rt_log_typed, self.mode, self.replay_date, self.as_of, self.static.tz, self.prune_ingest_dates
        )

    @property
    def latest_stop_updates(self) -> DataFrame:
        return self._get("latest_stop_updates", lambda: realtime.latest_stop_updates(self.rt_log_window))

    @property
    def rt_delay_fact(self) -> DataFrame:
        return self._get(
            "rt_delay_fact",
            lambda: realtime.rt_delay_fact(self.latest_stop_updates, self.static.stop_event_fact, self.static.tz),
        )

    @property
    def trip_delay_steps(self) -> DataFrame:
        return realtime.trip_delay_steps(self.rt_delay_fact)

    @property
    def delay_propagation(self) -> DataFrame:
        return self._get("delay_propagation", lambda: realtime.delay_propagation(self.trip_delay_steps))

    @property
    def route_punctuality(self) -> DataFrame:
        return realtime.route_punctuality(self.rt_delay_fact)


def realtime_model(static: StaticModel, **window) -> RealtimeModel:
    return RealtimeModel(static, static.raw("rt_update_log"), log_table="rt_update_log", **window)
