"""Selections over the marts: explorers, rankings, searches, grids and summaries.

These run over small marts but never collect: rankings are ``orderBy`` +
``limit`` (planned as a top-k, ``TakeOrderedAndProject``) followed by a
rank over at most k rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.labels import BUCKET_ORDER, CORRIDOR_RULES, bucket_position, route_type_label
from transitlens.functions.text import literal_contains
from transitlens.functions.timeconv import NETWORK_TZ, local_wall_time
from transitlens.operators.geo import OTHER_ZONE


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    """First k rows by ``order`` with rank 1..k (ties broken by ``order`` itself)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def stop_explorer_all(stop_map: DataFrame, stops: DataFrame) -> DataFrame:
    """Mapped stops with their zones and mode labels, before any filter."""
    located = stop_map.where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull())
    zones = stops.select("stop_id", F.col("lga_name").alias("_zone"))
    j = located.join(zones, "stop_id", "left")
    rt = F.coalesce(F.col("route_type"), F.lit(-1)).cast("bigint")
    return j.select(
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        "total_departures",
        rt.alias("route_type"),
        F.coalesce(F.col("_zone"), F.lit(OTHER_ZONE)).alias("lga_name"),
        route_type_label(rt, "Unknown").alias("transport_type"),
    )


def stop_explorer(stop_map: DataFrame, stops: DataFrame, route_type: int = 3, zone: str | None = None) -> DataFrame:
    out = stop_explorer_all(stop_map, stops).where(F.col("route_type") == route_type)
    if zone is not None:
        out = out.where(F.col("lga_name") == zone)
    return out


def top_stops(selected: DataFrame, k: int = 10) -> DataFrame:
    order = [
        F.col("total_departures").desc(),
        F.col("stop_name").asc_nulls_first(),
        F.col("stop_id").asc_nulls_first(),
        F.col("lga_name").asc_nulls_first(),
    ]
    return _ranked(selected, order, k).select("rank", "stop_id", "stop_name", "total_departures", "transport_type")


def busiest_stops(selected: DataFrame, k: int = 10) -> DataFrame:
    order = [
        F.col("total_departures").desc(),
        F.col("stop_name").asc_nulls_first(),
        F.col("stop_id").asc_nulls_first(),
        F.col("lga_name").asc_nulls_first(),
    ]
    return _ranked(selected, order, k).select("rank", "stop_id", "stop_name", "lga_name", "total_departures")


ZONE_METRICS = ("scheduled_stop_visits", "stop_count", "route_count")


def top_zones(zone_service: DataFrame, metric: str = "scheduled_stop_visits", k: int = 15) -> DataFrame:
    if metric not in ZONE_METRICS:
        raise ValueError(f"metric must be one of {ZONE_METRICS}")
    # Identical rows rank separately; the other metrics only make the order total.
    order = [F.col(metric).desc(), F.col("lga_name").asc_nulls_first()] + [
        F.col(m).desc() for m in ZONE_METRICS if m != metric
    ]
    return _ranked(zone_service, order, k).select("rank", "lga_name", "stop_count", "route_count", "scheduled_stop_visits")


def route_search(lengths: DataFrame, mode: str | None = None, text: str | None = "city") -> DataFrame:
    """Routes by mode label and literal, case-insensitive text in either name."""
    out = lengths.select(
        "route_id",
        "route_short_name",
        "route_long_name",
        route_type_label(F.col("route_type"), "Unknown").alias("transport_type"),
        "avg_length_km",
        "min_length_km",
        "max_length_km",
        "shape_count",
    )
    if mode is not None:
        out = out.where(F.col("transport_type") == mode)
    needle = (text or "").strip()
    if needle:
        out = out.where(literal_contains(F.col("route_short_name"), needle) | literal_contains(F.col("route_long_name"), needle))
    return out.orderBy(F.col("avg_length_km").desc(), F.col("route_id").asc())


def longest_routes(selected: DataFrame, k: int = 15) -> DataFrame:
    order = [
        F.col("avg_length_km").desc(),
        F.col("route_id").asc_nulls_first(),
        F.col("route_short_name").asc_nulls_first(),
        F.col("route_long_name").asc_nulls_first(),
    ]
    ranked = _ranked(selected, order, k)
    return ranked.select(
        "rank",
        "route_id",
        F.concat(F.col("route_short_name"), F.lit(" / "), F.col("transport_type")).alias("label"),
        "avg_length_km",
    )


DEFAULT_CORRIDORS = [label for _, label in CORRIDOR_RULES]


def corridor_select(corridors: DataFrame, names=None) -> DataFrame:
    names = DEFAULT_CORRIDORS if names is None else list(names)
    out = corridors.where(F.col("corridor_name").isin(names)).withColumn("bucket_order", bucket_position(F.col("time_bucket")))
    return out.select(
        "corridor_name",
        "time_bucket",
        "bucket_order",
        "unique_trips",
        "analyzed_segments",
        "total_km",
        "total_minutes",
        "corridor_avg_speed_kmh",
    ).orderBy("corridor_name", "bucket_order")


_BUCKET_ALIASES = ["am_peak", "mid_day", "pm_peak", "off_peak"]


def corridor_speed_matrix(selected: DataFrame) -> DataFrame:
    """Corridor x bucket grid; ``pivot`` with the bucket list fixed, so every column exists."""
    grid = selected.groupBy("corridor_name").pivot("time_bucket", BUCKET_ORDER).agg(
        F.first("corridor_avg_speed_kmh").alias("kmh"), F.sum("unique_trips").alias("trips")
    )
    cols = [F.col("corridor_name")]
    for label, alias in zip(BUCKET_ORDER, _BUCKET_ALIASES):
        cols.append(F.col(f"`{label}_kmh`").cast("double").alias(f"{alias}_kmh"))
    for label, alias in zip(BUCKET_ORDER, _BUCKET_ALIASES):
        cols.append(F.coalesce(F.col(f"`{label}_trips`"), F.lit(0)).cast("bigint").alias(f"{alias}_trips"))
    return grid.select(*cols)


def corridor_summary(selected: DataFrame) -> DataFrame:
    order = F.struct(F.col("corridor_avg_speed_kmh"), F.col("corridor_name"), F.col("bucket_order"))
    known = F.when(F.col("corridor_avg_speed_kmh").isNotNull(), order)
    return selected.agg(
        F.count_distinct("corridor_name").alias("corridor_count"),
        F.min_by("corridor_name", known).alias("slowest_corridor"),
        F.min_by("time_bucket", known).alias("slowest_bucket"),
        F.min_by("corridor_avg_speed_kmh", known).alias("slowest_kmh"),
    )


def stop_extent(selected: DataFrame) -> DataFrame:
    return selected.agg(
        F.count(F.lit(1)).alias("stop_rows"),
        F.min("stop_lat").alias("min_lat"),
        F.max("stop_lat").alias("max_lat"),
        F.min("stop_lon").alias("min_lon"),
        F.max("stop_lon").alias("max_lon"),
    )


def filter_options(zones: DataFrame, modes: DataFrame, corridors: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct filter values, numbered per filter in code-point order.

    Each input is a one-column DataFrame of candidate values.  The numbering
    window is partitioned by filter over distinct values only.
    """
    tagged = (
        zones.select(F.lit("zone").alias("filter"), F.col(zones.columns[0]).alias("value"))
        .unionByName(modes.select(F.lit("mode").alias("filter"), F.col(modes.columns[0]).alias("value")))
        .unionByName(corridors.select(F.lit("corridor").alias("filter"), F.col(corridors.columns[0]).alias("value")))
        .unionByName(routes.select(F.lit("route").alias("filter"), F.col(routes.columns[0]).alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    # Binary collation compares UTF-8 bytes, which orders like code points.
    w = Window.partitionBy("filter").orderBy(F.col("value").cast("binary"))
    return tagged.withColumn("position", F.row_number().over(w).cast("bigint"))


def data_as_of(propagation: DataFrame, tz: str = NETWORK_TZ) -> DataFrame:
    return propagation.agg(local_wall_time(F.max("data_as_of"), tz).alias("data_as_of_local"))


def route_delay_summary(propagation: DataFrame, route: str | None = None) -> DataFrame:
    rows = propagation.where(F.col("route_short_name").isNotNull())
    if route is not None:
        rows = rows.where(F.col("route_short_name") == route)
    def key(value: str):
        # Greatest value, then lowest sequence, then lowest name; a null value never wins.
        return F.when(
            F.col(value).isNotNull(),
            F.struct(-F.col(value), F.col("stop_sequence"), F.col("stop_name").isNull(), F.col("stop_name")),
        )

    return rows.groupBy("route_short_name").agg(
        F.max("total_trips_analyzed").alias("max_trips_analyzed"),
        F.min_by("stop_name", key("avg_delay_mins")).alias("worst_stop"),
        F.min_by("avg_delay_mins", key("avg_delay_mins")).alias("worst_delay_mins"),
        F.min_by("stop_name", key("delay_added_mins")).alias("top_increase_stop"),
        F.min_by("delay_added_mins", key("delay_added_mins")).alias("top_increase_mins"),
    )


def route_delay_profile(propagation: DataFrame, route: str = "T100") -> DataFrame:
    rows = propagation.where(F.col("route_short_name") == route)
    return rows.select(
        "stop_sequence",
        "stop_name",
        F.concat(F.col("stop_sequence").cast("string"), F.lit(". "), F.col("stop_name")).alias("stop_label"),
        "total_trips_analyzed",
        "avg_delay_mins",
        "delay_added_mins",
        F.coalesce(F.col("delay_added_mins") > 0, F.lit(False)).alias("delay_increases"),
    ).orderBy(F.col("stop_sequence").asc_nulls_first(), F.col("stop_name").asc_nulls_first())


def top_delay_increases(propagation: DataFrame, route: str = "T100", k: int = 10) -> DataFrame:
    rows = propagation.where((F.col("route_short_name") == route) & (F.col("delay_added_mins") > 0))
    order = [
        F.col("delay_added_mins").desc(),
        F.col("stop_sequence").asc_nulls_first(),
        F.col("stop_name").asc_nulls_first(),
        F.col("avg_delay_mins").desc(),
    ]
    return _ranked(rows, order, k).select("rank", "stop_sequence", "stop_name", "delay_added_mins", "avg_delay_mins")
