"""Static marts over the scheduled facts: visits, trips, lengths, zones, corridors, KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.labels import NON_CORRIDOR, corridor_of
from transitlens.functions.numeric import nano_units, round_decimal9, round_ratio


def stop_visit_map(stop_events: DataFrame) -> DataFrame:
    """Visits per stop and mode over the whole timetable (nulls group together)."""
    return stop_events.groupBy("stop_id", "stop_name", "stop_lat", "stop_lon", "route_type").agg(
        F.count(F.lit(1)).alias("total_departures")
    )


def route_trip_counts(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("route_short_name").isNotNull())
        .groupBy("route_short_name", "route_long_name", "route_type")
        .agg(F.count_distinct("trip_id").alias("total_trips"))
    )


def route_lengths(trips: DataFrame, shapes: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route: mean, min and max shape length, each shape counted once.

    Route/shape pairs are reduced before joining, so a shape's trip count
    never weighs the mean.  Means are exact over lengths taken to 9 decimals.
    """
    pairs = trips.where(F.col("shape_id").isNotNull()).select("route_id", "shape_id").distinct()
    long_shapes = shapes.where(F.col("max_shape_dist_traveled") > 0).select("shape_id", "max_shape_dist_traveled")
    r = routes.select("route_id", "route_short_name", "route_long_name", "route_type")
    joined = pairs.join(long_shapes, "shape_id").join(r, "route_id")
    km = F.col("max_shape_dist_traveled")
    return joined.groupBy("route_id", "route_short_name", "route_long_name", "route_type").agg(
        round_ratio(F.sum(nano_units(km)), F.count(F.lit(1)) * F.lit(10**9)).alias("avg_length_km"),
        round_decimal9(F.min(km)).alias("min_length_km"),
        round_decimal9(F.max(km)).alias("max_length_km"),
        F.count(F.lit(1)).alias("shape_count"),
    )


def zone_service(stop_events: DataFrame, zones: DataFrame) -> DataFrame:
    """Served stops, routes and visits per zone; aggregated before the join to zones.

    Visits are counted per stop and route first: both distinct counts then run
    over those few rows, and no copy of the stop events is made for either.
    """
    visits = stop_events.groupBy("lga_name", "stop_id", "route_id").agg(F.count(F.lit(1)).alias("visits"))
    stops = visits.groupBy("lga_name", "stop_id").agg(F.sum("visits").alias("visits"))
    routes = visits.select("lga_name", "route_id").distinct().groupBy("lga_name").agg(F.count("route_id").alias("route_count"))
    per_zone = stops.groupBy("lga_name").agg(
        F.count("stop_id").alias("stop_count"), F.sum("visits").alias("scheduled_stop_visits")
    ).join(routes, "lga_name")
    return per_zone.join(zones.select("lga_name"), "lga_name").select(
        "lga_name", "stop_count", "route_count", "scheduled_stop_visits"
    )


def corridor_tagging(segments: DataFrame, rules=None) -> DataFrame:
    return segments.select(
        "trip_id",
        "from_stop_sequence",
        "from_stop_id",
        "to_stop_id",
        "from_stop_name",
        "to_stop_name",
        "departure_time_bucket",
        "segment_distance_km",
        "scheduled_travel_time_seconds",
        "scheduled_speed_kmh",
        corridor_of(F.col("from_stop_name"), F.col("to_stop_name"), rules).alias("corridor_name"),
    )


def corridor_speed(tagged: DataFrame, max_kmh: float = 80.0) -> DataFrame:
    """Corridor speed per bucket as total distance over total time (not a mean of speeds)."""
    kept = tagged.where(
        (F.col("corridor_name") != NON_CORRIDOR)
        & (F.col("scheduled_travel_time_seconds") > 0)
        & (F.col("scheduled_speed_kmh") <= max_kmh)
        & F.col("departure_time_bucket").isNotNull()
    )
    g = kept.groupBy(F.col("corridor_name"), F.col("departure_time_bucket").alias("time_bucket"))
    agg = g.agg(
        F.count_distinct("trip_id").alias("unique_trips"),
        F.count(F.lit(1)).alias("analyzed_segments"),
        F.sum(nano_units(F.col("segment_distance_km"))).alias("_km9"),
        F.sum("scheduled_travel_time_seconds").alias("_secs"),
    )
    return agg.select(
        "corridor_name",
        "time_bucket",
        "unique_trips",
        "analyzed_segments",
        round_ratio(F.col("_km9"), F.lit(10**9)).alias("total_km"),
        round_ratio(F.col("_secs"), F.lit(60)).alias("total_minutes"),
        round_ratio(F.col("_km9") * F.lit(3600), F.col("_secs") * F.lit(10**9)).alias("corridor_avg_speed_kmh"),
    )


def observed_corridor_speed(segments: DataFrame, delays: DataFrame, max_kmh: int = 80) -> DataFrame:
    """Observed beside scheduled speed of city corridors per time-of-day bucket.

    A passage is a route segment with a reported arrival at both of its stops
    on one service date; both times run from arrival to arrival.  Passages faster
    than ``max_kmh`` are left out, and equal ones count once.
    """
    corridor = corridor_segments(segments).select(
        "corridor_name", F.col("departure_time_bucket").alias("time_bucket"), "trip_id",
        "from_stop_sequence", "from_stop_id", "to_stop_sequence", "to_stop_id",
        nano_units(F.col("segment_distance_km")).alias("km9")).distinct()
    arrivals = delays.where(F.col("start_date").isNotNull() & F.col("actual_arrival_time").isNotNull()
                            & F.col("scheduled_arrival_seconds").isNotNull())

    def at(end: str) -> DataFrame:
        return arrivals.select(
            "start_date", "trip_id", F.col("stop_sequence").alias(f"{end}_stop_sequence"), F.col("stop_id").alias(f"{end}_stop_id"),
            F.unix_micros("actual_arrival_time").alias(f"{end}_actual"), F.col("scheduled_arrival_seconds").alias(f"{end}_due")).distinct()

    passages = corridor.join(at("from"), ["trip_id", "from_stop_sequence", "from_stop_id"]).join(
        at("to"), ["start_date", "trip_id", "to_stop_sequence", "to_stop_id"])
    timed = passages.select("corridor_name", "time_bucket", "km9", (F.col("to_actual") - F.col("from_actual")).alias("micros"),
                            (F.col("to_due") - F.col("from_due")).alias("seconds"))
    # km / h = km9 / 10^9 * 3600 * 10^6 / micros, compared without a division.
    slow_enough = F.col("km9") * F.lit(18) <= F.col("micros").cast("decimal(20,0)") * F.lit(5 * max_kmh)
    sums = timed.where((F.col("micros") > 0) & (F.col("seconds") > 0) & slow_enough).groupBy("corridor_name", "time_bucket").agg(
        F.count(F.lit(1)).alias("passages"), F.sum("km9").alias("km9"), F.sum("micros").alias("micros"), F.sum("seconds").alias("seconds"))
    return sums.select(
        "corridor_name", "time_bucket", "passages",
        round_ratio(F.col("km9") * F.lit(18), F.col("micros") * F.lit(5)).alias("observed_speed_kmh"),
        round_ratio(F.col("km9") * F.lit(3600), F.col("seconds") * F.lit(10**9)).alias("scheduled_speed_kmh"))


def corridor_segments(segments: DataFrame) -> DataFrame:
    """Route segments in a named city corridor whose departure has a time-of-day bucket."""
    named = segments.withColumn("corridor_name", corridor_of(F.col("from_stop_name"), F.col("to_stop_name")))
    return named.where((F.col("corridor_name") != NON_CORRIDOR) & F.col("departure_time_bucket").isNotNull())


def trip_starts_by_hour(stop_events: DataFrame) -> DataFrame:
    """Trips starting per hour, by the departure hour of each trip's lowest-sequence stop.

    Expressed as aggregations (partial + final) rather than a window: one
    ``min_by`` per trip, then one count per hour, unioned with the hours seen
    on any stop so that hours without starts show 0.
    """
    starts = (
        stop_events.groupBy("trip_id")
        # Lowest sequence; among rows sharing it the lowest hour (null first) is
        # the deterministic pick.  A null sequence never marks a start.
        .agg(
            F.min_by(
                "departure_hour",
                F.when(F.col("stop_sequence").isNotNull(), F.struct("stop_sequence", "departure_hour")),
            ).alias("departure_hour")
        )
        .where(F.col("departure_hour").between(0, 23))
        .select("departure_hour", F.lit(1).alias("n"))
    )
    seen = stop_events.where(F.col("departure_hour").between(0, 23)).select("departure_hour", F.lit(0).alias("n"))
    return (
        starts.unionByName(seen)
        .groupBy("departure_hour")
        .agg(F.sum("n").cast("bigint").alias("trip_starts"))
        .select(F.col("departure_hour").cast("bigint").alias("departure_hour"), "trip_starts")
    )


def network_kpi(stop_map: DataFrame, route_counts: DataFrame, routes: DataFrame, starts: DataFrame) -> DataFrame:
    """One-row snapshot.  Each metric is a one-row aggregate; they are stacked and
    folded by a single global aggregate (no cross join), which also yields one
    row on empty inputs."""
    stops = stop_map.where(F.col("stop_lat").isNotNull()).agg(F.count_distinct("stop_id").alias("total_stops"))
    visits = stop_map.agg(F.sum("total_departures").alias("total_departures"))
    n_routes = routes.agg(F.count_distinct("route_short_name").alias("total_routes"))
    per_stop = stop_map.groupBy("stop_id", "stop_name").agg(F.sum("total_departures").alias("n"))
    top_stop = per_stop.agg(F.min_by("stop_name", F.struct(-F.col("n"), F.col("stop_id"))).alias("top_stop"))
    per_route = route_counts.groupBy("route_short_name").agg(F.sum("total_trips").alias("n"))
    busiest = per_route.agg(
        F.min_by("route_short_name", F.struct(-F.col("n"), F.col("route_short_name"))).alias("busiest_route"),
        F.min_by("n", F.struct(-F.col("n"), F.col("route_short_name"))).alias("busiest_route_trips"),
    )
    peak = starts.agg(F.min_by("departure_hour", F.struct(-F.col("trip_starts"), F.col("departure_hour"))).alias("peak_hour"))
    stacked = (
        stops.unionByName(visits, allowMissingColumns=True)
        .unionByName(n_routes, allowMissingColumns=True)
        .unionByName(top_stop, allowMissingColumns=True)
        .unionByName(busiest, allowMissingColumns=True)
        .unionByName(peak, allowMissingColumns=True)
    )
    return stacked.agg(
        F.coalesce(F.max("total_stops"), F.lit(0)).cast("bigint").alias("total_stops"),
        F.coalesce(F.max("total_departures"), F.lit(0)).cast("bigint").alias("total_departures"),
        F.coalesce(F.max("total_routes"), F.lit(0)).cast("bigint").alias("total_routes"),
        F.max("top_stop").alias("top_stop"),
        F.max("busiest_route").alias("busiest_route"),
        F.max("busiest_route_trips").cast("bigint").alias("busiest_route_trips"),
        F.max("peak_hour").cast("bigint").alias("peak_hour"),
    )
