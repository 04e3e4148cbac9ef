"""Scheduled facts: stop events and route segments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.clocks import clock_hour_of_day, clock_seconds
from transitlens.functions.labels import departure_bucket

TRIP_COLUMNS = [
    "route_id",
    "service_id",
    "shape_id",
    "direction_id",
    "route_short_name",
    "route_long_name",
    "route_type",
    "route_type_name",
    "agency_id",
]


VISIT_COLUMNS = ["trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time", "shape_dist_traveled"]
CLOCK_COLUMNS = ["scheduled_arrival_seconds", "scheduled_departure_seconds", "departure_hour", "departure_time_bucket"]


def with_clocks(visits: DataFrame) -> DataFrame:
    """``visits`` with service-day seconds, departure hour (mod 24) and time-of-day bucket."""
    timed = visits.select(
        "*",
        clock_seconds(F.col("arrival_time")).alias("scheduled_arrival_seconds"),
        clock_seconds(F.col("departure_time")).alias("scheduled_departure_seconds"),
        clock_hour_of_day(F.col("departure_time")).alias("departure_hour"),
    )
    return timed.select("*", departure_bucket(F.col("departure_hour")).alias("departure_time_bucket"))


def service_times(staged_stop_times: DataFrame) -> DataFrame:
    """Stop times with their clocks as service-day seconds, departure hour and time-of-day bucket."""
    return with_clocks(staged_stop_times.select(*VISIT_COLUMNS)).select(*VISIT_COLUMNS[:-1], *CLOCK_COLUMNS, VISIT_COLUMNS[-1])


def stop_event_fact(stop_times: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Every timetabled stop visit with trip, route, stop, zone and clock attributes.

    Unknown trips drop the visit (inner join); unknown stops keep it with
    null stop attributes (left join).

    The stop join comes first and the trip join last, so the result leaves
    hash-partitioned by ``trip_id``: the per-trip window of the segments and
    the per-trip aggregates downstream reuse that partitioning instead of
    shuffling the largest fact again.  The stop dimension is usually small
    enough for AQE to broadcast at run time; when it is not, a hot stop is a
    skewed key and AQE's skew-join handling splits its partition.

    Clock attributes follow from a visit's own times, so they are derived after
    the joins and never shuffled.
    """
    t = trips.select("trip_id", *TRIP_COLUMNS)
    s = stops.select("stop_id", "stop_name", "stop_lat", "stop_lon", "lga_name")
    joined = stop_times.select(*VISIT_COLUMNS).join(s, "stop_id", "left").join(t, "trip_id")
    return with_clocks(joined).select(
        "trip_id",
        "stop_id",
        "stop_sequence",
        *TRIP_COLUMNS,
        "stop_name",
        "stop_lat",
        "stop_lon",
        "lga_name",
        "arrival_time",
        "departure_time",
        *CLOCK_COLUMNS,
        "shape_dist_traveled",
    )


_NEXT_FIELDS = [
    "stop_sequence",
    "stop_id",
    "stop_name",
    "stop_lat",
    "stop_lon",
    "lga_name",
    "shape_dist_traveled",
    "scheduled_arrival_seconds",
]


# Every other stop-event column, so that rows sharing a sequence (a trip listed
# twice in the trip dimension, a stop in two zones) pair in one fixed order.
_TIE_ORDER = TRIP_COLUMNS + [
    "stop_name",
    "stop_lat",
    "stop_lon",
    "lga_name",
    "arrival_time",
    "departure_time",
    "shape_dist_traveled",
]


def route_segments(stop_events: DataFrame) -> DataFrame:
    """Pair each stop event with its trip's next stop, then drop invalid pairs.

    Pairing happens before filtering, so a dropped pair is never bridged.
    The window is per trip (tens of rows), so no partition grows with the
    network.  One ``lead`` of a struct replaces eight separate leads.
    """
    w = Window.partitionBy("trip_id").orderBy("stop_sequence", "stop_id", *_TIE_ORDER)
    # Exact copies (a trip or stop repeated in the raw tables) sit next to each
    # other in this order and pair with each other as same-stop pairs, which are
    # dropped; so removing them first gives the same segments.  It keeps a trip
    # copied many times from filling one window task, and on input already
    # hash-partitioned by trip_id it adds no exchange.
    paired = stop_events.dropDuplicates().withColumn("nxt", F.lead(F.struct(*_NEXT_FIELDS)).over(w))
    kept = paired.where(
        F.col("nxt").isNotNull()
        & F.coalesce(F.col("nxt.stop_id") != F.col("stop_id"), F.lit(False))
        & F.coalesce(F.col("nxt.shape_dist_traveled") > F.col("shape_dist_traveled"), F.lit(False))
    )
    km = F.col("nxt.shape_dist_traveled") - F.col("shape_dist_traveled")
    secs = F.col("nxt.scheduled_arrival_seconds") - F.col("scheduled_departure_seconds")
    return kept.select(
        "trip_id",
        *TRIP_COLUMNS,
        F.col("stop_sequence").alias("from_stop_sequence"),
        F.col("nxt.stop_sequence").alias("to_stop_sequence"),
        F.col("stop_id").alias("from_stop_id"),
        F.col("stop_name").alias("from_stop_name"),
        F.col("stop_lat").alias("from_stop_lat"),
        F.col("stop_lon").alias("from_stop_lon"),
        F.col("lga_name").alias("from_lga_name"),
        F.col("nxt.stop_id").alias("to_stop_id"),
        F.col("nxt.stop_name").alias("to_stop_name"),
        F.col("nxt.stop_lat").alias("to_stop_lat"),
        F.col("nxt.stop_lon").alias("to_stop_lon"),
        F.col("nxt.lga_name").alias("to_lga_name"),
        "scheduled_departure_seconds",
        F.col("nxt.scheduled_arrival_seconds").alias("scheduled_arrival_seconds"),
        "departure_hour",
        "departure_time_bucket",
        F.col("shape_dist_traveled").alias("from_shape_dist_traveled"),
        F.col("nxt.shape_dist_traveled").alias("to_shape_dist_traveled"),
        km.alias("segment_distance_km"),
        secs.alias("scheduled_travel_time_seconds"),
        F.when(secs != 0, km / secs * 3600).alias("scheduled_speed_kmh"),
    )
