"""Staging: type the raw timetable members and the realtime update log.

Raw timetable tables are all-string, as read from CSV.  Staging keeps the
columns the model uses and casts them; malformed numbers fail the job
rather than silently becoming null.  Rows are never deduplicated here:
repeats are reported by the data checks, not hidden.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.strict import strict_cast, strict_date

DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def stage_routes(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("route_id").isNotNull()).select(
        "route_id",
        "route_short_name",
        "route_long_name",
        "route_desc",
        strict_cast(F.col("route_type"), "bigint", "routes.route_type").alias("route_type"),
        "agency_id",
    )


def stage_stops(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("stop_id").isNotNull()).select(
        "stop_id",
        "stop_name",
        strict_cast(F.col("stop_lat"), "double", "stops.stop_lat").alias("stop_lat"),
        strict_cast(F.col("stop_lon"), "double", "stops.stop_lon").alias("stop_lon"),
    )


def stage_trips(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("trip_id").isNotNull()).select(
        "trip_id",
        "route_id",
        "service_id",
        "trip_headsign",
        "trip_short_name",
        "direction_id",
        "block_id",
        "shape_id",
        "wheelchair_accessible",
    )


def stage_stop_times(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull()).select(
        "trip_id",
        "stop_id",
        strict_cast(F.col("stop_sequence"), "bigint", "stop_times.stop_sequence").alias("stop_sequence"),
        "arrival_time",
        "departure_time",
        strict_cast(F.col("shape_dist_traveled"), "double", "stop_times.shape_dist_traveled").alias(
            "shape_dist_traveled"
        ),
    )


def stage_calendar(raw: DataFrame) -> DataFrame:
    typed = raw.where(F.col("service_id").isNotNull()).select(
        "service_id",
        *[strict_cast(F.col(d), "bigint", f"calendar.{d}").alias(d) for d in DAYS],
        strict_cast(F.col("start_date"), "bigint", "calendar.start_date").alias("start_date"),
        strict_cast(F.col("end_date"), "bigint", "calendar.end_date").alias("end_date"),
    )
    # Plain "+" keeps SQL null semantics: one unknown flag makes the count unknown.
    return typed.withColumn(
        "weekdays_count", F.col("monday") + F.col("tuesday") + F.col("wednesday") + F.col("thursday") + F.col("friday")
    ).withColumn("weekends_count", F.col("saturday") + F.col("sunday"))


def stage_shapes(raw: DataFrame) -> DataFrame:
    return raw.select(
        "shape_id",
        strict_cast(F.col("shape_pt_lat"), "double", "shapes.shape_pt_lat").alias("shape_pt_lat"),
        strict_cast(F.col("shape_pt_lon"), "double", "shapes.shape_pt_lon").alias("shape_pt_lon"),
        "shape_pt_sequence",
        strict_cast(F.col("shape_dist_traveled"), "double", "shapes.shape_dist_traveled").alias(
            "shape_dist_traveled"
        ),
    )


def rt_log_typed(log: DataFrame) -> DataFrame:
    """Type the update log; fetch date and time fall back to the legacy ingest columns."""
    return log.select(
        "ingested_date",
        F.coalesce("fetched_date", "ingested_date").alias("fetched_date"),
        F.coalesce("fetched_at", "ingested_at").alias("fetched_at"),
        "entity_id",
        "trip_id",
        "route_id",
        F.col("direction_id").cast("bigint").alias("direction_id"),
        "feed_timestamp",
        strict_date(F.col("start_date"), "yyyy-MM-dd", "update_log.start_date").alias("start_date"),
        "schedule_relationship",
        "vehicle_id",
        "vehicle_label",
        "trip_update_timestamp",
        F.col("stop_sequence").cast("bigint").alias("stop_sequence"),
        "stop_id",
        "arrival_time",
    )
