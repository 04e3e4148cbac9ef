"""Fixed schemas of the inputs.

The timetable member columns are those of the GTFS static files as the
network publishes them, in file order; every column is a nullable string.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Timetable members and their header columns, in order.
MEMBER_COLUMNS = {
    "routes.txt": [
        "route_id", "agency_id", "route_short_name", "route_long_name", "route_desc",
        "route_type", "route_url", "route_color", "route_text_color", "RouteGroup",
    ],
    "stops.txt": [
        "stop_id", "stop_code", "stop_name", "stop_desc", "stop_lat", "stop_lon",
        "zone_id", "stop_url", "location_type", "parent_station", "stop_timezone", "wheelchair_boarding",
    ],
    "trips.txt": [
        "route_id", "service_id", "trip_id", "trip_headsign", "trip_short_name",
        "direction_id", "block_id", "shape_id", "wheelchair_accessible",
    ],
    "stop_times.txt": [
        "trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence", "stop_headsign",
        "pickup_type", "drop_off_type", "shape_dist_traveled", "timepoint",
        "pickup_booking_rule_id", "drop_off_booking_rule_id",
    ],
    "calendar.txt": [
        "service_id", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday",
        "sunday", "start_date", "end_date",
    ],
    "shapes.txt": ["shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence", "shape_dist_traveled"],
}

# Raw table name of each member.
MEMBER_TABLES = {
    "routes.txt": "gtfs_routes",
    "stops.txt": "gtfs_stops",
    "trips.txt": "gtfs_trips",
    "stop_times.txt": "gtfs_stop_times",
    "calendar.txt": "gtfs_calendar",
    "shapes.txt": "gtfs_shapes",
}


def member_schema(member: str) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in MEMBER_COLUMNS[member]])


HEADER_TYPE = ArrayType(StructType([StructField("key", StringType()), StructField("value", BinaryType())]))

MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("headers", HEADER_TYPE),
    ]
)

UPDATE_LOG_SCHEMA = StructType(
    [
        StructField("ingested_date", DateType()),
        StructField("ingested_at", TimestampType()),
        StructField("feed_timestamp", TimestampType()),
        StructField("source_gcs_uri", StringType()),
        StructField("entity_id", StringType()),
        StructField("trip_id", StringType()),
        StructField("route_id", StringType()),
        StructField("direction_id", LongType()),
        StructField("start_date", StringType()),
        StructField("schedule_relationship", StringType()),
        StructField("vehicle_id", StringType()),
        StructField("vehicle_label", StringType()),
        StructField("trip_update_timestamp", TimestampType()),
        StructField("stop_sequence", LongType()),
        StructField("stop_id", StringType()),
        StructField("arrival_time", TimestampType()),
        StructField("fetched_date", DateType()),
        StructField("fetched_at", TimestampType()),
    ]
)

POLL_STATUS_SCHEMA = StructType(
    [
        StructField("polled_date", DateType(), False),
        StructField("polled_at", TimestampType(), False),
        StructField("feed_name", StringType(), False),
        StructField("feed_timestamp", TimestampType()),
        StructField("entity_count", LongType(), False),
        StructField("http_success", BooleanType(), False),
        StructField("error_message", StringType()),
    ]
)
