"""Dimensions: routes, services, trips, shapes and council-area zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.geometry import is_empty, orient_rings, parse_geojson_coordinates, to_wkt
from transitlens.functions.labels import route_type_label
from transitlens.functions.text import title_case


def route_dim(staged_routes: DataFrame) -> DataFrame:
    return staged_routes.select(
        "route_id",
        "route_short_name",
        "route_long_name",
        "route_desc",
        "route_type",
        route_type_label(F.col("route_type"), "Other").alias("route_type_name"),
        "agency_id",
    )


def service_dim(staged_calendar: DataFrame) -> DataFrame:
    """Real dates and a weekly pattern; calendars are not expanded to days."""
    wk = F.coalesce(F.col("weekdays_count") > 0, F.lit(False))
    we = F.coalesce(F.col("weekends_count") > 0, F.lit(False))
    return staged_calendar.select(
        "service_id",
        "monday",
        "tuesday",
        "wednesday",
        "thursday",
        "friday",
        "saturday",
        "sunday",
        F.to_date(F.col("start_date").cast("string"), "yyyyMMdd").alias("start_date"),
        F.to_date(F.col("end_date").cast("string"), "yyyyMMdd").alias("end_date"),
        "weekdays_count",
        "weekends_count",
        F.when(wk & we, "Daily / Mixed")
        .when(wk, "Weekday")
        .when(we, "Weekend")
        .otherwise("Inactive")
        .alias("service_pattern"),
    )


def trip_dim(staged_trips: DataFrame, routes: DataFrame, services: DataFrame) -> DataFrame:
    """Trips with route attributes and service pattern; orphans keep null attributes.

    Both dimensions are tiny next to trips; Catalyst broadcasts them when its
    size estimate is under the broadcast threshold and falls back to a
    sort-merge join otherwise, so no unchecked hint is given here.
    """
    r = routes.select(
        "route_id", "route_short_name", "route_long_name", "route_type", "route_type_name", "agency_id"
    )
    s = services.select("service_id", "service_pattern")
    t = staged_trips.withColumn("direction_id", F.col("direction_id").try_cast("bigint"))
    joined = t.join(r, "route_id", "left").join(s, "service_id", "left")
    return joined.select(
        "trip_id",
        "route_id",
        "service_id",
        "trip_headsign",
        "trip_short_name",
        "direction_id",
        "block_id",
        "shape_id",
        "wheelchair_accessible",
        "route_short_name",
        "route_long_name",
        "route_type",
        "route_type_name",
        "agency_id",
        "service_pattern",
    )


def shape_dim(staged_shapes: DataFrame) -> DataFrame:
    """Greatest travelled distance per shape with at least two located points."""
    located = staged_shapes.where(
        F.col("shape_id").isNotNull() & F.col("shape_pt_lat").isNotNull() & F.col("shape_pt_lon").isNotNull()
    )
    return (
        located.groupBy("shape_id")
        .agg(F.max("shape_dist_traveled").alias("max_shape_dist_traveled"), F.count(F.lit(1)).alias("points"))
        .where(F.col("points") >= 2)
        .select("shape_id", "max_shape_dist_traveled")
    )


def scan_zone_geometry(features: DataFrame) -> DataFrame:
    """Boundary features with their coordinates parsed (Polygon lifted to one part)."""
    return features.select(
        "abbname",
        "lga",
        "geometry_type",
        parse_geojson_coordinates(F.col("geometry_type"), F.col("coordinates")).alias("geometry"),
    )


def clean_boundaries(parsed: DataFrame) -> DataFrame:
    """Drop features without geometry and orient rings (outer CCW, holes CW)."""
    kept = parsed.where(F.col("geometry").isNotNull() & ~is_empty(F.col("geometry")))
    return kept.withColumn("geometry", orient_rings(F.col("geometry")))


def zone_boundary_clean(features: DataFrame) -> DataFrame:
    cleaned = clean_boundaries(scan_zone_geometry(features))
    return cleaned.select("abbname", "lga", to_wkt(F.col("geometry_type"), F.col("geometry")).alias("geometry_wkt"))


def zone_dim_from_clean(cleaned: DataFrame) -> DataFrame:
    """Title-cased names; the name column is ``abbname`` when the feed has one, else ``lga``."""
    name_col = "abbname" if "abbname" in cleaned.columns else "lga"
    return cleaned.where(F.col(name_col).isNotNull()).select(
        title_case(F.col(name_col)).alias("lga_name"), F.col("geometry").alias("polygon_geom")
    )


def zone_dim(features: DataFrame) -> DataFrame:
    return zone_dim_from_clean(clean_boundaries(scan_zone_geometry(features)))
