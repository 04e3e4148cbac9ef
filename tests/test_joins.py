"""Hand-worked rows for the joins and dimensions: orphans, repeats and stops in two zones."""

import datetime as dt

from transitlens.operators import dimensions, facts, marts, staging


def _raw(spark, columns, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))


def test_trips_keep_orphans_and_repeats(spark):
    trips = _raw(spark, "trip_id route_id service_id trip_headsign trip_short_name direction_id block_id shape_id wheelchair_accessible", [
        ("T1", "R1", "S1", None, None, "0", None, None, None),
        ("T1", "R1", "S1", None, None, "0", None, None, None),
        ("T2", "gone", "gone", None, None, "x", None, None, None),
        (None, "R1", "S1", None, None, "1", None, None, None)])
    routes = _raw(spark, "route_id route_short_name route_long_name route_desc route_type agency_id", [("R1", "1", None, None, "3", "A")])
    calendar = _raw(spark, " ".join(["service_id", *staging.DAYS, "start_date", "end_date"]),
                    [("S1", "1", "0", "0", "0", "0", "1", "0", "20260928", None), ("S2", None, "0", "0", "0", "0", "0", "0", "20260928", "20261011")])
    services = dimensions.service_dim(staging.stage_calendar(calendar))
    assert {(r.service_id, r.start_date, r.end_date, r.service_pattern) for r in services.collect()} == {
        ("S1", dt.date(2026, 9, 28), None, "Daily / Mixed"), ("S2", dt.date(2026, 9, 28), dt.date(2026, 10, 11), "Inactive")}
    got = dimensions.trip_dim(staging.stage_trips(trips), dimensions.route_dim(staging.stage_routes(routes)), services)
    assert sorted((r.trip_id, r.direction_id, r.route_short_name, r.service_pattern) for r in got.collect()) == [
        ("T1", 0, "1", "Daily / Mixed"), ("T1", 0, "1", "Daily / Mixed"), ("T2", None, None, None)]


def test_stop_events_drop_unknown_trips_and_keep_unknown_stops(spark):
    visits = spark.createDataFrame(
        [("T", "two zones", 1), ("T", "gone", 2), ("gone", "two zones", 1), ("T", "one", 3), ("T", "one", 3)],
        "trip_id string, stop_id string, stop_sequence long").selectExpr(
        "*", "'08:00:00' AS arrival_time", "'24:10:00' AS departure_time", "1.5D AS shape_dist_traveled")
    trips = spark.createDataFrame([("T",)], "trip_id string").selectExpr("*", *[f"'{c}' AS {c}" for c in facts.TRIP_COLUMNS])
    stops = spark.createDataFrame([("two zones", "x", 1.0, 2.0, "A"), ("two zones", "x", 1.0, 2.0, "B"), ("one", None, 1.0, 2.0, "A")],
                                  "stop_id string, stop_name string, stop_lat double, stop_lon double, lga_name string")
    events = facts.stop_event_fact(facts.service_times(visits), trips, stops)
    rows = [(r.stop_id, r.stop_sequence, r.lga_name or "", r.scheduled_departure_seconds, r.departure_hour) for r in events.collect()]
    assert sorted(rows) == [("gone", 2, "", 87000, 0), ("one", 3, "A", 87000, 0), ("one", 3, "A", 87000, 0),
                            ("two zones", 1, "A", 87000, 0), ("two zones", 1, "B", 87000, 0)]
    zones = spark.createDataFrame([("A",), ("B",), ("C",)], "lga_name string")
    assert {tuple(r) for r in marts.zone_service(events, zones).collect()} == {("A", 2, 1, 3), ("B", 1, 1, 1)}


def test_shapes_need_two_located_points(spark):
    rows = [("S", 1.0, 1.0, 2.0), ("S", 1.0, 2.0, 5.0), ("S", None, 2.0, 9.0), ("short", 1.0, 1.0, 3.0), ("short", 1.0, None, 4.0)]
    points = spark.createDataFrame(rows, "shape_id string, shape_pt_lat double, shape_pt_lon double, shape_dist_traveled double")
    assert [tuple(r) for r in dimensions.shape_dim(points).collect()] == [("S", 5.0)]
