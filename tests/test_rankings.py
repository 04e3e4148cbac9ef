"""Hand-worked rows for rankings and summaries: ties, nulls and repeats."""

from transitlens.operators import insights


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_stops_break_ties_by_name_then_id_then_zone(spark):
    stops = spark.createDataFrame(
        [("3", "B", "x", 5), ("2", "B", "x", 5), ("1", None, "x", 5), ("9", "A", "x", 7), ("2", "B", None, 5), ("0", "Z", "x", 1)],
        "stop_id string, stop_name string, lga_name string, total_departures long").selectExpr("*", "'Bus' AS transport_type")
    assert _rows(insights.top_stops(stops, 5)) == [
        (1, "9", "A", 7, "Bus"), (2, "1", None, 5, "Bus"), (3, "2", "B", 5, "Bus"), (4, "2", "B", 5, "Bus"), (5, "3", "B", 5, "Bus")]
    assert [r[3] for r in _rows(insights.busiest_stops(stops, 4))] == ["x", "x", None, "x"]


def test_top_zones_rank_repeated_rows_apart(spark):
    zones = spark.createDataFrame([("B", 2, 9, 10), ("A", 3, 1, 10), ("A", 3, 1, 10), ("C", 4, 1, 2)],
                                  "lga_name string, stop_count long, route_count long, scheduled_stop_visits long")
    assert [r[:2] for r in _rows(insights.top_zones(zones))] == [(1, "A"), (2, "A"), (3, "B"), (4, "C")]
    assert [r[:2] for r in _rows(insights.top_zones(zones, "route_count", 2))] == [(1, "B"), (2, "A")]


def test_filter_options_are_distinct_and_in_code_point_order(spark):
    values = lambda *v: spark.createDataFrame([(x,) for x in v], "value string")
    got = insights.filter_options(values("b", "B", "é", "b", None), values("Bus"), values(None), values("10", "9", "9 "))
    assert sorted(_rows(got)) == [("mode", "Bus", 1), ("route", "10", 1), ("route", "9", 2), ("route", "9 ", 3),
                                  ("zone", "B", 1), ("zone", "b", 2), ("zone", "é", 3)]


PROPAGATION = "route_short_name string, stop_sequence long, stop_name string, total_trips_analyzed long, avg_delay_mins double, delay_added_mins double"
DELAYS = [
    ("T1", 1, "a", 4, 2.0, None), ("T1", 3, "c", 9, 5.0, 1.5), ("T1", 2, "b", 7, 5.0, 1.5), ("T1", 2, None, 1, 5.0, 1.5),
    ("T1", 4, "d", 2, None, -3.0), ("T2", 1, "e", 1, None, None), ("T2", 2, "f", 1, None, -1.0), (None, 1, "g", 50, 9.0, 9.0)]


def test_worst_stops_take_the_earliest_of_equal_delays(spark):
    delays = spark.createDataFrame(DELAYS, PROPAGATION)
    assert sorted(_rows(insights.route_delay_summary(delays))) == [("T1", 9, "b", 5.0, "b", 1.5), ("T2", 1, None, None, "f", -1.0)]
    assert _rows(insights.route_delay_summary(delays, "T3")) == []


def test_delay_increases_are_above_zero_only(spark):
    delays = spark.createDataFrame(DELAYS, PROPAGATION)
    assert _rows(insights.top_delay_increases(delays, "T1", 2)) == [(1, 2, None, 1.5, 5.0), (2, 2, "b", 1.5, 5.0)]
    assert _rows(insights.top_delay_increases(delays, "T2")) == []
