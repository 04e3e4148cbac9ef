"""Hand-worked cases for the tricky semantics (clocks, delays, ties, geometry, rounding)."""

import datetime as dt

from pyspark.sql import functions as F

from transitlens.functions.clocks import clock_seconds, clock_hour_of_day
from transitlens.functions.labels import departure_bucket
from transitlens.functions.text import title_case
from transitlens.operators import facts, geo, marts, realtime
from transitlens.operators.dimensions import clean_boundaries, scan_zone_geometry, zone_dim
from transitlens.functions.timeconv import delay_minutes


def test_clock_parsing(spark):
    rows = [("7:05:00",), ("25:10:00",), ("08:75:00",), ("8:5:00",), (None,), ("n/a",), ("07:00:00\n",), ("06:59:59",),
            ("09:59:59",), ("10:00:00",), ("18:59:59",), ("19:00:00",)]
    df = spark.createDataFrame(rows, "c string")
    h = clock_hour_of_day(F.col("c"))
    got = [tuple(r) for r in df.select(clock_seconds(F.col("c")), h, departure_bucket(h)).collect()]
    assert got == [
        (25500, 7, "AM Peak (7-9h)"),
        (90600, 1, "Off Peak"),
        (33300, 8, "AM Peak (7-9h)"),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (25199, 6, "Off Peak"),
        (35999, 9, "AM Peak (7-9h)"),
        (36000, 10, "Mid Day (10-15h)"),
        (68399, 18, "PM Peak (16-18h)"),
        (68400, 19, "Off Peak"),
    ]


def test_delay_minutes_counts_minute_boundaries(spark):
    tz = "Australia/Adelaide"
    # Service date, due (service seconds), actual arrival (UTC instant).
    rows = [
        (dt.date(2026, 10, 5), 8 * 3600 + 50, dt.datetime(2026, 10, 4, 21, 31, 10)),  # 08:00:50 -> 08:01:10 local (+10:30)
        (dt.date(2026, 10, 5), 8 * 3600, dt.datetime(2026, 10, 4, 21, 29, 50)),  # 08:00:00 -> 07:59:50
        (dt.date(2026, 10, 5), 25 * 3600 + 600, dt.datetime(2026, 10, 5, 14, 43, 0)),  # due 25:10, arrives 01:13 next day
        (dt.date(2026, 10, 4), 3600 + 59 * 60, dt.datetime(2026, 10, 3, 16, 31, 0)),  # due 01:59, arrives 03:01 after the jump
        (None, 100, dt.datetime(2026, 10, 3, 16, 31, 0)),
    ]
    df = spark.createDataFrame(rows, "d date, s bigint, a timestamp")
    got = [r[0] for r in df.select(delay_minutes(F.col("d"), F.col("a"), F.col("s"), tz)).collect()]
    assert got == [1, -1, 3, 62, None]


def test_title_case_capitalises_after_any_non_letter(spark):
    df = spark.createDataFrame([("o'dwyer tea-tree flats (dc)",), (" PORT  adelaide ",), ("éLAN",), (None,)], "s string")
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got == ["O'Dwyer Tea-Tree Flats (Dc)", " Port  Adelaide ", "Élan", None]


LOG_COLS = (
    "ingested_date date, fetched_date date, fetched_at timestamp, entity_id string, trip_id string, route_id string, "
    "direction_id bigint, feed_timestamp timestamp, start_date date, schedule_relationship string, vehicle_id string, "
    "vehicle_label string, trip_update_timestamp timestamp, stop_sequence bigint, stop_id string, arrival_time timestamp"
)


def _log(spark, rows):
    d = dt.date(2026, 10, 5)
    full = [(d, d, fa, "e", "T1", "R1", 0, ft, d, "SCHEDULED", None, None, ut, seq, stop, arr) for fa, ft, ut, seq, stop, arr in rows]
    return spark.createDataFrame(full, LOG_COLS)


def test_latest_update_wins_before_arrival_filter(spark):
    t = dt.datetime(2026, 10, 4, 22, 0)
    later = t + dt.timedelta(minutes=1)
    rows = [
        (t, t, t, 1, "A", t),  # older update with an arrival
        (later, later, later, 1, "A", None),  # newer update without one hides it
        (t, t, None, 2, "B", t),  # null update time loses ...
        (t, t, t, 2, "B", later),  # ... to any value
        (t, t, t, 3, "C", t),  # equal update and feed times: the later fetch wins
        (later, t, t, 3, "C", later),
        (later, t, t, 3, "C", later),  # an exact repeat changes nothing
    ]
    latest = realtime.latest_stop_updates(_log(spark, rows))
    got = {(r.stop_sequence, r.arrival_time) for r in latest.collect()}
    assert got == {(1, None), (2, later), (3, later)}


def test_added_delay_uses_previous_available_stop(spark):
    d = dt.date(2026, 10, 5)
    t = dt.datetime(2026, 10, 4, 22, 0)
    rows = [(d, "T1", "R1", 1, "S1", t, t, t, 2, "X", "a"), (d, "T1", "R1", 2, "S2", t, t, t, 5, "X", "b"),
            (d, "T1", "R1", 5, "S5", t, t, t, 4, "X", "c"), (d, "T1", "R1", 6, "S6", None, t, t, 9, "X", "d")]
    df = spark.createDataFrame(
        rows,
        "start_date date, trip_id string, route_id string, stop_sequence bigint, stop_id string, actual_arrival_time timestamp, "
        "trip_update_timestamp timestamp, feed_timestamp timestamp, delay_minutes bigint, route_short_name string, stop_name string",
    )
    steps = realtime.trip_delay_steps(df).orderBy("stop_sequence").collect()
    assert [(r.stop_sequence, r.delay_minutes, r.delay_added_minutes) for r in steps] == [(1, 2, 0), (2, 5, 3), (5, 4, -1)]
    # A run's added delays sum to its last delay minus its first.
    assert sum(r.delay_added_minutes for r in steps) == steps[-1].delay_minutes - steps[0].delay_minutes


EVENT_COLS = (
    "trip_id string, stop_id string, stop_sequence bigint, route_id string, service_id string, shape_id string, "
    "direction_id bigint, route_short_name string, route_long_name string, route_type bigint, route_type_name string, "
    "agency_id string, stop_name string, stop_lat double, stop_lon double, lga_name string, arrival_time string, "
    "departure_time string, scheduled_arrival_seconds bigint, scheduled_departure_seconds bigint, departure_hour bigint, "
    "departure_time_bucket string, shape_dist_traveled double"
)


def _events(spark, stops):
    rows = [("T1", sid, seq, "R1", "S", "H", 0, "1", "L", 3, "Bus", "A", name, -35.0, 138.0, "Z", None, None, arr, dep, 8,
             "AM Peak (7-9h)", km) for sid, seq, name, arr, dep, km in stops]
    return spark.createDataFrame(rows, EVENT_COLS)


def test_segments_pair_before_filtering(spark):
    ev = _events(spark, [("A", 1, "a", 0, 0, 0.0), ("B", 2, "b", 60, 70, 1.0), ("B", 3, "b", 80, 90, 2.0),
                         ("C", 4, "c", 150, 150, 3.0)])
    segs = facts.route_segments(ev).orderBy("from_stop_sequence").collect()
    assert [(s.from_stop_id, s.to_stop_id, s.from_stop_sequence) for s in segs] == [("A", "B", 1), ("B", "C", 3)]
    assert segs[1].scheduled_travel_time_seconds == 60 and segs[1].scheduled_speed_kmh == 60.0


def test_corridor_rules_and_total_speed(spark):
    ev = _events(spark, [("A", 1, "Stop 1 Currie St", 0, 0, 0.0), ("B", 2, "Stop 2 Grenfell St", 60, 60, 1.0),
                         ("C", 3, "stop grenfell st", 240, 240, 2.0)])
    tagged = marts.corridor_tagging(facts.route_segments(ev))
    assert [r.corridor_name for r in tagged.orderBy("from_stop_sequence").collect()] == ["Grenfell St", "Grenfell St"]
    speed = marts.corridor_speed(tagged).collect()
    # 1 km in 60 s and 1 km in 180 s: 2 km in 240 s = 30 km/h, not the mean of 60 and 20.
    assert [(r.corridor_name, r.analyzed_segments, r.total_km, r.total_minutes, r.corridor_avg_speed_kmh) for r in speed] == [
        ("Grenfell St", 2, 2.0, 4.0, 30.0)
    ]


def test_route_length_weighs_shapes_equally(spark):
    trips = spark.createDataFrame([(f"T{i}", "R1", "SH8") for i in range(100)] + [("T100", "R1", "SH12")],
                                  "trip_id string, route_id string, shape_id string")
    shapes = spark.createDataFrame([("SH8", 8.0), ("SH12", 12.0)], "shape_id string, max_shape_dist_traveled double")
    routes = spark.createDataFrame([("R1", "1", "One", 3)], "route_id string, route_short_name string, route_long_name string, route_type bigint")
    r = marts.route_lengths(trips, shapes, routes).collect()[0]
    assert (r.avg_length_km, r.min_length_km, r.max_length_km, r.shape_count) == (10.0, 8.0, 12.0, 2)


def test_network_kpi_on_empty_inputs(spark):
    sm = spark.createDataFrame([], "stop_id string, stop_name string, stop_lat double, stop_lon double, route_type bigint, total_departures bigint")
    rc = spark.createDataFrame([], "route_short_name string, route_long_name string, route_type bigint, total_trips bigint")
    rd = spark.createDataFrame([], "route_short_name string")
    st = spark.createDataFrame([], "departure_hour bigint, trip_starts bigint")
    assert [tuple(r) for r in marts.network_kpi(sm, rc, rd, st).collect()] == [(0, 0, 0, None, None, None, None)]


def _square(x0, y0, size, clockwise=False):
    ring = [[x0, y0], [x0 + size, y0], [x0 + size, y0 + size], [x0, y0 + size], [x0, y0]]
    return ring[::-1] if clockwise else ring


def test_point_in_polygon_holes_edges_parts_and_overlaps(spark):
    import json

    # Made-up zones: A with a hole, B a two-part multipolygon, C overlapping A.
    zones = spark.createDataFrame(
        [
            ("zone a", None, "Polygon", json.dumps([_square(0, 0, 10, clockwise=True), _square(4, 4, 2)])),
            ("zone b", None, "MultiPolygon", json.dumps([[_square(20, 0, 2)], [_square(30, 0, 2)]])),
            ("zone c", None, "Polygon", json.dumps([_square(8, 8, 4)])),
            ("zone d", None, None, None),
            ("zone e", None, "Polygon", "[]"),
        ],
        "abbname string, lga string, geometry_type string, coordinates string",
    )
    zd = zone_dim(zones)
    assert zd.count() == 3
    stops = spark.createDataFrame(
        [("in", "x", 1.0, 1.0), ("hole", "x", 5.0, 5.0), ("edge", "x", 0.0, 5.0), ("part2", "x", 1.0, 31.0),
         ("both", "x", 9.0, 9.0), ("out", "x", 50.0, 50.0), ("vertex", "x", 4.0, 4.0)],
        "stop_id string, stop_name string, stop_lat double, stop_lon double",
    )
    got = sorted((r.stop_id, r.lga_name) for r in geo.stop_dim(stops, zd, cell_deg=3.0, band_deg=1.5).collect())
    assert got == [("both", "Zone A"), ("both", "Zone C"), ("edge", "Other"), ("hole", "Other"), ("in", "Zone A"),
                   ("out", "Other"), ("part2", "Zone B"), ("vertex", "Other")]


def test_rings_are_oriented(spark):
    import json

    zones = spark.createDataFrame(
        [("z", None, "Polygon", json.dumps([_square(0, 0, 10, clockwise=True), _square(4, 4, 2)]))],
        "abbname string, lga string, geometry_type string, coordinates string",
    )
    geom = clean_boundaries(scan_zone_geometry(zones)).collect()[0].geometry
    outer, hole = geom[0]
    assert outer == _square(0, 0, 10) and hole == _square(4, 4, 2, clockwise=True)


def test_route_search_is_literal_and_case_insensitive(spark):
    from transitlens.operators.insights import route_search

    # Made-up routes: wildcard characters must match only themselves.
    lengths = spark.createDataFrame(
        [("R1", "C.1", "City Loop", 3, 5.0), ("R2", "C11", "Coast%Line", 0, 9.0), ("R3", None, "CITY express", 712, 7.0),
         ("R4", "x", None, 99, 1.0)],
        "route_id string, route_short_name string, route_long_name string, route_type bigint, avg_length_km double",
    ).withColumn("min_length_km", F.col("avg_length_km")).withColumn("max_length_km", F.col("avg_length_km")).withColumn(
        "shape_count", F.lit(1).cast("bigint"))
    def ids(df):
        return [r.route_id for r in df.collect()]

    assert ids(route_search(lengths)) == ["R3", "R1"]
    assert ids(route_search(lengths, text=" c.1 ")) == ["R1"]
    assert ids(route_search(lengths, text="%")) == ["R2"]
    assert ids(route_search(lengths, mode="Unknown", text="  ")) == ["R4"]
    assert ids(route_search(lengths, mode="Express Bus", text="city")) == ["R3"]


def test_copied_trips_give_the_same_segments(spark):
    stops = [("A", 1, "a", 0, 0, 0.0), ("B", 2, "b", 60, 70, 1.0), ("C", 3, "c", 150, 150, 3.0)]
    once = facts.route_segments(_events(spark, stops))
    # The same trip listed fifty times, as a repeated raw row would make it.
    many = facts.route_segments(_events(spark, stops * 50))
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, once.collect()))
    assert many.count() == 2


def test_freshness_checks_at_the_limit_and_without_success(spark):
    from transitlens.operators import quality

    as_of = "2026-10-11T13:32:00Z"
    def t(s):
        return dt.datetime.fromisoformat(s)

    cols = "feed_name string, polled_at timestamp, feed_timestamp timestamp, http_success boolean"
    # Made-up polls: the last success is exactly 3 minutes old and carries a snapshot exactly 10 minutes old.
    ok = spark.createDataFrame([("trip_updates", t("2026-10-11 13:29:00"), t("2026-10-11 13:22:00"), True),
                                ("trip_updates", t("2026-10-11 13:31:00"), None, False)], cols)
    assert quality.poll_freshness(ok, "live", as_of).collect()[0].passed
    assert quality.source_freshness(ok, "live", as_of).collect()[0].passed
    # An older snapshot in the newest successful poll fails, even though an earlier poll was fresh.
    stale = ok.unionByName(spark.createDataFrame([("trip_updates", t("2026-10-11 13:30:00"), t("2026-10-11 13:00:00"), True)], cols))
    assert not quality.source_freshness(stale, "live", as_of).collect()[0].passed
    none = spark.createDataFrame([("trip_updates", t("2026-10-11 13:31:00"), None, False)], cols)
    assert [r.violations for r in quality.poll_freshness(none, "live", as_of).collect()] == [1]
    assert [r.violations for r in quality.source_freshness(none, "live", as_of).collect()] == [1]
    assert quality.poll_freshness(none, "replay", as_of).collect()[0].passed


def test_ratios_round_half_away_from_zero_exactly(spark):
    from transitlens.functions.numeric import round_ratio

    # 12.344999999, a true half, a negative half and a large sum.
    rows = [(12_344_999_999, 10**9), (1_005, 1_000), (-1_005, 1_000), (123_456_789_012_345, 1_000)]
    got = spark.createDataFrame(rows, "n long, d long").select(round_ratio(F.col("n"), F.col("d"))).collect()
    assert [r[0] for r in got] == [12.34, 1.01, -1.01, 123_456_789_012.35]


def test_an_empty_partitioned_table_reads_back(spark):
    from transitlens.sources.storage import TableStore, fresh_dir

    store = TableStore(spark, fresh_dir(spark, "empty"))
    empty = spark.createDataFrame([], "day date, n long")
    assert store.overwrite("t", empty, partition_by=["day"]).count() == 0
    assert store.read("t").dtypes == [("day", "date"), ("n", "bigint")] and store.read("t").count() == 0


def test_a_null_header_line_is_a_present_member(spark):
    from transitlens.operators.quality import feed_header_check

    lines = spark.createDataFrame([("a.zip", "stops.txt", None)], "archive_path string, member string, header_line string")
    got = {r.member: (r.present, r.passed) for r in feed_header_check(lines, {"stops.txt": ["x"], "trips.txt": ["y"]}).collect()}
    assert got == {"stops.txt": (True, False), "trips.txt": (False, False)}


def test_published_polls_parse_back(spark):
    from transitlens.streaming.status import parse_poll_status, poll_status_messages

    # Made-up polls: a fraction of a second, other offsets, and a value that is not UTF-8.
    body = '{"feed_name": "f", "polled_at": "%s", "feed_timestamp": %s, "entity_count": 1, "http_success": true}'
    times = ["2026-10-06T09:00:00.25+10:30", "2026-10-06T14:00:00Z", "2026-10-06T23:30:00-05:00", "2026-10-06T01:00:00+13:00"]
    feed_times = ["5", "1790000000.123457", "-5.25", "null"]
    rows = [("t", 0, i, (body % t).encode()) for i, t in enumerate(zip(times, feed_times))] + [("t", 0, 9, b"\xff{}")]
    accepted, rejects = parse_poll_status(spark.createDataFrame(rows, "topic string, partition int, offset long, value binary"))
    sent = poll_status_messages(accepted).selectExpr("'t' topic", "0 partition", "0L offset", "value")
    assert sorted(map(tuple, parse_poll_status(sent)[0].collect())) == sorted(map(tuple, accepted.collect()))
    micros = accepted.selectExpr("unix_micros(feed_timestamp) AS t").collect()
    assert [r.t for r in micros] == [5_000_000, 1790000000123457, -5_250_000, None]
    assert accepted.count() == 4 and [(r.offset, r.reason) for r in rejects.collect()] == [(9, "not a JSON object")]


def test_failed_polls_are_outcomes_beside_snapshots(spark):
    from transitlens.streaming.snapshots import snapshot_poll_outcomes

    # Made-up polls: one landed a broken snapshot, one landed none.
    landed = spark.sql("SELECT 'a' AS path, X'FF' AS content, TIMESTAMP '2026-10-06 20:00:00' AS fetched_at")
    lost = spark.sql("""SELECT DATE '2026-10-07' AS polled_date, TIMESTAMP '2026-10-06 20:01:00' AS polled_at, 'trip_updates' AS feed_name,
        CAST(NULL AS TIMESTAMP) AS feed_timestamp, 0L AS entity_count, false AS http_success, 'timed out' AS error_message""")
    got = sorted((str(r.polled_date), r.polled_at.minute, r.http_success, r.error_message)
                 for r in snapshot_poll_outcomes(landed, lost).collect())
    assert got == [("2026-10-07", 0, False, "undecodable feed snapshot"), ("2026-10-07", 1, False, "timed out")]


def test_poll_times_take_every_offset_form(spark):
    from transitlens.streaming.status import parse_poll_status

    # Made-up polls at one instant, then times without an offset or that are none.
    same = ["2026-10-06T02:00:00+00:00", "2026-10-06T02:00Z", "2026-10-06T02Z", "20261006T020000Z", "2026-10-06T11:30:00+0930", "2026-10-06T11+09",
            "2026-10-05T21:00:00-05", "2026-10-06 02:00:00.000z", "2026-10-06T02:00:00,0000000Z", "2026-10-06T11:30:15+09:30:15"]
    same[5] = "2026-10-06T11:00+09"
    wrong = ["2026-10-06T02:00:00", "2026-10-06", "2026-10-06T02:00:00 Adelaide", "2026-13-06T02:00:00Z", "2026-10-06T25:00:00Z", "+09:30", ""]
    body = '{"feed_name": "f", "polled_at": "%s", "entity_count": 1, "http_success": true}'
    rows = [("t", 0, i, (body % t).encode()) for i, t in enumerate(same + wrong)]
    accepted, rejects = parse_poll_status(spark.createDataFrame(rows, "topic string, partition int, offset long, value binary"))
    assert {r.offset for r in rejects.collect()} == set(range(len(same), len(same + wrong)))
    assert {str(r.polled_at) for r in accepted.collect()} == {"2026-10-06 02:00:00"} and accepted.count() == len(same)
    assert sorted(str(r.polled_date) for r in accepted.collect()) == ["2026-10-05"] + ["2026-10-06"] * (len(same) - 1)


def test_loading_keeps_the_archive_landed_last(spark, tmp_path):
    import os
    import zipfile

    import pytest

    from transitlens.plans.builds import ingest_static_feed
    from transitlens.sources.schemas import MEMBER_COLUMNS
    from transitlens.sources.storage import TableStore, fresh_dir

    def land(name, value, landed):
        with zipfile.ZipFile(tmp_path / name, "w") as z:
            for member, columns in MEMBER_COLUMNS.items():
                z.writestr(member, ",".join(columns) + "\n" + ",".join([value] * len(columns)) + "\n")
        os.utime(tmp_path / name, (landed, landed))

    store = TableStore(spark, fresh_dir(spark, "raw"))
    land("october.zip", "new", 2_000_000)
    land("september.zip", "old", 1_000_000)
    assert [ingest_static_feed(spark, str(tmp_path), store).count() for _ in range(3)] == [6, 0, 0]
    (tmp_path / "november.zip").write_bytes((tmp_path / "october.zip").read_bytes()[:200])
    with pytest.raises(ValueError, match="header check"):
        ingest_static_feed(spark, str(tmp_path), store)
    assert store.read("gtfs_routes").first().route_id == "new"
