"""Reports on feeds, service days and corridors, against plain Python or hand-worked rows."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_dir
from transitlens.operators import feed_health, marts, quality
from transitlens.plans import builds, jobs
from transitlens.sources.storage import TableStore

AS_OF = "2026-10-11T13:32:00Z"


def outages_by_hand(polls, as_of, minutes=3):
    by_feed = defaultdict(list)
    for feed, at, ok in polls:
        by_feed[feed].append((at, ok))
    out = set()
    for feed, rows in by_feed.items():
        marks = sorted({at for at, ok in rows if ok} | {min(at for at, _ in rows)})
        for start, end in zip(marks, [*marks[1:], None]):
            length = (end or as_of) - start
            if length > dt.timedelta(minutes=minutes):
                failed = sum(not ok and at >= start and (end is None or at < end) for at, ok in rows)
                out.add((feed, start, end, length // dt.timedelta(seconds=1), failed))
    return out


def test_outages_equal_a_plain_search(spark):
    accepted = jobs.poll_status(spark, data_dir("sf0.001")).select("feed_name", "polled_at", "http_success")
    polls = [tuple(r) for r in accepted.collect()]
    got = {tuple(r) for r in jobs.feed_outages(spark, data_dir("sf0.001")).collect()}
    assert got == outages_by_hand(polls, dt.datetime(2026, 10, 11, 13, 32))


def test_outages_span_days_without_success(spark):
    t = dt.datetime(2026, 10, 1, 23, 58)
    minute, day = dt.timedelta(minutes=1), dt.timedelta(days=1)
    polls = [("a", t, False), ("a", t + minute, True), ("a", t + 2 * minute, False), ("a", t + day, False), ("a", t + day, False),
             ("a", t + 3 * day, True), ("a", t + 3 * day + 3 * minute, True), ("b", t, False), ("b", t, True)]
    got = feed_health.feed_outages(spark.createDataFrame(polls, "feed_name string, polled_at timestamp, http_success boolean"), AS_OF)
    rows = {tuple(r) for r in got.collect()}
    assert rows == outages_by_hand(polls, dt.datetime(2026, 10, 11, 13, 32))
    assert ("a", t + minute, t + 3 * day, 3 * 86400 - 60, 3) in rows


CALENDAR = ("service_id string, monday long, tuesday long, wednesday long, thursday long, friday long, saturday long, sunday long, "
            "start_date date, end_date date")


def test_observed_speed_runs_from_arrival_to_arrival(spark):
    segments = spark.createDataFrame(
        [("T", 1, "a", "Grenfell St", 2, "b", None, "Off Peak", 0.5), ("T", 2, "b", None, 3, "c", "Currie St", "Off Peak", 1.0)] * 2,
        "trip_id string, from_stop_sequence long, from_stop_id string, from_stop_name string, to_stop_sequence long, "
        "to_stop_id string, to_stop_name string, departure_time_bucket string, segment_distance_km double")
    day, start = dt.date(2026, 10, 5), dt.datetime(2026, 10, 5)
    # The second segment takes 44 seconds, faster than 80 km/h.
    delays = spark.createDataFrame(
        [(day, "T", n, s, start + dt.timedelta(seconds=sec), due) for n, s, sec, due in [(1, "a", 0, 0), (2, "b", 90, 60), (3, "c", 134, 120)]] * 2,
        "start_date date, trip_id string, stop_sequence long, stop_id string, actual_arrival_time timestamp, scheduled_arrival_seconds long")
    got = marts.observed_corridor_speed(segments, delays).collect()
    assert [tuple(r) for r in got] == [("Grenfell St", "Off Peak", 1, 20.0, 30.0)]


def test_observed_speeds_of_the_whole_log(spark):
    rows = jobs.observed_corridor_speed(spark, data_dir("sf0.001")).collect()
    assert rows and all(0 < r.observed_speed_kmh <= 80 for r in rows)


def test_shape_length_of_a_hundredth_degree(spark):
    rows = [("S", -34.0, 138.0, "9", 1.0), ("S", -34.01, 138.0, "10", 2.0), ("S", None, 138.0, "11", 9.0), ("one", 1.0, 1.0, "1", 0.0),
            ("one", 1.0, 1.0, "1", 0.0), ("none", 1.0, 1.0, "x", 5.0), (None, 1.0, 1.0, "1", 5.0)]
    points = spark.createDataFrame(rows, "shape_id string, shape_pt_lat double, shape_pt_lon double, shape_pt_sequence string, "
                                         "shape_dist_traveled double")
    got = {r.shape_id: r for r in quality.shape_distance_check(points).collect()}
    assert round(got["S"].computed_km, 5) == 1.11195 and got["S"].stated_km == 2.0
    assert tuple(got["one"])[1:] == (0.0, None, None) and tuple(got["none"])[1:] == (None, None, None)
    assert len(got) == 3


def test_compaction_drops_exact_repeats_only(spark, scratch):
    a, b = dt.date(2026, 10, 1), dt.date(2026, 10, 2)
    rows = [(a, "x", None), (a, "x", None), (a, "x", 1), (b, "x", None)]
    store = TableStore(spark, scratch)
    store.overwrite("log", spark.createDataFrame(rows, "day date, id string, n long"), partition_by=["day"])
    assert {tuple(r) for r in builds.compact_log(store, "log", "day").collect()} == {(a, 3, 2), (b, 1, 1)}
    assert sorted(map(str, store.read("log").collect())) == sorted(map(str, spark.createDataFrame(set(rows), "day date, id string, n long").collect()))
    assert {tuple(r) for r in builds.compact_log(store, "log", "day").collect()} == {(a, 2, 2), (b, 1, 1)}


def test_compaction_leaves_days_without_repeats_where_they_are(spark, scratch):
    days = [dt.date(2026, 10, d) for d in (1, 2, 3)]
    columns = "day date, id string, n long"
    rows = [(days[0], "x", 1), (days[0], "x", 1), (days[1], "y", None), (None, "z", 1), (None, "z", 1)]
    store = TableStore(spark, scratch)
    store.overwrite("log", spark.createDataFrame(rows, columns), partition_by=["day"])
    place = lambda: {r.day: r.file for r in store.read("log").select("day", F.input_file_name().alias("file")).distinct().collect()}
    first = place()
    builds.compact_log(store, "log", "day")
    second = place()
    assert {d for d in first if first[d] == second[d]} == {days[1]}
    # Nothing is left to do, so no new version is written.
    version = store.current_version("log")
    assert {tuple(r) for r in builds.compact_log(store, "log", "day").collect()} == {(days[0], 1, 1), (days[1], 1, 1), (None, 1, 1)}
    assert store.current_version("log") == version

    # Days that lie in several versions can be replaced again, and new days join them.
    store.replace_partitions("log", spark.createDataFrame([(days[1], "new", 2), (days[2], "v", 3)], columns), "day")
    assert {tuple(r) for r in store.read("log").collect()} == {
        (days[0], "x", 1), (days[1], "new", 2), (days[2], "v", 3), (None, "z", 1)}


def test_compaction_gathers_a_day_of_many_small_files(spark, scratch):
    store = TableStore(spark, scratch)
    log = spark.range(40, numPartitions=8).select(F.lit(dt.date(2026, 10, 1)).alias("day"), "id")
    log.write.parquet(f"{scratch}-in")
    store.overwrite("log", spark.read.parquet(f"{scratch}-in").repartition(8), partition_by=["day"])
    assert len(store.read("log").inputFiles()) == 8
    builds.compact_log(store, "log", "day")
    assert len(store.read("log").inputFiles()) == 1 and store.read("log").distinct().count() == 40
