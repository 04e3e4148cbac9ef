"""The store of timetable deliveries returns each day's rows and reports differences as multisets."""

import datetime as dt
from collections import Counter

from tests.compare import spark_rows
from transitlens.sources.timetable_versions import TimetableVersions

STOPS = "stop_id string, stop_name string"
FIRST = [("a", "x"), ("a", "x"), ("b", None), ("c", "y")]
SECOND = [("a", "x"), ("b", None), ("b", None), ("c", "z"), (None, None)]


def test_each_day_has_the_timetable_of_its_time(spark, scratch):
    versions = TimetableVersions(spark, scratch)
    stops = lambda rows: spark.createDataFrame(rows, STOPS)
    trips = spark.createDataFrame([("t",)], "trip_id string")
    # The later delivery is stored first.
    assert versions.add("2026-10-05", {"stops.txt": stops(SECOND)})
    assert versions.add("2026-09-28", {"stops.txt": stops(FIRST), "trips.txt": trips})
    on = lambda date: {name: spark_rows(rows) for name, rows in versions.valid_on(date).items()}
    assert on("2026-09-27") == {}
    assert on("2026-09-28") == on("2026-10-04") == {"stops.txt": Counter(FIRST), "trips.txt": Counter([("t",)])}
    assert on("2026-10-05") == on("2027-01-01") == {"stops.txt": Counter(SECOND)}
    first, second = dt.date(2026, 9, 28), dt.date(2026, 10, 5)
    history = {("stops.txt", first, 4, 4, 0), ("stops.txt", second, 5, 3, 2), ("trips.txt", first, 1, 1, 0), ("trips.txt", second, 0, 0, 1)}
    assert {tuple(r) for r in versions.history().collect()} == history


def test_a_delivery_that_comes_again_changes_nothing_and_a_correction_replaces_it(spark, scratch):
    versions = TimetableVersions(spark, scratch)
    delivery = lambda rows: {"stops.txt": spark.createDataFrame(rows, STOPS)}
    assert versions.add("2026-09-28", delivery(FIRST))
    before = versions.deliveries()
    assert not versions.add("2026-09-28", delivery(FIRST[::-1])) and versions.deliveries() == before
    # One repeat less is another timetable.
    assert versions.add("2026-09-28", delivery(FIRST[1:]))
    assert spark_rows(versions.valid_on("2026-09-28")["stops.txt"]) == Counter(FIRST[1:])
    assert versions.add("2026-10-05", delivery([]))
    assert {tuple(r)[2:] for r in versions.history().collect()} == {(3, 3, 0), (0, 0, 3)}
