"""Stop events of whole timetables equal looking up each visit's trip and stop by hand."""

from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir
from transitlens.operators import facts
from transitlens.plans import jobs
from transitlens.plans.model import StaticModel

STOP = ["stop_name", "stop_lat", "stop_lon", "lga_name"]
VISIT = ["trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time", "shape_dist_traveled", "scheduled_arrival_seconds",
         "scheduled_departure_seconds", "departure_hour", "departure_time_bucket"]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_each_visit_has_its_trip_and_stop(spark, scale):
    tables = data_dir(scale)
    trips, stops = defaultdict(list), defaultdict(list)
    for t in jobs.trip_dim(spark, tables).collect():
        trips[t.trip_id].append([t[c] for c in facts.TRIP_COLUMNS])
    for s in jobs.stop_dim(spark, tables).collect():
        stops[s.stop_id].append([s[c] for c in STOP])
    expected, unknown = Counter(), [None] * len(STOP)
    for v in StaticModel(spark, tables).service_times.collect():
        # Unknown trips drop the visit, unknown stops do not; a null id is unknown.
        for trip in trips.get(v.trip_id, []) if v.trip_id is not None else []:
            for stop in stops.get(v.stop_id, [unknown]) if v.stop_id is not None else [unknown]:
                expected[tuple([*[v[c] for c in VISIT], *trip, *stop])] += 1
    events = jobs.stop_event_fact(spark, tables).select(*VISIT, *facts.TRIP_COLUMNS, *STOP).collect()
    assert events and Counter(map(tuple, events)) == expected
