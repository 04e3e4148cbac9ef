"""Delay forecasts: what they may look at, and how near they come."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from transitlens.operators import forecast, realtime
from transitlens.plans import jobs
from transitlens.plans.model import StaticModel, realtime_model

STEPS = "start_date date, trip_id string, stop_sequence long, delay_minutes long"
OLD, NEW = dt.date(2026, 10, 7), dt.date(2026, 10, 8)


def run(day, trip, delays):
    return [(day, trip, 10 * i, d) for i, d in enumerate(delays)]


def forecasts(spark, rows):
    got = forecast.delay_forecast(spark.createDataFrame(rows, STEPS), "2026-10-08").collect()
    return {(r.trip_id, r.stop_sequence): round(r.forecast_delay_minutes, 6) for r in got}


def test_steady_trends_go_on(spark):
    past = run(OLD, "A", [0, 1, 2, 3, 4]) + run(OLD, "B", [6, 4, 2, 0, -2, -4]) + run(OLD, "C", [5, 5])
    new = run(NEW, "A", [2, 5, 8, 0, 0]) + run(NEW, "D", [7]) + run(NEW, "E", [3, 99])
    want = {("A", 30): 11, ("A", 40): 14, ("E", 10): 3}
    assert forecasts(spark, past + new) == want
    # The delays to be forecast are not looked at.
    assert forecasts(spark, past + run(NEW, "A", [2, 5, 8, 70, -9]) + run(NEW, "E", [3, 0])) == want


def test_without_earlier_days_the_last_delay_stays(spark):
    assert forecasts(spark, run(NEW, "A", [1, 4, 9, 9])) == {("A", 20): 4, ("A", 30): 4}
    assert forecasts(spark, []) == {}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_better_than_repeating_the_last_delay(spark, scale):
    m = StaticModel(spark, data_dir(scale))
    log = realtime_model(m).rt_log_typed
    steps = realtime.trip_delay_steps(realtime.rt_delay_fact(realtime.latest_stop_updates(log), m.stop_event_fact, m.tz))
    known = forecast.remaining_stops(steps).where("start_date >= '2026-10-08'")
    both = known.join(jobs.delay_forecast(spark, data_dir(scale)), ["start_date", "trip_id", "stop_sequence"], "left")
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("delay_minutes")))
    ours, repeated, missing = both.agg(error("forecast_delay_minutes"), error("last_delay"), F.count_if(F.isnull("forecast_delay_minutes"))).first()
    # These tables hold few runs to learn from.
    assert missing == 0 and ours < 0.8 * repeated
