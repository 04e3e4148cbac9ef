"""Severe-delay alerts don't depend on how and when updates arrive."""

import datetime as dt
import random

from tests.compare import spark_rows
from tests.conftest import data_dir
from transitlens.plans import jobs
from transitlens.sources.storage import TableStore
from transitlens.streaming import alerts

LOG = ("start_date date, trip_id string, stop_sequence long, stop_id string, trip_update_timestamp timestamp, arrival_time timestamp")
# Midnight of the service date in Adelaide, as a UTC instant.
MIDNIGHT = dt.datetime(2026, 10, 4, 13, 30)


def update(trip, sequence, told, late, day=dt.date(2026, 10, 5)):
    """Told so many minutes after midnight: the stop due at ``sequence`` hours is reached ``late`` minutes late."""
    minutes = lambda n: MIDNIGHT + dt.timedelta(minutes=n)
    return (day, trip, sequence, f"S{sequence}", None if told is None else minutes(told), None if late is None else minutes(60 * sequence + late))


ROWS = [update("A", 1, 30, 9), update("A", 2, 31, 10), update("A", 3, 31, 12), update("A", 4, 31, 12), update("A", 1, 32, 50),
        update("B", 1, 40, 9), update("B", 2, None, 99), update("B", 3, 40, None), update("C", 2, 50, 11), update("C", 2, 20, 10),
        update("unknown", 1, 1, 99), (None, *update("A", 1, 1, 99)[1:])]
WANTED = {("A", 31, 12, 3), ("C", 20, 10, 2)}


def run(spark, store, folder, due):
    stream = spark.readStream.schema(LOG).option("maxFilesPerTrigger", 2).parquet(folder)
    alerts.keep_alerts(stream, due, store, f"{store.root}/progress", trigger={"availableNow": True}).awaitTermination()
    return {(r.trip_id, (r.raised_at - MIDNIGHT).seconds // 60, r.delay_minutes, r.stop_sequence) for r in store.read(alerts.TABLE).collect()}


def test_any_order_repeats_and_stops_give_the_same_alerts(spark, scratch):
    due = spark.createDataFrame([(t, n, f"S{n}", 3600 * n) for t in "ABC" for n in range(1, 5)],
                                "trip_id string, stop_sequence long, stop_id string, scheduled_arrival_seconds long")
    for seed in range(2):
        rows = ROWS + ROWS[:5]
        random.Random(seed).shuffle(rows)
        folder, store = f"{scratch}-log{seed}", TableStore(spark, f"{scratch}-{seed}")
        spark.createDataFrame(rows[:9], LOG).repartition(3).write.parquet(folder)
        run(spark, store, folder, due)
        # The query has stopped; it goes on with what came meanwhile.
        spark.createDataFrame(rows[9:], LOG).repartition(3).write.mode("append").parquet(folder)
        assert run(spark, store, folder, due) == WANTED
        version = store.current_version(alerts.TABLE)
        assert run(spark, store, folder, due) == WANTED and store.current_version(alerts.TABLE) == version


def test_a_second_call_adds_nothing(spark):
    first = spark_rows(jobs.severe_delay_alerts(spark, data_dir("sf0.001")))
    assert first and spark_rows(jobs.severe_delay_alerts(spark, data_dir("sf0.001"))) == first
