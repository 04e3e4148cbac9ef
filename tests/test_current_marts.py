"""Delay reports read the stored delay mart while its inputs stay the same, and rebuild it once they change."""

import shutil

import pytest

from tests.compare import spark_rows
from tests.conftest import data_dir
from transitlens.plans import jobs

REPORTS = [jobs.data_as_of, jobs.route_delay_summary, jobs.route_delay_profile, jobs.top_delay_increases]
INPUTS = ["gtfs_routes", "gtfs_stops", "gtfs_trips", "gtfs_stop_times", "gtfs_calendar", "gtfs_shapes", "zone_features", "rt_update_log"]


@pytest.fixture
def tables(tmp_path):
    for name in INPUTS:
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def reads(report, table):
    return any(f"/{table}" in file for file in report.inputFiles())


def version(spark, tables):
    return jobs.model_store(spark, tables).current_version("delay_propagation")


def test_reports_read_the_mart_until_an_input_changes(spark, tables, tmp_path):
    first = [spark_rows(report(spark, tables)) for report in REPORTS]
    built = version(spark, tables)
    for report, rows in zip(REPORTS, first, strict=True):
        again = report(spark, tables)
        assert reads(again, "delay_propagation") and not reads(again, "gtfs_stop_times") and not reads(again, "rt_update_log")
        assert spark_rows(again) == rows
    assert version(spark, tables) == built
    # Fewer updates: the reports change with them.
    spark.read.parquet(f"{data_dir('sf0.001')}/rt_update_log.parquet").limit(0).write.parquet(f"{tables}/log")
    (tmp_path / "rt_update_log.parquet").write_bytes(next((tmp_path / "log").glob("*.parquet")).read_bytes())
    spark.catalog.clearCache()
    assert jobs.data_as_of(spark, tables).first().data_as_of_local is None and version(spark, tables) != built


def test_another_window_has_a_mart_of_its_own(spark, tables):
    days = {day: spark_rows(jobs.data_as_of(spark, tables, replay_date=day)) for day in ("2026-10-05", "2026-10-06", "2026-10-05")}
    assert days["2026-10-05"] != days["2026-10-06"]


def test_current_stop_events_serve_the_live_window(spark, tables):
    fresh = jobs.live_delay_propagation(spark, tables)
    assert reads(fresh, "gtfs_stop_times")
    jobs.stop_event_fact(spark, tables)
    stored = jobs.live_delay_propagation(spark, tables)
    assert not reads(stored, "gtfs_stop_times") and spark_rows(stored) == spark_rows(fresh)
