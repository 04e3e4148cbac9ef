"""Plan shape: the scale properties the design relies on, read from Spark's own plans."""

import re

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from transitlens.operators import realtime
from transitlens.operators.staging import rt_log_typed
from transitlens.plans import builds
from transitlens.plans.model import StaticModel, realtime_model
from transitlens.sources.storage import TableStore, append_partitioned
from transitlens.sources.timetable_versions import row_changes


def _plan(df) -> str:
    """The executed plan's text without expression ids (``trip_id#12`` -> ``trip_id``)."""
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def test_core_plans_stay_in_the_jvm(spark):
    m = StaticModel(spark, data_dir("sf0.001"))
    rt = realtime_model(m)
    for df in (m.stop_event_fact, m.route_segments, m.corridor_speed, m.network_kpi, rt.delay_propagation):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "MapInArrow" not in plan


def test_spatial_join_has_no_cartesian_product(spark):
    plan = _plan(StaticModel(spark, data_dir("sf0.001")).stop_dim)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_replay_window_prunes_partitions(spark, scratch):
    log = spark.read.parquet(f"{data_dir('sf0.001')}/rt_update_log.parquet")
    append_partitioned(log, f"{scratch}/log", "ingested_date")
    typed = rt_log_typed(spark.read.parquet(f"{scratch}/log"))
    plan = _plan(realtime.rt_log_window(typed, "replay", "2026-10-05"))
    assert "PartitionFilters: [isnotnull(ingested_date), (ingested_date = 2026-10-05)]" in plan


def test_filters_and_columns_reach_the_scan(spark):
    m = StaticModel(spark, data_dir("sf0.001"))
    plan = _plan(m.stage_stop_times.select("trip_id", "stop_sequence"))
    assert "PushedFilters: [IsNotNull(trip_id), IsNotNull(stop_id)]" in plan
    assert "ReadSchema: struct<trip_id:string,stop_id:string,stop_sequence:string>" in plan


def test_segment_window_reuses_trip_partitioning(spark):
    # Structural check with sort-merge joins everywhere (what large inputs get):
    # the per-trip window sits on the trip join's output with no exchange between.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(StaticModel(spark, data_dir("sf0.001")).route_segments)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    below_window = plan[plan.index("Window [lead"):]
    assert below_window.index("SortMergeJoin [trip_id]") < below_window.index("Exchange")


def test_latest_updates_aggregate_partially_before_shuffle(spark):
    rt = realtime_model(StaticModel(spark, data_dir("sf0.001")))
    plan = _plan(rt.latest_stop_updates)
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 2


def test_live_window_can_prune_partitions(spark, scratch):
    log = spark.read.parquet(f"{data_dir('sf0.001')}/rt_update_log.parquet")
    append_partitioned(log, f"{scratch}/log", "ingested_date")
    typed = rt_log_typed(spark.read.parquet(f"{scratch}/log"))
    pruned = realtime.rt_log_window(typed, "live", as_of="2026-10-06T02:00:00Z", prune_ingest_dates=True)
    assert "PartitionFilters: [isnotnull(ingested_date), (ingested_date >= 2026-10-05)]" in _plan(pruned)
    plain = realtime.rt_log_window(typed, "live", as_of="2026-10-06T02:00:00Z")
    # On a log whose dates agree, both give the same rows.
    assert pruned.count() == plain.count()


def test_segments_of_stored_events_take_one_exchange(spark, scratch):
    static = StaticModel(spark, data_dir("sf0.001"), TableStore(spark, scratch))
    fresh = static.route_segments
    static.materialize("stop_event_fact")
    plan = _plan(static.route_segments)
    # Events just stored lie in buckets by trip.
    assert plan.count("Exchange ") == 0 and "Bucketed: true" in plan
    assert spark_rows(static.route_segments) == spark_rows(fresh)
    later = StaticModel(spark, data_dir("sf0.001"), static.store)
    assert later.use_current("stop_event_fact") is not None
    plan = _plan(later.route_segments)
    # With adaptive execution the initial plan shows each exchange once.
    assert plan.count("Exchange ") == 1 and "Exchange hashpartitioning(trip_id" in plan
    assert spark_rows(later.route_segments) == spark_rows(fresh)


def test_clocks_are_derived_after_the_joins(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(StaticModel(spark, data_dir("sf0.001")).stop_event_fact)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "scheduled_arrival_seconds" in plan and "scheduled_arrival_seconds" not in plan[plan.index("SortMergeJoin"):]


def test_clocks_are_read_without_making_arrays(spark):
    plan = _plan(StaticModel(spark, data_dir("sf0.001")).service_times)
    assert "scheduled_arrival_seconds" in plan and "split(" not in plan and "transform(" not in plan


def test_delay_fact_is_stored_without_a_range_shuffle(spark, scratch, monkeypatch):
    # Finding the ranges would run the joins below them twice.
    ranged = []
    frame = type(spark.range(1))
    by_range = frame.repartitionByRange
    monkeypatch.setattr(frame, "repartitionByRange", lambda df, *keys: ranged.append(keys) or by_range(df, *keys))
    rt = realtime_model(StaticModel(spark, data_dir("sf0.001"), TableStore(spark, scratch)))
    fresh = rt.rt_delay_fact
    stored = rt.materialize("rt_delay_fact")
    assert not ranged and spark_rows(stored) == spark_rows(fresh)
    for file in stored.inputFiles():
        keys = [r.route_id or "" for r in spark.read.parquet(file).select("route_id").coalesce(1).collect()]
        assert keys == sorted(keys)


def test_zone_counts_do_not_copy_the_events(spark):
    assert "Expand" not in _plan(StaticModel(spark, data_dir("sf0.001")).zone_service)


def test_repeats_are_dropped_and_days_laid_out_in_one_shuffle(spark):
    log = spark.createDataFrame([(d, v) for d in ("a", "b", None) for v in (1, 1, 2, None, None)], "day string, v long")
    kept = builds.distinct_by_day(log, "day", log.groupBy("day").agg(F.count(F.lit(1)).alias("n")))
    assert _plan(kept).split("BroadcastExchange")[0].count("Exchange hashpartitioning") == 1
    assert spark_rows(kept) == spark_rows(log.distinct())


def test_deliveries_are_compared_after_one_shuffle_of_their_rows(spark):
    old, new = (spark.createDataFrame(rows, "id string, v long") for rows in ([("a", 1), ("a", 1), ("b", None)], [("a", 1), ("b", None), ("c", 3)]))
    changes = row_changes({0: old, 1: new}, 2)
    plan = _plan(changes)
    # Rows are copied for each delivery above the exchange, not below it.
    assert plan.count("Exchange ") == 1 and plan.index("Generate ") < plan.index("Exchange ")
    assert {tuple(r) for r in changes.where("delivery = 1").collect()} == {("a", 1, 1, 1, -1), ("b", None, 1, 1, 0), ("c", 3, 1, 1, 1)}


def test_reused_tables_are_stored_compressed(spark):
    plan = _plan(StaticModel(spark, data_dir("sf0.001"), reuse=True).stop_event_fact)
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan


def test_stored_events_are_sorted_within_each_file(spark, scratch):
    store = TableStore(spark, scratch)
    StaticModel(spark, data_dir("sf0.001"), store).materialize("stop_event_fact")
    for file in store.read("stop_event_fact").inputFiles():
        keys = [r.route_id or "" for r in spark.read.parquet(file).select("route_id").coalesce(1).collect()]
        assert keys == sorted(keys)


def test_appended_days_have_few_files_however_many_tasks_write(spark, scratch):
    log = spark.range(240).select("id", F.concat(F.lit("d"), F.col("id") % 3).alias("day")).repartition(8)
    append_partitioned(log, f"{scratch}/log", "day")
    stored = spark.read.parquet(f"{scratch}/log")
    assert len(stored.inputFiles()) == 3 and stored.count() == 240
