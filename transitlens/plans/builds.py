"""Whole builds and loads: what a scheduler runs.

Every build writes its tables in dependency order; each table replaces its
previous version atomically and later tables read the stored copy, so a
lost executor never forces a rebuild from raw input.  Row counts in the
returned reports are computed from the stored tables in one Spark job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import quality
from transitlens.operators.dimensions import clean_boundaries, zone_dim_from_clean
from transitlens.plans import checks
from transitlens.plans.model import RealtimeModel, StaticModel
from transitlens.sources import feed_archive, feed_csv
from transitlens.sources.boundaries import scan_boundaries
from transitlens.sources.schemas import MEMBER_TABLES
from transitlens.sources.storage import TableStore

TIMETABLE_TABLES = [
    "stage_routes", "stage_stops", "stage_trips", "stage_stop_times", "stage_calendar", "stage_shapes",
    "route_dim", "service_dim", "zone_dim", "shape_dim", "stop_dim", "trip_dim",
    "stop_event_fact", "route_segments", "stop_visit_map", "route_trip_counts", "route_lengths",
    "zone_service", "corridor_speed", "network_kpi",
]
REALTIME_TABLES = ["latest_stop_updates", "rt_delay_fact", "delay_propagation"]


def row_counts(tables: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    parts = [df.select(F.lit(name).alias(label), F.lit(1).alias("_one")) for name, df in tables.items()]
    stacked = reduce(lambda a, b: a.unionByName(b), parts)
    counted = stacked.groupBy(label).agg(F.count("_one").alias("row_count"))
    # A table with no rows still gets its row.
    names = stacked.sparkSession.createDataFrame([(n,) for n in tables], f"{label} string")
    return names.join(counted, label, "left").select(label, F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def build_timetable(model: StaticModel) -> dict[str, DataFrame]:
    return {name: model.materialize(name) for name in TIMETABLE_TABLES}


def timetable_checks(model: StaticModel) -> DataFrame:
    return checks.timetable_report(model)


def timetable_build(model: StaticModel) -> tuple[DataFrame, DataFrame]:
    """Build and store the static model; returns (table row counts, check report)."""
    stored = build_timetable(model)
    report = model.store.overwrite("timetable_checks", timetable_checks(model))
    return row_counts(stored), report


def full_model_build(model: StaticModel, rt: RealtimeModel, status: DataFrame, mode: str) -> DataFrame:
    """Static model, realtime tables over the window, then every check, as (table_name, row_count)."""
    stored = build_timetable(model)
    stored.update({name: rt.materialize(name) for name in REALTIME_TABLES})
    report = model.store.overwrite(
        "model_checks", timetable_checks(model).unionByName(checks.realtime_report(rt, status, mode))
    )
    check_rows = report.select(F.concat(F.lit("check:"), F.col("check")).alias("table_name"), F.col("violations").alias("row_count"))
    return row_counts(stored).unionByName(check_rows)


def ingest_static_feed(spark: SparkSession, archives_path: str, store: TableStore, pattern: str = "*.zip") -> DataFrame:
    """Land the newest timetable snapshot, if any of its archives changed, and replace the six raw tables.

    All archives of one feed date are one snapshot: a member may be in several of
    them, each part with its own header.  Raw tables hold the snapshot landed last;
    older ones that are new or changed count as superseded and are never loaded later.

    Order: hash the archives and skip an unchanged snapshot; unpack; check every
    header (a failed or missing member stops the load before any table is
    written); read each member with its all-string schema; replace each raw
    table whole; only then store the archives' hashes.  Returns
    (member, rows_loaded), empty when nothing changed.
    """
    archives = feed_archive.read_archives(spark, archives_path, pattern).withColumn("snapshot", feed_archive.snapshot(F.col("path")))
    manifest = store.read("feed_manifest") if store.exists("feed_manifest") else None
    changed = feed_archive.detect_changed(feed_archive.content_hashes(archives), manifest).where("changed")
    newest = archives.agg(F.max(F.struct("landed_at", "snapshot")).alias("last")).first().last
    if newest is None or changed.where(feed_archive.snapshot(F.col("archive_path")) == newest.snapshot).isEmpty():
        return spark.createDataFrame([], "member string, rows_loaded bigint")
    todo = archives.where(F.col("snapshot") == newest.snapshot)
    # Stored once, so that later steps read the members in parallel and never unpack again.
    lines = feed_archive.member_lines(store.overwrite("unpacked_feed", feed_archive.unpack_members(todo)))
    headers = feed_archive.header_lines(lines).withColumn("archive_path", F.lit(newest.snapshot))
    report = quality.feed_header_check(headers, archives=spark.range(1).select(F.lit(newest.snapshot).alias("archive_path")))
    failed = report.where(~F.col("passed")).collect()
    if failed:
        raise ValueError("feed header check failed: " + "; ".join(f"{r.archive_path}/{r.member} present={r.present}" for r in failed))
    loaded = {member: store.overwrite(table, feed_csv.parse_member_lines(lines, member)) for member, table in MEMBER_TABLES.items()}
    entry = feed_archive.manifest_rows(changed)
    store.overwrite("feed_manifest", manifest.unionByName(entry) if manifest is not None else entry)
    return row_counts(loaded, "member").withColumnRenamed("row_count", "rows_loaded")


def load_boundaries(spark: SparkSession, path: str, member: str, store: TableStore, pattern: str = "*.zip") -> DataFrame:
    """Boundary file to the stored zone dimension; an unchanged file changes nothing."""
    archives = feed_archive.read_archives(spark, path, pattern)
    manifest = store.read("boundary_manifest") if store.exists("boundary_manifest") else None
    changed = feed_archive.detect_changed(feed_archive.content_hashes(archives), manifest)
    if store.exists("zone_dim") and changed.where("changed").isEmpty():
        return store.read("zone_dim")
    features = scan_boundaries(spark, path, member, pattern)
    if features.isEmpty():
        raise ValueError(f"no boundary feature in {member} under {path}; the stored zones stay as they are")
    staged = store.overwrite("stage_boundaries", features)
    zones = store.overwrite("zone_dim", zone_dim_from_clean(clean_boundaries(staged)))
    new_rows = feed_archive.manifest_rows(changed)
    store.overwrite("boundary_manifest", manifest.unionByName(new_rows) if manifest is not None else new_rows)
    return zones


def overwrite_table(store: TableStore, name: str, df: DataFrame, cluster_by=None, partition_by=None) -> DataFrame:
    """Replace table ``name`` whole; returns one row with the stored row count."""
    stored = store.overwrite(name, df, partition_by=partition_by, cluster_by=cluster_by)
    return stored.agg(F.count(F.lit(1)).alias("row_count"))


#: Rows of one file of a compacted day, about.
FILE_ROWS = 500_000


def distinct_by_day(log: DataFrame, date_col: str, sizes: DataFrame) -> DataFrame:
    """The distinct rows of ``log``, dealt out by day in parts of about ``FILE_ROWS`` rows; ``sizes`` has each day's rows ``n``.

    Equal rows meet in one part of their day, so one shuffle finds the repeats and lays out the files.
    """
    parts = sizes.select(F.col(date_col).alias("_day"), F.ceil(F.col("n") / FILE_ROWS).alias("_parts"))
    dealt = log.join(F.broadcast(parts), F.col(date_col).eqNullSafe(F.col("_day"))).select(
        *log.columns, F.pmod(F.xxhash64(*log.columns), F.col("_parts")).alias("_part"))
    return dealt.repartition(date_col, "_part").distinct().drop("_part")


def compact_log(store: TableStore, name: str, date_col: str, small_file: int = 100_000) -> DataFrame:
    """Rewrite days of the stored log ``name`` without exact repeats, in few files per day.

    Rows equal in every column are kept once.  Only days with repeats, or whose
    files hold fewer than ``small_file`` rows on average, are read whole and
    rewritten; to find them, rows are counted by a hash.  The new days replace the
    old ones at once, so a run that stops halfway changes nothing.
    Returns (day, rows_before, rows_after), days without repeats included.
    """
    before = store.read(name)
    files = before.groupBy(date_col, F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("n"))
    scattered = files.groupBy(date_col).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("files")).where(
        F.col("files") > 1 + F.col("n") / small_file)
    # Different rows of one hash only cost a needless rewrite.
    repeated = before.groupBy(date_col, F.xxhash64(*before.columns).alias("row")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    days = [r[0] for r in scattered.select(date_col).union(repeated.select(date_col)).distinct().collect()]
    after = before
    if days:
        chosen = F.col(date_col).isin([d for d in days if d is not None])
        if None in days:
            chosen = chosen | F.col(date_col).isNull()
        sizes = files.groupBy(date_col).agg(F.sum("n").alias("n"))
        after = store.replace_partitions(name, distinct_by_day(before.where(chosen), date_col, sizes), date_col)
    counts = before.groupBy(date_col).agg(F.count(F.lit(1)).alias("rows_before"), F.lit(0).alias("rows_after")).unionByName(
        after.groupBy(date_col).agg(F.lit(0).alias("rows_before"), F.count(F.lit(1)).alias("rows_after")))
    return counts.groupBy(date_col).agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))
