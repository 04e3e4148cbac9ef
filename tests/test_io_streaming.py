"""Round trips for sources and sinks, protobuf decoding, status messages, and stream-equals-batch."""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from transitlens.operators import quality
from transitlens.plans import builds
from transitlens.plans.model import StaticModel, realtime_model
from transitlens.sources.boundaries import scan_boundaries
from transitlens.sources.feed_csv import scan_feed_csv
from transitlens.sources.messages import scan_message_stream, write_messages
from transitlens.sources.schemas import MEMBER_COLUMNS, MESSAGE_SCHEMA, UPDATE_LOG_SCHEMA
from transitlens.sources.storage import TableStore, append_partitioned, export_csv, read_exported_csv
from transitlens.streaming import ingest
from transitlens.streaming.flatten import flatten_messages
from transitlens.streaming.metadata import message_metadata
from transitlens.streaming.refresh import log_stream_reader, refresh_delay_marts
from transitlens.streaming.status import parse_poll_status, poll_status_messages

STOP_TIME_COLS = MEMBER_COLUMNS["stop_times.txt"]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_member_scan_keeps_values_and_checks_headers(spark, scratch):
    header = ",".join(STOP_TIME_COLS)
    # Made-up rows: a quoted comma, doubled quotes, Unicode, empty and quoted-empty fields.
    body = ['T1,08:00:00,08:00:00,S1,1,"Main St, north","say ""hi""",,0.5,1,,', 'T2,25:10:00,n/a,S2,2,Ünïcode  ,"",,,,,']
    _write(f"{scratch}/a/part-1.csv", header + "\n" + body[0] + "\n")
    _write(f"{scratch}/a/part-2.csv", header + "\n" + body[1] + "\n")
    rows = sorted(tuple(r) for r in scan_feed_csv(spark, f"{scratch}/a", "stop_times.txt").collect())
    assert rows[0][:7] == ("T1", "08:00:00", "08:00:00", "S1", "1", "Main St, north", 'say "hi"')
    assert rows[0][7] is None and rows[0][8] == "0.5" and rows[1][5] == "Ünïcode  " and rows[1][6] is None
    _write(f"{scratch}/b/part-1.csv", header.replace("stop_id", "STOP_ID") + "\n" + body[0] + "\n")
    with pytest.raises(ValueError):
        scan_feed_csv(spark, f"{scratch}/b", "stop_times.txt").collect()


def test_header_check_bom_swap_case_and_missing(spark):
    good = ",".join(MEMBER_COLUMNS["routes.txt"])
    swapped = ",".join(MEMBER_COLUMNS["stops.txt"][1::-1] + MEMBER_COLUMNS["stops.txt"][2:])
    rows = [("a.zip", "routes.txt", "﻿  " + good + "\r\n"), ("a.zip", "stops.txt", swapped),
            ("a.zip", "trips.txt", ",".join(MEMBER_COLUMNS["trips.txt"]).upper()), ("a.zip", "agency.txt", "agency_id")]
    lines = spark.createDataFrame(rows, "archive_path string, member string, header_line string")
    got = {(r.member, r.present, r.passed) for r in quality.feed_header_check(lines).collect()}
    assert ("routes.txt", True, True) in got and ("stops.txt", True, False) in got and ("trips.txt", True, False) in got
    assert ("shapes.txt", False, False) in got and not any(m == "agency.txt" for m, _, _ in got)
    assert len(got) == 6


def _zip_tables(spark, tables_dir, path):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for member, table in [("routes.txt", "gtfs_routes"), ("stops.txt", "gtfs_stops"), ("trips.txt", "gtfs_trips"),
                              ("stop_times.txt", "gtfs_stop_times"), ("calendar.txt", "gtfs_calendar"), ("shapes.txt", "gtfs_shapes")]:
            pdf = spark.read.parquet(f"{tables_dir}/{table}.parquet").toPandas()
            zf.writestr(member, pdf.to_csv(index=False, na_rep=""))
        zf.writestr("agency.txt", "agency_id\nX\n")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def test_archive_ingest_loads_members_and_skips_unchanged(spark, scratch):
    src = data_dir("sf0.001")
    _zip_tables(spark, src, f"{scratch}/landing/feed.zip")
    store = TableStore(spark, f"{scratch}/store")
    first = {r.member: r.rows_loaded for r in builds.ingest_static_feed(spark, f"{scratch}/landing", store).collect()}
    assert first["stop_times.txt"] == spark.read.parquet(f"{src}/gtfs_stop_times.parquet").count()
    loaded = spark_rows(store.read("gtfs_routes"))
    assert loaded == spark_rows(spark.read.parquet(f"{src}/gtfs_routes.parquet"))
    assert builds.ingest_static_feed(spark, f"{scratch}/landing", store).count() == 0


def test_boundary_file_round_trip(spark, scratch):
    import json

    feats = [
        {"type": "Feature", "properties": {"abbname": "A", "lga": None},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"abbname": None, "lga": "b"}, "geometry": None},
    ]
    os.makedirs(f"{scratch}/b", exist_ok=True)
    with zipfile.ZipFile(f"{scratch}/b/areas.zip", "w") as zf:
        zf.writestr("areas.geojson", json.dumps({"type": "FeatureCollection", "features": feats}))
    got = sorted((tuple(r) for r in scan_boundaries(spark, f"{scratch}/b", "areas.geojson").collect()), key=str)
    assert got == sorted([("A", None, "Polygon", [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]), (None, "b", None, None)], key=str)
    store = TableStore(spark, f"{scratch}/zones")
    z1 = builds.load_boundaries(spark, f"{scratch}/b", "areas.geojson", store)
    v1 = store.current_version("zone_dim")
    assert [r.lga_name for r in z1.collect()] == ["A"]
    builds.load_boundaries(spark, f"{scratch}/b", "areas.geojson", store)
    assert store.current_version("zone_dim") == v1


def test_store_replaces_whole_and_appends_by_day(spark, scratch):
    store = TableStore(spark, f"{scratch}/s")
    store.overwrite("t", spark.range(5))
    old = store.current_version("t")
    assert store.overwrite("t", spark.range(3).withColumn("k", F.col("id") % 2), cluster_by=["k"]).count() == 3
    assert store.read("t").count() == 3 and store.current_version("t") != old
    log = spark.read.parquet(f"{data_dir('sf0.001')}/rt_update_log.parquet")
    append_partitioned(log, f"{scratch}/log", "ingested_date")
    append_partitioned(log.limit(0), f"{scratch}/log", "ingested_date")
    append_partitioned(log.where(F.col("ingested_date") == F.lit("2026-10-05").cast("date")), f"{scratch}/log", "ingested_date")
    back = spark.read.parquet(f"{scratch}/log")
    day = log.where(F.col("ingested_date") == F.lit("2026-10-05").cast("date")).count()
    assert back.count() == log.count() + day
    parts = {d for d in os.listdir(f"{scratch}/log") if d.startswith("ingested_date=")}
    assert len(parts) == log.select("ingested_date").distinct().count()


def test_csv_export_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a,b", 'q"uote', None), (2, "line\nbreak", "ü", 3)], "rank bigint, s string, t string, n bigint")
    export_csv(df, f"{scratch}/csv")
    assert spark_rows(read_exported_csv(spark, f"{scratch}/csv", df.schema)) == spark_rows(df)


def test_message_metadata_headers(spark):
    def h(k, v):
        return (k, None if v is None else v.encode())

    # Made-up messages: repeated, legacy-only, missing and empty headers.
    rows = [
        ("t", 0, 1, [h("fetched_at", "2026-09-30T02:00:00+09:30"), h("feed_timestamp", "1790700000")]),
        ("t", 0, 2, [h("fetch_time_adelaide", "2026-10-05T23:59:00+10:30"), h("feed_timestamp", "0")]),
        ("t", 0, 3, []),
        ("t", 0, 4, [h("fetched_at", "2026-10-01T10:00:00+09:30"), h("fetched_at", "2026-10-02T10:00:00+09:30"), h("feed_timestamp", None)]),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, headers array<struct<key:string,value:binary>>")
    got = {r.offset: r for r in message_metadata(df, "2026-10-12T00:00:00Z").collect()}
    assert got[1].fetched_date == dt.date(2026, 9, 30) and got[1].fetched_at == dt.datetime(2026, 9, 29, 16, 30)
    assert got[1].feed_timestamp == dt.datetime.fromtimestamp(1790700000, dt.timezone.utc).replace(tzinfo=None)
    assert got[2].fetched_date == dt.date(2026, 10, 5) and got[2].feed_timestamp is None
    assert got[3].fetched_at == dt.datetime(2026, 10, 12) and got[3].fetched_date == dt.date(2026, 10, 12)
    assert got[4].fetched_date == dt.date(2026, 10, 2) and got[4].source_gcs_uri == "kafka_stream"


def test_poll_status_parse_rejects_and_publish_law(spark):
    # Made-up poll messages, the last four malformed on purpose.
    vals = [
        '{"feed_name": "trip_updates", "polled_at": "2026-09-30T02:00:00+09:30", "feed_timestamp": 1790700000, "entity_count": 0, "http_success": true, "error_message": null}',
        '{"feed_name": "trip_updates", "polled_at": "2026-10-06T09:00:00+10:30", "feed_timestamp": 0, "entity_count": 0, "http_success": false, "error_message": "timeout"}',
        '{"feed_name": "trip_updates", "polled_at": "2026-09-30T02:00:00", "entity_count": 1, "http_success": true}',
        '{"feed_name": "trip_updates", "polled_at": "2026-09-30T02:00:00+09:30", "http_success": true}',
        '{"feed_name": "trip_upd',
        "[1, 2]",
    ]
    msgs = spark.createDataFrame([("s", 0, i, v.encode()) for i, v in enumerate(vals)], "topic string, partition int, offset bigint, value binary")
    ok, bad = parse_poll_status(msgs)
    rows = sorted(ok.collect(), key=lambda r: r.polled_at)
    assert len(rows) == 2 and bad.count() == 4
    assert rows[0].polled_date == dt.date(2026, 9, 30) and rows[0].entity_count == 0
    assert rows[1].feed_timestamp is None and rows[1].error_message == "timeout"
    out = poll_status_messages(ok).select(F.lit("s").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"), "value")
    again, _ = parse_poll_status(out)
    assert spark_rows(again) == spark_rows(ok)


def test_stream_ingest_equals_batch_after_restart(spark, scratch):
    msgs = spark.read.parquet(f"{data_dir('sf0.001')}/trip_update_messages.parquet")
    as_of = "2026-10-12T00:00:00Z"
    cut = sorted(r.offset for r in msgs.select("offset").distinct().collect())[1]
    msgs.where(F.col("offset") <= cut).write.parquet(f"{scratch}/topic/w0")
    log, ck = f"{scratch}/log", f"{scratch}/ck"
    def run():
        stream = scan_message_stream(spark, "t", folder=f"{scratch}/topic/*", max_per_trigger=1)
        ingest.run_to_end([ingest.ingest_trip_updates(stream, log, ck, as_of, trigger={"availableNow": True})])

    run()
    msgs.where(F.col("offset") > cut).write.parquet(f"{scratch}/topic/w1")
    run()
    run()  # nothing new: no duplicates
    batch, rejects = flatten_messages(msgs, as_of, "Australia/Adelaide")
    assert spark_rows(ingest.update_log(spark.read, log)) == spark_rows(batch)
    assert spark_rows(ingest.rejected(spark, log)) == spark_rows(rejects)


def test_workers_restart_after_temporary_failures_only(spark, scratch):
    msgs = spark.read.parquet(f"{data_dir('sf0.001')}/feed_status_messages.parquet")
    msgs.repartition(3).write.parquet(f"{scratch}/topic/w0")
    starts = {"flaky": 0, "broken": 0, "steady": 0}

    def worker(name, error):
        def start():
            starts[name] += 1
            stream = scan_message_stream(spark, "s", folder=f"{scratch}/topic/*", max_per_trigger=1)
            if error and starts[name] < 3:
                # A failure made up for this test.
                stream = stream.withColumn("topic", F.when(F.spark_partition_id() >= 0, F.raise_error(F.lit(error))).otherwise(F.col("topic")))
            return ingest.ingest_feed_status(stream, f"{scratch}/{name}", f"{scratch}/ck-{name}", trigger={"availableNow": True})
        return start

    with pytest.raises(StreamingQueryException, match="disk on fire"):
        ingest.keep_running({"flaky": worker("flaky", "java.net.SocketTimeoutException: made up"), "broken": worker("broken", "disk on fire"),
                             "steady": worker("steady", None)}, pause=0)
    assert starts == {"flaky": 3, "broken": 1, "steady": 1}
    want, rejects = parse_poll_status(msgs)
    for name in ("flaky", "steady"):
        assert spark_rows(ingest.status_log(spark, f"{scratch}/{name}")) == spark_rows(want)
        assert ingest.rejected(spark, f"{scratch}/{name}").count() == rejects.count()


def test_refresh_over_stream_equals_batch(spark, scratch):
    src = data_dir("sf0.001")
    static = StaticModel(spark, src, TableStore(spark, f"{scratch}/model"))
    static.materialize("stop_event_fact")
    log = spark.read.parquet(f"{src}/rt_update_log.parquet")
    folder = f"{scratch}/log"
    def read():
        return spark.read.schema(UPDATE_LOG_SCHEMA).parquet(folder)

    # Repeated rows and a later day arrive after the first refresh.
    append_partitioned(log.where(F.col("ingested_date") <= F.lit("2026-10-05").cast("date")), folder, "ingested_date")
    for _ in range(2):
        stream = spark.readStream.schema(UPDATE_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
        ingest.run_to_end([refresh_delay_marts(stream, read, static, f"{scratch}/ck", trigger={"availableNow": True})])
        append_partitioned(log, folder, "ingested_date")
    stream = spark.readStream.schema(UPDATE_LOG_SCHEMA).parquet(folder)
    ingest.run_to_end([refresh_delay_marts(stream, read, static, f"{scratch}/ck", trigger={"availableNow": True})])
    expected = realtime_model(StaticModel(spark, src)).delay_propagation
    assert spark_rows(static.store.read("delay_propagation")) == spark_rows(expected)


def test_refresh_batches_do_not_grow_with_the_number_of_files(spark, scratch):
    spark.range(60).repartition(20).write.parquet(f"{scratch}/log")
    batches = []
    query = log_stream_reader(spark).schema("id long").parquet(f"{scratch}/log").writeStream.foreachBatch(
        lambda batch, _: batches.append(batch.count())).option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    ingest.run_to_end([query])
    assert batches == [60]


def test_message_sink_round_trip(spark, scratch):
    msgs = spark.read.parquet(f"{data_dir('sf0.001')}/trip_update_messages.parquet")
    write_messages(msgs, "gtfs.trip_updates", folder=f"{scratch}/out")
    back = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/out").select("key", "value", "headers")
    assert spark_rows(back) == spark_rows(msgs.select("key", "value", "headers"))


def test_message_stream_sink_round_trip(spark, scratch):
    from transitlens.sources.messages import write_message_stream

    msgs = spark.read.parquet(f"{data_dir('sf0.001')}/trip_update_messages.parquet")
    msgs.write.parquet(f"{scratch}/in/w0")
    stream = scan_message_stream(spark, "t", folder=f"{scratch}/in/*")
    q = write_message_stream(stream, "gtfs.trip_updates", f"{scratch}/ck", folder=f"{scratch}/out", trigger={"availableNow": True})
    ingest.run_to_end([q])
    back = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/out/*").select("key", "value", "headers")
    assert spark_rows(back) == spark_rows(msgs.select("key", "value", "headers"))


def test_long_members_are_unpacked_in_blocks(spark, scratch):
    from transitlens.sources import feed_archive

    lines = ["id"] + [f"{i},Ünïcode {'x' * (i % 90)}" for i in range(60_000)]
    os.makedirs(scratch)
    with zipfile.ZipFile(f"{scratch}/a.zip", "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("stops.txt", "\r\n".join(lines) + "\r\n")
        zf.writestr("trips.txt", "")
    unpacked = feed_archive.unpack_members(feed_archive.read_archives(spark, scratch)).cache()
    assert unpacked.where("member = 'stops.txt'").count() > 2
    got = feed_archive.member_lines(unpacked).where("member = 'stops.txt'").orderBy("line_no").collect()
    assert [r.line for r in got] == lines and got[0].line_no == 0
    assert [tuple(r)[1:] for r in feed_archive.header_lines(feed_archive.member_lines(unpacked)).orderBy("member").collect()] == [
        ("stops.txt", "id"), ("trips.txt", "")]
