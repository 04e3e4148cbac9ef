"""Data checks.  Each returns rows of ``(check, violations, passed)``; 0 violations passes.

Checks report problems and never repair them.  Several checks over the
same table are computed in one pass (one aggregate with many columns,
unpivoted afterwards), not one job per check.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.operators.realtime import LIVE, REPLAY, as_of_instant
from transitlens.sources.schemas import MEMBER_COLUMNS

CHECK_COLUMNS = ["check", "violations", "passed"]


def _unpivot(one_row: DataFrame, names) -> DataFrame:
    stacked = one_row.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check"), F.col(f"`{n}`").cast("bigint").alias("violations")) for n in names])
        ).alias("c")
    ).select("c.*")
    return _finish(stacked)


def _finish(df: DataFrame) -> DataFrame:
    v = F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
    return df.select("check", v.alias("violations"), (v == 0).alias("passed"))


def not_null_counts(df: DataFrame, table: str, columns) -> DataFrame:
    names = [f"not_null:{table}.{c}" for c in columns]
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(n) for c, n in zip(columns, names)])
    return _unpivot(agg, names)


def unique_counts(df: DataFrame, table: str, column: str) -> DataFrame:
    name = f"unique:{table}.{column}"
    agg = df.agg((F.count(column) - F.count_distinct(column)).alias(name))
    return _unpivot(agg, [name])


def unique_key_groups(df: DataFrame, name: str, keys) -> DataFrame:
    """Number of key groups (nulls grouping together) with more than one row."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    agg = groups.agg(F.count(F.lit(1)).alias(name))
    return _unpivot(agg, [name])


def poll_freshness(status: DataFrame, mode: str, as_of: str, minutes: int = 3, feed: str = "trip_updates") -> DataFrame:
    name = f"poll_fresh:{feed}"
    if mode == REPLAY:
        return _finish(status.sparkSession.range(1).select(F.lit(name).alias("check"), F.lit(0).alias("violations")))
    if mode != LIVE:
        raise ValueError(f"unknown realtime mode {mode!r}")
    last_ok = status.where((F.col("feed_name") == feed) & F.col("http_success")).agg(F.max("polled_at").alias("t"))
    limit = as_of_instant(as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    fresh = F.coalesce(F.col("t") >= limit, F.lit(False))
    return _finish(last_ok.select(F.lit(name).alias("check"), F.when(fresh, 0).otherwise(1).alias("violations")))


def source_freshness(status: DataFrame, mode: str, as_of: str, minutes: int = 10, feed: str = "trip_updates") -> DataFrame:
    name = f"source_fresh:{feed}"
    if mode == REPLAY:
        return _finish(status.sparkSession.range(1).select(F.lit(name).alias("check"), F.lit(0).alias("violations")))
    if mode != LIVE:
        raise ValueError(f"unknown realtime mode {mode!r}")
    ok = status.where((F.col("feed_name") == feed) & F.col("http_success"))
    latest = ok.agg(F.max_by("feed_timestamp", F.struct("polled_at", "feed_timestamp")).alias("ft"), F.count(F.lit(1)).alias("n"))
    limit = as_of_instant(as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    fresh = (F.col("n") > 0) & F.coalesce(F.col("ft") >= limit, F.lit(False))
    return _finish(latest.select(F.lit(name).alias("check"), F.when(fresh, 0).otherwise(1).alias("violations")))


def replay_has_rows(log: DataFrame, mode: str, replay_date: str) -> DataFrame:
    name = "replay_has_rows"
    if mode == LIVE:
        return _finish(log.sparkSession.range(1).select(F.lit(name).alias("check"), F.lit(0).alias("violations")))
    if mode != REPLAY:
        raise ValueError(f"unknown realtime mode {mode!r}")
    # Filter on the partition column: only that day's folder is listed and read.
    day = log.where(F.col("ingested_date") == F.lit(replay_date).cast("date"))
    found = day.agg(F.count(F.lit(1)).alias("n"))
    return _finish(found.select(F.lit(name).alias("check"), F.when(F.col("n") > 0, 0).otherwise(1).alias("violations")))


def feed_header_check(header_lines: DataFrame, expected=None, archives: DataFrame | None = None) -> DataFrame:
    """Check the first line of every expected member of every archive.

    The line loses one leading BOM and outer white space, is split on commas
    and must equal the expected names exactly (order and case).  A missing
    member gives a row with present = false and passed = false; a member in
    several parts passes if every part's line does.  ``archives``
    (archive_path) names those to check if some may have no member at all.
    """
    expected = MEMBER_COLUMNS if expected is None else expected
    if archives is None:
        archives = header_lines.select("archive_path").distinct()
    # Pair every archive with every expected member by exploding a literal
    # array of members per archive (no join needed).
    member_list = F.array(
        *[F.struct(F.lit(m).alias("member"), F.array(*[F.lit(c) for c in cols]).alias("expected")) for m, cols in expected.items()]
    )
    pairs = archives.select("archive_path", F.explode(member_list).alias("m")).select("archive_path", "m.*")
    line = F.regexp_replace(F.col("header_line"), r"\A\x{FEFF}", "")
    line = F.regexp_replace(line, r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")
    got = header_lines.select("archive_path", "member", F.split(line, ",").alias("names"), F.lit(True).alias("found"))
    j = pairs.join(got, ["archive_path", "member"], "left")
    return j.groupBy("archive_path", "member").agg(
        F.coalesce(F.max("found"), F.lit(False)).alias("present"),
        F.coalesce(F.min(F.col("names") == F.col("expected")), F.lit(False)).alias("passed"),
    )


def header_checks(header_report: DataFrame) -> DataFrame:
    return _finish(
        header_report.select(
            F.concat(F.lit("header:"), F.col("archive_path"), F.lit("/"), F.col("member")).alias("check"),
            F.when(F.col("passed"), 0).otherwise(1).alias("violations"),
        )
    )


def missing_references(df: DataFrame, table: str, column: str, known: DataFrame) -> DataFrame:
    """Rows of ``df`` whose non-null ``column`` is no value of that column in ``known``.

    Rows are counted per value before the join, so a value that many rows share is one row there.
    """
    used = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    missing = used.join(known.select(column).distinct(), column, "left_anti")
    violations = F.coalesce(F.sum("n"), F.lit(0))
    return missing.agg(violations.alias("violations"), F.count(F.lit(1)).alias("missing_ids")).select(
        F.lit(f"reference:{table}.{column}").alias("check"), "violations", "missing_ids", (F.col("violations") == 0).alias("passed"))


EARTH_RADIUS_KM = 6371.0


def shape_distance_check(shape_points: DataFrame) -> DataFrame:
    """Per shape, its stated length beside the great-circle length through its points.

    Points without a coordinate or a whole sequence number are bridged.  The
    computed length is null unless two points differ.
    """
    sequence = F.col("shape_pt_sequence").try_cast("bigint")
    lat, lon = F.col("shape_pt_lat"), F.col("shape_pt_lon")
    located = lat.isNotNull() & lon.isNotNull() & sequence.isNotNull()
    points = shape_points.where(F.col("shape_id").isNotNull()).groupBy(
        "shape_id", F.when(located, F.struct(sequence.alias("sequence"), lat.alias("lat"), lon.alias("lon"))).alias("point")
    ).agg(F.max(F.when(located, F.col("shape_dist_traveled"))).alias("stated"))

    before = F.lag("point").over(Window.partitionBy("shape_id").orderBy("point"))
    steps = points.withColumn("before", before)
    lat1, lat2 = F.radians("before.lat"), F.radians("point.lat")
    turn = F.radians("point.lon") - F.radians("before.lon")
    haversine = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(turn / 2), 2)
    # Rounding can lift opposite points just above 1.
    km = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    lengths = steps.groupBy("shape_id").agg(F.max("stated").alias("stated_km"), F.sum(km).alias("computed_km"))
    return lengths.select("*", F.try_divide("computed_km", "stated_km").alias("computed_to_stated"))
