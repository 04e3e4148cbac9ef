"""Stored tables: atomic whole-table replacement, day-partitioned append, CSV export.

A stored table is a folder of versions.  Each overwrite writes a brand-new
version folder and, only after Spark has committed every file, drops a
``_COMMITTED`` marker in it.  Readers open the newest committed version,
so a reader sees either the old table or the new one, never a mix, and a
failed write leaves the previous version in place.  Old versions are kept;
retention is an operator decision, since a reader may still hold one.

File-system calls go through Hadoop's FileSystem API, so the same code
works on HDFS, object stores and local disk.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMIT_MARKER = "_COMMITTED"
ORIGIN = "_BUILT_FROM"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files under ``paths``: it changes when any of them does."""
    digest = hashlib.sha256()
    for path in paths:
        fs, p = _fs(spark, path)
        found = []
        if fs.exists(p):
            files = fs.listFiles(p, True)
            while files.hasNext():
                file = files.next()
                found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
        digest.update("\n".join([path, *sorted(found), ""]).encode())
    return digest.hexdigest()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return str(d).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the session's shared checkpoint folder if it has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder, for one run's outputs."""
    return f"{shared_dir(spark)}/transitlens-runs/{purpose}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def stored_copy(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back: as durable as a checkpoint, but compressed."""
    folder = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class TableStore:
    """Named tables under one root folder, replaced whole and atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_version(self, name: str) -> str | None:
        versions = sorted((v for v in list_names(self.spark, self.table_dir(name)) if v.startswith("v")), reverse=True)
        for v in versions:
            if path_exists(self.spark, f"{self.table_dir(name)}/{v}/{COMMIT_MARKER}"):
                return v
        return None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """The stored table ``name``: its newest version, or the one given."""
        v = version or self.current_version(name)
        if v is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return self._version(name, v)

    def _version(self, name: str, version: str) -> DataFrame:
        folder = f"{self.table_dir(name)}/{version}"
        marker = json.loads(read_text(self.spark, f"{folder}/{COMMIT_MARKER}"))
        schema = StructType.fromJson(marker)
        if "partitions" not in marker:
            return self.spark.read.schema(schema).parquet(folder).select(*schema.names)
        parts = [
            self.spark.read.schema(schema).option("basePath", f"{self.table_dir(name)}/{home}")
            .parquet(*[f"{self.table_dir(name)}/{home}/{p}" for p in partitions]).select(*schema.names)
            for home, partitions in marker["partitions"].items()
        ]
        return reduce(DataFrame.unionAll, parts)

    def read_if_built_from(self, name: str, origin: str) -> DataFrame | None:
        """The stored table ``name``, if its newest version was built from ``origin``."""
        v = self.current_version(name)
        note = v and f"{self.table_dir(name)}/{v}/{ORIGIN}"
        if not note or not path_exists(self.spark, note) or read_text(self.spark, note) != origin:
            return None
        return self._version(name, v)

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        cluster_by: list[str] | None = None,
        origin: str | None = None,
        sort_by: list[str] | None = None,
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Replace table ``name`` by ``df``; returns the stored table read back.

        ``cluster_by`` range-partitions and sorts rows by those keys so that
        Parquet min/max statistics prune row groups on them; ``partition_by``
        writes one folder per value; ``sort_by`` only sorts what each task
        writes, so that page statistics prune within every file, and needs no
        shuffle; ``bucket_by`` (with ``sort_by``) keeps rows of one key together, and
        the returned table's joins, windows and groups by that key need no
        shuffle.  Layout never changes the rows.
        ``origin`` notes what the table is built from, for ``read_if_built_from``.
        """
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.table_dir(name)}/{version}"
        out = df
        if cluster_by:
            out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        elif bucket_by:
            out = out.repartition(bucket_by)
        elif partition_by or sort_by:
            out = out.sortWithinPartitions(*(partition_by or []), *(sort_by or []))
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        entry = f"{name}_{version}".replace("-", "_")
        if bucket_by:
            # Only the catalog knows of buckets; the files are a table like any other.
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            writer.bucketBy(buckets, bucket_by).sortBy(*sort_by).saveAsTable(entry, format="parquet", path=target)
        else:
            writer.parquet(target)
        if origin:
            write_text(self.spark, f"{target}/{ORIGIN}", origin)
        # An empty partitioned table has no file that tells its schema, so the marker keeps it.
        write_text(self.spark, f"{target}/{COMMIT_MARKER}", df.schema.json())
        if bucket_by:
            return self.spark.table(entry)
        # Partition columns come back last from a partitioned folder; restore the order.
        return self.spark.read.schema(df.schema).parquet(target).select(*df.columns)

    def replace_partitions(self, name: str, df: DataFrame, column: str) -> DataFrame:
        """Replace those partitions of table ``name`` that ``df`` has rows of; returns the stored table.

        The table must be partitioned by ``column``.  The new version holds the
        replaced partitions only and names the versions where the others lie.
        """
        last = self.current_version(name)
        table = self.table_dir(name)
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").partitionBy(column).parquet(f"{table}/{version}")

        def partitions(of: str) -> list[str]:
            return [n for n in list_names(self.spark, f"{table}/{of}") if n.startswith(f"{column}=")]

        marker = json.loads(read_text(self.spark, f"{table}/{last}/{COMMIT_MARKER}"))
        new = set(partitions(version))
        homes = {version: sorted(new)}
        for home, names in marker.get("partitions", {last: partitions(last)}).items():
            homes[home] = sorted(set(names) - new)
        marker["partitions"] = {home: names for home, names in homes.items() if names}
        write_text(self.spark, f"{table}/{version}/{COMMIT_MARKER}", json.dumps(marker))
        return self._version(name, version)


def append_partitioned(df: DataFrame, path: str, date_col: str) -> None:
    """Append rows under one folder per ``date_col`` value; existing folders only gain files.

    Rows are dealt out by date first, in parts of moderate size: each task then
    sorts little and writes few files, however much of the input it reads.
    An empty input writes no data file and creates no partition folder.
    """
    df.hint("rebalance", date_col).write.mode("append").partitionBy(date_col).parquet(path)


def partition_row_counts(spark: SparkSession, path: str, date_col: str) -> DataFrame:
    """Rows per partition value of a day-partitioned table."""
    from pyspark.sql import functions as F

    return spark.read.parquet(path).groupBy(date_col).agg(F.count(F.lit(1)).alias("row_count"))


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with one header line, no index column, RFC-4180 quoting, null as an empty field."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_exported_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """An exported CSV read back: an empty field is null, a quoted empty one is empty text."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        # Any text that no field holds; else quoted empty fields would be null too.
        .option("nullValue", "\x00")
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
