"""Reading the landed input tables (one Parquet dataset per table)."""

from pyspark.sql import DataFrame, SparkSession

from transitlens.sources.storage import is_directory

RAW_TIMETABLE = ["gtfs_routes", "gtfs_stops", "gtfs_trips", "gtfs_stop_times", "gtfs_calendar", "gtfs_shapes"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The rows of an append-only table as a stream, file by file."""
    path = table_path(tables_dir, name)
    if not is_directory(spark, path):
        # Spark takes a stream's path for a folder, unless it is a pattern.
        folder, file = path.rsplit("/", 1)
        path = f"{folder}/{{{file}}}"
    return spark.readStream.schema(read_table(spark, tables_dir, name).schema).parquet(path)
