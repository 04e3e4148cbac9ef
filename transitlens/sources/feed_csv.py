"""Timetable members as CSV: fixed all-string schemas, exact header checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.sources.csv_records import file_records
from transitlens.sources.schemas import MEMBER_COLUMNS, member_schema

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "",
    "emptyValue": "",
}


def parsed_records(records: DataFrame, member: str) -> DataFrame:
    """CSV records (column ``record``) as the member's columns; empty and quoted-empty fields are null."""
    schema = member_schema(member).simpleString()
    return records.select(F.from_csv("record", schema, CSV_OPTIONS).alias("r")).select("r.*")


def scan_feed_csv(spark: SparkSession, path: str, member: str) -> DataFrame:
    """Read a member's CSV files (any number) with its fixed schema, skipping each header.

    Files are split and read in parallel, though quoted values may hold commas,
    doubled quotes and line breaks.  Empty and quoted-empty fields read as null;
    values are not trimmed.  A header differing from the schema in order or case
    fails the read.
    """
    return parsed_records(file_records(spark, path, ",".join(MEMBER_COLUMNS[member])), member)


def parse_member_lines(lines: DataFrame, member: str) -> DataFrame:
    """Data records of one unpacked member parsed with its schema."""
    return parsed_records(lines.where((F.col("member") == member) & (F.col("line_no") > 0)).select(F.col("line").alias("record")), member)
