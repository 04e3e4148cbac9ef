"""CSV files as whole records, read in parallel, where quoted values may hold line breaks.

A line ends a record only where an even number of quotes came before it in the
file.  Spark deals files out in splits that know nothing of each other, so the
quotes of every split are counted first.  That tells which splits begin inside
a quoted value; each split then puts its lines together on its own, and records
that reach over a split's end are joined from their pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A record of CSV text: anything up to a line break outside quotes.  Doubled quotes count as two values side by side.
RECORD = r'[^"\n]*+(?:"[^"]*+"[^"\n]*+)*+'
PIECES = ["file", "start", "place", "whole", "record"]


def without_line_end(record: Column) -> Column:
    """A record without the carriage return of its line end; those inside its values stay."""
    return F.regexp_replace(record, r"\r\z", "")


def text_records(text: Column) -> Column:
    """The records of ``text``, which holds whole ones; empty lines are empty records."""
    return F.transform(F.regexp_extract_all(text, F.lit(RECORD), F.lit(0)), without_line_end)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    place = lines.metadataColumn("_metadata")
    return lines.select(place["file_path"].alias("file"), place["file_block_start"].alias("start"), "value")


def split_states(lines: DataFrame) -> DataFrame:
    """``file, start, first_line, open`` for each split: whether it begins inside a quoted value."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    splits = lines.select("file", "start", "value", quotes.alias("quotes"), F.monotonically_increasing_id().alias("number")).groupBy(
        "file", "start").agg(F.sum("quotes").alias("quotes"), F.min_by("value", "number").alias("first_line"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return splits.select("file", "start", "first_line", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("open"))


def _joined(open_splits: frozenset):
    """Lines in order to records; what two splits share comes out in pieces that are not ``whole``."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, held, place, inside, shared = None, [], 0, False, False
        rows: list[tuple] = []
        for batch in batches:
            for file, start, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (file, start) != split:
                    if held:
                        rows.append((*split, place, False, "\n".join(held) + "\n"))
                    split, held, place = (file, start), [], 0
                    inside = shared = split in open_splits
                held.append(line)
                inside ^= line.count('"') % 2 == 1
                if not inside:
                    rows.append((file, start, place, not shared, "\n".join(held)))
                    held, place, shared = [], place + 1, False
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=PIECES)
                rows = []
        if held:
            # The next split goes on with it.
            yield pa.RecordBatch.from_pylist([dict(zip(PIECES, (*split, place, False, "\n".join(held) + "\n"), strict=True))])

    return joined


def file_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    """The records (one column ``record``) of all CSV files under ``path``, without their headers and empty lines.

    Every file must begin with the line ``header``, give or take a byte-order
    mark and white space around it; else the read fails and names the files.
    """
    lines = _lines(spark, path)
    first = F.regexp_replace(F.regexp_replace("first_line", r"\A\x{FEFF}", ""), r"\A[ \t\r]+|[ \t\r]+\z", "")
    states = split_states(lines).select("file", "start", "open", first.alias("header"))
    # At most one row for each split; the driver lists all splits anyway to plan the scan.
    noted = states.where(F.col("open") | ((F.col("start") == 0) & (F.col("header") != header))).collect()
    if wrong := [f"{r.file}: {r.header!r}" for r in noted if r.start == 0]:
        raise ValueError(f"header does not match {header!r} in " + "; ".join(wrong[:10]))
    open_splits = frozenset((r.file, r.start) for r in noted)
    pieces = lines.mapInArrow(_joined(open_splits), "file string, start bigint, place bigint, whole boolean, record string")
    records = pieces.where((F.col("start") > 0) | (F.col("place") > 0))
    if open_splits:
        # A piece that ends with a line break goes on in the next piece of its file.
        last = ~F.endswith("record", F.lit("\n"))
        backwards = Window.partitionBy("file").orderBy(F.desc("start"), F.desc("place"))
        crossing = (
            records.where("not whole").withColumn("owner", F.count_if(last).over(backwards)).groupBy("file", "owner")
            .agg(F.sort_array(F.collect_list(F.struct("start", "place", "record"))).alias("pieces"))
            .select(F.array_join("pieces.record", "").alias("record")))
        records = records.where("whole").select("record").unionByName(crossing)
    return records.select(without_line_end(F.col("record")).alias("record")).where("record <> ''")
