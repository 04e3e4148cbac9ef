"""Landed feed archives (ZIP): unpack members and detect unchanged archives.

An archive cannot be split, so each archive is one task.  A large timetable comes
as several archives of one feed date, which together are one snapshot and are
unpacked side by side.  Members are handed on in blocks of whole records, which
later tasks parse in parallel; no member is ever held as one value.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.sources.csv_records import text_records
from transitlens.sources.schemas import MEMBER_COLUMNS

BLOCK_BYTES = 1 << 20
BLOCK_SCHEMA = "archive_path string, member string, block bigint, content binary"


def _blocks(archive: zipfile.ZipFile, name: str) -> Iterator[bytes]:
    """A member in blocks of about ``BLOCK_BYTES`` that end with a record; an empty member is one empty block."""
    with archive.open(name) as text:
        block = text.read(BLOCK_BYTES)
        while True:
            lines = [block, text.readline()]
            # A line break between an odd quote and the next one belongs to a value.
            inside = (block.count(b'"') + lines[1].count(b'"')) % 2
            while inside and (line := text.readline()):
                lines.append(line)
                inside ^= line.count(b'"') % 2
            yield b"".join(lines)
            if not (block := text.read(BLOCK_BYTES)):
                return


def _is_readable(archive: zipfile.ZipFile, name: str) -> bool:
    """Read a member to its end, where its checksum is compared."""
    try:
        for _ in _blocks(archive, name):
            pass
    except (zipfile.BadZipFile, zlib.error, EOFError):
        return False
    return True


def _unzip_batches(batches, wanted):
    for batch in batches:
        for path, blob in zip(batch.column("path").to_pylist(), batch.column("content")):
            try:
                archive = zipfile.ZipFile(io.BytesIO(blob.as_buffer()))
            except zipfile.BadZipFile:
                continue
            with archive:
                names = {n.rsplit("/", 1)[-1]: n for n in archive.namelist() if not n.endswith("/")}
                for member in wanted:
                    if member in names and _is_readable(archive, names[member]):
                        for i, content in enumerate(_blocks(archive, names[member])):
                            yield pa.RecordBatch.from_pydict({"archive_path": [path], "member": [member], "block": [i], "content": [content]})


def read_archives(spark: SparkSession, path: str, pattern: str = "*.zip") -> DataFrame:
    """Archive files under ``path`` as (path, content, landed_at) rows."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content", F.col("modificationTime").alias("landed_at"))


def snapshot(path: Column) -> Column:
    """What an archive is part of: the last date in its path, or the path itself if it has none."""
    date = F.regexp_extract(path, r".*(\d{4}-\d{2}-\d{2})", 1)
    return F.when(date == "", path).otherwise(date)


def unpack_members(archives: DataFrame, members=None) -> DataFrame:
    """(archive_path, member, block, content) for each wanted member present; others are ignored.

    Members that cannot be read are absent, and an unreadable archive has none:
    check the result against the members expected before replacing anything.
    """
    wanted = list(MEMBER_COLUMNS) if members is None else list(members)
    return archives.select("path", "content").mapInArrow(lambda it: _unzip_batches(it, wanted), BLOCK_SCHEMA)


def member_lines(unpacked: DataFrame) -> DataFrame:
    """Split members into records numbered upwards (0 is the header); empty lines are dropped.

    A record is a line, or several if a quoted value holds line breaks.
    """
    text = F.decode(F.col("content"), "UTF-8")
    lines = unpacked.select("archive_path", "member", "block", F.posexplode(text_records(text)).alias("place", "line"))
    # Each record takes a byte at least, so numbers of different blocks never meet.
    numbered = lines.withColumn("line_no", F.when(F.col("block") == 0, F.col("place")).otherwise(F.col("block") * (1 << 32) + F.col("place")))
    return numbered.where((F.col("line") != "") | (F.col("line_no") == 0)).select("archive_path", "member", "line_no", "line")


def header_lines(lines: DataFrame) -> DataFrame:
    """The first line of each member, in the shape the header check reads."""
    return lines.where(F.col("line_no") == 0).select("archive_path", "member", F.col("line").alias("header_line"))


def content_hashes(archives: DataFrame) -> DataFrame:
    return archives.select(F.col("path").alias("archive_path"), F.sha1("content").alias("sha1"))


def detect_changed(hashes: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """(archive_path, sha1, changed): unchanged when the last stored hash for the path is equal."""
    if manifest is None:
        return hashes.withColumn("changed", F.lit(True))
    last = manifest.groupBy("archive_path").agg(F.max_by("sha1", "stored_at").alias("_last"))
    j = hashes.join(last, "archive_path", "left")
    return j.select("archive_path", "sha1", F.coalesce(F.col("_last") != F.col("sha1"), F.lit(True)).alias("changed"))


def manifest_rows(changed: DataFrame) -> DataFrame:
    """Manifest entries to store once a load has succeeded."""
    return changed.where("changed").select("archive_path", "sha1", F.current_timestamp().alias("stored_at"))
