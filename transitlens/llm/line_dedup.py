"""Removing passages that repeat earlier ones, found by winnowing over word windows.

A passage repeats if ``min_words`` words or more in a row, wherever in a line they
begin or end, stand at an earlier place too.  From each window of so many words
the smallest hash of half as many is selected as a fingerprint, so two copies of
a window always share one.  Neighbouring windows with one fingerprint are a run.
Copies of whole runs are found by the run's hash.  Where different runs share a
fingerprint, their windows are compared one by one, which extends matches word by
word to both sides.  No pair of places is ever formed.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.work_tables import WorkFolder, with_address

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
WORD = re.compile(r"\S+")


def powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class WordHashes(dict):
    """Hashes of the words met so far."""

    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


class Spans:
    """Hashes of a text's spans of words, each from two running sums."""

    def __init__(self, text: str, known: WordHashes):
        words = text.split()
        self.words = len(words)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, self.words)
        self.sums = np.zeros(self.words + 1, np.uint64)
        np.cumsum(hashes * powers(MULTIPLIER, self.words), out=self.sums[1:])
        self.scale = powers(INVERSE, self.words)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return ((self.sums[ends] - self.sums[starts]) * self.scale[starts]).view(np.int64)


def runs(text: str, min_words: int, known: WordHashes) -> list[np.ndarray]:
    """Fingerprint, hash, first and last window of each run; a window has the number of its first word."""
    spans = Spans(text, known)
    if spans.words < min_words:
        return [np.zeros(0, np.int64)] * 4
    half = (min_words + 1) // 2
    at = np.arange(spans.words - half + 1)
    grams = spans.hashes(at, at + half)
    # The place of the smallest hash, so that equal windows never share a run.
    least = sliding_window_view(grams, min_words - half + 1).argmin(axis=1)
    least += np.arange(len(least))
    first = np.flatnonzero(np.diff(least, prepend=-1))
    last = np.append(first[1:], len(least)) - 1
    return [grams[least[first]], spans.hashes(first, last + min_words), first, last]


def windows(text: str, ranges: list[dict], min_words: int, known: WordHashes) -> list[np.ndarray]:
    """Hash and number of each window from a range's first to its last."""
    start = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in ranges])
    return [Spans(text, known).hashes(start, start + min_words), start]


def _lists(rows: list[list[np.ndarray]], names: list[str]) -> pa.Array:
    """An array of structs for each row, from one array for each field."""
    offsets = np.cumsum([0, *(len(r[0]) for r in rows)])
    fields = [pa.array(np.concatenate([r[i] for r in rows]).astype(np.int64)) for i in range(len(names))]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, names))


def _runs(text: Column, min_words: int) -> Column:
    @F.arrow_udf("array<struct<fingerprint:bigint,run:bigint,first:bigint,last:bigint>>")
    def found(texts: pa.Array) -> pa.Array:
        known = WordHashes()
        return _lists([runs(t or "", min_words, known) for t in texts.to_pylist()], ["fingerprint", "run", "first", "last"])

    return found(text)


def _windows(text: Column, ranges: Column, min_words: int) -> Column:
    @F.arrow_udf("array<struct<window:bigint,first:bigint>>")
    def found(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        known = WordHashes()
        return _lists([windows(t, r, min_words, known) for t, r in zip(texts.to_pylist(), ranges.to_pylist(), strict=True)],
                      ["window", "first"])

    return found(text, ranges)


def without_words(text: str, spans: list[tuple[int, int]]) -> tuple[str, int, int]:
    """``text`` without the words of ``spans`` (start, end), and how many lines lost all their words and how many words went.

    What is left on both sides of a cut stays on separate lines if a line ended in between.
    """
    words = [m.span() for m in WORD.finditer(text)]
    change = np.zeros(len(words) + 1, np.int64)
    for start, end in spans:
        change[start] += 1
        change[end] -= 1
    stays = np.cumsum(change)[:-1] == 0
    # First words of what stays and of what doesn't, in turns.
    edges = np.flatnonzero(np.diff(stays, prepend=False, append=False)).tolist()
    out: list[str] = []
    lines = kept_to = 0
    for first, behind in zip(edges[::2], edges[1::2], strict=True):
        start = words[first][0] if first else 0
        if first:
            gap, space = text[kept_to:start], text[words[first - 1][1] : start]
            lines += sum(map(bool, map(str.strip, gap.split("\n")[bool(out) : -1])))
            if out:
                out.append("\n" if "\n" in gap and "\n" not in space else space)
        kept_to = words[behind - 1][1] if behind < len(words) else len(text)
        out.append(text[start:kept_to])
    lines += sum(map(bool, map(str.strip, text[kept_to:].split("\n")[bool(out) :])))
    return "".join(out), lines, int((~stays).sum())


def repeated_words(docs: DataFrame, min_words: int, work: WorkFolder) -> DataFrame:
    """``place, spans``: for each row with repeated passages, starts and ends of words that occurred before.

    ``docs`` has doc_id, text and place, a number for each row.  Earlier means a
    smaller id, null ids last; rows of one id go by place.  Where a copy begins
    within the passage that it repeats, only the words behind that passage count.
    """
    at = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "place", "first").alias("at")

    def repeats(rows: DataFrame, key: str, name: str) -> DataFrame:
        """``rows`` with ``origin``, the first place of their key if it has several."""
        firsts = work.save(name, rows.groupBy(key).agg(F.min("at").alias("origin"), F.count(F.lit(1)).alias("n"))
                           .where("n > 1").drop("n"))
        return rows.join(firsts, key, "left")

    seen = work.save("runs", docs.select("doc_id", "place", F.explode(_runs(docs["text"], min_words)).alias("r"))
                     .select("doc_id", "place", "r.*"))
    shared = work.save("shared", seen.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    around = work.save("around", seen.join(shared, "fingerprint").withColumn("at", at))
    apart = (F.col("origin.place") != F.col("place")) | (F.col("first") - F.col("origin.first") >= min_words)
    copied = work.save("copied", repeats(around, "run", "first-runs").select(
        "doc_id", "place", "fingerprint", "first", "last",
        F.coalesce((F.col("at") > F.col("origin")) & apart, F.lit(False)).alias("copy")))
    unlike = copied.where("not copy")
    several = unlike.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    ranges = work.save("ranges", unlike.join(several, "fingerprint").groupBy("place").agg(
        F.collect_list(F.struct("first", "last")).alias("ranges")))
    near = docs.join(ranges.hint("merge"), "place")
    single = work.save("windows", near.select("doc_id", "place", F.explode(_windows(near["text"], near["ranges"], min_words)).alias("w"))
                       .select("doc_id", "place", "w.*").withColumn("at", at))
    behind = F.when(F.col("origin.place") == F.col("place"), F.greatest("first", F.col("origin.first") + min_words)).otherwise(F.col("first"))
    again = repeats(single, "window", "first-windows").where(F.col("at") > F.col("origin"))
    spans = copied.where("copy").select("place", F.col("first").alias("start"), (F.col("last") + min_words).alias("end")).unionByName(
        again.select("place", behind.alias("start"), (F.col("first") + min_words).alias("end")))
    return spans.groupBy("place").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated passages cut from ``text``, ``removed_lines`` and ``removed_words``.

    The first copy stays, here or in an earlier document.  Texts without such
    passages are unchanged; a text that is a copy as a whole becomes empty, and
    null stays null.  ``removed_lines`` counts lines that lost all their words.
    """
    work = WorkFolder(docs.sparkSession, "line-dedup")
    placed = with_address(docs, ["doc_id", "text"], work).withColumn("place", F.xxhash64("address"))
    spans = work.save("spans", repeated_words(placed.select("doc_id", "text", "place"), min_words, work))

    @F.pandas_udf("text string, removed_lines int, removed_words int")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([
            (None, 0, 0) if s is None else without_words(t, [(x["start"], x["end"]) for x in s])
            for t, s in zip(texts, spans, strict=True)], columns=["text", "removed_lines", "removed_words"])

    joined = placed.select("doc", "place").join(spans.hint("merge"), "place", "left")
    joined = joined.withColumn("cut", cut(F.when(F.col("spans").isNotNull(), F.col("doc.text")), "spans"))
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(F.col("cut.text"))
    return joined.select(
        *[(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns if c not in ("removed_lines", "removed_words")],
        "cut.removed_lines", "cut.removed_words")
