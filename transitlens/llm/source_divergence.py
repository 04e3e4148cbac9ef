"""How far the word use of a language's sources differs, from run-length columns.

Every source of a language has one column of smoothed word shares over the
language's vocabulary.  The vocabulary is sorted so that words with equal counts
lie together, first in the smallest source, then in the next one.  Each column
then has few runs of equal shares, and the distance of two sources is a sum over
the intersections of their runs, not over words.  The sorted vocabulary is cut
into blocks, so that no task holds a whole language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.work_tables import WorkFolder

#: Smoothed shares are whole numbers of billionths, counted from 1.
SCALE = 1_000_000_000
PRIOR = 5
#: Words that a task counts before it passes the counts on.
HELD_WORDS = 1_000_000
#: Words of one block of the vocabulary at most.
BLOCK = 65_536
#: Every byte that is no part of a word becomes a space; only A-Z are lower-cased.
WORD_BYTES = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if 0x61 <= byte <= 0x7A or byte >= 0x80 else 0x20 for byte in range(256))

COUNTS = "lang string, source string, term binary, count long, docs long"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word by language and source, added up over many documents."""
    uses: dict[tuple, Counter] = {}
    holders: dict[tuple, Counter] = {}

    def flushed() -> Iterator[pa.RecordBatch]:
        for (lang, source), words in uses.items():
            terms = list(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(terms, pa.binary()), pa.array(words.values(), pa.int64()),
                 pa.array(map(holders[lang, source].__getitem__, terms), pa.int64())],
                names=["lang", "source", "term", "count", "docs"])
        uses.clear()
        holders.clear()

    held = 0
    for batch in batches:
        for text, lang, source in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            words = Counter(text.translate(WORD_BYTES).split())
            group = lang, source
            if group not in uses:
                uses[group], holders[group] = Counter(), Counter()
            before = len(uses[group])
            uses[group].update(words)
            holders[group].update(words.keys())
            held += len(uses[group]) - before
            if held >= HELD_WORDS:
                yield from flushed()
                held = 0
    yield from flushed()


def share(count: F.Column, total: F.Column, size: F.Column) -> F.Column:
    """The smoothed share of a word with ``count`` of ``total`` uses in a vocabulary of ``size``; exact at any count."""
    wide = "decimal(38,0)"
    part = (count + PRIOR).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = total.cast(wide) + size.cast(wide) * PRIOR
    return F.call_function("div", part, whole) + 1


def vocabulary(docs: DataFrame, least_docs: int) -> DataFrame:
    """``lang, term, total, sources (source, count)``: the terms in ``least_docs`` documents of a language or more.

    A term's sources are one value: a language has few enough of them to report on every pair.
    """
    counts = docs.select(docs["text"].cast("binary"), "lang", "source").mapInArrow(_counted, COUNTS)
    by_source = counts.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    return (
        by_source.groupBy("lang", "term")
        .agg(F.sum("count").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("sources"))
        .where(F.col("docs") >= least_docs)
        .select("lang", F.decode("term", "UTF-8").alias("term"), "total", "sources")
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted words to each source's runs of equal shares, block by block.

    A run is a share and the place in the block where it ends.  Words that a
    source lacks are runs of the share -1.
    """
    lang, size, runs = None, 0, {}
    number = TaskContext.get().partitionId() << 32

    def encoded() -> pa.RecordBatch:
        block = [number] * (len(runs) + 1)
        ends, values = [[size]], [[-1]]
        for own in runs.values():
            if own[-1][0] < size:
                own.append([size, -1])
            ends.append([end for end, _ in own])
            values.append([value for _, value in own])
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(block)), pa.array(block, pa.int64()), pa.array([None, *runs], pa.string()),
             pa.array(ends, pa.list_(pa.int64())), pa.array(values, pa.list_(pa.int64()))],
            names=["lang", "block", "source", "ends", "shares"])

    for batch in batches:
        for name, profile in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if size and (name != lang or size == BLOCK):
                yield encoded()
                number, size, runs = number + 1, 0, {}
            lang = name
            for entry in profile:
                own = runs.setdefault(entry["source"], [])
                if (own[-1][0] if own else 0) < size:
                    own.append([size, -1])
                if own and own[-1][1] == entry["share"]:
                    own[-1][0] = size + 1
                else:
                    own.append([size + 1, entry["share"]])
            size += 1
    if size:
        yield encoded()


def run_distance(ends: np.ndarray, shares: np.ndarray, other_ends: np.ndarray, other_shares: np.ndarray) -> int:
    """Sum of absolute differences of two run-length columns, over the intersections of their runs."""
    cuts = np.union1d(ends, other_ends)
    gaps = np.abs(shares[np.searchsorted(ends, cuts)] - other_shares[np.searchsorted(other_ends, cuts)])
    return int((gaps * np.diff(cuts, prepend=0)).sum())


def _distances(key: tuple, columns: pa.Table) -> pa.Table:
    """Distances of every two sources within one block.

    Rows come in any order.  Sorted by source, two sources make the same pair in every block.
    """
    columns = columns.sort_by("source")
    names, absent = columns["source"].to_pylist(), columns["absent"].to_pylist()
    ends = [np.array(e, np.int64) for e in columns["ends"].to_pylist()]
    shares = [np.where((s := np.array(v, np.int64)) < 0, a, s) for v, a in zip(columns["shares"].to_pylist(), absent, strict=True)]
    found = [(names[i], names[j], run_distance(ends[i], shares[i], ends[j], shares[j]))
             for i in range(len(names)) for j in range(i)]
    a, b, value = zip(*found, strict=True) if found else ((), (), ())
    return pa.table({"lang": pa.array([key[0].as_py()] * len(found), pa.string()), "source": pa.array(a, pa.string()),
                     "item": pa.array(b, pa.string()), "value": pa.array(value, pa.int64())})


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language in ``docs`` (text, lang, source).

    ``pair`` rows hold the distance to every other source of the language;
    ``term`` rows hold the ``top`` words that the source uses more than the
    language does, by the difference.  Ranks count from 1, the greatest value
    first, then by item.  Words are runs of ASCII letters, lower-cased, and of
    all characters beyond ASCII; those in fewer than ``least_docs`` documents of
    a language do not count.  Nulls are read as empty strings.  A source without
    words has pair rows only, a language with one source has none, and an empty
    table gives no rows.
    """
    work = WorkFolder(docs.sparkSession, "source-divergence")
    empty = F.lit("")
    plain = docs.select(*[F.coalesce(docs[c], empty).alias(c) for c in ("text", "lang", "source")])
    words = work.save("vocabulary", vocabulary(plain, least_docs))
    uses = words.select("lang", "term", "total", F.explode("sources").alias("use")).select("lang", "term", "total", "use.*")
    languages = words.groupBy("lang").agg(F.count(F.lit(1)).alias("size"), F.sum("total").alias("all_uses"))
    totals = uses.groupBy("lang", "source").agg(F.sum("count").alias("uses"))
    groups = work.save("groups", (
        plain.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .select("lang", "source", F.coalesce("uses", F.lit(0)).alias("uses"), "size", "all_uses")
        .withColumn("absent", share(F.lit(0), F.col("uses"), F.col("size")))))
    shares = work.save("shares", uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "uses", share(F.col("count"), F.col("uses"), F.col("size")).alias("share"),
        share(F.col("total"), F.col("all_uses"), F.col("size")).alias("usual")))

    sorted_words = (
        shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("uses", "source", "share"))).alias("profile"))
        .select("lang", "profile").repartitionByRange("lang", "profile").sortWithinPartitions("lang", "profile"))
    runs = work.save("runs", sorted_words.mapInArrow(
        _blocks, "lang string, block long, source string, ends array<long>, shares array<long>"))
    whole = runs.where("source is null").select("lang", "block", F.col("ends").alias("end"), F.col("shares").alias("none"))
    columns = groups.select("lang", "source", "absent").join(whole, "lang").join(
        runs, ["lang", "block", "source"], "left").select(
        "lang", "block", "source", "absent", F.coalesce("ends", "end").alias("ends"), F.coalesce("shares", "none").alias("shares"))
    halves = columns.groupBy("lang", "block").applyInArrow(
        _distances, "lang string, source string, item string, value long")
    distances = halves.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = distances.unionByName(distances.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item").join(
        both, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    terms = shares.where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))
