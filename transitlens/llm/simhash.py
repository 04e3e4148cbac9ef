"""Near-duplicate documents by SimHash fingerprints, compared as bit planes.

A document's fingerprint has a bit for each position where most of its word
shingles' 64-bit hashes have one; near copies differ in few bits.  To find all
fingerprints within a radius, the 64 bits are cut into blocks: two fingerprints
that differ in ``radius`` bits agree in all but ``radius`` blocks, so they meet
in the bucket of at least one choice of agreeing blocks.  Inside buckets, bit
planes of 64 fingerprints at a time are compared with each query by carry-save
counters, and blocks whose members have all exceeded the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.components import connected_components
from transitlens.llm.work_tables import WorkFolder, with_address

BITS = 64
SEED = 42
#: Fingerprints expected in a bucket at most; more documents get longer bucket keys.
BUCKET = 1024
#: Words of 64 fingerprints whose planes are held in memory at once.
WORDS_AT_ONCE = 4096
FULL = np.uint64(0xFFFF_FFFF_FFFF_FFFF)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of one UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1 :]
    ones = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, 65536):
        spans = zip(starts[at : min(n, at + 65536)].tolist(), last[at : at + 65536].tolist(), strict=False)
        hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(text: F.Column, shingle: int) -> F.Column:
    """The fingerprint as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return simhash(text.cast("binary"))


def bucket_masks(count: int, radius: int) -> list[int]:
    """Bit masks such that fingerprints within ``radius`` agree under one of them at least.

    More fingerprints get masks of more bits, so that buckets stay small.
    """
    blocks = radius + 1
    while count > BUCKET << (BITS * (blocks - radius) // blocks) and blocks < BITS:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    return [sum(chosen) for chosen in combinations(block, blocks - radius)]


def _planes(members: np.ndarray) -> np.ndarray:
    """(words, 64) fingerprints to (words, 64) planes: bit j of plane i is bit i of fingerprint j."""
    bits = np.unpackbits(members.view(np.uint8).reshape(len(members), BITS, 8), axis=2, bitorder="little")
    return np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def close_pairs(lefts: list[np.ndarray], rights: list[np.ndarray], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within ``radius`` bits between ``lefts[i]`` and ``rights[i]``; within ``lefts[i]`` where the latter is empty."""
    members = [r if len(r) else q for q, r in zip(lefts, rights, strict=True)]
    words = np.array([-(-len(m) // BITS) for m in members])
    first = np.concatenate(([0], np.cumsum(words)))
    padded = np.zeros((int(first[-1]), BITS), dtype=np.uint64)
    over = np.full(int(first[-1]), FULL)
    flat = padded.reshape(-1)
    for i, m in enumerate(members):
        flat[first[i] * BITS : first[i] * BITS + len(m)] = m
        over[first[i] : first[i] + len(m) // BITS] = 0
        if len(m) % BITS:
            over[first[i] + len(m) // BITS] = FULL << np.uint64(len(m) % BITS)
    planes = _planes(padded)
    # One entry for each query and each word of 64 members that it is compared with.
    sizes = np.array([len(q) for q in lefts])
    group = np.repeat(np.arange(len(lefts)), sizes * words)
    within = np.arange(len(group)) - np.repeat(np.concatenate(([0], np.cumsum(sizes * words)[:-1])), sizes * words)
    nth, word = within // words[group], within % words[group]
    query = np.concatenate(lefts)[np.concatenate(([0], np.cumsum(sizes)[:-1]))[group] + nth]
    at = first[group] + word
    gone = over[at]
    # Within one set, a query meets only the members after it.
    alone = np.array([not len(r) for r in rights])[group]
    before = np.clip(nth + 1 - word * BITS, 0, BITS)
    passed = np.where(before == BITS, FULL, (np.uint64(1) << np.minimum(before, BITS - 1).astype(np.uint64)) - np.uint64(1))
    gone |= np.where(alone, passed, np.uint64(0))
    live = np.flatnonzero(gone != FULL)
    query, at, gone = query[live], at[live], gone[live]
    ones, twos, fours = (np.zeros(len(at), dtype=np.uint64) for _ in range(3))
    limit = [ones, twos, fours]
    # A stride through the bits meets early those that a bucket does not share.
    order = [(13 * i) % BITS for i in range(BITS)]
    for i in range(0, BITS, 2):
        x, y = (planes[at, b] ^ (np.uint64(0) - ((query >> np.uint64(b)) & np.uint64(1))) for b in order[i : i + 2])
        ones, twos, fours = limit
        half = ones ^ x
        carry = (ones & x) | (half & y)
        ones = half ^ y
        carry, twos = twos & carry, twos ^ carry
        carry, fours = fours & carry, fours ^ carry
        gone |= carry | _above(ones, twos, fours, radius)
        limit = [ones, twos, fours]
        if i % 8 == 6:
            live = np.flatnonzero(gone != FULL)
            if len(live) < 0.8 * len(at):
                query, at, gone = query[live], at[live], gone[live]
                limit = [c[live] for c in limit]
    hit = np.flatnonzero(gone != FULL)
    found = np.unpackbits((~gone[hit]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, col = np.nonzero(found)
    return query[hit][row], padded[at[hit][row], col]


def _above(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, radius: int) -> np.ndarray:
    """Where a three-bit counter exceeds ``radius`` (0 to 7)."""
    more, equal = np.uint64(0), FULL
    for counter, bit in ((fours, 4), (twos, 2), (ones, 1)):
        if radius & bit:
            equal = equal & counter
        else:
            more, equal = more | (equal & counter), equal & ~counter
    return more


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as the links ``a``-``b``, as links from each node to one root."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    u, v = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(u):
        x, y = root[u], root[v]
        apart = x != y
        if not apart.any():
            break
        u, v, x, y = u[apart], v[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    away = root != np.arange(len(nodes))
    return nodes[away], nodes[root[away]]


def _links(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(lefts: list, rights: list) -> pa.RecordBatch:
            stars = spanning_stars(*close_pairs(lefts, rights, radius))
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in stars], names=["a", "b"])

        for batch in batches:
            sides = [[], []]
            size = 0
            columns = [batch.column(i) for i in range(2)]
            for i in range(batch.num_rows):
                pair = [c[i].values.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for c in columns]
                # Entries (queries by words) of one call are bounded, like its planes.
                size += len(pair[0]) * -(-max(map(len, pair)) // BITS) // 16 + 1
                sides[0].append(pair[0])
                sides[1].append(pair[1])
                if size >= WORDS_AT_ONCE:
                    yield compared(*sides)
                    sides, size = [[], []], 0
            if size:
                yield compared(*sides)

    return links


def linked_fingerprints(prints: DataFrame, radius: int, work: WorkFolder) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fingerprint`` values within ``radius`` bits into their components.

    A crowded bucket is dealt into parts by hash, and every two of its parts are
    compared in a row of their own, so no task holds a whole bucket.
    """
    if not 0 <= radius <= 7:
        raise ValueError("radius must be 0 to 7")
    distinct = work.save("distinct", prints.select("fingerprint").distinct())
    masks = bucket_masks(distinct.count(), radius)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = distinct.select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("key"))
                            for i, m in enumerate(signed)])).alias("bucket"),
    ).select("fingerprint", "bucket.*")
    crowded = work.save(
        "crowded",
        keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUCKET)
        .select("mask", "key", F.ceil(F.col("n") / BUCKET).alias("parts")),
    )
    parts = work.save(
        "parts",
        keyed.join(crowded, ["mask", "key"], "left")
        .select("mask", "key", "parts", "fingerprint",
                F.coalesce(F.pmod(F.xxhash64("fingerprint"), "parts"), F.lit(0)).alias("part"))
        .groupBy("mask", "key", "part").agg(F.collect_list("fingerprint").alias("members"), F.max("parts").alias("parts"))
        .where((F.size("members") > 1) | F.col("parts").isNotNull()),
    )
    split = parts.where("parts is not null").select("mask", "key", "part", "members")
    others = split.select("mask", "key", F.col("part").alias("other"), F.col("members").alias("others"))
    sets = parts.select("members", F.array().cast("array<bigint>").alias("others")).unionByName(
        split.join(others, ["mask", "key"]).where("part < other").select("members", "others")
    )
    return sets.mapInArrow(_links(radius), "a long, b long")


def _grouped(docs: DataFrame, shingle: int, radius: int, work: WorkFolder, extra: list[str]) -> DataFrame:
    """Every row's ``doc_id, fingerprint, root, component_id`` and ``extra`` columns."""
    prints = work.save("fingerprints", docs.select(
        "doc_id", *extra, fingerprints(docs["text"], shingle).alias("fingerprint")))
    links = linked_fingerprints(prints, radius, work)
    roots = connected_components(links, work).withColumnRenamed("node", "fingerprint")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    rooted = work.save("rooted", firsts.join(roots, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = work.save("smallest", rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    components = work.save("components", rooted.join(smallest, "root").select("fingerprint", "root", "component_id"))
    return prints.join(components, "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row: the smallest id that a chain of near copies reaches.

    Fingerprints link at ``radius`` differing bits or fewer.  Null and empty
    texts have fingerprint 0 and link like any other; repeated rows share a
    component.  Null ids count only where a component has no other.  An empty
    table gives no rows.
    """
    groups = _grouped(docs, shingle, radius, WorkFolder(docs.sparkSession, "near-duplicates"), [])
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: that with the smallest id, null ids last.

    Of several rows with that id, the first stored stays.
    """
    work = WorkFolder(docs.sparkSession, "drop-near-duplicates")
    placed = with_address(docs, ["doc_id", "text"], work)
    groups = _grouped(placed, shingle, radius, work, ["address"])
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "address")).alias("first")
    kept = work.save("kept", groups.groupBy("root").agg(first).select("first.address"))
    return placed.select("doc", "address").join(kept.hint("merge"), "address", "left_semi").select("doc.*")
