"""Documents that share most of their word shingles, by adaptive multi-match prefixes.

If two sets must share many members, then whatever order all members are put in,
the first few of one set and of the other share some.  A prefix longer by ``m - 1``
must share ``m`` members, so longer prefixes cost more look-ups and leave fewer
pairs to verify.  This is used three times:

* A screen over all documents, in the order of hashes: a document stays if enough
  shingles of its prefix occur in other documents.  Then the same for whole sets.
* Documents that stay order their shingles from rare to frequent.  Those that share
  a prefix shingle all meet one of them, the host, and are compared with it in
  full, so a group of near copies costs in proportion to its size.
* Two documents that link although one of them does not link with their host must
  differ from the host in the same shingles.  These differences are sets too, and
  far smaller ones.  Each chooses the prefix with the least estimated cost; pairs
  with enough matches are verified on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.components import connected_components
from transitlens.llm.work_tables import WorkFolder, with_address

MULTIPLIER = 0x9E3779B97F4A7C15
#: Words whose hashes a task remembers.
KNOWN_WORDS = 250_000
#: Verifying one shingle costs this share of one look-up.
VERIFY = 0.1


def required(size, percent: int):
    """Shingles that a set of ``size`` must share with any set it links with."""
    return -(-size * percent // 100)


def more(size):
    """Matches that the screen asks for in the prefix of a set of ``size``."""
    return size // 12 + 1


class WordHashes(dict):
    """Hashes of the words met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingle_set(text: bytes | None, shingle: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles; of all its words, if they are fewer."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - shingle + 1)
    mixed = np.full(n, min(len(words), shingle), np.uint64)
    for i in range(min(len(words), shingle)):
        mixed = mixed * np.uint64(MULTIPLIER) + hashes[i : i + n]
        mixed ^= mixed >> np.uint64(31)
    return np.unique((mixed * np.uint64(MULTIPLIER)).view(np.int64))


def _described(shingle: int, percent: int):
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for texts in batches:
            sets = [shingle_set(t, shingle, known) for t in texts]
            yield pd.DataFrame({
                "n": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "asked": [more(required(len(s), percent)) for s in sets],
                "first": [s[: len(s) - required(len(s), percent) + more(len(s))] for s in sets],
            })

    return F.pandas_udf(described, "n long, digest binary, asked long, first array<long>")


def _whole_sets(shingle: int):
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordHashes()
        for texts in batches:
            yield pd.Series([shingle_set(t, shingle, known) for t in texts])

    return F.pandas_udf(whole, "array<long>")


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets (key, tokens) to rows ``(slot, key, known)``.

    A token that one set of the batch has is a row with the token as slot.  If
    several have it, it is a row without key, and those sets count the match at
    once: their sums are rows of their own.  So a frequent token is one row for
    each batch, not for each document.
    """
    for batch in batches:
        keys = batch.column(0).to_numpy()
        tokens = batch.column(1)
        owner = np.repeat(np.arange(len(keys)), np.diff(tokens.offsets.to_numpy()))
        flat = tokens.flatten().to_numpy()
        order = np.argsort(flat, kind="stable")
        slots, starts, counts = np.unique(flat[order], return_index=True, return_counts=True)
        single = counts == 1
        known = np.bincount(owner[order], weights=np.repeat(~single, counts), minlength=len(keys)).astype(np.int64)
        some = known > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate((slots, keys[some]))),
             pa.array(np.concatenate((keys[owner[order[starts]]], keys[some])), mask=np.concatenate((~single, np.zeros(some.sum(), bool)))),
             pa.array(np.concatenate((np.zeros(len(slots), np.int64), known[some])))],
            names=["slot", "key", "known"])


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows ``(slot, key, known)`` to ``(key, matches)``: a token counts if a neighbouring row has it too."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        # The last row waits for the next batch; the one before it goes along, to be compared with.
        yield _counted(rows, held is not None and held.num_rows > 1, True)
        held = rows.slice(max(0, rows.num_rows - 2)).to_batches()[0]
    if held is not None:
        yield _counted(pa.Table.from_batches([held]), held.num_rows > 1, False)


def _counted(rows: pa.Table, seen_first: bool, last_waits: bool) -> pa.RecordBatch:
    slot, known = rows["slot"].to_numpy(), rows["known"].to_numpy()
    named = rows["key"].is_valid().to_numpy()
    key = rows["key"].fill_null(0).to_numpy()
    token = known == 0
    same = (slot[1:] == slot[:-1]) & token[1:] & token[:-1]
    shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
    matches = np.where(token, shared & named, known)
    matches[: int(seen_first)] = 0
    if last_waits:
        matches[-1:] = 0
    keys, at = np.unique(key[matches > 0], return_inverse=True)
    sums = np.bincount(at, weights=matches[matches > 0], minlength=len(keys)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums)], names=["key", "matches"])


def shared_tokens(sets: DataFrame) -> DataFrame:
    """``key, matches`` for sets (key long, tokens array<long>): how many of a set's tokens are in another set too."""
    rows = sets.mapInArrow(_postings, "slot long, key long, known long")
    # Rows with known matches sort first within a slot, so they never part two rows of one token.
    ordered = rows.repartition("slot").sortWithinPartitions("slot", F.desc("known"))
    return ordered.mapInArrow(_matches, "key long, matches long").groupBy("key").agg(F.sum("matches").alias("matches"))


def short_key(digest: Column) -> Column:
    """64 bits of a digest: where two share them, a screen keeps too much, never too little."""
    return F.xxhash64(digest)


def cheapest_prefix(overlaps: pd.Series, sizes: pd.Series, frequencies: pd.Series, sets: pd.Series) -> pd.DataFrame:
    """From sets that must share ``overlaps`` tokens, rare to frequent, the cheapest prefixes and the matches they ask for.

    ``sizes`` tell what it costs to verify a pair.
    """
    found = []
    for overlap, size, frequency, tokens in zip(overlaps, sizes, frequencies, sets, strict=True):
        least = len(tokens) - overlap + 1
        needed = np.arange(1, overlap + 1)
        lookups = np.cumsum(frequency, dtype=float)[least - 1 :]
        best = int(np.argmin(lookups * (1 + VERIFY * size / needed)))
        found.append((needed[best], tokens[: least + best]))
    return pd.DataFrame(found, columns=["needed", "tokens"])


def links(difference: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets with ``sizes`` members together, of which ``difference`` are in one set only, overlap enough."""
    return (sizes - difference) * 100 >= (sizes + difference) * percent


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) with their sizes, the tokens that only one has, and whether they link."""
    one, two = (sets.select(F.col("digest").alias(x), F.col("n").alias(f"n_{x}"), F.col("tokens").alias(f"tokens_{x}")) for x in "ab")
    own = F.concat(F.array_except("tokens_a", "tokens_b"), F.array_except("tokens_b", "tokens_a"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "n_a", "n_b", own.alias("apart")).withColumn(
        "linked", links(F.size("apart"), F.col("n_a") + F.col("n_b"), percent))


def _rare_first(rows: DataFrame, group: list[str], owner: list[str]) -> DataFrame:
    """``rows`` with a ``token`` each, as one row for each ``owner``: its tokens by their frequency in the ``group``."""
    frequency = rows.groupBy(*group, "token").agg(F.count(F.lit(1)).alias("frequency"))
    return rows.join(frequency, [*group, "token"]).groupBy(*owner).agg(
        F.sort_array(F.collect_list(F.struct("frequency", "token"))).alias("ordered"), F.avg("frequency").alias("central"))


def similar_sets(sets: DataFrame, percent: int, work: WorkFolder) -> DataFrame:
    """Links ``(a, b)`` that join all ``sets`` (digest, n, tokens) with enough overlap into their components.

    Every pair that overlaps enough ends in one component, through its own link or others.
    """
    ordered = _rare_first(sets.select("digest", "n", F.explode("tokens").alias("token")), [], ["digest", "n"])
    prefix = F.slice("ordered.token", 1, (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int"))
    postings = work.save("prefixes", ordered.select("digest", "central", F.explode(prefix).alias("token")))
    # The host has the most frequent shingles: an original rather than one of its edited copies.
    hosts = postings.groupBy("token").agg(F.max(F.struct("central", "digest")).alias("host"))
    pairs = postings.join(hosts, "token").select(F.col("digest").alias("a"), F.col("host.digest").alias("b")).where("a <> b").distinct()
    met = work.save("met", _compared(pairs, sets, percent))
    close = met.where("linked").select("a", "b")

    roots = connected_components(close, WorkFolder(work.spark, "hosted")).withColumnRenamed("node", "a")
    guests = work.save("guests", met.join(roots, "a", "left").select(
        F.col("b").alias("host"), F.col("a").alias("digest"), F.col("n_a").alias("n"), "linked", F.coalesce("root", "a").alias("root"),
        # What it must share with the differences of any set that links with it, but not with the host.
        (F.floor((F.size("apart") * (100 + percent) + (F.col("n_b") - F.col("n_a")) * (100 - percent)) / (2 * (100 + percent))) + 1)
        .alias("overlap"), "apart"))
    columns = ["host", "digest", "n", "root", "overlap"]
    differences = guests.select(*columns, "linked", F.explode("apart").alias("token"))
    cheapest = F.pandas_udf(cheapest_prefix, "needed long, tokens array<long>")
    rare = _rare_first(differences, ["host"], columns).where(F.size("ordered") >= F.col("overlap"))
    indexed = rare.select("host", F.col("digest").alias("b"), F.col("n").alias("n_b"), F.col("root").alias("root_b"),
                          cheapest("overlap", "n", "ordered.frequency", "ordered.token").alias("prefix"))
    index = indexed.select("host", "b", "n_b", "root_b", "prefix.needed", F.explode("prefix.tokens").alias("token"))
    alike = F.least("n", "n_b") * 100 >= F.greatest("n", "n_b") * percent
    across = (
        differences.where("not linked").join(index, ["host", "token"]).where((F.col("root") != F.col("root_b")) & alike)
        .groupBy("host", "digest", "b", "needed").agg(F.count(F.lit(1)).alias("matches")).where("matches >= needed")
        .select(F.least("digest", "b").alias("a"), F.greatest("digest", "b").alias("b")).distinct())
    return close.unionByName(work.save("across", _compared(across, sets, percent).where("linked").select("a", "b")))


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (doc_id, text).

    Two documents link if they share ``percent`` or more of the distinct shingles
    that either has; ``component_id`` is the smallest id that links reach.  Words
    are split at ASCII white space and only A-Z are lower-cased.  A text of fewer
    words than a shingle is one shingle; one without words, or null, has none and
    links with nothing.  Repeated rows link.  Null ids count only where a
    component has no other.  An empty table gives no rows.
    """
    work = WorkFolder(docs.sparkSession, "jaccard-join")
    placed = with_address(docs, ["doc_id", "text"], work)
    described = _described(shingle, percent)
    rows = work.save("sets", placed.select("doc_id", "address", described(F.col("text").cast("binary")).alias("set"))
                     .select("doc_id", "address", "set.*").withColumn("key", short_key(F.col("digest"))))
    matches = shared_tokens(rows.where("n > 0").select("key", F.col("first").alias("tokens")))
    screened = rows.join(matches, "key").where("matches >= asked").groupBy("digest", "n").agg(F.min("address").alias("address"))
    chosen = placed.select("text", "address").join(work.save("screened", screened).hint("merge"), "address")
    whole = work.save("whole", chosen.select(
        "digest", "n", _whole_sets(shingle)(F.col("text").cast("binary")).alias("tokens")))
    keyed = whole.withColumn("key", short_key(F.col("digest")))
    close = work.save("close", keyed.join(shared_tokens(keyed.select("key", "tokens")), "key").where(
        F.col("matches") * 100 >= F.col("n") * percent).select("digest", "n", "tokens"))
    roots = connected_components(similar_sets(close, percent, work), work).select(F.col("node").alias("digest"), "root")

    firsts = rows.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    rooted = work.save("classes", firsts.join(roots, "digest", "left").withColumn("root", F.coalesce("root", "digest")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("digest", "component_id")
    alone = F.when(F.col("n") == 0, F.col("doc_id"))
    return rows.join(components, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce(alone, "component_id").alias("component_id"))
