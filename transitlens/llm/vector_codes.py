"""Vectors as short codes: product quantization with exact integer arithmetic.

Vectors become whole numbers and are cut into equal parts; each part is coded by
the nearest entry of its position's codebook.  Codebooks are refined in rounds
over all vectors.  Distances of parts to a few fixed pivots are computed once.
In each round, the entries' distances to the same pivots give a lower bound for
every part and entry: entries are tried from the smallest bound on, and those
whose bound exceeds the best distance so far are never compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.work_tables import WorkFolder

#: Pivots for each part position, spread over the first codebook.
PIVOTS = 4
#: Bounds come from square roots; this share covers their rounding, so that no entry is pruned by mistake.
SLACK = 1e-9
#: Greatest whole number of a component: squared distances of parts of up to 1,024 components fit 64 bits.
LARGEST = 1 << 25
#: Parts compared at once.
ROWS = 8192


def whole_numbers(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of each row of ``parts`` to each of ``pivots``."""
    return np.sqrt(((parts[:, None, :] - pivots[None, :, :]) ** 2).sum(axis=2, dtype=np.int64).astype(float))


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, entry_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry (ties: the lower index) and the squared distance to it."""
    bounds = np.zeros((len(parts), len(entries)))
    for pivot in range(to_pivots.shape[1]):
        own, theirs = to_pivots[:, pivot, None], entry_pivots[None, :, pivot]
        np.maximum(bounds, np.abs(own - theirs) - SLACK * (own + theirs), out=bounds)
    order = np.argsort(bounds, axis=1, kind="stable")
    best = np.full(len(parts), np.iinfo(np.int64).max)
    chosen = np.full(len(parts), len(entries))
    live = np.arange(len(parts))
    for entry in order.T:
        # Bounds only grow along the order, so a part that drops out is done.
        live = live[bounds[live, entry[live]] ** 2 * (1 - SLACK) <= best[live]]
        if not len(live):
            break
        tried = entry[live]
        distance = ((parts[live] - entries[tried]) ** 2).sum(axis=1)
        closer = (distance < best[live]) | ((distance == best[live]) & (tried < chosen[live]))
        best[live[closer]] = distance[closer]
        chosen[live[closer]] = tried[closer]
    return chosen, best


class Codebooks:
    """Entries of every part position, and their distances to the pivots."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries, self.pivots = entries, pivots
        self.entry_pivots = [pivot_distances(e, p) for e, p in zip(entries, pivots, strict=True)]

    def coded(self, batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of ``batch`` (vector, pivot distances) with their parts, codes and squared distances."""
        positions, _, width = self.entries.shape
        vectors, distances = (batch.column(name).flatten().to_numpy() for name in ("vector", "to_pivots"))
        vectors = vectors.reshape(batch.num_rows, positions, width)
        distances = distances.reshape(batch.num_rows, positions, -1)
        for at in range(0, batch.num_rows, ROWS):
            rows = slice(at, at + ROWS)
            found = [nearest_entries(vectors[rows, i], distances[rows, i], self.entries[i], self.entry_pivots[i])
                     for i in range(positions)]
            yield rows, vectors[rows], np.stack([c for c, _ in found], axis=1), np.stack([d for _, d in found], axis=1)

    def digest(self) -> str:
        """SHA-256 of all components by position, entry and place, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _refined(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry moved to the mean of its parts, rounded down; unused entries stay."""
    positions, size, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(books.entries.shape, np.int64)
        counts = np.zeros((positions, size), np.int64)
        for batch in batches:
            for _, parts, codes, _ in books.coded(batch):
                for i in range(positions):
                    np.add.at(totals[i], codes[:, i], parts[:, i])
                    counts[i] += np.bincount(codes[:, i], minlength=size)
        used = np.argwhere(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used[:, 0]), pa.array(used[:, 1]), pa.array(counts[tuple(used.T)]),
             pa.array(list(totals[tuple(used.T)]), pa.list_(pa.int64()))], names=["position", "entry", "n", "total"])

    partial = vectors.mapInArrow(sums, "position long, entry long, n long, total array<long>")
    exact = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"total{i}") for i in range(width)]
    # One row for each codebook entry, whatever the number of vectors.
    entries = books.entries.copy()
    for row in partial.groupBy("position", "entry").agg(F.sum("n").alias("n"), *exact).collect():
        entries[row.position, row.entry] = [int(row[f"total{i}"]) // row.n for i in range(width)]
    return Codebooks(entries, books.pivots)


def coded_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """``vec_id, label, code (array of entry indexes), error, codebooks_sha256`` for each row of ``vectors`` (vec_id, embedding, label).

    Components are multiplied by ``scale`` and rounded down.  Codebooks start
    from the ``entries`` smallest ids, or all rows if there are fewer.  Rows whose
    vector is null, empty, or holds null or non-finite components are left out;
    so are those of another length than the first one's, if lengths differ.
    Components beyond 2**25 after scaling, and lengths that ``parts`` does not
    divide, are errors.  An empty table gives no rows.  Repeated rows are coded alike.
    """
    spark = vectors.sparkSession
    work = WorkFolder(spark, "vector-codes")
    whole = vectors.select("vec_id", "label", vectors["embedding"].alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ).select("vec_id", "label", whole_numbers(F.col("vector"), scale).alias("vector"))
    seeds = [row.vector for row in whole.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()]
    schema = "vec_id long, label int, code array<int>, error long, codebooks_sha256 string"
    if not seeds:
        return spark.createDataFrame([], schema)
    length = len(seeds[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    first = np.array([s for s in seeds if len(s) == length], np.int64).reshape(-1, parts, length // parts).transpose(1, 0, 2)
    pivots = first[:, np.unique(np.linspace(0, first.shape[1] - 1, PIVOTS).astype(int))]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy()
            if len(flat) and np.abs(flat).max() > LARGEST:
                raise ValueError(f"components beyond {LARGEST / scale:g} cannot be coded exactly")
            cut = flat.reshape(batch.num_rows, parts, -1)
            to_pivots = np.concatenate([pivot_distances(cut[:, i], pivots[i]) for i in range(parts)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(to_pivots), pa.list_(pa.float64()))], names=[*batch.schema.names, "to_pivots"])

    kept = whole.where(F.size("vector") == length)
    stored = work.save("vectors", kept.mapInArrow(
        measured, f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, "
                  f"label {whole.schema['label'].dataType.simpleString()}, vector array<long>, to_pivots array<double>"))
    books = Codebooks(first, pivots)
    for _ in range(rounds):
        books = _refined(stored.select("vector", "to_pivots"), books)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, chosen, squared in books.coded(batch):
                own = batch.slice(rows.start, ROWS)
                yield pa.RecordBatch.from_arrays(
                    [own.column("vec_id"), own.column("label"), pa.array(list(chosen.astype(np.int32)), pa.list_(pa.int32())),
                     pa.array(squared.sum(axis=1))], names=["vec_id", "label", "code", "error"])

    found = stored.mapInArrow(codes, f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, "
                                     f"label {whole.schema['label'].dataType.simpleString()}, code array<int>, error long")
    return found.withColumn("codebooks_sha256", F.lit(books.digest()))


def label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``: the error of all rows with the row's label, null labels together."""
    stored = WorkFolder(coded.sparkSession, "label-errors").save("coded", coded)
    sums = stored.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    return stored.join(sums, F.col("label").eqNullSafe(F.col("same"))).drop("same")
