"""Nearest neighbours by cosine along shifted space-filling curves.

Unit vectors are projected to a few dimensions in several random ways, shifted,
and lined up along a Hilbert curve for each way.  Vectors close in space are
often close on one of the curves.  Each curve is cut into ranges of equal size;
a query meets the vectors of its own range and of those beside it, and the best
of all curves are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.work_tables import WorkFolder, with_address

PROJECTED = 8
BITS = 7
#: Vectors that one task compares with its queries at once.
PART = 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of ``cells`` (rows of coordinates below 2**bits), by Skilling's transform."""
    x = cells.T.astype(np.int64)
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(dims):
            on = (x[i] & bit) != 0
            swapped = np.where(on, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(on, low, swapped)
            x[i] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def curve_keys(vector: Column, curves: int, seed: int) -> Column:
    """The vector's position on each curve."""

    @F.pandas_udf("array<bigint>")
    def keys(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        unit = np.stack(vectors.to_numpy()).astype(float)
        unit /= np.abs(unit).max(1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        draw = np.random.default_rng(seed)
        found = []
        for _ in range(curves):
            directions = draw.normal(size=(unit.shape[1], PROJECTED)) / np.sqrt(unit.shape[1])
            # A projected unit vector's coordinates have a deviation of one over the root of its dimensions.
            spread = np.clip(unit @ directions * np.sqrt(unit.shape[1]) / 3, -1, 1)
            cells = ((spread + 1) / 4 + draw.random(PROJECTED) / 2) * ((1 << BITS) - 1)
            found.append(hilbert_keys(cells.astype(np.int64), BITS))
        return pd.Series(list(np.stack(found, axis=1)))

    return keys(vector)


#: Vectors that a query meets on a curve at least.
LEAST_MET = 500


def _best(nearest: int):
    """The queries' ``nearest`` vectors within one part of a range."""

    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        def matrix(t: pa.Table) -> np.ndarray:
            m = t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
            return m.reshape(t.num_rows, -1)

        names = ["query_place", "query_id", "place", "vec_id", "score"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
        if not queries.num_rows or not vectors.num_rows:
            return pa.table([pa.array([], t) for t in types], names=names)
        a, b = matrix(queries), matrix(vectors)
        norm_a, norm_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
        cosine = (a / norm_a[:, None]) @ (b / norm_b[:, None]).T
        place_a, place_b = queries["place"].to_numpy(), vectors["place"].to_numpy()
        cosine[place_a[:, None] == place_b[None, :]] = -np.inf
        k = min(nearest, len(b))
        # Rounding may part equal vectors here; all that may belong are scored again, pair by pair.
        least = np.partition(cosine, len(b) - k, axis=1)[:, len(b) - k] - 1e-12
        i, j = np.nonzero((cosine >= least[:, None]) & np.isfinite(cosine))
        score = np.concatenate([np.einsum("ij,ij->i", a[i[s : s + PART]], b[j[s : s + PART]]) for s in range(0, len(i), PART)]
                               or [np.zeros(0)]) / (norm_a[i] * norm_b[j])
        ids = vectors["vec_id"].to_numpy(zero_copy_only=False)
        order = np.lexsort((ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        kept = np.arange(len(i)) - np.searchsorted(i, i) < k
        i, j = i[kept], j[kept]
        return pa.table([place_a[i], queries["vec_id"].take(pa.array(i)), place_b[j], vectors["vec_id"].take(pa.array(j)),
                         score[kept]], names=names).cast(pa.schema(list(zip(names, types, strict=True))))

    return best


def windows(filled: dict[int, int], wanted: int, beside: int) -> list[tuple[int, int]]:
    """``(range, met)``: the ranges that a query in each range meets, given how many rows each has.

    That is ``beside`` ranges to each side, and more until ``wanted`` rows are met or all.
    """
    names, found = sorted(filled), []
    for at, name in enumerate(names):
        reach = beside
        while True:
            met = names[max(0, at - reach) : at + reach + 1]
            if len(met) == len(names) or sum(filled[m] for m in met) >= wanted:
                break
            reach += 1
        found += [(name, m) for m in met]
    return found


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = 5, *, curves: int = 8, ranges: int = 16,
                       beside: int = 1, seed: int = 0) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``nearest`` rows found among ``vectors`` (vec_id, embedding).

    ``score`` is the cosine in double precision; ties go to the smaller id.  A
    query never finds its own row, but may find another row of the same id.
    Null and zero vectors, those with null, infinite or NaN components, and those
    of another length than most take no part.

    A query meets ``2 * beside + 1`` of ``ranges`` ranges on each curve, near the
    ends of a curve too, and ``LEAST_MET`` rows or all in any case.  The
    defaults find over 0.9 of the true neighbours even among vectors without
    any structure; clustered ones allow more ranges, which cost less.
    """
    work = WorkFolder(vectors.sparkSession, "neighbours")
    finite = ~F.exists("embedding", lambda x: F.isnull(x) | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = with_address(vectors.where(finite & F.exists("embedding", lambda x: x != 0)), ["vec_id", "embedding"], work)
    lengths = usable.groupBy(F.size("embedding").alias("n")).agg(F.count(F.lit(1)).alias("rows"))
    length = lengths.agg(F.max_by("n", F.struct("rows", "n"))).first()[0]
    same = usable.where(F.size("embedding") == F.lit(length))
    keyed = work.save("keyed", same.select(
        "vec_id", F.xxhash64("address").alias("place"), F.col("embedding").alias("vector"),
        curve_keys(same["embedding"], curves, seed).alias("keys")))
    # Cuts between ranges, and how full each range is: a few numbers for each curve.
    shares = [i / ranges for i in range(1, ranges)]
    cuts = keyed.agg(*[F.percentile_approx(F.col("keys")[c], shares).alias(f"c{c}") for c in range(curves)]).first()
    # Equal cuts would leave ranges empty.
    cuts = [sorted(set(c or [])) for c in cuts]
    placed = keyed.select("vec_id", "place", "vector", F.explode(F.array(*[
        F.struct(F.lit(c).alias("curve"), sum(((F.col("keys")[c] > F.lit(x)).cast("int") for x in cuts[c]), F.lit(0)).alias("range"))
        for c in range(curves)])).alias("at")).select("vec_id", "place", "vector", "at.*")
    filled = placed.groupBy("curve", "range").agg(F.count(F.lit(1)).alias("n")).collect()
    spark = vectors.sparkSession
    counts = F.broadcast(spark.createDataFrame([(r.curve, r.range, -(-r.n // PART)) for r in filled], "curve int, range int, parts long"))
    by_curve = [{r.range: r.n for r in filled if r.curve == c} for c in range(curves)]
    reach = [(c, *pair) for c, own in enumerate(by_curve)
             for pair in windows(own, max(LEAST_MET, sum(own.values()) * (2 * beside + 1) // ranges), beside)]
    reach = F.broadcast(spark.createDataFrame(reach, "curve int, range int, met int"))
    stored = placed.join(counts, ["curve", "range"]).withColumn("part", F.pmod(F.xxhash64("place"), "parts"))
    near = counts.withColumnRenamed("range", "met")
    asked = placed.where(is_query).join(reach, ["curve", "range"])
    asked = asked.join(near, ["curve", "met"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    columns = ["place", "vec_id", "vector"]
    met = (
        asked.select(F.col("met").alias("range"), "part", *[F.col(c).alias(c) for c in ("curve", *columns)]).groupBy("curve", "range", "part")
        .cogroup(stored.select("curve", "range", "part", *columns).groupBy("curve", "range", "part"))
        .applyInArrow(_best(nearest), "query_place long, query_id long, place long, vec_id long, score double")
    )
    # A pair met on several curves has the same score on each.
    best = Window.partitionBy("query_place").orderBy(F.desc("score"), "vec_id", "place")
    return met.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")
