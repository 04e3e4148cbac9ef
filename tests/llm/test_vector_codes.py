"""Vector codes against comparing every part with every entry."""

import hashlib

import numpy as np
import pytest

from transitlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by the full table of squared distances."""
    cut = np.floor(np.array(vectors, float) * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        squared = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = squared.argmin(axis=2)
        for i, j in np.ndindex(books.shape[:2]) if left else ():
            if (codes[:, i] == j).any():
                books[i, j] = [sum(column) // len(column) for column in cut[codes[:, i] == j, i].T.tolist()]
    return codes.tolist(), squared.min(axis=2).sum(axis=1).tolist(), books


@pytest.mark.parametrize("count", [5, 300])
def test_codes_equal_those_of_comparing_all_entries(spark, count):
    draw = np.random.default_rng(count)
    vectors = draw.normal(size=(count, 16)).astype(np.float32)
    vectors[count // 2 :: 3] = vectors[1]  # ties and repeated rows
    vectors[-1] = 4000.0
    rows = [(i, v.tolist(), None if i % 4 == 0 else i % 4, "own") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, None), (-1, [float("nan")] * 16, 1, None), (901, [float("inf")] * 16, 1, None), (902, [None] * 16, 1, None),
           (903, [], 1, None), (904, [1.0], 1, None)]
    coded = vector_codes.coded_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), parts=4, entries=8, rounds=3)
    got = sorted(vector_codes.label_errors(coded).collect(), key=lambda r: r.vec_id)
    codes, errors, books = plain_codes(vectors, 4, 8, 3)
    assert [r.vec_id for r in got] == list(range(count))
    assert [r.code for r in got] == codes and [r.error for r in got] == errors
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}
    for r in got:
        assert r.label_error == sum(o.error for o in got if o.label == r.label)


def test_bounds_never_prune_the_nearest_entry():
    draw = np.random.default_rng(3)
    for spread in (3, 1 << 24):
        parts, entries = draw.integers(-spread, spread, (2000, 2)), draw.integers(-spread, spread, (16, 2))
        entries[9] = entries[4]
        pivots = entries[[0, 4]]
        chosen, squared = vector_codes.nearest_entries(
            parts, vector_codes.pivot_distances(parts, pivots), entries, vector_codes.pivot_distances(entries, pivots))
        plain = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (chosen == plain.argmin(axis=1)).all() and (squared == plain.min(axis=1)).all()


def test_vectors_that_cannot_be_coded(spark):
    assert vector_codes.coded_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="cannot be cut"):
        vector_codes.coded_vectors(spark.createDataFrame([(1, [1.0] * 9, 1, None)], SCHEMA))
