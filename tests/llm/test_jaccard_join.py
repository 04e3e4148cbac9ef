"""Similar documents against comparing every two shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from transitlens.llm import jaccard_join

SCHEMA = "doc_id long, text string, tokens string, address string"


def shingles(text, size):
    words = (text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows, size, percent):
    sets = [shingles(t and t.lower(), size) for _, t in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
            group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    return sorted((str(i), len(s), str(least[g])) for (i, _), s, g in zip(rows, sets, group, strict=True))


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"e{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (3, 60)])
def test_groups_equal_those_of_comparing_all_pairs(spark, size, percent):
    draw = random.Random(percent)
    fresh = lambda k: [f"w{draw.randrange(10**6)}" for _ in range(k)]
    base, passage, other = fresh(200), fresh(60), fresh(90)
    # A large group of near copies, some on the edge of the limit; a passage in many documents; chains; short texts.
    texts = [edited(draw, base, draw.randrange(12)) for _ in range(80)]
    texts += [" ".join(fresh(40) + passage + fresh(draw.randrange(60))) for _ in range(60)]
    texts += [" ".join(other[i : i + 70]) for i in range(0, 20, 4)]
    texts += [" ".join(passage), " ".join(passage).upper(), " ".join(passage), "a b", "A  b", "a", "b a", None, "", " \n", None, "x " * 30_000]
    rows = [(1000 - i, t) for i, t in enumerate(texts)] + [(None, "a b"), (None, "lonely words"), (7, "a b"), (7, "a b")]
    docs = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA).repartition(4)
    got = jaccard_join.similar_groups(docs, size, percent).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == plain_groups(rows, size, percent)


@pytest.mark.parametrize("batch", [1, 2, 7, 1000])
def test_shared_tokens_are_counted_across_batches(batch):
    draw = np.random.default_rng(batch)
    sets = [np.unique(draw.integers(0, 60, draw.integers(1, 12))) for _ in range(40)]
    table = pa.table({"key": pa.array(range(1000, 1040)), "tokens": pa.array(map(list, sets), pa.list_(pa.int64()))})
    rows = pa.Table.from_batches(jaccard_join._postings(iter(table.to_batches(max_chunksize=batch))))
    ordered = rows.sort_by([("slot", "ascending"), ("known", "descending")]).combine_chunks()
    found = dict.fromkeys(range(1000, 1040), 0)
    for part in jaccard_join._matches(iter(ordered.to_batches(max_chunksize=batch))):
        for key, matches in zip(part["key"].to_pylist(), part["matches"].to_pylist(), strict=True):
            found[key] += matches
    for key, own in zip(found, sets, strict=True):
        assert found[key] == sum(any(token in o for o in sets if o is not own) for token in own)


def test_an_empty_table_gives_no_groups(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0
