"""Source divergence against counting every word for every pair of sources."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from transitlens.llm import source_divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain_report(rows, least_docs, top):
    """The whole report from dense counts, one language at a time."""
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        words = WORD.findall((text or "").translate(LOWER))
        uses[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    report = set()
    for lang in holders:
        kept = [w for w, n in holders[lang].items() if n >= least_docs]
        sources = [s for language, s in uses if language == lang]

        def shares(counts, kept=kept):
            total = sum(counts[w] for w in kept)
            return {w: 1 + 10**9 * (counts[w] + 5) // (total + 5 * len(kept)) for w in kept}

        usual = shares(sum((uses[lang, s] for s in sources), Counter()))
        own = {s: shares(uses[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(own[s][w] - own[o][w]) for w in kept), o) for o in sources if o != s]
            terms = [(usual[w] - own[s][w], w) for w in kept if uses[lang, s][w] and own[s][w] > usual[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                report |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return report


@pytest.mark.parametrize("block", [3, 65_536])
def test_run_length_columns_give_the_distances_of_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK", block)
    draw = random.Random(8)
    words = ["The", "the", "é", "É", "naïve", "x1y", "don't", "z\x00z", "Ж", "a_b", *[f"w{'abcdefgh'[i % 8]}{'xyz' * (i // 8)}" for i in range(40)]]
    rows = [(i, " ".join(draw.choices(words, k=draw.randrange(30))), draw.choice(["en", "de", None]), draw.choice(["a", "b", "é", None, "c"]))
            for i in range(400)]
    rows += [(900, None, "en", "silent"), (901, "", "fr", "only"), (902, "few words", "xx", "a"), (903, None, "xx", "b"),
             (904, "the " * 30_000, "en", "a"), (None, "the", None, None), (None, "the", None, None)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, lang string, source string, term string")
    got = [tuple(r) for r in source_divergence.source_divergence(docs.repartition(5), least_docs=4, top=7).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_report(rows, 4, 7)


def test_distances_of_runs_equal_those_of_whole_columns():
    draw = np.random.default_rng(1)
    for _ in range(50):
        a, b = (np.sort(draw.integers(0, 5, 40)) for _ in range(2))
        runs = []
        for column in (a, b):
            ends = np.append(np.flatnonzero(np.diff(column)) + 1, 40)
            runs += [ends, column[ends - 1]]
        assert source_divergence.run_distance(*runs) == np.abs(a - b).sum()


def test_two_sources_make_one_pair_whatever_the_order_of_a_blocks_rows():
    rows = [{"source": s, "absent": 1, "ends": [2], "shares": [share]} for s, share in (("a", 5), ("b", 7), ("c", 4))]
    key = pa.scalar("en"), pa.scalar(0)
    pairs = source_divergence._distances(key, pa.Table.from_pylist(rows))
    assert pairs == source_divergence._distances(key, pa.Table.from_pylist(rows[::-1]))
    assert sorted(pairs["value"].to_pylist()) == [2, 4, 6]


def test_an_empty_table_gives_no_report(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergence(docs).count() == 0
