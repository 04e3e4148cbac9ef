"""Corpus operators against brute force on small made-up rows, odd ones included."""

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from transitlens.llm import (
    exact_dedup,
    language_id,
    line_dedup,
    nearest_neighbours,
    packing,
    resharding,
    simhash,
    source_mixing,
    tool_calls,
    toxicity,
)
from transitlens.llm.components import connected_components
from transitlens.llm.running_totals import running_totals
from transitlens.llm.work_tables import WorkFolder

DOCS = "doc_id long, text string, lang string, source string, address string"


def docs_of(spark, rows):
    """Rows of (doc_id, text); ``address`` clashes with a name the operators use."""
    return spark.createDataFrame([(i, t, "en", "a", "own") for i, t in rows], DOCS).repartition(3)


ODD = [(5, None), (3, ""), (None, "same  text"), (9, "same text"), (7, "same\ttext"), (7, "same text"), (2, "other"), (2, "other"),
       (4, "word " * 5000), (None, None)]


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text).cast("string")])
def test_exact_duplicates_match_grouping_by_text(spark, digest):
    """The second digest collides for different texts, which only their bytes tell apart."""
    rows = [*ODD, (11, "diffe"), (12, "rent."), (13, "rent.")]
    got = exact_dedup.exact_duplicates(docs_of(spark, rows), digest).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[" ".join((t or "").replace("\t", " ").split(" ")) if t != "same  text" else "same text"].append(i)
    expected = sorted((str(i), str(min((x for x in g if x is not None), default=None)), len(g)) for g in groups.values() for i in g)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_dropping_copies_keeps_columns_and_one_row_of_each_text(spark):
    kept = exact_dedup.drop_exact_duplicates(docs_of(spark, ODD))
    assert kept.columns == ["doc_id", "text", "lang", "source", "address"]
    assert sorted((r.doc_id, len(r.text or "")) for r in kept.collect()) == [(2, 5), (3, 0), (4, 25000), (7, 9)]


def plain_fingerprint(text, shingle):
    words = (text or "").split()
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_count_bits_of_shingle_hashes():
    for text in (None, "", "one", "a b c", "a b c d e f a b c d e f", "x " * 70_000):
        assert simhash.fingerprint(text and text.encode(), 4) == plain_fingerprint(text, 4)


@pytest.mark.parametrize("radius", [0, 3, 4, 7])
def test_bit_planes_find_the_pairs_of_a_plain_comparison(radius):
    draw = np.random.default_rng(radius)
    near = np.array([5 ^ sum(1 << int(b) for b in draw.integers(0, 64, draw.integers(0, 6))) for _ in range(150)], dtype=np.uint64)
    left, right = np.unique(near), np.unique(draw.integers(0, 1 << 63, 70).astype(np.uint64))
    right[:9] = left[:9]
    empty = np.zeros(0, dtype=np.uint64)
    close = lambda a, b: int(a ^ b).bit_count() <= radius
    a, b = simhash.close_pairs([left, left], [empty, right], radius)
    expected = [(x, y) for x, y in combinations(left.tolist(), 2) if close(x, y)]
    expected += [(x, y) for x in left.tolist() for y in right.tolist() if close(x, y)]
    assert sorted(zip(a.tolist(), b.tolist(), strict=True)) == sorted(expected)


def test_any_two_close_fingerprints_share_a_bucket():
    draw = random.Random(1)
    for count in (10, 10**8, 10**12):
        masks = simhash.bucket_masks(count, 4)
        for _ in range(200):
            flipped = sum(1 << b for b in draw.sample(range(64), 4))
            assert any(not flipped & m for m in masks)


def test_near_duplicate_groups_with_crowded_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 4)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = draw.choices(words, k=300)
    rows = [(100 + i, " ".join([*base[: 299 - i % 3], f"end{i}"])) for i in range(40)]
    rows += [(i, " ".join(draw.choices(words, k=30))) for i in range(20)] + [(30, None), (31, ""), (32, " \n"), (1, "again")]
    got = simhash.near_duplicate_groups(docs_of(spark, rows)).collect()
    prints = [(i, plain_fingerprint(t, 4)) for i, t in rows]
    group = {p: p for _, p in prints}
    for _ in group:
        for p, q in combinations(group, 2):
            if (p ^ q).bit_count() <= 4:
                group[p] = group[q] = min(group[p], group[q])
    least = {g: min(i for i, p in prints if group[p] == g) for g in group.values()}
    assert sorted(map(tuple, got)) == sorted((i, f"{p:016x}", least[group[p]]) for i, p in prints)
    kept = simhash.drop_near_duplicates(docs_of(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(least.values())


def test_components_of_chains_and_a_busy_node(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), WorkFolder(spark, "test")).collect()
    assert dict(map(tuple, found)) == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}


def test_running_totals_match_sorting(spark):
    rows = [("a" if i % 3 else "b", hash((i, 1)), i) for i in range(500)]
    work = WorkFolder(spark, "test")
    table = work.save("rows", spark.createDataFrame(rows, "g string, h long, n long"))
    for r in running_totals(table, "g", "h", ["n"], work, "totals").collect():
        assert r.n_before == sum(n for g, h, n in rows if g == r.g and h < r.h)


def test_mixing_shares_shortages_among_siblings_first(spark):
    leaves = [("x", "a", 100), ("x", "b", 1000), ("y", "c", 50), ("y", None, 20)]
    frame = spark.createDataFrame(leaves, "domain string, source string, tokens long")
    budget = {(r.domain, r.source): r.budget for r in source_mixing.node_budgets(frame, ["domain", "source"], {}, 600, 1).collect()}
    # y lacks 230 of its 300 and passes them to x; in x, a lacks 165 of its half and passes them to b.
    assert budget == {("x", "a"): 100, ("x", "b"): 430, ("y", "c"): 50, ("y", None): 20}


def test_mixing_repeats_epochs_up_to_the_budget(spark):
    rows = [(i, "w " * 10, "en", "big" if i < 80 else "small") for i in range(100)] + [(200, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    plan = source_mixing.mixing_plan(docs, ["source"], {"source": {"big": 1.0}}, share=1.0, epochs=3).collect()
    tokens = defaultdict(int)
    for r in plan:
        tokens[r.source] += r.tokens * r.copies
    assert len(plan) == 101 and tokens["big"] == 500 and tokens["small"] == 500
    once = source_mixing.mixed(docs, ["source"], {}, share=1.0, epochs=1)
    assert once.columns == docs.columns and once.count() == 101


def test_the_mix_does_not_hang_on_where_documents_are_stored(spark, scratch):
    rows = [(i, f"w{i} " * (i % 9 + 1), "a" if i % 3 else "b") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixes = []
    for parts in (1, 4):
        docs.repartition(parts).write.parquet(f"{scratch}/{parts}")
        plan = source_mixing.mixing_plan(spark.read.parquet(f"{scratch}/{parts}"), ["source"], {}, share=0.5, epochs=2, seed=3)
        mixes.append({r.doc_id: r.copies for r in plan.collect()})
    assert mixes[0] == mixes[1] and len(set(mixes[0].values())) > 1


def test_mixes_equal_taking_documents_one_by_one(spark):
    """Each leaf's copies: whole epochs, then rows in their order until its budget is spent."""
    rows = [(i, "w " * (i % 7), "en" if i % 4 else None, f"s{i % 3}") for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    plan = source_mixing.mixing_plan(docs, ["lang", "source"], {"lang": {"en": 3.0}}, share=0.7, epochs=3).collect()
    leaves = defaultdict(list)
    for r in plan:
        leaves[r.lang, r.source].append(r)
    sizes = spark.createDataFrame([(*leaf, sum(r.tokens for r in own)) for leaf, own in leaves.items()], "lang string, source string, tokens long")
    total = sum(r.tokens for r in plan)
    for b in source_mixing.node_budgets(sizes, ["lang", "source"], {"lang": {"en": 3.0}}, 0.7 * total, 3).collect():
        own = leaves[b.lang, b.source]
        taken = sum(r.tokens * r.copies for r in own)
        # The last row may reach over the budget.
        assert b.budget <= taken + 1e-6 and taken < b.budget + 7
        assert max(r.copies for r in own) - min(r.copies for r in own if r.tokens) <= 1


def test_number_signs_are_no_letters():
    model = language_id.fit(language_id.presence_rows(["the cat", "der hund"]), ["en", "de"])
    assert model.predict(["½", "5²", "Ⅷ 12", "٣", "", None])[0] == ["und"] * 6
    assert "und" not in model.predict(["½ cat", "日"])[0]


def test_language_scores_equal_the_regression_on_plain_kernels():
    """The folded matrix gives what kernel values with all landmarks and the regressions give."""
    draw = random.Random(2)
    texts = ["".join(draw.choices("abcdefgh " if i % 2 else "efghijkl ", k=30)) for i in range(40)]
    rows, names = language_id.presence_rows(texts), ["x" if i % 2 else "y" for i in range(40)]
    model = language_id.fit(rows, names, landmarks=40, ridge=0.01)
    grams = [{t[i : i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1)} for t in texts]
    plain = np.array([[len(a & b) / np.sqrt(len(a) * len(b)) for b in grams] for a in grams])
    # Kernel ridge regression of +1 and 0 with a constant, by its normal equations; both languages are equally common.
    centre = np.eye(40) - 1 / 40
    target = np.array([n == "x" for n in names], float)
    dual = np.linalg.solve(centre @ plain @ centre + 0.01 * 40 * np.eye(40), target - target.mean())
    expected = target.mean() + centre @ plain @ centre @ dual
    found = rows.astype(float) @ model.weights[:, 0] / np.sqrt(rows.sum(1)) + model.bias[0]
    assert np.abs(found - expected).max() < 0.02


def test_packing_is_an_exact_partition_of_the_token_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    rows = [*ODD, (20, "Ünï <|endoftext|> it's\x1c a b é ́x 123"), (21, "long word " * 9000),
            (22, "İstanbul İ, ΣΑΣ σας. don't. x'y' “c”, é. 한. a_b_ x<y ŉ, ª º ... ','")]
    got = packing.pack(docs_of(spark, rows), path).collect()
    tokenizer, expected = Tokenizer.from_file(path), defaultdict(list)
    for i, t in rows:
        expected[i].append([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])
    assert sum(r.length for r in got) == sum(len(ids) for all_ids in expected.values() for ids in all_ids)
    for r in got:
        assert any(len(ids) == r.doc_tokens and zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
                   for ids in expected[r.doc_id])
    ends = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096 and len(ends) * 4096 < 1.1 * sum(ends.values()) + 4096


def test_sequences_hold_every_document_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    rows = [*ODD, *((100 + i, f"word{i} " * (i * 7 % 90)) for i in range(60))]
    docs, tokenizer = docs_of(spark, rows), Tokenizer.from_file(path)
    ids = {r.sequence_id: r for r in packing.sequences(docs, path, pad_id=-1, capacity=256).collect()}
    for r in ids.values():
        assert len(r.ids) == 256 and r.ids[sum(r.lengths) :] == [-1] * (256 - sum(r.lengths)) and -1 not in r.ids[: sum(r.lengths)]
    # Read back by the positions, the pieces make up each document's ids again.
    found = defaultdict(list)
    for p in packing.pack(docs, path, capacity=256).orderBy("doc_id", "start").collect():
        found[p.doc_id] += ids[p.sequence_id].ids[p.offset : p.offset + p.length]
    once = {i: t for i, t in rows if sum(j == i for j, _ in rows) == 1}
    assert {i: found[i] for i in once} == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in once.items()}


def repeated_words(texts, min_words):
    """Words in runs of ``min_words`` or more that stand at an earlier place too, by comparing all windows; first copies stay whole."""
    first, found = {}, set()
    for d, t in enumerate(texts):
        words = (t or "").split()
        for i in range(len(words) - min_words + 1):
            doc, at = first.setdefault(tuple(words[i : i + min_words]), (d, i))
            if (doc, at) != (d, i):
                found |= {(d, k) for k in range(max(i, at + min_words) if doc == d else i, i + min_words)}
    return found


def test_line_dedup_matches_comparing_all_places(spark):
    draw = random.Random(5)
    line = [" ".join(f"{k}{j}" for j in range(k % 4 + 1)) for k in range(8)]
    texts = ["\n".join(draw.choices(line, k=draw.randrange(1, 25))) for _ in range(40)] + [None, "", "\n\n", "x " * 3000]
    # Passages that begin and end within lines, and words that repeat at once.
    texts += [" ".join(draw.choices("ab", k=draw.randrange(40))) for _ in range(20)]
    got = line_dedup.without_repeated_lines(docs_of(spark, list(enumerate(texts))), min_words=8).collect()
    removed = repeated_words(texts, 8)
    assert len(got) == len(texts)
    for r in got:
        t, gone = texts[r.doc_id], {k for d, k in removed if d == r.doc_id}
        assert (r.text or "").split() == [w for k, w in enumerate((t or "").split()) if k not in gone]
        assert r.removed_words == len(gone) and (gone or r.text == t)


def test_a_passage_copied_into_other_text_is_cut_there(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"One {passage} ends.\n"), (2, f"Title\n\nTwo {passage.replace('w30 ', 'w30' + chr(10))} goes on.\nLast"),
            (3, f"{passage}\nThree")]
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs_of(spark, rows)).collect()}
    assert [got[i].text for i in (1, 2, 3)] == [rows[0][1], "Title\n\nTwo\ngoes on.\nLast", "Three"]
    assert [(got[i].removed_lines, got[i].removed_words) for i in (1, 2, 3)] == [(0, 0), (0, 60), (1, 60)]


def test_neighbours_are_mostly_the_true_ones_and_exactly_scored(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 16)).astype(np.float32)
    vectors[40:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (604, [1.0])]
    got = nearest_neighbours.nearest_neighbours(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    found = hits = 0
    for q in range(0, 600, 20):
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5] and [r.score for r in mine] == sorted((r.score for r in mine), reverse=True)
        cosine = unit @ unit[q]
        assert all(abs(cosine[r.vec_id] - r.score) < 1e-12 for r in mine)
        best = [i for i in np.lexsort((np.arange(600), -cosine.round(12))) if i != q][:5]
        hits += len({r.vec_id for r in mine} & set(best))
        found += 5
    assert hits >= 0.9 * found
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0] == [40, 41, 42, 43, 44]


@pytest.mark.parametrize("count", [2, 3, 8, 12])
def test_small_tables_give_all_candidates(spark, count):
    draw = np.random.default_rng(count)
    vectors = draw.normal(size=(count, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = nearest_neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.lit(True)).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for q in range(count):
        best = [i for i in np.argsort(-(unit @ unit[q])) if i != q][:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_windows_widen_until_they_hold_enough():
    assert nearest_neighbours.windows({0: 5, 1: 5, 3: 5, 4: 5}, 10, 1) == [
        (0, 0), (0, 1), (1, 0), (1, 1), (1, 3), (3, 1), (3, 3), (3, 4), (4, 3), (4, 4)]
    assert nearest_neighbours.windows({0: 1, 1: 1, 2: 1}, 3, 0) == [(i, j) for i in range(3) for j in range(3)]


def test_transfers_move_the_least(spark):
    draw = random.Random(4)
    for _ in range(50):
        sizes = [draw.randrange(50) for _ in range(draw.randrange(1, 6))]
        capacities = resharding.equal_capacities(sum(sizes), draw.randrange(1, 6))
        moves = resharding.transfers(sizes, capacities)
        full = sizes + [0] * 6
        for a, b, n in moves:
            full[a] -= n
            full[b] += n
        assert full[: len(capacities)] == capacities and sum(full) == sum(sizes)
        kept = sum(min(a, b) for a, b in zip(sizes, capacities, strict=False))
        assert sum(n for *_, n in moves) == sum(sizes) - kept


def test_shards_are_even_and_numbered_without_gaps(spark):
    rows = [(i, "é" * (i % 50)) for i in range(900)] + [(None, None), (3, "é" * 3)]
    got = resharding.reshard(docs_of(spark, rows), 5, F.coalesce(F.col("doc_id") % 3, F.lit(0))).collect()
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    assert len(got) == 902 and sorted(shards) == [0, 1, 2, 3, 4]
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert sum(sizes) == sum(2 * len(t or "") + 8 for _, t in rows) and max(sizes) - min(sizes) < 4 * 108


def test_each_shard_is_a_file_of_whole_rows_and_even_ones_stay(spark, scratch):
    rows = [(i, "é" * (i % 50)) for i in range(900)] + [(None, None), (3, "é" * 3), (3, "é" * 3)]
    docs = docs_of(spark, rows)
    docs.write.parquet(scratch)
    first = resharding.reshard(spark.read.parquet(scratch), 5)
    assert sorted(map(str, first.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    files = {r.shard: r.file for r in first.select("shard", F.input_file_name().alias("file")).distinct().collect()}
    assert len(files) == len(first.inputFiles()) == 5
    for shard, file in files.items():
        in_file = [(r.doc_id, r.text) for r in spark.read.parquet(file).collect()]
        assert in_file == [(r.doc_id, r.text) for r in first.where(F.col("shard") == shard).orderBy("slot").collect()]
    # Sixteen equal rows in four equal files have nowhere to go.
    even = f"{scratch}-even"
    spark.range(16, numPartitions=4).select(F.col("id").alias("doc_id"), F.lit("same").alias("text")).write.parquet(even)
    again = resharding.reshard(spark.read.parquet(even), 4)
    assert {r.file for r in again.select(F.input_file_name().alias("file")).collect()} == set(spark.read.parquet(even).inputFiles())
    assert sorted((r.shard, r.slot) for r in again.collect()) == [(s, i) for s in range(4) for i in range(4)]


def test_slots_have_no_gaps_whatever_the_session_says_of_file_sizes(spark):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "5")
    try:
        got = resharding.reshard(docs_of(spark, [(i, "text") for i in range(100)]), 3).select("shard", "slot").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    for shard in range(3):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_languages_of_held_out_texts(spark):
    words = {"en": ["the", "with", "thing", "ought"], "de": ["über", "schön", "nicht", "zeit"], "es": ["años", "que", "ción", "llamar"]}
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choices(words[lang], k=8)), lang) for i, lang in enumerate(["en", "en", "de", "es"] * 30)]
    rows += [(500, None, "en"), (501, "12 %", None), (502, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs, F.col("doc_id") % 3 != 1)
    got = {r.doc_id: r.language for r in language_id.with_language(docs, model).collect()}
    assert {i: got[i].name for i in range(120)} == {i: lang for i, _, lang in rows[:120]} and all(0 <= g.score <= 1 for g in got.values())
    assert [got[i].name for i in (500, 501, 502)] == ["und"] * 3
    nothing = language_id.train(docs.where("false"), F.lit(True))
    assert nothing.predict(["text"]) == (["und"], [0.0])


def test_toxicity_locates_the_sentences_behind_document_labels(spark):
    # Made-up texts; "blorp" stands for an insult.
    draw = random.Random(7)
    words = [f"w{i}" for i in range(60)]
    rows, labels = [], []
    for i in range(400):
        sentences = [" ".join(draw.choices(words, k=6)) for _ in range(draw.randrange(1, 12))]
        if i % 5 == 0:
            sentences.insert(draw.randrange(len(sentences) + 1), f"you {draw.choice(words)} Blorp")
        rows.append((i, ". ".join(sentences)))
        labels.append((i, int(i % 5 == 0)))
    labels += [(None, 1), (3, None), (999, 1)]
    model = toxicity.train(docs_of(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") < 300,
                           WorkFolder(spark, "test"))
    got = toxicity.with_toxicity(docs_of(spark, [*rows, (1000, None), (1001, "")]), model).collect()
    text = dict(rows)
    for r in got:
        assert (r.toxicity.score >= 0.5) == (r.doc_id < 400 and r.doc_id % 5 == 0)
        assert all("Blorp" in text[r.doc_id][s.start : s.end] for s in r.toxicity.offending)
    assert toxicity.without_toxic(docs_of(spark, rows), model).count() == 320


def test_tool_calls_are_ordered_checked_and_canonical(spark):
    # Made-up calls: b uses a's result, c and d use each other's.
    use = lambda i: '{"q": {"$result": "%s"}}' % i
    calls = [(1, 1, "b", "find", use("a")), (1, 2, "a", "find", '{ "n":2 , "q":"x"}'), (1, 3, "c", "find", use("d")),
             (1, 4, "d", "find", use("c")), (1, 5, "e", "find", '{"n": "2", "z": 1}'), (1, 6, "f", "find", '{"q": '),
             (1, 7, None, "other", "{}"), (2, 1, "g", "find", "[1]")]
    results = [(1, "a", 9, "late"), (1, "a", 3, "first"), (1, "b", 4, None)]
    tools = [("find", [("q", "string", True), ("n", "integer", False)])]
    got = {r.turn if r.conv_id == 1 else 0: r for r in tool_calls.linked_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame(tools, "name string, parameters array<struct<name:string,type:string,required:boolean>>")).collect()}
    assert len(got) == 8
    assert [got[i].step for i in range(8)] == [0, 1, 0, None, None, 0, 0, None]
    assert got[2].message == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":"first"}' and got[2].problems == []
    assert got[1].problems == [] and got[3].problems == ["no result", "no order"]
    assert got[5].problems == ["missing: q", "unknown: z", "wrong type: n", "no result"]
    assert got[6].problems == ["arguments are not JSON", "no result"] and '"raw_arguments":"{\\"q\\": "' in got[6].message
    assert got[7].problems == ["unknown tool", "no id", "no result", "no order"]
    assert got[0].problems == ["arguments are not an object", "no result"]


def test_empty_tables_give_no_rows(spark):
    empty = docs_of(spark, []).limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (exact_dedup.exact_duplicates(empty), exact_dedup.drop_exact_duplicates(empty),
                   simhash.near_duplicate_groups(empty), simhash.drop_near_duplicates(empty), packing.pack(empty, path),
                   source_mixing.mixing_plan(empty, ["source"], {}), source_mixing.mixed(empty, ["source"], {}),
                   line_dedup.without_repeated_lines(empty), resharding.reshard(empty, 3),
                   nearest_neighbours.nearest_neighbours(
                       spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert result.count() == 0
