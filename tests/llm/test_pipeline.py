"""What each stage of the corpus pipeline keeps, on small made-up documents."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from transitlens.llm.queries import tokenizer_path

CLEAN, TOXIC, COPIES, NEAR = range(200), range(200, 240), range(300, 310), range(400, 410)


@pytest.fixture(scope="module")
def corpus(spark):
    """A folder with documents and labels; "blorp" stands for an insult, and every source but one is small."""
    from transitlens.sources.storage import fresh_dir

    draw = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    text = {i: ". ".join(" ".join(draw.choices(words, k=20)) for _ in range(5)) for i in [*CLEAN, *TOXIC]}
    text |= {i: f"{text[i]}. You {draw.choice(words)} blorp" for i in TOXIC}
    text |= {i: text[i - 300].replace(" ", "  ") for i in COPIES}
    long = " ".join(draw.choices(words, k=2000))
    text |= {i: f"{long} end{i}" for i in NEAR}
    text |= {500: None, 501: "", 502: " "}
    rows = [(i, t, "en" if i % 10 else None, "small" if i % 7 == 0 else "large") for i, t in text.items()]
    folder = fresh_dir(spark, "test-corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i in TOXIC)) for i in text if i % 4]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_stages_drop_what_they_name_and_keep_the_rest(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["toxicity", "exact_dedup", "near_dedup", "mixing", "packing"]

    clean = stages["toxicity"](spark, docs, corpus)
    assert clean.columns == docs.columns and ids(clean) == sorted({*ids(docs)} - {*TOXIC})

    # The smallest id of each text stays; null, empty and blank are two texts.
    single = stages["exact_dedup"](spark, docs, corpus)
    assert single.columns == docs.columns and ids(single) == sorted({*ids(docs)} - {*COPIES, 501})

    apart = stages["near_dedup"](spark, docs, corpus)
    assert apart.columns == docs.columns and ids(apart) == sorted([*CLEAN, *TOXIC, NEAR[0], 500])

    mixed = stages["mixing"](spark, docs, corpus)
    count = lambda df: sum(len((r.text or "").split()) for r in df.collect())
    assert mixed.columns == docs.columns and len(ids(mixed)) == len({*ids(mixed)})
    # The budget is met but for the last document of each language and source.
    assert 0 <= count(mixed) - corpus_pipeline.MIX_SHARE * count(docs) < 4 * 2001
    assert ids(mixed.where("source = 'small'")) == ids(docs.where("source = 'small'"))


def test_the_pipeline_packs_every_document_that_its_filters_keep(spark, corpus):
    from tokenizers import Tokenizer

    pieces = corpus_pipeline.run(spark, corpus).collect()
    length = defaultdict(int)
    for p in pieces:
        length[p.doc_id] += p.length
    allowed = {*CLEAN, NEAR[0], 500}
    assert {*length} <= allowed and len(length) > 0.8 * len(allowed)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for r in spark.read.parquet(f"{corpus}/documents.parquet").collect():
        if r.doc_id in length:
            assert length[r.doc_id] == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1
