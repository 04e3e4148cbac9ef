"""Row addresses: inputs made by joins and ``explode`` must give what the same rows give once stored."""

import pytest
from pyspark.sql import functions as F

from transitlens.llm import exact_dedup, jaccard_join, line_dedup, resharding, simhash, source_mixing
from transitlens.llm.work_tables import is_plain_scan

OPERATORS = {
    "exact copies": exact_dedup.drop_exact_duplicates,
    "near copies": lambda docs: simhash.drop_near_duplicates(docs),
    "similar groups": lambda docs: jaccard_join.similar_groups(docs),
    "lines": lambda docs: line_dedup.without_repeated_lines(docs),
    "mixing": lambda docs: source_mixing.mixed(docs, ["source"], {}, share=1.0, epochs=1),
    "shards": lambda docs: resharding.reshard(docs, 3).select("doc_id", "text"),
}


@pytest.fixture(scope="module")
def stored(spark):
    from transitlens.sources.storage import fresh_dir

    path = fresh_dir(spark, "test") + "/docs"
    rows = [(i, f"text {i % 30} " + " ".join(f"w{i % 30}x{j}" for j in range(60)), "a" if i % 3 else "b") for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(2).write.parquet(path)
    return spark.read.parquet(path)


def derived(docs, how):
    if how == "explode":
        return docs.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2)))).drop("copy")
    return docs.join(docs.sparkSession.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "source string, copy int"), "source").select(docs.columns)


@pytest.mark.parametrize("how", ["explode", "join"])
@pytest.mark.parametrize("operator", OPERATORS)
def test_derived_rows_give_what_stored_rows_give(spark, stored, scratch, operator, how):
    docs = derived(stored, how)
    docs.write.parquet(f"{scratch}/same")
    results = [OPERATORS[operator](d).collect() for d in (docs, spark.read.parquet(f"{scratch}/same"))]
    assert sorted(map(str, results[0])) == sorted(map(str, results[1]))


def test_only_filtered_and_projected_files_count_as_stored(stored):
    assert is_plain_scan(stored) and is_plain_scan(stored.where("doc_id > 3").select("text", F.upper("text").alias("up")))
    for how in ("explode", "join"):
        assert not is_plain_scan(derived(stored, how))
    assert not is_plain_scan(stored.union(stored)) and not is_plain_scan(stored.distinct())
