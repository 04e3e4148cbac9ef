"""One job per question over a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    nearest_neighbours,
    packing,
    resharding,
    simhash,
    source_divergence,
    source_mixing,
    toxicity,
    vector_codes,
)
from transitlens.llm.work_tables import WorkFolder
from transitlens.session import job

#: A source's share in the mix beside others' 1; sources have equal weights, English twice another language's.
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {"lang": {"en": 2.0}}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def with_domain(docs: DataFrame) -> DataFrame:
    """Documents name no domain: their sources are dealt into four by a hash of the name."""
    return docs.withColumn("domain", F.crc32("source") % 4)


@job
def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    model = language_id.train(docs, ~held_out)
    return language_id.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score")


@job
def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mix of equal sources, English counting twice, in four epochs at most."""
    docs = with_domain(table(spark, tables_dir, "documents"))
    return source_mixing.mixing_plan(docs, MIX_LEVELS, MIX_WEIGHTS)


@job
def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one of the same text that stays."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"))


@job
def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents' tokens in sequences of 4096."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer_path())


@job
def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity and its offending sentences, learned from four fifths of the labels."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    model = toxicity.train(docs, table(spark, tables_dir, "labels"), ~held_out, WorkFolder(spark, "toxicity"))
    return toxicity.with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.offending")


@job
def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group it belongs to."""
    return simhash.near_duplicate_groups(table(spark, tables_dir, "documents"))


@job
def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 50 words or more that an earlier place has too."""
    return line_dedup.without_repeated_lines(table(spark, tables_dir, "documents"))


@job
def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours.nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


@job
def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of equal bytes, moved from the files that hold them today."""
    docs = table(spark, tables_dir, "documents")
    return resharding.reshard(docs, shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")


@job
def source_word_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the word use of each language's sources differs, and the words that mark each source."""
    return source_divergence.source_divergence(table(spark, tables_dir, "documents"))


@job
def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's code of eight entry indexes, two hexadecimal digits each, with its error."""
    coded = vector_codes.label_errors(vector_codes.coded_vectors(table(spark, tables_dir, "embeddings")))
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    return coded.select("vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", "codebooks_sha256")


@job
def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group that shares four fifths of its five-word shingles."""
    return jaccard_join.similar_groups(table(spark, tables_dir, "documents"))
