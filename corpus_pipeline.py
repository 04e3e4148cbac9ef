"""From raw documents to packed training sequences, stage by stage.

``STAGES`` are functions of ``(spark, docs, tables_dir)``.  Each works on all that
the stage before kept, and its result is stored before the next one reads it.
All but the last return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import exact_dedup, packing, simhash, source_mixing, toxicity
from transitlens.llm.queries import table, tokenizer_path
from transitlens.llm.work_tables import WorkFolder
from transitlens.session import prepare

#: Words of the corpus that enter the mix; sources that are over their weight give up the rest.
MIX_SHARE = 0.9


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score under 0.5 for toxicity."""
    prepare(spark)
    model = toxicity.train(docs, table(spark, tables_dir, "labels"), F.lit(True), WorkFolder(spark, "toxicity"))
    return toxicity.without_toxic(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    prepare(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: four-word shingles, four bits."""
    prepare(spark)
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of a mix that leans towards equal languages and sources, none repeated.

    Small sources stay whole; only those far above an equal share lose documents,
    until ``MIX_SHARE`` of all words is left.  A mix with equal shares would have to
    repeat documents or drop most of a large source.
    """
    prepare(spark)
    return source_mixing.mixed(docs, ["lang", "source"], {}, share=MIX_SHARE, epochs=1)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    prepare(spark)
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; the packed pieces."""
    prepare(spark)
    work = WorkFolder(spark, "corpus-pipeline")
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(name, stage(spark, docs, tables_dir))
    return docs
