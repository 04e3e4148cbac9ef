"""Intermediate tables in the cluster's shared checkpoint folder, and stable row addresses.

Operators that need an intermediate result more than once write it here, so that
a lost executor costs a re-read, never a recomputation of the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.sources.storage import fresh_dir


class WorkFolder:
    """A new folder for one run's intermediate tables."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = fresh_dir(spark, purpose)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once, each task's rows to one file, and return the stored table."""
        df.write.option("maxRecordsPerFile", 0).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))


def is_plain_scan(df: DataFrame) -> bool:
    """Whether ``df`` only filters and projects one Parquet table, so that a stored row gives one row at most."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Filter", "Project", "SubqueryAlias"):
        plan = plan.children().head()
    return plan.nodeName().startswith("LogicalRelation") and "parquet" in plan.toString().lower()


def with_address(docs: DataFrame, columns: list[str], work: WorkFolder) -> DataFrame:
    """``columns`` of ``docs``, ``doc`` with all its columns, and ``address``: the file and row number that hold the row.

    The address tells apart rows that agree in every column.  Rows that are only
    filtered or projected from Parquet files already have one.  Any other input
    is stored first, since a join or an ``explode`` can make many rows of one.

    Decisions about rows come back to their texts by a join on the address.  Such
    joins ask for a merge: decisions grow with the corpus, so a plan that sends
    them to every executor would hold on small inputs only.
    """
    stored = docs if is_plain_scan(docs) else work.save("input", docs)
    place = stored.metadataColumn("_metadata")
    return stored.select(
        *[stored[c] for c in columns],
        F.struct(*[stored[c] for c in docs.columns]).alias("doc"),
        F.struct(place["file_path"].alias("file"), place["row_index"].alias("row")).alias("address"),
    )
