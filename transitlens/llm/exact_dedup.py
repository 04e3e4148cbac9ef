"""Exact duplicates through a keyed streaming state that never expires.

Documents' digests arrive as a stream.  For each digest the state, held on disk
by RocksDB, retains the smallest document id seen and the address of its
content.  Texts that share a digest are then compared in full with the retained
content, so that the result is exact whatever the digest.

``exact_duplicates`` looks at one table.  ``Deliveries`` keeps texts and state in
a folder, so that each delivery is compared with all that came before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.work_tables import WorkFolder, with_address
from transitlens.sources.storage import path_exists, write_text

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # A run ends with its stream, so no store stays open, and none reserves disk for a long life.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def one_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def retained(arrivals: DataFrame, folder: str) -> DataFrame:
    """``digest, keep (unnamed, doc_id, address), copies`` after all ``arrivals`` went through the stream.

    The stream's checkpoint and output lie in ``folder``; with the same folder,
    the next call goes on from there.  A batch that is run again after a failure
    writes the same counts again, which changes nothing.
    """
    spark = arrivals.sparkSession
    spark_settings = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for k, v in STATE_SETTINGS.items():
        spark.conf.set(k, v)
    updates = f"{folder}/state-updates"
    changed = (
        arrivals.groupBy("digest")
        .agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "address")).alias("keep"),
             F.count(F.lit(1)).alias("copies"))
    )

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("append").parquet(updates)

    try:
        query = (
            changed.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True).foreachBatch(write).start()
        )
        query.awaitTermination()
    finally:
        for k, v in spark_settings.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    if not path_exists(spark, updates):
        return spark.createDataFrame([], changed.schema)
    return last_states(spark.read.schema(changed.schema).parquet(updates))


def last_states(updates: DataFrame) -> DataFrame:
    """Each digest's last state.  Its count only grows, so that is the one with the greatest."""
    return updates.groupBy("digest").agg(F.max_by(F.struct("keep", "copies"), "copies").alias("last")).select("digest", "last.*")


def _with_groups(docs: DataFrame, work: WorkFolder, digest) -> DataFrame:
    """``doc_id, address, digest, keep, copies`` for every row of ``docs`` (doc_id, text, address)."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "address", one_spaced(docs["text"]).alias("text")).withColumn("digest", digest(F.col("text")))
    arrivals = work.save("arrivals", texts.select("doc_id", "address", "digest"))
    stream = spark.readStream.schema(arrivals.schema).parquet(work.path("arrivals"))
    return _compared(texts, arrivals, work.save("retained", retained(stream, work.root)), work)


def _compared(texts: DataFrame, arrivals: DataFrame, state: DataFrame, work: WorkFolder) -> DataFrame:
    """``arrivals`` with ``keep`` and ``copies`` of their ``state``, once equal digests are known to be equal ``texts``."""
    # Full bytes of every hit against the content at the retained address.
    repeated = state.where("copies > 1").select("digest", F.col("keep.address").alias("kept_at"))
    hits = work.save("hits", texts.join(repeated, "digest"))
    contents = hits.where("address = kept_at").select("digest", F.col("text").alias("kept_text"))
    differing = hits.join(contents, "digest").where("address <> kept_at and text <> kept_text")
    # Another text with the same digest: its rows form groups of their own.
    strays = work.save("strays", differing.select("digest", "text", "doc_id", "address"))
    own = strays.groupBy("digest", "text").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "address")).alias("own_keep"),
        F.count(F.lit(1)).alias("own_copies"))
    moved = work.save("moved", strays.join(own, ["digest", "text"]).select("address", "own_keep", "own_copies"))
    fewer = strays.groupBy("digest").agg(F.count(F.lit(1)).alias("gone"))
    settled = work.save("settled", state.join(fewer, "digest", "left").select(
        "digest", "keep", (F.col("copies") - F.coalesce("gone", F.lit(0))).alias("copies")))
    return arrivals.join(settled, "digest").join(moved, "address", "left").select(
        "doc_id", "address", "digest", F.coalesce("own_keep", "keep").alias("keep"),
        F.coalesce("own_copies", "copies").alias("copies"))


def _decisions(groups: DataFrame) -> DataFrame:
    return groups.select("doc_id", F.col("keep.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
                         (F.col("address") == F.col("keep.address")).alias("kept"), F.col("digest").alias("text_sha256"))


def exact_duplicates(docs: DataFrame, digest=sha256) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (doc_id, text).

    Texts are equal if they are the same but for runs of ASCII white space; null
    is empty.  The row with the smallest id stays; null ids come last, and of
    repeated ids the first stored row stays.  An empty table gives no rows.
    ``text_sha256`` is the ``digest`` used, SHA-256 of the text so normalised by default.
    """
    work = WorkFolder(docs.sparkSession, "exact-duplicates")
    return _decisions(_with_groups(with_address(docs, ["doc_id", "text"], work), work, digest))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, unchanged."""
    work = WorkFolder(docs.sparkSession, "drop-duplicates")
    placed = with_address(docs, ["doc_id", "text"], work)
    groups = _with_groups(placed, work, sha256)
    dropped = work.save("dropped", groups.where("address <> keep.address").select("address"))
    return placed.select("doc", "address").join(dropped.hint("merge"), "address", "left_anti").select("doc.*")


class Deliveries:
    """Exact duplicates among deliveries of documents that come one after another.

    ``folder`` must be shared by all executors and is written by one run at a
    time.  It keeps the normalised texts of all deliveries, which a hit's full
    bytes are compared with, and the stream's state, which a new delivery's
    digests are looked up in.
    """

    def __init__(self, spark: SparkSession, folder: str, digest=sha256):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.digest = digest

    def add(self, docs: DataFrame, name: str) -> DataFrame:
        """Take in ``docs`` (doc_id, text) as delivery ``name``; their decisions, as ``duplicates`` gives them.

        A name counts once: after a failure, the same call goes on where it stopped.
        """
        texts, taken = f"{self.folder}/texts", f"{self.folder}/taken/{name}"
        if not path_exists(self.spark, taken):
            text = one_spaced(docs["text"])
            docs.select("doc_id", text.alias("text"), self.digest(text).alias("digest"), F.struct(
                F.lit(name).alias("delivery"), F.monotonically_increasing_id().alias("row")).alias("address"),
            ).write.mode("append").parquet(texts)
            write_text(self.spark, taken, "")
        stream = self.spark.readStream.schema(self.spark.read.parquet(texts).schema).parquet(texts)
        retained(stream.select("doc_id", "address", "digest"), self.folder)
        return self.duplicates(name)

    def duplicates(self, name: str | None = None) -> DataFrame:
        """The columns of ``exact_duplicates`` for the rows of delivery ``name``, or of all deliveries.

        They are what one run over all deliveries so far would give.  So a later
        document with a smaller id takes the place of the one that stayed before.
        """
        work = WorkFolder(self.spark, "delivered-duplicates")
        texts = self.spark.read.parquet(f"{self.folder}/texts")
        state = last_states(self.spark.read.parquet(f"{self.folder}/state-updates"))
        own = F.lit(True) if name is None else F.col("address.delivery") == name
        if name is not None:
            digests = work.save("digests", texts.where(own).select("digest").distinct())
            texts, state = texts.join(digests, "digest", "left_semi"), state.join(digests, "digest", "left_semi")
        groups = _compared(texts, texts.drop("text"), work.save("retained", state), work)
        return _decisions(groups.where(own))
