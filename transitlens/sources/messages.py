"""Message topics: read and publish keyed messages with headers.

With the Kafka connector on the classpath a topic is a Kafka topic.
Without it, a topic is a folder of Parquet files with the same columns
as Kafka's source (topic, partition, offset, timestamp, key, value,
headers); the streaming logic is the same either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.sources.schemas import MESSAGE_SCHEMA


def scan_message_stream(
    spark: SparkSession,
    topic: str,
    folder: str | None = None,
    kafka_options: dict | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of a topic from its earliest offset, keys and headers kept."""
    if kafka_options is not None:
        reader = (
            spark.readStream.format("kafka")
            .options(**kafka_options)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("includeHeaders", "true")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load().select(*[f.name for f in MESSAGE_SCHEMA.fields])
    if folder is None:
        raise ValueError("give a topic folder or Kafka options")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(folder)


def write_messages(messages: DataFrame, topic: str, folder: str | None = None, kafka_options: dict | None = None) -> None:
    """Publish (key, value, headers) rows; the sink assigns partition, offset and timestamp."""
    body = messages.select("key", "value", "headers")
    if kafka_options is not None:
        body.withColumn("topic", F.lit(topic)).write.format("kafka").options(**kafka_options).option(
            "includeHeaders", "true"
        ).save()
        return
    if folder is None:
        raise ValueError("give a topic folder or Kafka options")
    # A file topic numbers messages per write task, like a partition's offsets.
    out = body.select(
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        "key",
        "value",
        "headers",
    )
    out.write.mode("append").parquet(folder)


def write_message_stream(
    messages: DataFrame,
    topic: str,
    checkpoint: str,
    folder: str | None = None,
    kafka_options: dict | None = None,
    trigger: dict | None = None,
):
    """Continuously publish a streaming DataFrame of (key, value, headers); returns the query."""
    body = messages.select("key", "value", "headers")
    trigger = trigger or {"processingTime": "20 seconds"}
    if kafka_options is not None:
        w = (
            body.withColumn("topic", F.lit(topic)).writeStream.format("kafka").options(**kafka_options)
            .option("includeHeaders", "true")
        )
    else:
        if folder is None:
            raise ValueError("give a topic folder or Kafka options")

        def publish(batch: DataFrame, batch_id: int) -> None:
            # One folder per micro-batch, overwritten if the batch is replayed after
            # a restart, so every message lands exactly once.
            out = batch.select(
                F.lit(topic).alias("topic"),
                F.spark_partition_id().alias("partition"),
                (F.lit(batch_id).cast("bigint") * F.lit(1_000_000_000_000) + F.monotonically_increasing_id()).alias("offset"),
                F.current_timestamp().alias("timestamp"),
                "key",
                "value",
                "headers",
            )
            out.write.mode("overwrite").parquet(f"{folder}/batch-{batch_id:012d}")

        w = body.writeStream.foreachBatch(publish)
    return w.option("checkpointLocation", checkpoint).trigger(**trigger).start()
