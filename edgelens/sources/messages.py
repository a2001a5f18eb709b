"""Broker messages: reading, topic selection and envelope decoding.

In production the source is Kafka (``readStream.format("kafka")``); offline it
is any table or file stream with the consumer's seven columns. Operators only
rely on the columns, never on where they came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelens.schemas import MESSAGE_SCHEMA

CDN_TOPIC = "cdnlogs"
SESSION_TOPIC = "sessions"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Consumed broker records landed as Parquet."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def kafka_stream(
    spark: SparkSession,
    brokers: str,
    topics: Sequence[str],
    max_offsets_per_trigger: int = 10_000,
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Subscribe to topics with a cap on records per trigger.

    The query fails when offsets that it still had to read are gone, unless
    ``fail_on_data_loss`` is off.

    ``min_partitions`` splits each trigger's offset ranges into at least that
    many tasks, so parsing is not limited to one task per Kafka partition.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", ",".join(topics))
        .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """File-stream twin of the Kafka source: landed message files, read in
    arrival order with a cap per trigger."""
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(path)
    )


def topic_messages(messages: DataFrame, topic: str = CDN_TOPIC) -> DataFrame:
    """Rows of one topic (exact, case-sensitive match)."""
    return messages.where(F.col("topic") == F.lit(topic))


def decode_envelope(messages: DataFrame) -> DataFrame:
    """key, topic and value as text plus broker time; other columns dropped."""
    return messages.select(
        F.col("key").cast("string").alias("key"),
        F.col("topic"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp"),
    )
