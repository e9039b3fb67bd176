"""File-based topics: directories of Parquet messages that publishers append to and jobs read."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, lit
from pyspark.sql.streaming import DataStreamReader

from tillworks.schemas import MESSAGE_SCHEMA
from tillworks.sources.tables import Table

MAX_BATCH_BYTES = 4 << 30


def file_stream_reader(
    spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Return a file stream reader that processes the entire backlog in size-limited batches."""
    # By default a stream ignores files that are a week older than the newest one it has seen.
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=max_batch_bytes
    )


def as_messages(df: DataFrame, **columns: Column) -> DataFrame:
    """Project ``df`` onto the message schema. ``columns`` supply or override individual fields."""
    return df.select(
        *(
            columns.get(field.name, col(field.name))
            .cast(field.dataType)
            .alias(field.name)
            for field in MESSAGE_SCHEMA
        )
    )


def create_messages(df: DataFrame, payload: Column, attributes: Column) -> DataFrame:
    """Create one message per row, with a unique message id and the current time as publish time."""
    return as_messages(
        df,
        message_id=expr("uuid()"),
        publish_time=current_timestamp(),
        ordering_key=lit(None),
        attributes=attributes,
        payload=payload,
    )


def publish(messages: DataFrame, topic: str) -> None:
    """Atomically append messages to a topic, creating it if needed. Safe to call concurrently."""
    Table(messages.sparkSession, topic, MESSAGE_SCHEMA).append(messages)


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topic, recursiveFileLookup=True)


def stream_topic(
    spark: SparkSession, topic: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a topic as a stream. ``max_batch_bytes`` splits a backlog into batches."""
    reader = file_stream_reader(spark, max_batch_bytes).schema(MESSAGE_SCHEMA)
    return reader.parquet(topic, recursiveFileLookup=True)
