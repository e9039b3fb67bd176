"""Produce topic messages from stored rows, document folders and broker records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, create_map, length, size

from tillworks.functions import envelope
from tillworks.operators.dedup import deduplicate_by_message_id
from tillworks.session import new_work_folder
from tillworks.sources import broker, folders, topics
from tillworks.sources.dataset import read_table, restore_upload_folder


def publish_folder(
    spark: SparkSession, folder: str, topic: str, kafka_servers: str | None = None
) -> None:
    """Publish each document file in a folder, unvalidated, as a new message without attributes.

    ``topic`` is a Kafka topic if ``kafka_servers`` is set, and a folder path otherwise.
    """
    files = folders.read_documents(spark, folder)
    messages = topics.create_messages(files, col("file_bytes"), create_map())
    if kafka_servers is None:
        topics.publish(messages, topic)
    else:
        broker.publish_kafka(messages, kafka_servers, topic)


def summarise_messages(messages: DataFrame) -> DataFrame:
    """Format messages for display, with attributes as text and the payload's length and hash."""
    return messages.select(
        "message_id",
        "publish_time",
        envelope.format_pairs(envelope.attribute_pairs("attributes")).alias(
            "attributes_text"
        ),
        length("payload").alias("payload_length"),
        envelope.sha256("payload").alias("payload_sha256"),
    )


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored feed to a new topic; return a summary of each delivery read back."""
    topic = new_work_folder(spark, "topic")
    topics.publish(read_table(spark, data_dir, "pos_messages"), topic)
    return summarise_messages(topics.read_topic(spark, topic))


def document_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan a folder of store uploads; return each document file's size and hash."""
    return folders.read_documents(spark, restore_upload_folder(spark, data_dir)).select(
        "file_name",
        length("file_bytes").alias("payload_length"),
        envelope.sha256("file_bytes").alias("payload_sha256"),
    )


def publish_document_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a folder of store uploads twice; return the topic's message counts per payload."""
    upload_folder = restore_upload_folder(spark, data_dir)
    topic = new_work_folder(spark, "topic")
    publish_folder(spark, upload_folder, topic)
    publish_folder(spark, upload_folder, topic)
    return (
        topics.read_topic(spark, topic)
        .groupBy(
            envelope.sha256("payload").alias("payload_sha256"),
            length("payload").alias("payload_length"),
        )
        .agg(
            count("*").alias("messages"),
            count_distinct("message_id").alias("message_ids"),
            F.sum(size("attributes")).alias("attribute_count"),
        )
    )


def broker_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert broker records to messages; return their summaries, deduplicated by message ID."""
    messages = broker.records_to_messages(read_table(spark, data_dir, "broker_records"))
    return deduplicate_by_message_id(summarise_messages(messages))
