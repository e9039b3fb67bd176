"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession

from tillworks import schemas
from tillworks.operators.dedup import deduplicate_hot_keys
from tillworks.session import new_work_folder
from tillworks.sources.folders import write_files
from tillworks.sources.topics import file_stream_reader

TABLE_SCHEMAS = {
    "pos_messages": schemas.MESSAGE_SCHEMA,
    "broker_records": schemas.BROKER_RECORD_SCHEMA,
    "order_files": schemas.UPLOADED_FILE_SCHEMA,
    "loyalty_responses": schemas.LOYALTY_RESPONSE_SCHEMA,
    "loyalty_updates": schemas.LOYALTY_UPDATE_SCHEMA,
    "event_archive": schemas.EVENT_HISTORY_SCHEMA,
    "tier_archive": schemas.TIER_HISTORY_SCHEMA,
    "deadletter_archive": schemas.DEAD_LETTER_SCHEMA,
    "store_directory": schemas.STORE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a stored table in size-limited micro-batches."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    reader = file_stream_reader(spark).schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def read_feed(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    """Read all messages in the POS feed, including redeliveries."""
    return (stream_table if streaming else read_table)(spark, data_dir, "pos_messages")


def read_sales_feed(
    spark: SparkSession, data_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Read the POS feed for jobs that use only the first message per dedup key.

    Applies the optional ``predicate``, then deduplicates hot keys to avoid parsing their resends.
    """
    feed = read_feed(spark, data_dir)
    return deduplicate_hot_keys(feed if predicate is None else feed.filter(predicate))


def restore_upload_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the stored uploads as individual files in a new folder, and return its path."""
    folder = new_work_folder(spark, "uploads")
    write_files(read_table(spark, data_dir, "order_files"), folder)
    return folder
