"""Message sources and sinks for log-based brokers such as Kafka."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    lit,
    map_filter,
    regexp_extract,
    shiftright,
    struct,
    transform_values,
)

from tillworks.functions.envelope import attribute_map, attribute_pairs, decode
from tillworks.operators.dedup import first_per_key
from tillworks.operators.ordered import Timeline
from tillworks.schemas import BROKER_RECORD_SCHEMA
from tillworks.sources.storage import Location
from tillworks.sources.topics import as_messages

MAX_BATCH_RECORDS = 5_000_000
RECORD_POSITION_COLUMNS = ("topic", "partition_no", "record_offset")
_RECORDS_PER_SEGMENT = 100_000


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert each broker record to a message. Supports batch and streaming DataFrames.

    The message ID is the record's topic, partition and offset, so a re-fetch is treated as a
    redelivery. The last header for each key becomes an attribute, unless its value is null.
    """
    headers = map_filter(attribute_map("headers"), lambda _, value: value.isNotNull())
    return as_messages(
        records,
        message_id=concat_ws("/", *RECORD_POSITION_COLUMNS),
        publish_time=col("record_time"),
        ordering_key=col("record_key"),
        attributes=transform_values(headers, lambda _, value: decode(value)),
        payload=coalesce("record_value", lit(b"")),
    )


def parse_record_position(id_col: str = "message_id") -> list[Column]:
    """Parse a message ID into its topic, partition and offset columns."""
    parts = (
        regexp_extract(id_col, r"(?s)(.*)/(.*)/(.*)", group) for group in (1, 2, 3)
    )
    return [
        part.cast(BROKER_RECORD_SCHEMA[name].dataType).alias(name)
        for name, part in zip(RECORD_POSITION_COLUMNS, parts)
    ]


def stream_backlog(
    records: DataFrame, spool_dir: str, max_records: int = MAX_BATCH_RECORDS
) -> DataFrame:
    """Stream stored broker records as messages in log order, at most ``max_records`` per batch.

    The records are first deduplicated and written as numbered segment files to the new folder
    ``spool_dir``. Repeating the call on that folder gives the same stream, so a job can resume.
    """
    spark = records.sparkSession
    segments_per_batch = -(-max_records // _RECORDS_PER_SEGMENT)
    if not Location(spark, spool_dir).exists():
        with Location(spark, spool_dir).draft() as staging_dir:
            _write_segments(records, staging_dir, max_records // segments_per_batch)
    options = {
        "maxFilesPerTrigger": segments_per_batch,
        "maxCachedFiles": 0,
        "maxFileAge": "36500d",
    }
    reader = spark.readStream.schema(BROKER_RECORD_SCHEMA).options(**options)
    return records_to_messages(reader.parquet(spool_dir, recursiveFileLookup=True))


def _write_segments(records: DataFrame, folder: Location, segment_size: int) -> None:
    offset_bucket = struct("topic", "partition_no", shiftright("record_offset", 16))
    deduplicated = first_per_key(
        records, RECORD_POSITION_COLUMNS, ["record_time"]
    ).withColumn("log", lit(0))
    numbered = Timeline(
        ["log"], RECORD_POSITION_COLUMNS, offset_bucket
    ).with_running_total(deduplicated, "number", lit(1))
    segmented = numbered.select(
        *BROKER_RECORD_SCHEMA.names, ceil(col("number") / segment_size).alias("segment")
    )
    segmented.repartition("segment").write.partitionBy("segment").parquet(folder.path)
    # A file stream reads the oldest files first, so set modification times in segment order.
    for segment in folder.names():
        for name in (folder / segment).names():
            (folder / segment / name).set_modified(int(segment.partition("=")[2]))


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to messages."""
    column_mapping = {
        "partition": "partition_no",
        "offset": "record_offset",
        "timestamp": "record_time",
        "value": "record_value",
    }
    return records_to_messages(
        df.withColumnsRenamed(column_mapping).withColumn("record_key", decode("key"))
    )


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema that Spark's Kafka sink expects."""
    return messages.select(
        col("ordering_key").cast("binary").alias("key"),
        col("payload").alias("value"),
        attribute_pairs("attributes")
        .cast("array<struct<key:string,value:binary>>")
        .alias("headers"),
    )


def kafka_options(
    servers: str, topics: str, max_records: int = MAX_BATCH_RECORDS
) -> dict[str, str]:
    """Build source options to read from the earliest offsets, at most ``max_records`` per batch."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topics,
        "includeHeaders": "true",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(max_records),
    }


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topics: str,
    max_records: int = MAX_BATCH_RECORDS,
    **options: str,
) -> DataFrame:
    """Stream messages from Kafka topics. Requires Spark's Kafka connector."""
    reader_options = kafka_options(servers, topics, max_records) | options
    return from_kafka_rows(
        spark.readStream.format("kafka").options(**reader_options).load()
    )


def publish_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish messages to a Kafka topic, at least once. Requires Spark's Kafka connector."""
    writer_options = {"kafka.bootstrap.servers": servers, "topic": topic}
    to_kafka_rows(messages).write.format("kafka").options(**writer_options).save()
