"""Dead-letter handling: quarantine, masking, recovery, replay and republishing."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    get,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from tillworks.functions import cards, envelope
from tillworks.functions.json_values import as_list, read_json, string_struct_type
from tillworks.functions.values import array_sum, number, null_to_empty
from tillworks.operators import history
from tillworks.operators.dedup import first_per_key
from tillworks.operators.parsing import is_valid, parse_documents
from tillworks.plans.ingest import (
    REPLAY_OPTIONS,
    IngestOptions,
    ingest_batch,
    create_scratch_warehouse,
    write_load,
)
from tillworks.schemas import DEAD_LETTER_SCHEMA, SALE_FIELDS
from tillworks.session import new_work_folder
from tillworks.sources import topics
from tillworks.sources.dataset import read_sales_feed, read_table
from tillworks.sources.tables import Table
from tillworks.sources.warehouse import Warehouse

# Transaction and receipt schemas that read repeatable elements as variants to accept any shape.
_LENIENT_TRANSACTION_SCHEMA = """struct<
    RetailStoreID: string, `stmt:TransactionExtension`: struct<`stmt:Receipt`: variant>>"""
_LENIENT_RECEIPT_SCHEMA = """struct<receipt: struct<request: struct<
    BARCODE: string, TENDER_TOTAL: string, TENDER: variant,
    TRANSACTION_DISCOUNTS: struct<DISCOUNT_LINE: variant>>>>"""


def republish(dead_letters: DataFrame, topic: str) -> None:
    """Publish each dead letter to a topic as a new message with its original payload."""
    payload = col("payloadbytes")
    attributes = history.dead_letter_attributes()
    topics.publish(topics.create_messages(dead_letters, payload, attributes), topic)


def revalidate_dead_letters(dead_letters: DataFrame, receipt_index: int) -> DataFrame:
    """Revalidate dead letters, keeping the original row in ``letter`` for those that still fail."""
    messages = dead_letters.select(
        envelope.sha256("payloadbytes").alias("message_id"),
        current_timestamp().alias("publish_time"),
        lit(None).cast("string").alias("ordering_key"),
        history.dead_letter_attributes().alias("attributes"),
        col("payloadbytes").alias("payload"),
        struct(*DEAD_LETTER_SCHEMA.names).alias("letter"),
    )
    return history.route(messages, receipt_index, kept_if_rejected=["letter"])


def replay(
    dead_letters: DataFrame,
    warehouse: Warehouse,
    options: IngestOptions,
    load_id: str | None = None,
) -> None:
    """Reprocess dead letters with new options, without deduplicating them.

    Rows that still fail are appended unchanged to the warehouse's dead-letter table, so it should
    not be the table they were read from.
    """
    write_load(
        revalidate_dead_letters(dead_letters, options.receipt_index),
        warehouse,
        options,
        load_id,
        dead_letter_rows=lambda routed: routed.filter(~is_valid()).select("letter.*"),
    )


def count_rejection_causes(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters by reject reason and firmware, reparsing since no reason is stored."""
    firmware = null_to_empty(history.dead_letter_attributes()["firmware"])
    return (
        parse_documents(dead_letters, "payloadbytes")
        .groupBy("reject_reason", firmware.alias("firmware"))
        .agg(
            count("*").alias("letters"),
            count_distinct(envelope.sha256("payloadbytes")).alias("payloads"),
            count_if(cards.count_cards("payloadstring") > 0).alias(
                "letters_with_cards"
            ),
        )
    )


def masked(dead_letters: DataFrame) -> DataFrame:
    """Mask card numbers and drop the raw bytes so support staff can view the dead letters."""
    return dead_letters.select(
        envelope.sha256("payloadbytes").alias("payload_sha256"),
        cards.mask_cards("payloadstring").alias("masked_text"),
        cards.count_cards("payloadstring").alias("cards_masked"),
    )


def find_recoverable_sales(dead_letters: DataFrame) -> DataFrame:
    """Return distinct dead letters that are ordinary sales but do not fit the history schema.

    Receipts, tenders and discounts are parsed as arrays of any length. Tender types are joined with
    ``+`` and discounts are summed. The second receipt is used unless the sale has only one.
    """

    def extract_values(path: str, key: str) -> Column:
        return as_list(col(f"request.{path}"), string_struct_type(key))[key]

    document = read_json(
        envelope.decode("payloadbytes"), "Transaction", _LENIENT_TRANSACTION_SCHEMA
    )
    receipts = col("document.Transaction.stmt:TransactionExtension.stmt:Receipt")
    discounts = extract_values(
        "TRANSACTION_DISCOUNTS.DISCOUNT_LINE", "TRANSACTION_DISCOUNT_AMOUNT"
    )
    recovered = (
        dead_letters.withColumn("document", document)
        .withColumn("receipts", as_list(receipts, _LENIENT_RECEIPT_SCHEMA))
        .withColumn("receipt_pos", (size("receipts") > 1).cast("int"))
        .withColumn("request", get("receipts", "receipt_pos")["receipt"]["request"])
        .select(
            envelope.sha256("payloadbytes").alias("payload_sha256"),
            "receipt_pos",
            col("document.Transaction.RetailStoreID").alias("retailstoreid"),
            col("request.BARCODE").alias("barcode"),
            col("request.TENDER_TOTAL").alias("tender_total"),
            array_join(extract_values("TENDER", "TENDER_TYPE"), "+").alias(
                "tender_types"
            ),
            array_sum(array_compact(transform(discounts, number))).alias(
                "discount_total"
            ),
        )
    )
    deduplicated = first_per_key(recovered, ["payload_sha256"], ["payload_sha256"])
    return deduplicated.dropna(subset=["retailstoreid", "barcode", "tender_total"])


def summarise_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Flatten dead letters, showing attributes as text and payload bytes as a length and hash."""
    return dead_letters.select(
        array_size("attributes").alias("attribute_count"),
        envelope.format_pairs("attributes").alias("attributes_text"),
        "payloadstring",
        length("payloadbytes").alias("payload_length"),
        envelope.sha256("payloadbytes").alias("payload_sha256"),
    )


def dead_letter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into empty tables and summarise the stored dead letters."""
    warehouse = create_scratch_warehouse(spark, "dead-letter-load")
    ingest_batch(read_sales_feed(spark, data_dir), warehouse, REPLAY_OPTIONS)
    return summarise_dead_letters(warehouse.dead_letters.read())


def republish_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish archived dead letters and count the topic's messages by attributes and payload."""
    topic = new_work_folder(spark, "topic")
    republish(read_table(spark, data_dir, "deadletter_archive"), topic)
    return (
        topics.read_topic(spark, topic)
        .groupBy(
            envelope.format_pairs(envelope.attribute_pairs("attributes")).alias(
                "attributes_text"
            ),
            envelope.sha256("payload").alias("payload_sha256"),
        )
        .agg(
            count("*").alias("messages"),
            count_distinct("message_id").alias("message_ids"),
        )
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived dead letters using their first receipt and return the outcome of each."""
    archive = read_table(spark, data_dir, "deadletter_archive")
    options = replace(REPLAY_OPTIONS, receipt_index=0)
    replay(archive, create_scratch_warehouse(spark, "dead-letter-replay"), options)
    return revalidate_dead_letters(archive, options.receipt_index).select(
        col("message_id").alias("payload_sha256"),
        is_valid().alias("recovered"),
        *(when(is_valid(), col(name)).alias(name) for name in SALE_FIELDS),
        array_size("line_items").alias("line_count"),
    )


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived dead letters by reason and firmware to help decide what to replay or fix."""
    return count_rejection_causes(read_table(spark, data_dir, "deadletter_archive"))


def dead_letter_card_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the archived dead letters with card numbers masked, and return it."""
    masked_df = masked(read_table(spark, data_dir, "deadletter_archive"))
    table = Table(
        spark, new_work_folder(spark, "masked-dead-letters"), masked_df.schema
    )
    table.append(masked_df)
    return table.read()


def rejected_sales_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recoverable sales from the dead-letter archive, with their tenders and discounts."""
    return find_recoverable_sales(read_table(spark, data_dir, "deadletter_archive"))
