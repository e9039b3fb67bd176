"""Intermediate outputs of each ingest stage, for message tracing and data extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_size,
    col,
    count,
    get,
    length,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)

from tillworks.functions import envelope, poslog, times
from tillworks.operators import history
from tillworks.operators.dedup import (
    PUBLISH_ORDER,
    deduplicate_by_message_id,
    deduplicate_by_key,
)
from tillworks.operators.enrichment import constant_response
from tillworks.operators.horizon import mark_duplicates_within_horizon
from tillworks.operators.parsing import (
    is_valid,
    filter_valid_sales,
    parse_messages,
    sales,
)
from tillworks.plans.dead_letters import summarise_dead_letters
from tillworks.plans.ingest import create_scratch_warehouse
from tillworks.schemas import HEADER_FIELDS, LINE_FIELDS, RECEIPT_FIELDS, SALE_FIELDS
from tillworks.sources.dataset import read_feed, read_sales_feed, read_table
from tillworks.sources.tables import Table


def count_deliveries(messages: DataFrame) -> DataFrame:
    """Return the first message and the delivery count for each dedup key."""
    message = struct(*PUBLISH_ORDER, envelope.sha256("payload").alias("payload_sha256"))
    return (
        messages.select(envelope.dedup_key().alias("dedup_key"), message.alias("first"))
        .groupBy("dedup_key")
        .agg(F.min("first").alias("first"), count("*").alias("deliveries"))
        .select(
            "dedup_key",
            "first.message_id",
            "first.publish_time",
            "first.payload_sha256",
            "deliveries",
        )
    )


def build_line_facts(messages: DataFrame) -> DataFrame:
    """Return one row per line item, showing whether event history keeps it and at what position."""
    positions = transform("lines", lambda line, i: when(poslog.is_sale_line(line), i))
    is_sale_line = poslog.is_sale_line(col("line"))
    line_pos = array_position("kept_places", col("item_pos")).cast("int") - 1
    return (
        sales(messages, detailed=True, lines=poslog.all_lines("voided", "sku"))
        .withColumn("kept_places", array_compact(positions))
        .select(
            "message_id", "kept_places", posexplode("lines").alias("item_pos", "line")
        )
        .select(
            "message_id",
            "item_pos",
            *(f"line.{name}" for name in LINE_FIELDS),
            is_sale_line.alias("kept"),
            when(is_sale_line, line_pos).alias("line_pos"),
            "line.voided",
            "line.sku",
        )
    )


def _parse_distinct_messages(
    messages: DataFrame, *cols: str, **extra_cols: Column
) -> DataFrame:
    """Parse the requested columns and deduplicate by message ID, keeping invalid messages."""
    parsed = parse_messages(messages, **extra_cols)
    return deduplicate_by_message_id(parsed.select("message_id", *cols, *extra_cols))


def _route_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = deduplicate_by_key(history.route(read_sales_feed(spark, data_dir)))
    return routed.withColumn("processedtime", times.processing_time(times.REPLAY_CLOCK))


def _write_and_read_back(df: DataFrame, table: Table) -> DataFrame:
    table.append(df)
    return table.read()


def dedup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first message and delivery count per dedup key across the whole feed."""
    return count_deliveries(read_table(spark, data_dir, "pos_messages"))


def dedup_ten_minute_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicates within a ten-minute horizon. Later redeliveries are treated as new."""
    return mark_duplicates_within_horizon(
        read_table(spark, data_dir, "pos_messages"), horizon_seconds=600
    )


def attribute_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message's attributes into the sorted key-value pairs used for dead letters."""
    pairs = envelope.attribute_pairs("attributes").alias("pairs")
    messages = read_table(spark, data_dir, "pos_messages").select("message_id", pairs)
    entries = posexplode("pairs").alias("entry_pos", "pair")
    return (
        deduplicate_by_message_id(messages)
        .select("message_id", entries)
        .select("message_id", "entry_pos", "pair.*")
    )


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each decoded payload to identify producers that do not send UTF-8."""
    messages = read_feed(spark, data_dir).withColumn("text", envelope.decode("payload"))
    decoded = messages.select(
        "message_id",
        (col("text").cast("binary") == col("payload")).alias("is_utf8"),
        length("text").alias("text_chars"),
        envelope.sha256("text").alias("text_sha256"),
    )
    return deduplicate_by_message_id(decoded)


def parse_poslog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which parts of the expected POSLog structure each message contains."""
    return _parse_distinct_messages(
        read_feed(spark, data_dir),
        is_json=col(poslog.DOCUMENT).isNotNull(),
        has_transaction=poslog.has_transaction(),
        has_receipt=poslog.has_receipt(),
        line_elements=poslog.count_line_elements(),
    )


def json_string_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract header and receipt fields from all messages, valid or not; missing paths are null."""
    return _parse_distinct_messages(read_feed(spark, data_dir), *SALE_FIELDS)


def select_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's receipt count and the type of the receipt selected for history."""
    return _parse_distinct_messages(
        read_feed(spark, data_dir),
        "barcode",
        receipts=array_size(poslog.receipts()),
        receipt_type=get(poslog.receipts(), poslog.DEFAULT_RECEIPT_INDEX)[
            "-ReceiptTextType"
        ],
    )


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's first reject reason, or null if it is valid."""
    return _parse_distinct_messages(read_feed(spark, data_dir), "reject_reason")


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated message's destination: history or the dead-letter table."""
    destination = (
        when(is_valid(), "history").otherwise("dead_letter").alias("destination")
    )
    return _route_feed(spark, data_dir).select("dedup_key", "message_id", destination)


def transaction_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's store, till, business day, operator and item count."""
    return sales(read_sales_feed(spark, data_dir)).select("message_id", *HEADER_FIELDS)


def receipt_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's total, tender, discount, tax and barcode."""
    return sales(read_sales_feed(spark, data_dir)).select("message_id", *RECEIPT_FIELDS)


def transaction_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's working record before enrichment, with its document's length and hash."""
    feed = read_sales_feed(spark, data_dir)
    parsed = parse_messages(feed, line_count=size(poslog.sale_lines()))
    summary_cols = {
        "poslog_chars": length("poslog_json"),
        "poslog_sha256": envelope.sha256("poslog_json"),
    }
    records = filter_valid_sales(
        history.build_working_records(parsed).withColumns(summary_cols)
    )
    return records.select(
        "message_id", *SALE_FIELDS, "line_count", *summary_cols, "total_point_balance"
    )


def line_item_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line item of any type, showing which ones event history drops."""
    return build_line_facts(read_sales_feed(spark, data_dir))


def sale_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sale line retained in event history, in document order."""
    return (
        sales(read_sales_feed(spark, data_dir), lines=poslog.sale_lines())
        .select("message_id", posexplode("lines").alias("line_pos", "line"))
        .select("message_id", "line_pos", "line.*")
    )


def sale_line_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sale's retained lines and the lines skipped because of a missing field."""
    line_counts = sales(
        read_sales_feed(spark, data_dir),
        lines_kept=size(poslog.sale_lines()),
        elements=poslog.count_line_elements(),
    )
    skipped_count = col("elements") - col("lines_kept")
    return line_counts.select(
        "message_id", "lines_kept", skipped_count.alias("lines_skipped")
    )


def nested_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's lines as a JSON array, for consumers that do not support nested types."""
    sales_df = sales(read_sales_feed(spark, data_dir), lines=poslog.sale_lines())
    return sales_df.select("message_id", to_json("lines").alias("line_items_json"))


def processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's processing time and its latency since publishing, in microseconds."""
    latency_us = unix_micros("processedtime") - unix_micros("publish_time")
    valid_sales = _route_feed(spark, data_dir).filter(is_valid())
    return valid_sales.select(
        "message_id", "processedtime", latency_us.alias("wait_us")
    )


def event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the feed's event history, one row per sale line, without writing it."""
    return history.explode_event_lines(history.event_rows(_route_feed(spark, data_dir)))


def tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the feed's tier history without writing it."""
    return history.tier_rows(
        history.answered_sales(_route_feed(spark, data_dir), constant_response())
    )


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the feed's dead letters without writing them."""
    return summarise_dead_letters(
        history.dead_letter_rows(_route_feed(spark, data_dir))
    )


def event_history_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only event history from the feed and return one row per stored event."""
    table = create_scratch_warehouse(spark, "event-history").event_history
    return history.summarise_events(
        _write_and_read_back(history.event_rows(_route_feed(spark, data_dir)), table)
    )


def tier_history_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only tier history from the feed and return the stored rows."""
    table = create_scratch_warehouse(spark, "tier-history").tier_history
    return _write_and_read_back(tier_history(spark, data_dir), table)


def dead_letter_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the dead-letter table from the feed and summarise the stored rows."""
    table = create_scratch_warehouse(spark, "dead-letters").dead_letters
    return summarise_dead_letters(
        _write_and_read_back(
            history.dead_letter_rows(_route_feed(spark, data_dir)), table
        )
    )
