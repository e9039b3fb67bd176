"""Data quality audits of the feeds and event history: completeness, latency and consistency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    lit,
    row_number,
    size,
    struct,
    to_json,
    transform,
    unhex,
    unix_micros,
    when,
)

from tillworks.functions import envelope, poslog, times
from tillworks.functions.values import (
    TOTAL_TYPE,
    array_sum,
    number,
    null_to_empty,
    null_to_zero,
    total,
    whole_number,
)
from tillworks.operators.dedup import (
    PUBLISH_ORDER,
    deduplicate_by_message_id,
    deduplicate_by_key,
)
from tillworks.operators.joins import lookup
from tillworks.operators.json_paths import profile_json_paths
from tillworks.operators.ordered import find_missing_ranges
from tillworks.operators.parsing import is_valid, parse_documents, parse_messages, sales
from tillworks.operators.quantiles import exact_quantiles
from tillworks.schemas import RECEIPT_FIELDS, SALE_FIELDS
from tillworks.session import materialize
from tillworks.sources import broker
from tillworks.sources.dataset import read_feed, read_sales_feed, read_table
from tillworks.sources.folders import is_document_file


def count_delivery_outcomes(messages: DataFrame) -> DataFrame:
    """Count deliveries, payload bytes, and kept and skipped lines by publish date and outcome.

    The outcome is ``duplicate``, ``valid`` or the reject reason. Deliveries are pre-aggregated to
    one row per key and day, so the window never has to rank every row of a retry storm.
    """
    parsed = parse_messages(
        messages,
        kept=when(is_valid(), size(poslog.sale_lines())).otherwise(0),
        elements=when(is_valid(), poslog.count_line_elements()).otherwise(0),
        outcome=coalesce("reject_reason", lit("valid")),
        size=length("payload"),
    )
    daily = parsed.groupBy(
        "dedup_key", times.utc_date("publish_time").alias("publish_date")
    ).agg(
        F.min(struct(*PUBLISH_ORDER, "outcome", "size", "kept", "elements")).alias(
            "first"
        ),
        count("*").alias("deliveries"),
        F.sum("size").alias("delivered_bytes"),
    )
    first = col("first")
    retained_count = col("survived")
    retained_metrics = struct(
        first["outcome"],
        retained_count,
        first["size"],
        first["kept"],
        first["elements"] - first["kept"],
    )
    duplicate_metrics = struct(
        lit("duplicate"),
        col("deliveries") - retained_count,
        col("delivered_bytes") - retained_count * first["size"],
        lit(0),
        lit(0),
    )
    metric_columns = ("messages", "payload_bytes", "lines_kept", "lines_skipped")
    schema = f"struct<outcome:string,{','.join(f'{name}:bigint' for name in metric_columns)}>"
    day_number = row_number().over(
        Window.partitionBy("dedup_key").orderBy("publish_date")
    )
    return (
        daily.withColumn("survived", (day_number == 1).cast("int"))
        .select(
            "publish_date",
            inline(
                array(retained_metrics.cast(schema), duplicate_metrics.cast(schema))
            ),
        )
        .filter(col("messages") > 0)
        .groupBy("publish_date", "outcome")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )


def count_missing_fields(messages: DataFrame) -> DataFrame:
    """Count missing required fields by till firmware, with the affected store count and period."""
    missing = array(*(when(col(name).isNull(), name) for name in SALE_FIELDS))
    parsed = parse_messages(
        messages,
        absent=array_compact(missing),
        firmware=null_to_empty(envelope.attribute("firmware")),
    )
    return (
        deduplicate_by_key(parsed)
        .filter(col("reject_reason") == "missing_field")
        .withColumn("field_name", explode("absent"))
        .groupBy("firmware", "field_name")
        .agg(
            count("*").alias("messages"),
            count_distinct("ordering_key").alias("stores"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
    )


def find_id_conflicts(messages: DataFrame) -> DataFrame:
    """Find publisher IDs reused for different payloads; count valid sales lost to deduplication."""
    parsed = parse_messages(
        messages.filter(envelope.publisher_id().isNotNull()),
        publisher_id=envelope.publisher_id(),
        digest=unhex(envelope.sha256("payload")),
        valid=is_valid(),
    )
    id_stats = (
        deduplicate_by_message_id(parsed)
        .groupBy("publisher_id")
        .agg(
            count("*").alias("records"),
            count_distinct("digest").alias("payloads"),
            F.min(struct(*PUBLISH_ORDER, "valid")).alias("survivor"),
            count_distinct(when(col("valid"), col("barcode"))).alias("barcodes"),
        )
    )
    return id_stats.filter(col("payloads") > 1).select(
        "publisher_id",
        "records",
        "payloads",
        col("survivor.message_id").alias("survivor_message_id"),
        col("survivor.valid").alias("survivor_valid"),
        (col("barcodes") - col("survivor.valid").cast("long")).alias("lost_sales"),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find the offset ranges in each broker partition that were never fetched."""
    keys = ["topic", "partition_no"]
    offsets = records.select(*keys, "record_offset", "record_time")
    boundary_times = {
        f"time_{side}": col(f"{side}.record_time") for side in ("before", "after")
    }
    gaps = find_missing_ranges(offsets, keys, "record_offset")
    return gaps.withColumns(boundary_times).drop("before", "after")


def find_sequence_gaps(messages: DataFrame) -> DataFrame:
    """Find gaps in the sales' transaction sequence numbers for each till and business day."""
    keys = ["retailstoreid", "workstationid", "businessdaydate"]
    sequences = sales(
        messages, sequence=whole_number(poslog.transaction_value("SequenceNumber"))
    )
    sequences = sequences.select(*keys, "sequence").filter(col("sequence").isNotNull())
    return find_missing_ranges(sequences, keys, "sequence").drop("before", "after")


def _digest(lines: Column) -> Column:
    """Return a SHA-256 hash of a transaction's fields and lines to avoid shuffling them in full."""
    return unhex(envelope.sha256(to_json(struct(*SALE_FIELDS, lines.alias("lines")))))


def repeated_sales(messages: DataFrame) -> DataFrame:
    """Count sales loaded more than once per store and sum the overstated revenue.

    Ingestion does not deduplicate a resent message whose publisher ID is missing or different.
    """
    duplicate_count = col("count") - 1
    return (
        sales(
            messages, digest=_digest(poslog.sale_lines()), paid=number("tender_total")
        )
        .groupBy("retailstoreid", "digest", "paid")
        .count()
        .filter(duplicate_count > 0)
        .groupBy("retailstoreid")
        .agg(
            count("*").alias("repeated_sales"),
            F.sum(duplicate_count).alias("extra_rows"),
            total(duplicate_count * col("paid")).alias("overstated_revenue"),
        )
    )


def reconcile_uploads(
    files: DataFrame, messages: DataFrame, events: DataFrame
) -> DataFrame:
    """Report whether each upload was loaded unchanged, loaded with different values, or missed."""
    uploads = materialize(
        parse_documents(files.filter(is_document_file()), "file_bytes").select(
            "file_name",
            when(is_valid(), col("barcode")).alias("barcode"),
            _digest(poslog.sale_lines()).alias("digest"),
        )
    )
    join_keys = ["barcode", "digest"]
    loaded = (
        sales(messages, digest=_digest(poslog.sale_lines()))
        .select(*join_keys)
        .unionByName(
            events.withColumn("digest", _digest(col("line_items"))).select(*join_keys)
        )
        .groupBy(*join_keys)
        .agg(count("*").alias("equal_rows"))
    )
    upload_barcodes = uploads.select("barcode").filter(col("barcode") != "").distinct()
    versions = materialize(
        lookup(loaded, upload_barcodes, ["barcode"], "semi", costly_rows=True)
    )
    barcode_counts = versions.groupBy("barcode").agg(
        F.sum("equal_rows").alias("loaded_rows")
    )
    status = (
        when(col("barcode").isNull(), "rejected")
        .when(col("barcode") == "", "no_barcode")
        .when(col("loaded_rows").isNull(), "missing")
        .when(col("equal_rows").isNull(), "different")
        .otherwise("same")
    )
    return lookup(
        lookup(uploads, barcode_counts, ["barcode"]), versions, join_keys
    ).select(
        "file_name",
        "barcode",
        status.alias("status"),
        null_to_zero("loaded_rows").alias("loaded_rows"),
        null_to_zero("equal_rows").alias("equal_rows"),
    )


def find_receipt_conflicts(messages: DataFrame) -> DataFrame:
    """Find fields that differ between a sale's first receipt and its second (the one stored)."""
    first_receipt = poslog.receipt_fields(0)
    pairs = (
        struct(
            lit(name).alias("field_name"),
            first_receipt[name].alias("first_value"),
            col(name).alias("second_value"),
        )
        for name in RECEIPT_FIELDS
    )
    conflicts = F.filter(
        array(*pairs),
        lambda pair: ~pair["first_value"].eqNullSafe(pair["second_value"]),
    )
    return sales(messages, conflicts=conflicts).select(
        "message_id", inline("conflicts")
    )


def find_unbalanced_events(events: DataFrame) -> DataFrame:
    """Find events whose line items don't match their total or item count, or cannot be summed."""
    amounts = col("line_items.extended_discount_amount")
    totals = {
        "line_count": size(amounts),
        "line_amount": array_sum(transform(amounts, number)),
    }
    net_total = number("tender_total") - number("taxtotal")
    differences = {
        "amount_gap": (net_total - col("line_amount")).cast(TOTAL_TYPE),
        "count_gap": whole_number("itemcount") - col("line_count"),
    }
    is_balanced = col("count_gap").eqNullSafe(0) & col("amount_gap").eqNullSafe(0)
    return (
        events.withColumns(totals)
        .withColumns(differences)
        .filter(~is_balanced)
        .select("barcode", "retailstoreid", "processedtime", *totals, *differences)
    )


def compute_publish_lags(
    messages: DataFrame, late_after_seconds: int = 600
) -> DataFrame:
    """Compute exact quantiles of the lag between sale end time and publish time for each store."""
    lag = unix_micros("publish_time") - unix_micros(poslog.end_time())
    lags = materialize(sales(messages, lag=lag).select("retailstoreid", "lag").dropna())
    quantiles = {"median_lag_us": 50, "p95_lag_us": 95, "max_lag_us": 100}
    counts = lags.groupBy("retailstoreid").agg(
        count("*").alias("transactions"),
        count_if(col("lag") > late_after_seconds * times.SECOND).alias("late_sales"),
        count_if(col("lag") < 0).alias("early_sales"),
    )
    return (
        exact_quantiles(lags, ["retailstoreid"], "lag", quantiles)
        .join(counts, "retailstoreid")
        .select(
            "retailstoreid", "transactions", *quantiles, "late_sales", "early_sales"
        )
    )


def profile_document_paths(messages: DataFrame) -> DataFrame:
    """Profile the JSON paths and types in distinct messages to detect schema drift."""
    documents = messages.select(
        col("message_id").alias("id"),
        col("publish_time").alias("seen"),
        envelope.decode("payload").alias("text"),
    )
    return profile_json_paths(documents)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's duplicate, loaded and rejected deliveries, with reject reasons."""
    return count_delivery_outcomes(read_feed(spark, data_dir))


def missing_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing required fields that cause rejections, by till firmware."""
    return count_missing_fields(read_sales_feed(spark, data_dir))


def id_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report publisher IDs that the kiosks reused for different payloads."""
    return find_id_conflicts(
        broker.records_to_messages(read_table(spark, data_dir, "broker_records"))
    )


def broker_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing offset ranges to refetch from the broker."""
    return find_offset_gaps(read_table(spark, data_dir, "broker_records"))


def till_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report till sequence numbers that have no corresponding sale."""
    return find_sequence_gaps(read_sales_feed(spark, data_dir))


def repeated_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate sales per store caused by resends without the original publisher ID."""
    return repeated_sales(read_sales_feed(spark, data_dir))


def files_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each uploaded document against the event archive and the feed."""
    return reconcile_uploads(
        read_table(spark, data_dir, "order_files"),
        read_sales_feed(spark, data_dir),
        read_table(spark, data_dir, "event_archive"),
    )


def receipt_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that differ between the two receipts of a sale."""
    return find_receipt_conflicts(read_sales_feed(spark, data_dir))


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived transactions whose line items don't match their total or item count."""
    return find_unbalanced_events(read_table(spark, data_dir, "event_archive"))


def publish_lag_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report publish lag by store to detect offline tills and clocks that run fast."""
    return compute_publish_lags(read_sales_feed(spark, data_dir))


def document_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each JSON path and type in the feed with its frequency and first-seen time."""
    return profile_document_paths(read_feed(spark, data_dir))
