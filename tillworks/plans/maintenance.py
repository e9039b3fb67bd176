"""Event history maintenance: compaction, corrections from store uploads, and a typed copy."""

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    lit,
    struct,
    transform,
    when,
)

from tillworks.functions import poslog, times
from tillworks.functions.values import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    array_sum,
    calendar_date,
    number,
    null_to_empty,
    null_to_zero,
    total,
    whole_number,
)
from tillworks.operators import history
from tillworks.operators.dedup import first_per_key, aggregate_duplicates
from tillworks.operators.joins import lookup
from tillworks.operators.parsing import is_valid, parse_documents
from tillworks.plans.ingest import REPLAY_OPTIONS, ingest_batch, restore_archives
from tillworks.schemas import EVENT_HISTORY_SCHEMA, SALE_FIELDS
from tillworks.session import materialize, run_concurrently, new_work_folder
from tillworks.sources.dataset import read_sales_feed, read_table
from tillworks.sources.folders import files_to_messages, is_document_file
from tillworks.sources.tables import Table
from tillworks.sources.warehouse import DEFAULT_NAMESPACE, Warehouse

FILE_QUARANTINE_SCHEMA = (
    "file_name string, modified_time timestamp, file_bytes binary, reject_reason string"
)
TYPED_HISTORY_SCHEMA = f"""
    barcode string, retailstoreid string, workstationid string, operatorname string,
    tender_type string, processedtime timestamp, item_count int, total {AMOUNT_TYPE},
    discount {AMOUNT_TYPE}, tax {AMOUNT_TYPE}, line_amount {TOTAL_TYPE},
    lines array<struct<
        sequence_number: int, item_type: string, list_price: {AMOUNT_TYPE}, paid_price: {AMOUNT_TYPE},
        amount: {AMOUNT_TYPE}, quantity: {AMOUNT_TYPE}>>,
    business_date date
"""

# Maps each typed column to its source string column and parser.
_TYPED_FIELDS = {
    "business_date": ("businessdaydate", calendar_date),
    "item_count": ("itemcount", whole_number),
    "total": ("tender_total", number),
    "discount": ("transaction_discount_amount", number),
    "tax": ("taxtotal", number),
}


def compact(events: Table) -> DataFrame:
    """Deduplicate event history in place, keeping the earliest loaded row of each group.

    Duplicates match on every sale field and line item. Returns the deduplicated rows with each
    group's row count (``copies``) and ``last_processedtime``.
    """
    loads = events.loads()
    deduplicated = materialize(
        aggregate_duplicates(
            events.read(loads),
            [*SALE_FIELDS, "line_items"],
            F.min("processedtime").alias("processedtime"),
            count("*").alias("copies"),
            F.max("processedtime").alias("last_processedtime"),
        )
    )
    events.rewrite(lambda _: deduplicated, loads)
    return deduplicated


def merge_corrections(
    events: Table, files: DataFrame, quarantine: Table, clock: datetime | None = None
) -> DataFrame:
    """Upsert the latest uploaded document for each barcode into event history.

    Documents that are rejected or have no barcode are written to ``quarantine`` once. Only loads
    containing a corrected barcode are rewritten; the others are scanned for barcodes only.
    Returns the files quarantined by this call.
    """
    reason = coalesce("reject_reason", when(col("barcode") == "", "empty_barcode"))
    uploads = materialize(
        parse_documents(files.filter(is_document_file()), "file_bytes")
        .withColumns({"line_items": poslog.sale_lines(), "reject_reason": reason})
        .withColumn("file_bytes", when(~is_valid(), col("file_bytes")))
        .drop(poslog.DOCUMENT)
    )
    latest_first = [desc("modified_time"), desc("file_name")]
    corrections = first_per_key(uploads.filter(is_valid()), ["barcode"], latest_first)
    corrections = corrections.withColumn("processedtime", times.processing_time(clock))
    corrections = materialize(history.event_rows(corrections))
    barcodes = corrections.select("barcode")

    affected_loads = events.loads_with(
        lambda df: lookup(df.select("barcode", "load"), barcodes, ["barcode"], "semi")
    )
    events.rewrite(
        lambda df: lookup(df, barcodes, ["barcode"], "anti").unionByName(corrections),
        affected_loads,
    )
    rejected = uploads.filter(~is_valid())
    rejected = rejected.join(quarantine.read(), ["file_name", "modified_time"], "anti")
    return quarantine.read([quarantine.append(rejected)])


def correct(
    warehouse: Warehouse, files: DataFrame, clock: datetime | None = None
) -> None:
    """Merge uploads into a feed's event history, quarantining and dead-lettering rejected files."""
    quarantine = warehouse.table(
        f"{warehouse.prefix}_file_quarantine", FILE_QUARANTINE_SCHEMA
    )
    rejected = merge_corrections(warehouse.event_history, files, quarantine, clock)
    messages = files_to_messages(rejected).withColumn(
        "reject_reason", lit("quarantined")
    )
    warehouse.dead_letters.append(history.dead_letter_rows(messages))


def add_typed_columns(events: DataFrame) -> DataFrame:
    """Add typed columns and line items to events, listing unparseable columns in ``bad_fields``."""

    def parse_line(line: Column) -> Column:
        return struct(
            whole_number(line["sequence_number"]).alias("sequence_number"),
            line["item_type"].alias("item_type"),
            number(line["unit_list_price"]).alias("list_price"),
            number(line["regular_sales_unit_price"]).alias("paid_price"),
            number(line["extended_discount_amount"]).alias("amount"),
            number(line["quantity"]).alias("quantity"),
        )

    bad_fields = (when(col(name).isNull(), name) for name in _TYPED_FIELDS)
    return (
        events.withColumns(
            {name: parse(source) for name, (source, parse) in _TYPED_FIELDS.items()}
        )
        .withColumn("lines", transform("line_items", parse_line))
        .withColumn("line_amount", array_sum(array_compact("lines.amount")))
        .withColumn("bad_fields", concat_ws(",", *bad_fields))
    )


def typed_history(spark: SparkSession, path: str) -> Table:
    """Return the typed event history table, partitioned by business date for partition pruning."""
    return Table(spark, path, TYPED_HISTORY_SCHEMA, partition_by=["business_date"])


def write_typed(events: DataFrame, typed_table: Table, quarantine: Table) -> None:
    """Overwrite ``typed_table`` with rows that parse and ``quarantine`` with the rest, as is."""
    typed_events = add_typed_columns(events)
    is_parseable = col("bad_fields") == ""
    run_concurrently(
        typed_table.spark,
        lambda: typed_table.replace(typed_events.filter(is_parseable)),
        lambda: quarantine.replace(typed_events.filter(~is_parseable)),
    )


def _copy_event_archive(spark: SparkSession, data_dir: str) -> Table:
    table = Table(spark, new_work_folder(spark, "event-history"), EVENT_HISTORY_SCHEMA)
    table.append(read_table(spark, data_dir, "event_archive"))
    return table


def event_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the event archive; return the deduplicated rows and their copy counts."""
    deduplicated = compact(_copy_event_archive(spark, data_dir))
    return history.summarise_events(deduplicated, "copies", "last_processedtime")


def event_history_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge store uploads into a copy of the event archive; return the merged table."""
    events = _copy_event_archive(spark, data_dir)
    quarantine = Table(
        spark, new_work_folder(spark, "file-quarantine"), FILE_QUARANTINE_SCHEMA
    )
    files = read_table(spark, data_dir, "order_files")
    merge_corrections(events, files, quarantine, times.REPLAY_CLOCK)
    quantities = array_join("line_items.quantity", "|").alias("line_quantities")
    return history.summarise_events(events.read(), quantities)


def event_history_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the event archive into a typed table and a quarantine; return the rows of both."""
    typed_table = typed_history(spark, new_work_folder(spark, "typed-history"))
    quarantine = Table(
        spark, new_work_folder(spark, "event-quarantine"), EVENT_HISTORY_SCHEMA
    )
    write_typed(read_table(spark, data_dir, "event_archive"), typed_table, quarantine)
    output_columns = [
        "barcode",
        "retailstoreid",
        "processedtime",
        *_TYPED_FIELDS,
        "line_amount",
    ]
    return (
        typed_table.read()
        .select(*output_columns, lit("").alias("bad_fields"))
        .unionByName(
            add_typed_columns(quarantine.read()).select(*output_columns, "bad_fields")
        )
        .withColumn("quarantined", col("bad_fields") != "")
    )


def daily_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return row counts, line counts and revenue by table and load day, queried via the catalog."""
    events, tiers, dead_letters = (table.listing.name for table in warehouse.tables)
    rows = warehouse.spark.sql(
        f"""SELECT 'event' AS table_name, load_day, array_size(line_items) AS lines, tender_total
        FROM {events}
        UNION ALL SELECT 'tier', load_day, 0, NULL FROM {tiers}
        UNION ALL SELECT 'dead', NULL, 0, NULL FROM {dead_letters}"""
    )
    load_day = null_to_empty(col("load_day").cast("string")).alias("load_day")
    return rows.groupBy("table_name", load_day).agg(
        count("*").alias("row_count"),
        null_to_zero(F.sum("lines")).alias("line_count"),
        total(number("tender_total")).alias("revenue"),
    )


def catalog_table_lifecycle(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Run all maintenance stages on catalog copies of the archives; return their sizes after each.

    If ``namespace`` already exists in the catalog, a new one is created with a unique suffix.
    """
    if spark.catalog.databaseExists(namespace):
        namespace = f"{namespace}_{uuid.uuid4().hex}"
    warehouse = Warehouse(spark, new_work_folder(spark, "lifecycle"), "till", namespace)
    warehouse.publish()
    restore_archives(warehouse, data_dir)
    feed = read_sales_feed(spark, data_dir)
    files = read_table(spark, data_dir, "order_files")
    stages = {
        "append": lambda: ingest_batch(feed, warehouse, REPLAY_OPTIONS, "backlog"),
        "compact": lambda: compact(warehouse.event_history),
        "correct": lambda: correct(warehouse, files, times.REPLAY_CLOCK),
        "tidy": warehouse.tidy,
    }
    sizes = []
    for stage, run_stage in [*stages.items(), ("repeat", stages["append"])]:
        run_stage()
        stage_sizes = materialize(daily_table_sizes(warehouse))
        sizes.append(stage_sizes.select(lit(stage).alias("stage"), "*"))
    return reduce(DataFrame.union, sizes)
