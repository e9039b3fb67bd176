"""Batch ingest: deduplicate, validate, enrich with loyalty data and append to the warehouse."""

import uuid
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import UTC, datetime, time, timedelta
from functools import partial, reduce
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    count,
    lit,
    spark_partition_id,
    substring_index,
)

from tillworks.functions import envelope, poslog, times
from tillworks.operators import history
from tillworks.operators.dedup import deduplicate_by_key
from tillworks.operators.enrichment import Enricher, constant_response
from tillworks.operators.parsing import is_valid
from tillworks.schemas import TIER_FIELDS
from tillworks.session import run_concurrently, estimate_task_count, new_work_folder
from tillworks.sources import broker, folders
from tillworks.sources.dataset import read_sales_feed, read_table, restore_upload_folder
from tillworks.sources.storage import is_finished, journal, list_journal_names
from tillworks.sources.tables import Table, validate_name
from tillworks.sources.warehouse import Warehouse

SEEN_KEYS_SCHEMA = "dedup_key string"
_INCREMENT_PREFIX = "increment-"


@dataclass(frozen=True)
class IngestOptions:
    """Options shared by batch and streaming ingest.

    Attributes:
        enrich: The enricher that supplies loyalty data.
        receipt_index: The zero-based index of the receipt to record for each sale.
        clock: The processing time to record, or None for the current time.
    """

    enrich: Enricher = field(default_factory=constant_response)
    receipt_index: int = poslog.DEFAULT_RECEIPT_INDEX
    clock: datetime | None = None


DEFAULT_OPTIONS = IngestOptions()
REPLAY_OPTIONS = IngestOptions(clock=times.REPLAY_CLOCK)


def write_load(
    routed: DataFrame,
    warehouse: Warehouse,
    options: IngestOptions,
    load_id: str | None = None,
    dead_letter_rows: Callable[[DataFrame], DataFrame] = history.dead_letter_rows,
    monitored: bool = False,
    logs: Mapping[Table, Callable[[DataFrame], DataFrame]] = MappingProxyType({}),
) -> None:
    """Append routed messages to the history and dead-letter tables, exactly once per ``load_id``.

    Messages are parsed and timestamped once, then staged in a journal that all writes read from.
    A retry reuses that journal for the tables missing the load and computes nothing for those that
    already have it. If ``monitored`` is set, rejections and metrics are also written. The tables in
    ``logs`` are written from the journal last, after all other writes have succeeded.
    """
    load_id = validate_name(load_id or uuid.uuid4().hex)
    prefixed_id = f"{warehouse.prefix}.{load_id}"
    transforms = {warehouse.event_history: history.event_rows}
    loyalty_tables = [warehouse.tier_history]
    if monitored:
        transforms[warehouse.rejections] = lambda load: load.filter(~is_valid())
        loyalty_tables.append(warehouse.metrics)

    def is_committed(*tables: Table) -> bool:
        return all(table.has_load(load_id) for table in tables)

    def write_tables(load: DataFrame) -> None:
        writes = [
            partial(table.append, fn(load), load_id) for table, fn in transforms.items()
        ]
        writes += [
            partial(warehouse.dead_letters.append, dead_letter_rows(load), prefixed_id)
        ]
        if not is_committed(*loyalty_tables):
            writes += [
                partial(
                    _write_loyalty, load, warehouse, options.enrich, load_id, monitored
                )
            ]
        run_concurrently(warehouse.spark, *writes)
        for table, fn in logs.items():
            table.append(fn(load), load_id)

    is_complete = is_committed(
        *transforms, *loyalty_tables, *logs
    ) and warehouse.dead_letters.has_load(prefixed_id)
    if not is_complete or load_id in list_journal_names(warehouse.journals, load_id):
        timestamped = routed.withColumn(
            "processedtime", times.processing_time(options.clock)
        )
        with journal(timestamped, warehouse.journals, load_id) as load:
            write_tables(load)


def _write_loyalty(
    load: DataFrame,
    warehouse: Warehouse,
    enrich: Enricher,
    load_id: str,
    monitored: bool,
) -> None:
    enriched = history.answered_sales(load, enrich)
    with ExitStack() as stack:
        if "service_error" in enriched.columns:
            # Journal the responses so the service is called once per sale across all output tables.
            response_journal = journal(
                enriched, warehouse.journals, f"answers-{load_id}"
            )
            enriched = stack.enter_context(response_journal)
            warehouse.failed_calls.append(
                enriched.dropna(subset="service_error"), load_id
            )
        outputs = {warehouse.tier_history: history.tier_rows(enriched)}
        if monitored:
            outputs[warehouse.metrics] = history.build_metric_rows(load, enriched)
        writes = (partial(table.append, df, load_id) for table, df in outputs.items())
        run_concurrently(warehouse.spark, *writes)


def find_stale_journals(warehouse: Warehouse) -> list[str]:
    """Return the paths of journals left by failed runs whose loads have since been completed."""
    return [
        (warehouse.journals / name).path
        for name in warehouse.journals.names()
        if is_finished(warehouse.journals / name)
    ]


def ingest_batch(
    messages: DataFrame,
    warehouse: Warehouse,
    options: IngestOptions = DEFAULT_OPTIONS,
    load_id: str | None = None,
) -> None:
    """Ingest a batch, keeping the first message per dedup key without checking existing rows.

    Pass a ``load_id`` to make the call idempotent.
    """
    routed = history.route(messages, options.receipt_index)
    write_load(deduplicate_by_key(routed), warehouse, options, load_id)


def ingest_increment(
    messages: DataFrame,
    warehouse: Warehouse,
    period: str,
    options: IngestOptions = DEFAULT_OPTIONS,
    seen_keys: Table | None = None,
    monitored: bool = False,
) -> None:
    """Ingest messages with dedup keys not seen in earlier increments, labelled with ``period``.

    Rerunning a period adds only newly arrived messages. Any partially failed increment is
    completed first, regardless of its period. Increments that share a ``seen_keys`` table (the
    default within a feed) must not run concurrently.
    """
    seen_keys = seen_keys or warehouse.table(
        f"{warehouse.prefix}_seen_keys", SEEN_KEYS_SCHEMA
    )
    logs = {seen_keys: lambda load: load}
    load_prefix = f"{_INCREMENT_PREFIX}{seen_keys.name}-"
    routed = deduplicate_by_key(history.route(messages, options.receipt_index))
    for load_id in list_journal_names(warehouse.journals, load_prefix):
        write_load(routed, warehouse, options, load_id, monitored=monitored, logs=logs)
    new_messages = routed.join(seen_keys.read(), "dedup_key", "left_anti")
    load_id = f"{load_prefix}{uuid.uuid4().hex}_{period}"
    write_load(
        new_messages, warehouse, options, load_id, monitored=monitored, logs=logs
    )


def ingest_folder(
    folder: str,
    warehouse: Warehouse,
    options: IngestOptions = DEFAULT_OPTIONS,
    load_id: str | None = None,
) -> None:
    """Ingest each document in a folder. File names are unique, so no dedup shuffle is needed."""
    messages = folders.files_to_messages(
        folders.read_documents(warehouse.spark, folder)
    )
    write_load(
        history.route(messages, options.receipt_index), warehouse, options, load_id
    )


def count_stored_rows(*warehouses: Warehouse) -> DataFrame:
    """Count stored sales, tier rows and dead letters by table and row key, for comparing runs."""
    keys_by_path = {}
    for warehouse in warehouses:
        keys = (
            col("barcode"),
            concat_ws("|", *TIER_FIELDS),
            envelope.sha256("payloadbytes"),
        )
        for table, key in zip(warehouse.tables, keys, strict=True):
            keys_by_path[table.folder.path] = table.read().select(
                lit(table.name).alias("table_name"), key.alias("row_key")
            )
    row_keys = reduce(DataFrame.unionByName, keys_by_path.values())
    return row_keys.groupBy("table_name", "row_key").agg(count("*").alias("row_count"))


def create_scratch_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """Create an empty warehouse for the till feed in a new work folder."""
    return Warehouse(spark, new_work_folder(spark, label), "till")


def restore_archives(warehouse: Warehouse, data_dir: str) -> None:
    """Append the event, tier and dead-letter archives in ``data_dir`` to their warehouse tables."""
    spark = warehouse.spark
    archives = ("event_archive", "tier_archive", "deadletter_archive")

    def restore(table: Table, name: str) -> None:
        df = read_table(spark, data_dir, name)
        if table.day_of:
            # Archives span months; without repartitioning, each task could write a file per day.
            df = df.repartitionByRange(
                estimate_task_count(df), table.day_of, spark_partition_id()
            )
        table.append(df)

    run_concurrently(
        spark, *(partial(restore, *pair) for pair in zip(warehouse.tables, archives))
    )


def batch_ingest_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the till feed to copies of the three archives and return the updated event history."""
    warehouse = create_scratch_warehouse(spark, "batch-ingest")
    restore_archives(warehouse, data_dir)
    ingest_batch(read_sales_feed(spark, data_dir), warehouse, REPLAY_OPTIONS)
    prices = array_join("line_items.regular_sales_unit_price", "|").alias("line_prices")
    return history.summarise_events(warehouse.event_history.read(), prices)


def folder_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill empty tables from a folder of store uploads and return the event history."""
    warehouse = create_scratch_warehouse(spark, "folder-backfill")
    ingest_folder(restore_upload_folder(spark, data_dir), warehouse, REPLAY_OPTIONS)
    return history.summarise_events(warehouse.event_history.read())


def two_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest till and kiosk feeds into one namespace and count rows per key in its five tables."""
    root = new_work_folder(spark, "two-feeds")
    till = Warehouse(spark, root, "till")
    kiosk = Warehouse(spark, root, "kiosk")
    kiosk_feed = broker.records_to_messages(
        read_table(spark, data_dir, "broker_records")
    )
    run_concurrently(
        spark,
        lambda: ingest_batch(read_sales_feed(spark, data_dir), till, REPLAY_OPTIONS),
        lambda: ingest_batch(kiosk_feed, kiosk, REPLAY_OPTIONS),
    )
    return count_stored_rows(till, kiosk)


def incremental_weekly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed week by week, rerun the latest week, and reconcile weekly delivery counts."""
    feed = read_table(spark, data_dir, "pos_messages")
    week = times.week_start(times.utc_date("publish_time"))
    deliveries = feed.groupBy(week.alias("week_start")).agg(
        count("*").alias("deliveries")
    )
    week_starts = sorted(row.week_start for row in deliveries.collect())
    warehouse = create_scratch_warehouse(spark, "weekly-ingest")
    for week_start in week_starts + week_starts[-1:]:
        # Filter on the raw column so Parquet predicate pushdown can skip the other weeks.
        start_time = datetime.combine(week_start, time(), UTC)
        publish_time = col("publish_time")
        in_week = (publish_time >= start_time) & (
            publish_time < start_time + timedelta(weeks=1)
        )
        weekly_messages = read_sales_feed(spark, data_dir, in_week)
        ingest_increment(weekly_messages, warehouse, str(week_start), REPLAY_OPTIONS)

    def read_counts(table: Table, **count_cols: Column) -> DataFrame:
        period = substring_index("load", "_", -1).cast("date").alias("week_start")
        return (
            table.read_with_load().withColumns(count_cols).select(period, *count_cols)
        )

    one = lit(1)
    counts_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [
            deliveries,
            read_counts(
                warehouse.event_history,
                event_rows=one,
                sale_lines=array_size("line_items"),
            ),
            read_counts(warehouse.tier_history, tier_rows=one),
            read_counts(warehouse.dead_letters, dead_letters=one),
        ],
    ).fillna(0)
    duplicates = col("deliveries") - col("event_rows") - col("dead_letters")
    metrics = (
        "deliveries",
        "duplicates",
        "event_rows",
        "tier_rows",
        "dead_letters",
        "sale_lines",
    )
    return (
        counts_df.withColumn("duplicates", duplicates)
        .groupBy("week_start")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
