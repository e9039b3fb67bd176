"""Main streaming job: ingest POS messages into the event, tier and dead-letter tables."""

import hashlib
from dataclasses import replace
from math import ceil

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.envelope import dedup_key
from tillworks.operators import history
from tillworks.operators.dedup import first_per_key, deduplicate_hot_keys
from tillworks.operators.enrichment import make_lookup_enricher
from tillworks.operators.parsing import is_valid
from tillworks.plans.ingest import (
    DEFAULT_OPTIONS,
    REPLAY_OPTIONS,
    SEEN_KEYS_SCHEMA,
    IngestOptions,
    ingest_increment,
    count_stored_rows,
    create_scratch_warehouse,
    write_load,
)
from tillworks.plans.loyalty import make_stub_service_enricher
from tillworks.plans.publishing import summarise_messages
from tillworks.session import new_work_folder
from tillworks.sources import broker, folders
from tillworks.sources.dataset import (
    read_feed,
    read_table,
    stream_table,
    restore_upload_folder,
)
from tillworks.sources.storage import Location
from tillworks.sources.tables import MANY_LOADS, Table, parse_batch_number
from tillworks.sources.topics import MAX_BATCH_BYTES
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.dedup import DEFAULT_HORIZON, REPLAY_HORIZON, RecentKeys
from tillworks.streaming.runtime import StreamReplay, start, start_foreach_batch

INTAKE_LOG_SCHEMA = (
    "message_id string, dedup_key string, batch_no int, outcome string, barcode string"
)


class BatchLoader:
    """Writes micro-batches from one ``source`` of a feed and compacts the resulting small loads.

    If provided, ``intake_log`` records the batch number and outcome of each message.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: str,
        options: IngestOptions,
        horizon: str | None,
        intake_log: Table | None = None,
    ):
        self.warehouse = warehouse
        self.options = options
        self.intake_log = intake_log
        self.checkpoint = warehouse.checkpoint(source)
        self.keys = RecentKeys(self.checkpoint, horizon)
        warehouse.create()

    def __call__(self, batch: DataFrame, load_id: str) -> None:
        # A micro-batch's partitions are fixed, so a row's position is a stable row ID.
        prededuped_df = deduplicate_hot_keys(batch, monotonically_increasing_id())
        unseen_df = self.keys.unseen(
            history.route(prededuped_df, self.options.receipt_index)
        )
        log_builders = {self.keys.table: self.keys.arriving_now}
        if self.intake_log:
            self.intake_log.merge_small_loads(MANY_LOADS)
            log_builders[self.intake_log] = lambda load_df: _build_intake_log(
                batch, load_df, parse_batch_number(load_id)
            )
        write_load(
            unseen_df,
            self.warehouse,
            self.options,
            load_id,
            monitored=True,
            logs=log_builders,
        )
        self.warehouse.tidy(MANY_LOADS)


def start_ingest(
    messages_df: DataFrame,
    warehouse: Warehouse,
    options: IngestOptions = DEFAULT_OPTIONS,
    horizon: str | None = DEFAULT_HORIZON,
    every: str | None = None,
    source: str = "messages",
) -> StreamingQuery:
    """Ingest a message stream into a warehouse, exactly once across restarts and failures.

    Each ``source`` of a feed has its own checkpoint, so several can run concurrently. Per-batch
    loads, rejections and enrichment failures can be queried from the warehouse while the job runs.
    """
    loader = BatchLoader(warehouse, source, options, horizon)
    return start_foreach_batch(messages_df, loader, loader.checkpoint, every)


def source_name(kind: str, address: str) -> str:
    """Derive a deterministic source name for ``start_ingest`` from its kind and address."""
    return f"{kind}-{hashlib.sha256(address.encode()).hexdigest()[:12]}"


def start_folder_ingest(
    folder: str,
    warehouse: Warehouse,
    options: IngestOptions = DEFAULT_OPTIONS,
    every: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Ingest each document file moved into a folder exactly once.

    A separate scan at startup and on every trigger picks up files whose names Spark ignores.
    """
    spark, location = warehouse.spark, Location(warehouse.spark, folder)
    source = source_name("folder", location.uri)
    loader = BatchLoader(warehouse, source, options, DEFAULT_HORIZON)
    seen_keys_table = Table(spark, (loader.checkpoint / source).path, SEEN_KEYS_SCHEMA)
    last_snapshot = None

    def ingest_ignored_files() -> None:
        nonlocal last_snapshot
        snapshot = location.census(folders.SPARK_IGNORED_GLOB)
        if snapshot == last_snapshot:
            return
        seen_files_df = seen_keys_table.read().select(
            regexp_replace("dedup_key", "^msg:", "").alias("file_name")
        )
        new_files_df = folders.read_ignored_documents(spark, folder, seen_files_df)
        if new_files_df is not None and not new_files_df.isEmpty():
            messages_df = folders.files_to_messages(new_files_df)
            ingest_increment(
                messages_df,
                warehouse,
                "overlooked",
                options,
                seen_keys_table,
                monitored=True,
            )
            seen_keys_table.merge_small_loads(MANY_LOADS)
            warehouse.tidy(MANY_LOADS)
        last_snapshot = snapshot

    def write_batch(batch: DataFrame, load_id: str) -> None:
        if not batch.isEmpty():
            loader(batch, load_id)
        ingest_ignored_files()

    ingest_ignored_files()
    messages_df = folders.files_to_messages(
        folders.stream_documents(spark, folder, max_batch_bytes)
    )
    # Add a rate source with all rows filtered out, so triggers fire even without new files.
    rate_df = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    heartbeat_df = rate_df.filter(col("value") < 0).select(
        col("timestamp").alias("publish_time")
    )
    messages_df = messages_df.unionByName(heartbeat_df, allowMissingColumns=True)
    return start_foreach_batch(messages_df, write_batch, loader.checkpoint, every)


def _build_intake_log(batch: DataFrame, load_df: DataFrame, batch_no: int) -> DataFrame:
    outcome = when(is_valid(), "loaded").otherwise("rejected").alias("outcome")
    barcode = when(is_valid(), col("barcode")).alias("barcode")
    outcomes_df = load_df.select("message_id", outcome, barcode)
    received_df = batch.select("message_id", dedup_key().alias("dedup_key")).distinct()
    log_df = received_df.join(outcomes_df.hint("merge"), "message_id", "left").fillna(
        {"outcome": "duplicate"}
    )
    return log_df.withColumn("batch_no", lit(batch_no))


def _ingest_feed(
    spark: SparkSession, data_dir: str, options: IngestOptions = REPLAY_OPTIONS
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, "stream-ingest")
    feed_df = read_feed(spark, data_dir, streaming=True)
    start_ingest(feed_df, warehouse, options, REPLAY_HORIZON).awaitTermination()
    return warehouse


def _ingest_with_service(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, "service-ingest")
    enricher = make_stub_service_enricher(
        read_table(spark, data_dir, "loyalty_responses")
    )
    options = replace(REPLAY_OPTIONS, enrich=enricher)
    feed_df = read_feed(spark, data_dir)
    publish_seconds = unix_seconds("publish_time")
    replay = StreamReplay(
        feed_df,
        (publish_seconds > feed_df.select(avg(publish_seconds)).scalar()).cast("int"),
    )
    replay.feed_to(
        lambda stream_df: start_ingest(stream_df, warehouse, options, REPLAY_HORIZON)
    )
    return warehouse


def _count_rows_by_table_kind(warehouse: Warehouse) -> DataFrame:
    table_names = [table.name for table in warehouse.tables]
    return count_stored_rows(warehouse).replace(
        table_names, ["event", "tier", "dead"], "table_name"
    )


def _await_expected_failure(query: StreamingQuery, expected_message: str) -> bool:
    """Await a query; return whether it failed with ``expected_message``. Re-raise other errors."""
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if expected_message not in str(exc):
            raise
        return True
    return False


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into empty tables; return event history, one row per sale line."""
    return history.explode_event_lines(
        _ingest_feed(spark, data_dir).event_history.read()
    )


def stream_ingest_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into empty tables; return row counts for all three tables."""
    return count_stored_rows(_ingest_feed(spark, data_dir))


def stream_ingest_member_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, enriched by a per-member loyalty lookup; return the tier history."""
    enricher = make_lookup_enricher(read_table(spark, data_dir, "loyalty_responses"))
    options = replace(REPLAY_OPTIONS, enrich=enricher)
    return _ingest_feed(spark, data_dir, options).tier_history.read()


def stream_ingest_loyalty_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed with a partly failing loyalty stub; return row and failed-call counts."""
    warehouse = _ingest_with_service(spark, data_dir)
    failure_counts_df = (
        warehouse.failed_calls.read().groupBy(lit("failed_call"), "barcode").count()
    )
    return _count_rows_by_table_kind(warehouse).union(failure_counts_df)


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed with a partly failing loyalty stub; return ingest metrics per store."""
    metrics_df = _ingest_with_service(spark, data_dir).metrics.read()
    return metrics_df.groupBy("store_key", "metric").agg(F.sum("total").alias("total"))


def stream_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream documents from the stores' upload folder; return the event history."""
    warehouse = create_scratch_warehouse(spark, "folder-ingest")
    upload_folder = restore_upload_folder(spark, data_dir)
    start_folder_ingest(upload_folder, warehouse, REPLAY_OPTIONS).awaitTermination()
    return history.summarise_events(warehouse.event_history.read())


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop, crash and restart the ingest to exercise recovery; return the tables' row counts.

    The crash is a simulated loyalty enrichment outage, which leaves a batch written to event
    history but not to tier history.
    """
    warehouse = create_scratch_warehouse(spark, "recovery-drill")
    replay = StreamReplay(read_feed(spark, data_dir), "message_id", instalments=3)
    outage_message = "loyalty data is unavailable for the recovery drill"

    def simulate_outage(_: DataFrame) -> DataFrame:
        raise ConnectionError(outage_message)

    def start_query(options: IngestOptions = REPLAY_OPTIONS) -> StreamingQuery:
        return start_ingest(replay.stream, warehouse, options, REPLAY_HORIZON)

    replay.deliver()
    start_query().awaitTermination()
    has_rows = replay.deliver()
    if (
        not _await_expected_failure(
            start_query(replace(REPLAY_OPTIONS, enrich=simulate_outage)), outage_message
        )
        and has_rows
    ):
        raise RuntimeError("the planned failure of the recovery drill did not happen")
    replay.deliver()
    for _ in range(2):
        start_query().awaitTermination()
    return _count_rows_by_table_kind(warehouse)


def stream_broker_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the broker backlog a quarter per batch, with one restart; return the intake log."""
    records_df = read_table(spark, data_dir, "broker_records")
    batch_size = max(ceil(records_df.count() / 4), 1)
    backlog_df = broker.stream_backlog(
        records_df, new_work_folder(spark, "backlog"), batch_size
    )
    warehouse = Warehouse(spark, new_work_folder(spark, "catch-up"), "kiosk")
    intake_log = warehouse.table("kiosk_intake_log", INTAKE_LOG_SCHEMA)
    loader = BatchLoader(
        warehouse, "broker", REPLAY_OPTIONS, REPLAY_HORIZON, intake_log
    )
    stop_message = "the catch-up stops after its first batch, as planned"

    def write_first_batch_only(batch: DataFrame, load_id: str) -> None:
        if parse_batch_number(load_id) > 1:
            raise InterruptedError(stop_message)
        loader(batch, load_id)

    _await_expected_failure(
        start_foreach_batch(
            backlog_df, write_first_batch_only, loader.checkpoint, every=None
        ),
        stop_message,
    )
    start_foreach_batch(
        backlog_df, loader, loader.checkpoint, every=None
    ).awaitTermination()
    first_seen_df = first_per_key(intake_log.read(), ["message_id"], ["batch_no"])
    return first_seen_df.select(
        *broker.parse_record_position(), "dedup_key", "batch_no", "outcome", "barcode"
    )


def message_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every message delivered by the stream, including duplicates, and return the log."""
    folder = Location(spark, new_work_folder(spark, "delivery-log"))
    deliveries_df = summarise_messages(stream_table(spark, data_dir, "pos_messages"))
    log_path = (folder / "log").path
    writer = deliveries_df.writeStream.format("parquet").option("path", log_path)
    start(writer, folder / "checkpoint", every=None).awaitTermination()
    return spark.read.schema(deliveries_df.schema).parquet(log_path)
