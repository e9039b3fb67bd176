"""Run ingest jobs, maintenance jobs and queries from the command line."""

import argparse
import pkgutil
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.catalog import all_queries
from tillworks.functions.poslog import DEFAULT_RECEIPT_INDEX
from tillworks.operators.dedup import deduplicate_hot_keys
from tillworks.operators.enrichment import constant_response, make_service_enricher
from tillworks.plans import dead_letters, erasure, ingest, maintenance, publishing
from tillworks.plans.loyalty import ResponseTable
from tillworks.schemas import LOYALTY_RESPONSE_SCHEMA, LOYALTY_UPDATE_SCHEMA
from tillworks.session import build_session
from tillworks.sources import broker, folders, topics
from tillworks.sources.storage import Location
from tillworks.sources.tables import Table
from tillworks.sources.warehouse import DEFAULT_NAMESPACE, Warehouse
from tillworks.streaming.dedup import DEFAULT_HORIZON
from tillworks.streaming.ingest import source_name, start_folder_ingest, start_ingest


def _open_warehouse(
    spark: SparkSession, args: argparse.Namespace, **table_names: str
) -> Warehouse:
    warehouse = Warehouse(
        spark, args.warehouse, args.prefix, args.namespace, **table_names
    )
    warehouse.publish()
    return warehouse


def _build_ingest_options(
    spark: SparkSession, args: argparse.Namespace
) -> ingest.IngestOptions:
    if args.service and args.responses:
        raise SystemExit("loyalty data comes from either --service or --responses")
    enricher = (
        make_service_enricher(args.service) if args.service else constant_response()
    )
    if args.responses:
        table = ResponseTable(spark, args.responses)
        if not table.exists():
            raise SystemExit(f"there is no response table at {args.responses}")
        enricher = table.lookup()
    return ingest.IngestOptions(enricher, args.receipt_index, args.clock)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a stream of messages from a topic."""
    if args.kafka:
        messages = broker.stream_kafka(
            spark, args.kafka, args.topic, args.max_batch_records
        )
        source = source_name("kafka", args.topic)
    else:
        messages = topics.stream_topic(spark, args.topic, args.max_batch_bytes)
        source = source_name("topic", Location(spark, args.topic).uri)
    warehouse = _open_warehouse(spark, args)
    options = _build_ingest_options(spark, args)
    start_ingest(
        messages, warehouse, options, args.horizon, args.every, source
    ).awaitTermination()


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest documents as they are moved into a folder."""
    warehouse = _open_warehouse(spark, args)
    options = _build_ingest_options(spark, args)
    job = start_folder_ingest(
        args.folder, warehouse, options, args.every, args.max_batch_bytes
    )
    job.awaitTermination()


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a topic's stored messages in one batch."""
    messages = deduplicate_hot_keys(topics.read_topic(spark, args.topic))
    warehouse = _open_warehouse(spark, args)
    options = _build_ingest_options(spark, args)
    if args.period:
        ingest.ingest_increment(messages, warehouse, args.period, options)
    else:
        ingest.ingest_batch(messages, warehouse, options, args.load_id)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a folder of documents."""
    ingest.ingest_folder(
        args.folder,
        _open_warehouse(spark, args),
        _build_ingest_options(spark, args),
        args.load_id,
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay all dead letters in the namespace into one feed's history with new ingest options."""
    source_table = _open_warehouse(spark, args).dead_letters
    target = _open_warehouse(spark, args, dead_letter_name=args.still_failing)
    if target.dead_letters.name == source_table.name:
        raise SystemExit(
            "--still-failing must name another table than the one being replayed"
        )
    dead_letters.replay(
        source_table.read(), target, _build_ingest_options(spark, args), args.load_id
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a folder of documents to a topic."""
    publishing.publish_folder(spark, args.folder, args.topic, args.kafka)


def republish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the dead letters to a topic."""
    dead_letters.republish(_open_warehouse(spark, args).dead_letters.read(), args.topic)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite event history to remove duplicates."""
    maintenance.compact(_open_warehouse(spark, args).event_history)


def tidy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact each table's small loads, and list retired load folders and stale journals."""
    warehouse = _open_warehouse(spark, args)
    warehouse.tidy()
    retired_folders = (
        folder for table in warehouse.all_tables for folder in table.retired_loads()
    )
    for folder in (*retired_folders, *ingest.find_stale_journals(warehouse)):
        print(folder)


def correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a folder of corrected documents into event history."""
    maintenance.correct(
        _open_warehouse(spark, args), folders.read_documents(spark, args.folder)
    )


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase removed members, and list the old folders that must still be deleted."""
    warehouse = _open_warehouse(spark, args)
    tables = erasure.MemberTables(
        Table(spark, args.snapshot, LOYALTY_RESPONSE_SCHEMA),
        Table(spark, args.updates, LOYALTY_UPDATE_SCHEMA),
        warehouse.tier_history,
        warehouse.dead_letters,
    )
    for folder in erasure.erase_removed_members(tables):
        print(folder)


def merge_responses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge loyalty updates into a response table."""
    updates = spark.read.schema(LOYALTY_UPDATE_SCHEMA).parquet(args.updates)
    ResponseTable(spark, args.responses).merge(updates)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    _show_or_write(all_queries()[args.name](spark, args.data), args.output)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on a feed's tables."""
    spark.sql(f"USE {_open_warehouse(spark, args).event_history.listing.namespace}")
    _show_or_write(spark.sql(args.statement), args.output)


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show()
    else:
        df.write.parquet(output_path)


def _shared_option(flag: str, **kwargs: object) -> argparse.ArgumentParser:
    """Build a parent parser with one option that subcommands can inherit."""
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(flag, **kwargs)
    return parent_parser


def _build_parser() -> argparse.ArgumentParser:
    table_options = [
        _shared_option(
            "--warehouse", required=True, help="folder that holds the namespaces"
        ),
        _shared_option(
            "--prefix", required=True, help="start of the feed's table names"
        ),
        _shared_option("--namespace", default=DEFAULT_NAMESPACE),
    ]
    ingest_options = [
        *table_options,
        _shared_option(
            "--responses", help="response table; default: one constant response"
        ),
        _shared_option(
            "--service",
            type=pkgutil.resolve_name,
            metavar="MODULE:FUNCTION",
            help="connects to a loyalty service and returns a function from request to response",
        ),
        _shared_option("--receipt-index", type=int, default=DEFAULT_RECEIPT_INDEX),
        _shared_option(
            "--clock", type=datetime.fromisoformat, help="load time; default: now"
        ),
    ]
    topic = _shared_option("--topic", required=True, help="folder of messages")
    kafka = _shared_option(
        "--kafka", metavar="SERVERS", help="--topic is on these brokers instead"
    )
    folder = _shared_option(
        "--folder", required=True, help="folder of *.json documents"
    )
    interval = _shared_option(
        "--every", help="trigger interval; default: stop when caught up"
    )
    horizon = _shared_option(
        "--horizon", default=DEFAULT_HORIZON, help="how long to remember ids"
    )
    batch_bytes = _shared_option(
        "--max-batch-bytes", type=int, default=topics.MAX_BATCH_BYTES
    )
    batch_records = _shared_option(
        "--max-batch-records", type=int, default=broker.MAX_BATCH_RECORDS
    )
    snapshot = _shared_option(
        "--snapshot", required=True, help="Parquet responses before the updates"
    )
    load_id = _shared_option(
        "--load-id", help="name under which the load is stored only once"
    )
    period = _shared_option(
        "--period", help="label of a scheduled run that skips ids of earlier ones"
    )
    still_failing = _shared_option(
        "--still-failing", required=True, help="table for letters that fail again"
    )
    updates = _shared_option(
        "--updates", required=True, help="Parquet updates, or a starting snapshot"
    )
    responses = _shared_option(
        "--responses", required=True, help="the table to merge into"
    )
    data = _shared_option("--data", required=True, help="folder of the input tables")
    output = _shared_option(
        "--output", help="new Parquet folder; default: show the first rows"
    )
    options_by_command = {
        stream: [
            topic,
            kafka,
            *ingest_options,
            interval,
            horizon,
            batch_bytes,
            batch_records,
        ],
        watch: [folder, *ingest_options, interval, batch_bytes],
        load: [topic, *ingest_options, load_id, period],
        backfill: [folder, *ingest_options, load_id],
        replay: [*ingest_options, load_id, still_failing],
        publish: [folder, topic, kafka],
        republish: [*table_options, topic],
        compact: table_options,
        tidy: table_options,
        correct: [*table_options, folder],
        erase: [*table_options, snapshot, updates],
        merge_responses: [updates, responses],
        sql: [_shared_option("statement"), *table_options, output],
        query: [],
    }

    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    for handler, parents in options_by_command.items():
        name = handler.__name__.replace("_", "-")
        commands.add_parser(name, help=handler.__doc__, parents=parents).set_defaults(
            run=handler
        )
    query_parsers = commands.choices["query"].add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, query_fn in sorted(all_queries().items()):
        query_parsers.add_parser(
            name, help=query_fn.__doc__.splitlines()[0], parents=[data, output]
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(build_session(f"tillworks {args.run.__name__}"), args)
