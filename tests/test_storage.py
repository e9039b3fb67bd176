"""Tests for tables, topics, folders and brokers. All malformed data is synthetic."""

import uuid
from datetime import date
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tests.samples import at, event, make_df, make_message, naive_timestamp
from tests.support import collect_sorted_rows
from tillworks import schemas
from tillworks.session import run_concurrently, get_shared_folder, new_work_folder
from tillworks.sources import broker, folders, topics
from tillworks.sources.storage import Location, is_finished, journal
from tillworks.sources.tables import KeyedTable, Table, stream_load_id
from tillworks.sources.warehouse import Warehouse


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "a table", "id long")


def ids(table):
    return [row[0] for row in collect_sorted_rows(table.read())]


def test_append_is_idempotent_per_load_id(spark, table):
    table.append(spark.range(2), "first")
    table.append(spark.range(5), "first")
    table.append(spark.range(1))
    table.append(spark.range(1))
    assert ids(table) == [0, 0, 0, 1]
    assert table.folder.names("_*") == []


def test_table_includes_plain_parquet_files(spark, table):
    spark.range(2).write.parquet(table.folder.path)
    table.append(spark.range(2, 3))
    assert ids(table) == [0, 1, 2]
    assert {row.load for row in table.read_with_load().collect()} <= set(table.loads())
    table.rewrite(lambda df: df.filter("id > 0"))
    assert ids(table) == [1, 2]


def test_failed_rewrite_preserves_existing_rows(spark, table):
    table.append(spark.range(50))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.rewrite(lambda df: df.filter(assert_true(col("id") < 49).isNull()))
    assert ids(table) == list(range(50))


def test_rewrite_preserves_concurrent_appends_and_retired_files(spark, table):
    first_load = table.append(spark.range(2), "first")

    def transform_with_concurrent_append(df):
        table.append(spark.range(7, 8))
        return df.withColumn("id", col("id") + 100)

    table.rewrite(transform_with_concurrent_append)
    table.append(spark.range(2), "first")
    assert ids(table) == [7, 100, 101]
    (retired_path,) = table.retired_loads()
    assert (
        retired_path.endswith(first_load)
        and spark.read.parquet(retired_path).count() == 2
    )


def test_append_stays_idempotent_after_compaction(spark, table):
    for load_id in "abc":
        table.append(spark.range(1), load_id)
    table.merge_small_loads(at_least=2)
    table.append(spark.range(9).filter(assert_true(col("id") < 0).isNull()), "a")
    assert ids(table) == [0, 0, 0] and table.retired_loads() == []


def test_compaction_keeps_commit_marker_only_for_latest_micro_batch(spark, table):
    load_ids = [
        stream_load_id(str(uuid.UUID(int=7)), batch_id) for batch_id in range(3)
    ]
    for load_id in load_ids:
        table.append(spark.range(1), load_id)
    table.merge_small_loads(at_least=2)
    assert list(map(table.has_load, load_ids)) == [False, False, True]


@pytest.mark.usefixtures("own_catalog")
def test_publish_migrates_unpartitioned_rows(spark, tmp_path):
    events = Warehouse(spark, tmp_path, "shop", "adopted").event_history
    for folder in (events.folder, events.folder / "load=flat"):
        make_df(spark, [event()], schemas.EVENT_HISTORY_SCHEMA).write.parquet(
            folder.path
        )
    events.publish()
    assert (
        collect_sorted_rows(spark.table(events.listing.name), "load_day")
        == [(date(2024, 3, 4),)] * 2
    )


def test_compaction_does_not_delete_loads_from_other_runs(spark, table):
    for name in "abc":
        spark.range(1).write.parquet(f"{table.folder.path}/load={name}")
    table.merge_small_loads(at_least=2)
    assert (
        spark.read.parquet(*table.retired_loads(), recursiveFileLookup=True).count()
        == 3
    )


def test_compaction_is_skipped_while_rewrite_is_in_progress(spark, table):
    for _ in range(3):
        table.append(spark.range(1))
    with (table.folder / "load=_rewrite-000000001").draft() as staging_folder:
        staging_folder.make_folder()
        table.merge_small_loads(at_least=2)
        assert len(table.loads()) == 3


def test_concurrent_compactions_commit_only_once(spark, table):
    for i in range(6):
        table.append(spark.range(i, i + 1))

    def run_competing_compaction(df):
        table.merge_small_loads(at_least=2)
        return df

    table.merge_small_loads(2, run_competing_compaction)
    assert ids(table) == list(range(6)) and len(table.loads()) == 1


@pytest.mark.usefixtures("own_catalog")
def test_external_readers_see_only_live_rows_and_prune_partitions(spark, tmp_path):
    root = tmp_path / "it's a lake"
    Warehouse(spark, root, "shop-1", "listed").publish()
    events = Warehouse(spark, root, "shop-1", "listed").event_history
    events_df = make_df(
        spark,
        [event("monday"), event("tuesday", loaded=86_400)],
        schemas.EVENT_HISTORY_SCHEMA,
    )
    steps = [
        (lambda: events.append(events_df, "first"), 2),
        (lambda: events.append(events_df), 4),
        (lambda: events.rewrite(lambda df: df.distinct()), 2),
        (lambda: events.append(events_df, "first"), 2),
        (lambda: [events.append(events_df) for _ in range(2)], 6),
        (lambda: events.merge_small_loads(at_least=2), 6),
    ]
    for step, expected_count in steps:
        step()
        catalog_df = spark.table("listed.shop_1_loyalty_event_history")
        assert (
            catalog_df.count()
            == spark.read.parquet(events.folder.path).count()
            == expected_count
        )
    (monday_partition,) = root.glob("listed/*event_history/load=*/load_day=2024-03-04")
    for pruned_file in monday_partition.glob("*.parquet"):
        pruned_file.write_bytes(b"not parquet")
    assert (
        collect_sorted_rows(catalog_df.filter("load_day = '2024-03-05'"), "barcode")
        == [("tuesday",)] * 3
    )
    with pytest.raises(ValueError, match="another table"):
        Warehouse(spark, tmp_path / "elsewhere", "shop-1", "listed").publish()


def test_rewrite_fails_if_concurrent_rewrite_commits_first(spark, table):
    def run_competing_rewrite(_):
        table.replace(spark.range(1))
        return spark.range(5)

    with pytest.raises(RuntimeError, match="finished first"):
        table.rewrite(run_competing_rewrite)
    assert ids(table) == [0]


def test_rewrite_rejects_stale_loads(spark, table):
    stale_loads = [table.append(spark.range(2))]
    table.rewrite(lambda df: df)
    with pytest.raises(RuntimeError, match="finished first"):
        table.rewrite(lambda df: df, stale_loads)
    assert ids(table) == [0, 1]


def test_load_ids_do_not_collide_with_internal_names(spark, table):
    table.create()
    table.rewrite(lambda df: df)
    for load_id in ("empty", "rewrite-000000001"):
        table.append(spark.range(1), load_id)
    assert ids(table) == [0, 0]


def test_compaction_merges_small_loads_and_skips_large_load(spark, table):
    large_load = table.append(spark.range(5, 20_000))
    for i in range(5):
        table.append(spark.range(i, i + 1))
        table.merge_small_loads(at_least=5)
    assert ids(table) == list(range(20_000))
    assert len(table.loads()) == 3 and large_load in table.loads()


def test_filtered_read_prunes_partitions(spark, tmp_path):
    table = Table(spark, tmp_path / "days", "id long, day date", ["day"])
    df = spark.createDataFrame(
        [(1, date(2024, 1, 1)), (2, date(2024, 1, 2))], table.schema
    )
    table.create()
    table.append(df)
    table.append(df)
    for pruned_file in tmp_path.glob("days/*/day=2024-01-01/*.parquet"):
        pruned_file.write_bytes(b"not parquet")
    assert collect_sorted_rows(table.read().filter("day = '2024-01-02'"), "id") == [
        (2,),
        (2,),
    ]


@pytest.mark.parametrize("compact_after", [1, 64])
def test_keyed_table_upsert_inserts_updates_and_deletes(spark, tmp_path, compact_after):
    table = KeyedTable(
        spark, tmp_path / "keyed", "key string, n int", ["key"], compact_after
    )
    assert collect_sorted_rows(table.read()) == []
    changes = [
        [("a", 1, False), ("b", 1, False)],
        [("a", 2, False), ("b", 0, True)],
        [],
    ]
    for version in (0, 1, 2, 0):
        df = spark.createDataFrame(
            changes[version], "key string, n int, withdrawn boolean"
        )
        table.upsert(df, version)
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_retry_reuses_journal_from_first_attempt(spark, tmp_path):
    folder = Location(spark, tmp_path / "journals")
    with journal(spark.range(1), folder, "load"):
        assert len(folder.names()) == 1
    assert folder.names() == []
    for row_count in (2, 3):
        with pytest.raises(ConnectionError), journal(
            spark.range(row_count), folder, "load"
        ):
            raise ConnectionError
    with journal(spark.range(9), folder, "load") as journal_df:
        assert journal_df.count() == 2
    assert folder.names() == []


def test_journal_from_another_run_is_reused_and_marked_finished_but_not_deleted(
    spark, tmp_path
):
    previous_journal = Location(spark, tmp_path / "load@earlier")
    spark.range(2).write.parquet(previous_journal.path)
    with journal(spark.range(9), Location(spark, tmp_path), "load") as journal_df:
        assert journal_df.count() == 2 and not is_finished(previous_journal)
    assert is_finished(previous_journal)


def test_new_tables_expose_schema_to_external_readers(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, "shop")
    warehouse.create()
    expected_schemas = {
        "shop_loyalty_event_history": schemas.EVENT_HISTORY_SCHEMA,
        "shop_loyalty_tier_history": schemas.TIER_HISTORY_SCHEMA,
        "deadletter_table": schemas.DEAD_LETTER_SCHEMA,
    }
    for name, schema in expected_schemas.items():
        df = spark.read.parquet(f"{tmp_path}/demos/{name}")
        assert df.drop("load", "load_day").schema == schema


@pytest.mark.parametrize("name", ["", "../up", "_hidden", "a/b", "a*"])
def test_warehouse_rejects_unsafe_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        Warehouse(spark, tmp_path, name)


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first = new_work_folder(spark, "job")
    second = new_work_folder(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_publish_creates_topic_then_appends(spark, tmp_path):
    topic = str(tmp_path / "topic")
    topics.publish(make_df(spark, []), topic)
    assert topics.read_topic(spark, topic).count() == 0
    for _ in range(2):
        topics.publish(make_df(spark, [make_message("m", b"\xff", id="1")]), topic)
    actual = topics.read_topic(spark, topic).collect()
    assert actual == [("m", naive_timestamp(0), "0042", {"id": "1"}, b"\xff")] * 2


def test_topic_supports_concurrent_publishers(spark, tmp_path):
    topic = str(tmp_path / "topic")
    messages_df = make_df(spark, [make_message("m")])
    run_concurrently(spark, *[lambda: topics.publish(messages_df, topic)] * 12)
    assert topics.read_topic(spark, topic).count() == 12


def test_read_documents_skips_other_files_and_preserves_bytes(spark, tmp_path):
    included = [
        "a.json",
        "b (1).json",
        "_c.json",
        "d[1]%20+é.json",
        "e=1.json",
        "10:30.json",
    ]
    ignored = [".hidden.json", "f.JSON", "g.json.tmp", "h.json.gz", "_i.txt", "j:k.txt"]
    rows = [(name, at(0), b"\xff{\r\n" + name.encode()) for name in included + ignored]
    rows += [("empty.json", at(0), b""), ("_empty.json", at(0), b"")]
    folder = str(tmp_path / "store uploads")
    folders.write_files(make_df(spark, rows, schemas.UPLOADED_FILE_SCHEMA), folder)
    (tmp_path / "store uploads" / "_folder.json").mkdir()
    actual = collect_sorted_rows(
        folders.read_documents(spark, folder), "file_name", "file_bytes"
    )
    assert actual == sorted(
        (name, content) for name, _, content in rows if name in included
    )


def test_write_files_rejects_existing_folder_and_path_traversal(spark, tmp_path):
    traversal_df = make_df(
        spark, [("../outside.json", at(0), b"{}")], schemas.UPLOADED_FILE_SCHEMA
    )
    with pytest.raises(FileExistsError):
        folders.write_files(traversal_df, str(tmp_path))
    with pytest.raises(Exception, match="not a plain file name"):
        folders.write_files(traversal_df, str(tmp_path / "new"))
    assert list(tmp_path.iterdir()) == []


def test_broker_headers_become_attributes(spark):
    headers = [
        ("id", b"1"),
        ("id", b"\xff"),
        ("gone", b"x"),
        ("gone", None),
        (None, b"y"),
    ]
    records = [
        ("t", 0, 5 * 10**9, at(0), "s", headers, None),
        ("t", 1, 2, at(0), None, None, b"x"),
    ]
    actual = broker.records_to_messages(
        make_df(spark, records, schemas.BROKER_RECORD_SCHEMA)
    ).collect()
    assert actual == [
        ("t/0/5000000000", naive_timestamp(0), "s", {"id": "�"}, b""),
        ("t/1/2", naive_timestamp(0), None, {}, b"x"),
    ]


def test_messages_round_trip_through_kafka_rows(spark):
    produced_df = broker.to_kafka_rows(
        make_df(spark, [make_message("m", b"\xff", id="1", member="é")])
    )
    metadata = {"topic": "t", "partition": 3, "offset": 8, "timestamp": at(5)}
    consumed_df = produced_df.withColumns(
        {name: lit(value) for name, value in metadata.items()}
    )
    assert broker.from_kafka_rows(consumed_df).collect() == [
        ("t/3/8", naive_timestamp(5), "0042", {"id": "1", "member": "é"}, b"\xff")
    ]


def test_kafka_options_always_limit_offsets_per_trigger():
    assert (
        broker.kafka_options("broker.test", "sales", 500)["maxOffsetsPerTrigger"]
        == "500"
    )
    assert int(broker.kafka_options("broker.test", "sales")["maxOffsetsPerTrigger"]) > 0
