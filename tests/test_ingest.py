"""Tests for batch and streaming ingestion, including failures and reruns. Malformed payloads are synthetic."""

import os
import time
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import (
    RECEIPTS_PATH,
    StreamSource,
    changed,
    document,
    make_df,
    make_message,
    payload,
    response,
)
from tests.support import ROWS_PER_TASK, collect_sorted_rows, settings
from tillworks import schemas
from tillworks.functions.envelope import dedup_key
from tillworks.operators import history
from tillworks.operators.enrichment import make_lookup_enricher, make_service_enricher
from tillworks.operators.parsing import parse_messages
from tillworks.plans import dead_letters
from tillworks.plans.ingest import (
    REPLAY_OPTIONS,
    ingest_batch,
    ingest_folder,
    ingest_increment,
)
from tillworks.plans.publishing import publish_folder
from tillworks.sources import broker, topics
from tillworks.sources.dataset import read_table
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming import ingest as streaming_ingest
from tillworks.streaming.dedup import start_relay, deduplicate_map_side
from tillworks.streaming.ingest import start_folder_ingest, start_ingest

LOADED_AT = datetime(2024, 6, 1, 12, 0, 0, 123000)
YEAR = 365 * 86_400


def _failing_enrich(_):
    raise ConnectionError("no loyalty data")


FAILING_OPTIONS = replace(REPLAY_OPTIONS, enrich=_failing_enrich)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse", "till")


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamSource(spark, tmp_path / "inbox")


def get_row_counts(warehouse):
    return [table.read().count() for table in warehouse.tables]


def barcodes(warehouse):
    return [
        row[0] for row in collect_sorted_rows(warehouse.event_history.read(), "barcode")
    ]


def get_metric_totals(warehouse):
    return dict(warehouse.metrics.read().groupBy("metric").sum("total").collect())


def wait_for(condition, *queries):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        for query in queries:
            assert not query.awaitTermination(0.3)


def test_each_message_produces_two_history_rows_or_one_dead_letter(spark, warehouse):
    message_without_attributes = (*make_message("none")[:3], None, b"")
    rows = [
        make_message("sale"),
        make_message("bad", b"a\xffb", z="1", a=None),
        message_without_attributes,
    ]
    ingest_batch(make_df(spark, rows + rows), warehouse, REPLAY_OPTIONS)
    assert collect_sorted_rows(
        warehouse.event_history.read(), "barcode", "processedtime", "line_items"
    ) == [("sale", LOADED_AT, [("0", "Stock", "12.00", "9.50", "28.50", "3.00")])]
    assert collect_sorted_rows(warehouse.tier_history.read()) == [
        ("34", "7373", "Active", "Platinum", "Gold", "Order_Placed", LOADED_AT)
    ]
    assert collect_sorted_rows(warehouse.dead_letters.read()) == [
        ([], "", b""),
        ([("a", None), ("z", "1")], "a�b", b"a\xffb"),
    ]


def test_event_and_tier_history_share_load_timestamp(spark, warehouse):
    ingest_batch(make_df(spark, [make_message("sale")]), warehouse)
    event_row = warehouse.event_history.read().first()
    tier_row = warehouse.tier_history.read().first()
    assert event_row.processedtime == tier_row.loyalty_event_time


def test_empty_batch_creates_tables(spark, warehouse):
    ingest_batch(make_df(spark, []), warehouse)
    for table in warehouse.tables:
        assert (
            spark.read.parquet(table.folder.path).drop("load", "load_day").schema
            == table.schema
        )


def test_batch_ingest_is_idempotent_per_load_id(spark, warehouse):
    batch_df = make_df(spark, [make_message("sale"), make_message("bad", b"")])
    with pytest.raises(ConnectionError):
        ingest_batch(batch_df, warehouse, FAILING_OPTIONS, "monday")
    for load_id in ("monday", "monday", None):
        ingest_batch(batch_df, warehouse, load_id=load_id)
    assert get_row_counts(warehouse) == [2, 2, 2]


def test_load_ids_are_scoped_per_feed(spark, warehouse, tmp_path):
    kiosk_warehouse = Warehouse(spark, tmp_path / "warehouse", "kiosk")
    for target in (warehouse, kiosk_warehouse, kiosk_warehouse):
        ingest_batch(
            make_df(spark, [make_message("a"), make_message("bad", b"")]),
            target,
            load_id="monday",
        )
    assert get_row_counts(warehouse) == get_row_counts(kiosk_warehouse) == [1, 1, 2]


def test_incremental_ingest_skips_seen_keys_and_loads_late_messages(spark, warehouse):
    first_batch = [make_message("a", id="1"), make_message("bad", b"", id="2")]
    second_batch = [
        make_message("resend", id="1"),
        make_message("repaired", id="2"),
        make_message("b"),
    ]
    for period, rows in [
        ("w1", first_batch),
        ("w2", second_batch),
        ("w2", [*second_batch, make_message("straggler")]),
    ]:
        ingest_increment(make_df(spark, rows), warehouse, period)
    assert barcodes(warehouse) == ["a", "b", "straggler"] and get_row_counts(
        warehouse
    ) == [3, 3, 1]


def test_failed_incremental_ingest_is_completed_by_next_run(spark, warehouse):
    with pytest.raises(ConnectionError):
        ingest_increment(
            make_df(spark, [make_message("a", id="1")]),
            warehouse,
            "w1",
            FAILING_OPTIONS,
        )
    for period in ("w2", "w3"):
        ingest_increment(
            make_df(spark, [make_message("resend", id="1"), make_message("b")]),
            warehouse,
            period,
        )
    assert barcodes(warehouse) == ["a", "b"] and get_row_counts(warehouse) == [2, 2, 0]


def test_folder_ingest_loads_identical_files_and_quarantines_malformed_files(
    warehouse, tmp_path
):
    folder = tmp_path / "uploads"
    folder.mkdir()
    ingest_folder(str(folder), warehouse)
    for name, content in [
        ("a", payload(document())),
        ("b", payload(document())),
        ("c", b"{\xff"),
    ]:
        (folder / f"{name}.json").write_bytes(content)
    ingest_folder(str(folder), warehouse)
    assert get_row_counts(warehouse) == [2, 2, 1]
    assert collect_sorted_rows(warehouse.dead_letters.read()) == [([], "{�", b"{\xff")]


def test_stream_ingests_folder_published_to_topic(spark, warehouse, tmp_path):
    folder = tmp_path / "uploads"
    topic = str(tmp_path / "topic")
    folder.mkdir()
    publish_folder(spark, str(folder), topic)
    (folder / "a.json").write_bytes(payload(document()))
    publish_folder(spark, str(folder), topic)
    publish_folder(spark, str(folder), topic)
    start_ingest(
        topics.stream_topic(spark, topic, max_batch_bytes=1), warehouse
    ).awaitTermination()
    assert get_row_counts(warehouse) == [2, 2, 0]


def test_folder_stream_loads_file_with_old_modification_time(warehouse, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    for name, age_seconds in [("new", 0), ("old", YEAR)]:
        (folder / f"{name}.json").write_bytes(payload(document(name)))
        os.utime(folder / f"{name}.json", (time.time() - age_seconds,) * 2)
        start_folder_ingest(str(folder), warehouse).awaitTermination()
    assert barcodes(warehouse) == ["new", "old"]


def test_folder_stream_limits_batch_size_and_recovers_from_failure(warehouse, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    for name in ("a", "b"):
        (folder / f"{name}.json").write_bytes(payload(document(name)))
    with pytest.raises(StreamingQueryException):
        start_folder_ingest(
            str(folder), warehouse, FAILING_OPTIONS, max_batch_bytes=1
        ).awaitTermination()
    assert get_row_counts(warehouse) == [1, 0, 0]
    (folder / "_c.json").write_bytes(payload(document("c")))
    with pytest.raises(ConnectionError):
        start_folder_ingest(str(folder), warehouse, FAILING_OPTIONS)
    start_folder_ingest(str(folder), warehouse, max_batch_bytes=1).awaitTermination()
    assert barcodes(warehouse) == ["a", "b", "c"] and get_row_counts(warehouse) == [
        3,
        3,
        0,
    ]


def test_stream_deduplicates_across_restarts_and_keeps_late_messages(warehouse, inbox):
    start_ingest(
        inbox.send(make_message("a", id="1"), make_message("b")), warehouse
    ).awaitTermination()
    later_messages = [
        make_message("resend", id="1"),
        make_message("b"),
        make_message("old", second=-YEAR),
    ]
    start_ingest(
        inbox.send(*later_messages, make_message("bad", b"")), warehouse
    ).awaitTermination()
    assert get_metric_totals(warehouse) == dict(
        loaded=3, lines_kept=3, lines_skipped=3, malformed_json=1
    )
    start_ingest(inbox.stream, warehouse).awaitTermination()
    assert barcodes(warehouse) == ["a", "b", "old"] and get_row_counts(warehouse) == [
        3,
        3,
        1,
    ]


def test_stream_recovers_from_failure_between_table_writes(warehouse, inbox):
    inbox.send(make_message("a", id="1"), make_message("bad", b""))
    with pytest.raises(StreamingQueryException):
        start_ingest(inbox.stream, warehouse, FAILING_OPTIONS).awaitTermination()
    assert get_row_counts(warehouse) == [1, 0, 1]
    start_ingest(
        inbox.send(make_message("resend", id="1"), make_message("b")), warehouse
    ).awaitTermination()
    assert barcodes(warehouse) == ["a", "b"] and get_row_counts(warehouse) == [2, 2, 1]
    assert collect_sorted_rows(
        warehouse.event_history.read(), "processedtime"
    ) == collect_sorted_rows(warehouse.tier_history.read(), "loyalty_event_time")


def test_running_stream_enriches_from_response_table(spark, warehouse, inbox):
    responses_df = make_df(
        spark, [("M1", response("Gold"))], schemas.LOYALTY_RESPONSE_SCHEMA
    )
    options = replace(REPLAY_OPTIONS, enrich=make_lookup_enricher(responses_df))
    query = start_ingest(inbox.stream, warehouse, options, every="100 milliseconds")
    try:
        for row in (make_message("a", member="M1"), make_message("b", member="m1")):
            inbox.send(row)
            query.processAllAvailable()
    finally:
        query.stop()
    tier_rows = collect_sorted_rows(
        warehouse.tier_history.read(), "party_id", "loyalty_event_time"
    )
    assert tier_rows == [("", None), ("7", LOADED_AT)]


def test_two_streams_share_dead_letter_table(spark, warehouse, inbox, tmp_path):
    kiosk_warehouse = Warehouse(spark, tmp_path / "warehouse", "kiosk")
    inbox.send(make_message("a"), make_message("bad", b""))
    for target in (warehouse, kiosk_warehouse):
        start_ingest(inbox.stream, target).awaitTermination()
    assert get_row_counts(warehouse) == get_row_counts(kiosk_warehouse) == [1, 1, 2]


def test_starting_stream_preserves_session_config(spark, warehouse, inbox):
    original_conf = spark.conf.getAll
    start_ingest(inbox.stream, warehouse).awaitTermination()
    assert spark.conf.getAll == original_conf


def test_relay_expires_dedup_key_after_ttl_on_idle_stream(spark, inbox, tmp_path):
    def run_relay(row, ttl):
        paths = str(tmp_path / "out"), str(tmp_path / "checkpoint")
        start_relay(inbox.send(row), *paths, ttl).awaitTermination()

    run_relay(make_message("first", id="1"), "1 second")
    run_relay(make_message("soon", id="1"), "10 minutes")
    time.sleep(1)
    run_relay(make_message("much later", id="1"), "1 second")
    relayed_rows = collect_sorted_rows(
        topics.read_topic(spark, str(tmp_path / "out")), "message_id"
    )
    assert relayed_rows == [("first",), ("much later",)]


def test_relay_deduplicates_burst_without_modifying_message(spark, inbox, tmp_path):
    duplicate_message = make_message("storm", b"\xff", id="1", note=None)
    topic = str(tmp_path / "out")
    start_relay(
        inbox.send(*[duplicate_message] * 5000), topic, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert (
        topics.read_topic(spark, topic).collect()
        == make_df(spark, [duplicate_message]).collect()
    )


def test_duplicates_are_removed_before_parsing(spark, warehouse, inbox, monkeypatch):
    original_route, parsed_counts = history.route, []

    def route_spy(messages_df, *args):
        parsed_counts.append(messages_df.count())
        return original_route(messages_df, *args)

    monkeypatch.setattr(history, "route", route_spy)
    rows = [*[make_message("storm", id="1")] * 500, make_message("calm")]
    with settings(spark, {ROWS_PER_TASK: 10}):
        start_ingest(inbox.send(*rows), warehouse).awaitTermination()
    assert parsed_counts == [2] and barcodes(warehouse) == ["calm", "storm"]
    assert (
        deduplicate_map_side(make_df(spark, rows).coalesce(1), dedup_key()).count() == 2
    )


def test_folder_stream_loads_special_file_names_alongside_topic_stream(
    warehouse, inbox, tmp_path
):
    folder = tmp_path / "uploads"
    folder.mkdir()
    queries = [
        start_folder_ingest(str(folder), warehouse, every="500 milliseconds"),
        start_ingest(
            inbox.send(make_message("topic")), warehouse, every="500 milliseconds"
        ),
    ]
    try:
        for name in ("_a", "10:30", "plain"):
            (tmp_path / name).write_bytes(payload(document(name)))
            (tmp_path / name).rename(folder / f"{name}.json")
            wait_for(lambda: name in barcodes(warehouse), *queries)
        idle_batch_id = queries[0].lastProgress.batchId + 2
        wait_for(lambda: queries[0].lastProgress.batchId > idle_batch_id, *queries)
        queries[1].processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    start_folder_ingest(str(folder), warehouse).awaitTermination()
    assert barcodes(warehouse) == ["10:30", "_a", "plain", "topic"]
    assert get_row_counts(warehouse) == [4, 4, 0]


def test_long_running_stream_compacts_loads(
    spark, warehouse, inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(streaming_ingest, "MANY_LOADS", 4)
    for name in "abcdef":
        inbox.send(make_message(name))
    rate_limited_stream = topics.stream_topic(
        spark, str(tmp_path / "inbox"), max_batch_bytes=1
    )
    query = start_ingest(rate_limited_stream, warehouse)
    query.awaitTermination()
    assert query.lastProgress.batchId == 5 and barcodes(warehouse) == list("abcdef")
    assert max(len(table.loads()) for table in warehouse.all_tables) < 4


def test_ingest_records_failed_calls_and_rejections_without_duplicate_calls(
    spark, warehouse, inbox, tmp_path
):
    gold_response = response("Gold")
    call_log = tmp_path / "calls"

    def fake_service(request):
        with call_log.open("a") as log:
            log.write(f"{request['barcode']}\n")
        if request["barcode"] == "down":
            raise TimeoutError
        return gold_response

    options = replace(
        REPLAY_OPTIONS,
        enrich=make_service_enricher(lambda: fake_service, first_wait_seconds=0),
    )
    rows = [
        make_message("up"),
        make_message("down", member="M"),
        make_message("bad", {}, store=None),
    ]
    start_ingest(inbox.send(*rows), warehouse, options).awaitTermination()
    for _ in range(2):
        ingest_batch(
            make_df(spark, [make_message("batch")]), warehouse, options, "monday"
        )
    assert sorted(call_log.read_text().split()) == [
        "batch",
        "down",
        "down",
        "down",
        "up",
    ]
    assert collect_sorted_rows(warehouse.tier_history.read(), "party_id") == [
        ("",),
        ("7",),
        ("7",),
    ]
    failed_calls = collect_sorted_rows(
        warehouse.failed_calls.read(), "message_id", "member_key", "service_error"
    )
    assert (
        failed_calls == [("down", "M", "TimeoutError")]
        and get_metric_totals(warehouse)["call_failed"] == 1
    )
    assert collect_sorted_rows(warehouse.rejections.read()) == [
        ("bad", "", "missing_transaction", LOADED_AT)
    ]


@pytest.mark.parametrize("data_dir", ["awkward", "sf0.01"], indirect=True)
def test_broker_backlog_is_consumed_in_bounded_batches_in_offset_order(spark, data_dir):
    actual_pdf = streaming_ingest.stream_broker_catchup(spark, data_dir).toPandas()
    records_df = read_table(spark, data_dir, "broker_records")
    parsed_df = parse_messages(broker.records_to_messages(records_df.distinct()))
    expected_pdf = parsed_df.select(
        *broker.parse_record_position(), "dedup_key", "reject_reason", "barcode"
    ).toPandas()
    joined_pdf = actual_pdf.merge(
        expected_pdf, on=[*broker.RECORD_POSITION_COLUMNS, "dedup_key"]
    ).sort_values(list(broker.RECORD_POSITION_COLUMNS))
    assert len(joined_pdf) == len(actual_pdf) == len(expected_pdf)
    batch_sizes = joined_pdf.batch_no.value_counts()
    assert sorted(batch_sizes.index) == list(range(1, len(batch_sizes) + 1))
    assert (
        batch_sizes.max() <= -(-records_df.count() // 4)
        and joined_pdf.batch_no.is_monotonic_increasing
    )
    deduplicated_pdf = (
        joined_pdf[joined_pdf.outcome != "duplicate"]
        .set_index("dedup_key")
        .sort_index()
    )
    assert deduplicated_pdf.batch_no.equals(
        joined_pdf.groupby("dedup_key").batch_no.min()
    )
    assert (
        (deduplicated_pdf.outcome == "loaded") == deduplicated_pdf.reject_reason.isna()
    ).all()
    assert joined_pdf.barcode_x.equals(
        joined_pdf.barcode_y.where(joined_pdf.outcome == "loaded", None)
    )


def test_dead_letter_replay_loads_valid_records_and_keeps_invalid_unchanged(
    spark, warehouse
):
    receipts = document()["Transaction"]["stmt:TransactionExtension"]["stmt:Receipt"]
    single_receipt_payload = payload(changed(RECEIPTS_PATH, receipts[1:]))
    malformed_record = ([("z", None), ("a", "1"), ("a", "2")], "as stored", b"\xff")
    dead_letters_df = make_df(
        spark,
        [([], "", single_receipt_payload)] * 2 + [malformed_record],
        schemas.DEAD_LETTER_SCHEMA,
    )
    dead_letters.replay(
        dead_letters_df, warehouse, replace(REPLAY_OPTIONS, receipt_index=0)
    )
    assert barcodes(warehouse) == ["B1", "B1"] and get_row_counts(warehouse) == [
        2,
        2,
        1,
    ]
    assert warehouse.dead_letters.read().collect() == [malformed_record]


def test_republished_dead_letters_keep_payload_and_last_non_null_attributes(
    spark, tmp_path
):
    dead_letter = (
        [("id", "1"), ("id", "2"), ("id", None), (None, "3")],
        "text",
        b"\xff",
    )
    topic = str(tmp_path / "topic")
    for rows in ([], [dead_letter, dead_letter]):
        dead_letters.republish(make_df(spark, rows, schemas.DEAD_LETTER_SCHEMA), topic)
    first, second = topics.read_topic(spark, topic).collect()
    assert first.message_id != second.message_id
    assert (first.attributes, first.payload) == ({"id": "2"}, b"\xff")
