"""Tests for live tables with late, duplicate and out-of-order data. Malformed payloads are synthetic."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import (
    StreamSource,
    document,
    make_message,
    naive_timestamp,
    sale_line,
    update,
)
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    settings,
)
from tillworks import schemas
from tillworks.catalog import get_reference_sql
from tillworks.sources.dataset import read_table
from tillworks.sources.tables import KeyedTable, Table
from tillworks.streaming import live_tables
from tillworks.streaming.answers import SaleResponseJoin, TierChanges
from tillworks.streaming.dedup import dedup_stream
from tillworks.streaming.runtime import StreamReplay

DAY = 86_400


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamSource(spark, tmp_path / "messages")


@pytest.fixture
def answers(spark, tmp_path):
    return StreamSource(spark, tmp_path / "updates", schemas.LOYALTY_UPDATE_SCHEMA)


def sale(name, end_second, **attributes):
    return make_message(
        name, document(name, total="1.50", ended=end_second), **attributes
    )


def after(live_table, *streams):
    live_table.start(*streams).awaitTermination()
    return live_table.read()


def delete_checkpoint_commit(table_path, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash before the commit."""
    for file_name in (f"{batch_id}", f".{batch_id}.crc"):
        (table_path / "_checkpoint/commits" / file_name).unlink()


def test_late_sale_updates_hourly_aggregate(spark, inbox, tmp_path):
    hourly_sales = live_tables.HourlySales(spark, tmp_path / "hours")
    after(hourly_sales, inbox.send(sale("a", 0), sale("b", 3 * DAY)))
    result_df = after(hourly_sales, inbox.send(sale("a", 0), sale("late", 3599)))
    assert collect_sorted_rows(result_df, "hour_start", "transactions", "revenue") == [
        (naive_timestamp(0), 2, Decimal("3")),
        (naive_timestamp(3 * DAY), 1, Decimal("1.5")),
    ]


def test_reject_alert_is_raised_retracted_and_raised_again(spark, inbox, tmp_path):
    alerts = live_tables.RejectAlerts(spark, tmp_path / "alerts")
    result_df = after(
        alerts,
        inbox.send(
            make_message("x", b"", store=None), make_message("y", b"", store=None)
        ),
    )
    assert collect_sorted_rows(result_df) == [
        ("", naive_timestamp(start), 2, 2, 1.0) for start in (-1200, -600, 0)
    ]
    assert (
        after(
            alerts, inbox.send(*(make_message(f"{n}", store=None) for n in range(7)))
        ).count()
        == 0
    )
    result_df = after(
        alerts,
        inbox.send(
            make_message("z", b"", 600, None), make_message("x", b"", store=None)
        ),
    )
    assert collect_sorted_rows(result_df) == [
        ("", naive_timestamp(start), 10, 3, 0.3) for start in (-600, 0)
    ]


def test_late_sale_merges_two_sessions(spark, inbox, tmp_path):
    sessions = live_tables.TillSessions(spark, tmp_path / "sessions")
    columns = ("session_start", "session_end", "transactions")
    result_df = after(
        sessions, inbox.send(sale("a", 10), sale("b", 310), sale("c", 611))
    )
    assert collect_sorted_rows(result_df, *columns) == [
        (naive_timestamp(10), naive_timestamp(310), 2),
        (naive_timestamp(611), naive_timestamp(611), 1),
    ]
    result_df = after(sessions, inbox.send(sale("late", 311)))
    assert collect_sorted_rows(result_df, *columns) == [
        (naive_timestamp(10), naive_timestamp(611), 4)
    ]


@pytest.mark.parametrize("horizon", [None, "1 hour"])
def test_replayed_batch_is_not_double_counted(spark, inbox, tmp_path, horizon):
    member_spend = live_tables.MemberSpend(spark, tmp_path / "spend", horizon)
    after(member_spend, inbox.send(sale("a", 50, member="M")))
    after(member_spend, inbox.send(sale("b", 0, member="M"), sale("anonymous", 0)))
    delete_checkpoint_commit(tmp_path / "spend", 1)
    assert collect_sorted_rows(after(member_spend, inbox.stream)) == [
        ("M", 2, Decimal("3"), naive_timestamp(0), naive_timestamp(50))
    ]


def test_heavy_hitters_are_retained_when_distinct_skus_exceed_counters(
    spark, inbox, tmp_path
):
    def make_basket_messages(prefix, skus):
        chunks = (skus[start : start + 500] for start in range(0, len(skus), 500))
        return [
            make_message(f"{prefix}{n}", document(lines=list(map(sale_line, chunk))))
            for n, chunk in enumerate(chunks)
        ]

    heavy_hitters = live_tables.HeavyHitterArticles(spark, tmp_path / "heavy")
    for prefix in "ab":
        rare_skus = [f"{prefix}{n}" for n in range(19_821)]
        result_df = after(
            heavy_hitters,
            inbox.send(
                *make_basket_messages(
                    prefix, ["half"] * 100 + ["light"] * 79 + rare_skus
                )
            ),
        )
    [(sku, estimated_count, total_lines)] = collect_sorted_rows(result_df)
    assert (sku, total_lines) == ("half", 40_000) and abs(estimated_count - 200) <= 40


def test_sale_joins_earliest_response_regardless_of_arrival_order(
    spark, inbox, answers, tmp_path
):
    response_join = SaleResponseJoin(spark, tmp_path / "answered")

    def run_batch(messages, updates):
        result_df = after(response_join, inbox.send(*messages), answers.send(*updates))
        return collect_sorted_rows(result_df, "barcode", "update_id", "delay_us")

    unmatched_updates = [
        update(1, "M", 589),
        update(2, "M", 1190.5),
        update(3, "M", 600, None),
    ]
    assert run_batch([sale("a", 590, member="M")], unmatched_updates) == [
        ("a", None, None)
    ]
    assert run_batch([], [update(8, "M", 1190)]) == [("a", 8, 600_000_000)]
    assert run_batch([], [update(7, "M", 590), update(6, "M", 590)]) == [("a", 6, 0)]
    assert run_batch([sale("b", -11, member="M")], []) == [
        ("a", 6, 0),
        ("b", 1, 600_000_000),
    ]


def test_failure_after_log_write_loses_no_data_when_log_is_compacted(
    spark, inbox, answers, tmp_path, monkeypatch
):
    def failing_upsert(*_):
        raise ConnectionError

    monkeypatch.setattr(
        Table, "merge_small_loads", lambda table, *_: table.rewrite(lambda df: df)
    )
    response_join = SaleResponseJoin(spark, tmp_path / "a")
    tier_changes = TierChanges(spark, tmp_path / "c")
    inbox.send(sale("a", 0, member="M"))
    answers.send(update(1, "M", 5, "Silver"), update(2, "M", 9))
    for live_table, streams, expected_update_id in [
        (response_join, (inbox.stream, answers.stream), 1),
        (tier_changes, (answers.stream,), 2),
    ]:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "upsert", failing_upsert)
            after(live_table, *streams)
        assert collect_sorted_rows(after(live_table, *streams), "update_id") == [
            (expected_update_id,)
        ]


def test_small_batch_reads_only_affected_history_buckets(
    spark, inbox, answers, tmp_path
):
    response_join = SaleResponseJoin(spark, tmp_path / "a")
    tier_changes = TierChanges(spark, tmp_path / "c")
    after(response_join, inbox.stream, answers.send(update(1, "elsewhere", 50 * DAY)))
    after(tier_changes, answers.stream)
    unaffected_files = {
        file: file.read_bytes() for file in tmp_path.glob("[ac]/**/bucket=*/*.parquet")
    }
    assert len(unaffected_files) == 3
    for file in unaffected_files:
        # Corrupt the file so that the stream fails if it reads it.
        file.write_bytes(b"not parquet")
    inbox.send(sale("old", 0, member="M"), sale("new", 99 * DAY, member="M"))
    answers.send(update(2, "M", 5, "Silver"), update(3, "M", 99 * DAY + 601))
    response_join.start(inbox.stream, answers.stream).awaitTermination()
    tier_changes.start(answers.stream).awaitTermination()
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert collect_sorted_rows(response_join.read(), "barcode", "update_id") == [
        ("new", None),
        ("old", 2),
    ]
    assert collect_sorted_rows(tier_changes.read(), "update_id") == [(3,)]


def test_late_update_revises_or_retracts_next_tier_change(spark, answers, tmp_path):
    tier_changes = TierChanges(spark, tmp_path / "changes")

    def run_batch(*updates):
        return collect_sorted_rows(
            after(tier_changes, answers.send(*updates)),
            "update_id",
            "from_tier",
            "to_tier",
        )

    initial_updates = [
        update(1, "M", 0, "Bronze"),
        update(9, "M", 9 * DAY),
        update(4, "M", DAY, ""),
    ]
    assert run_batch(*initial_updates) == [(9, "Bronze", "Gold")]
    assert run_batch(update(3, "M", 3 * DAY, "Silver")) == [
        (3, "Bronze", "Silver"),
        (9, "Silver", "Gold"),
    ]
    assert run_batch(update(5, "M", 5 * DAY)) == [
        (3, "Bronze", "Silver"),
        (5, "Silver", "Gold"),
    ]
    assert run_batch(update(0, "M", -DAY), *initial_updates) == [
        (1, "Gold", "Bronze"),
        (3, "Bronze", "Silver"),
        (5, "Silver", "Gold"),
    ]


@pytest.mark.parametrize(
    ("kind", "name"),
    [
        (live_tables.HourlySales, "stream_hourly_store_sales"),
        (live_tables.RejectAlerts, "stream_reject_rate_alerts"),
        (live_tables.TillSessions, "stream_till_sessions"),
    ],
)
def test_results_are_independent_of_message_batching(
    spark, data_root, tmp_path, kind, name
):
    data_dir = f"{data_root}/sf0.01"
    live_table = kind(spark, tmp_path / "live")
    StreamReplay(read_table(spark, data_dir, "pos_messages"), "message_id", 3).feed_to(
        live_table.start
    )
    assert_matches_sql(
        live_table.read(), connect_duckdb(data_dir), get_reference_sql(name)
    )


def test_results_are_independent_of_loyalty_update_batching(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    message_replay = StreamReplay(
        read_table(spark, data_dir, "pos_messages"), "message_id", 4
    )
    update_replay = StreamReplay(
        read_table(spark, data_dir, "loyalty_updates"), "update_id", 4
    )
    response_join = SaleResponseJoin(spark, tmp_path / "a")
    tier_changes = TierChanges(spark, tmp_path / "c")
    with settings(spark, LARGE_INPUT_CONF):
        for _ in range(4):
            message_replay.deliver()
            update_replay.deliver()
            after(response_join, message_replay.stream, update_replay.stream)
            after(tier_changes, update_replay.stream)
    assert_matches_sql(
        response_join.read(),
        connect_duckdb(data_dir),
        get_reference_sql("stream_sale_response_join"),
    )
    assert_matches_sql(
        tier_changes.read(),
        connect_duckdb(data_dir),
        get_reference_sql("stream_tier_changes"),
    )


@pytest.mark.parametrize("data_dir", ["awkward", "sf0.01"], indirect=True)
def test_relay_emits_one_input_record_per_dedup_key(spark, data_dir):
    messages_df = read_table(spark, data_dir, "pos_messages")
    input_rows = {
        (
            f"id:{id_attribute}" if id_attribute else f"msg:{message_id}",
            message_id,
            publish_time,
        )
        for message_id, publish_time, id_attribute in collect_sorted_rows(
            messages_df, "message_id", "publish_time", "attributes.id"
        )
    }
    relayed_rows = collect_sorted_rows(dedup_stream(spark, data_dir))
    assert set(relayed_rows) <= input_rows
    assert [row[0] for row in relayed_rows] == sorted({row[0] for row in input_rows})
