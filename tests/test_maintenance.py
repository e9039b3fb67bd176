"""Tests for compaction, corrections and the typed event history table. Malformed files are synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.samples import at, document, event, make_df, naive_timestamp, payload
from tests.support import ROWS_PER_TASK, collect_sorted_rows, settings
from tillworks import schemas
from tillworks.plans import maintenance
from tillworks.sources.tables import Table


@pytest.fixture
def events(spark, tmp_path):
    return Table(spark, tmp_path / "events", schemas.EVENT_HISTORY_SCHEMA)


def store(table, *rows):
    return table.append(make_df(table.spark, rows, schemas.EVENT_HISTORY_SCHEMA))


def test_compaction_removes_only_duplicates_and_is_idempotent(events):
    store(events, event(lines=["1", "2"], loaded=5), event(lines=["2", "1"], loaded=9))
    store(
        events, event(lines=["1", "2"], loaded=1), *[event(lines=[None], loaded=7)] * 2
    )
    report = collect_sorted_rows(
        maintenance.compact(events), "processedtime", "copies", "last_processedtime"
    )
    assert report == [
        (naive_timestamp(1), 2, naive_timestamp(5)),
        (naive_timestamp(7), 2, naive_timestamp(7)),
        (naive_timestamp(9), 1, naive_timestamp(9)),
    ]
    assert collect_sorted_rows(maintenance.compact(events), "copies") == [(1,)] * 3
    assert (
        events.read().schema == schemas.EVENT_HISTORY_SCHEMA
        and events.read().count() == 3
    )


def test_compaction_scales_partition_count_with_row_count(spark, events):
    duplicate_rows = [event("storm", loaded=second) for second in range(500)]
    store(
        events,
        *(event(str(n)) for n in range(2000)),
        event("7", loaded=3),
        *duplicate_rows,
    )
    with settings(spark, {ROWS_PER_TASK: 50}):
        compacted_df = maintenance.compact(events)
    assert max(
        collect_sorted_rows(compacted_df.groupBy(spark_partition_id()).count(), "count")
    ) <= (100,)
    duplicates_df = compacted_df.filter("copies > 1")
    assert collect_sorted_rows(
        duplicates_df, "barcode", "copies", "processedtime", "last_processedtime"
    ) == [
        ("7", 2, naive_timestamp(0), naive_timestamp(3)),
        ("storm", 500, naive_timestamp(0), naive_timestamp(499)),
    ]
    assert events.read().count() == 2001


@pytest.mark.parametrize(
    "barcodes, change",
    [
        (["same"] * 1000, lambda df: df),
        (range(1000), lambda df: df.filter("barcode != ''")),
    ],
    ids=["identical", "filtered"],
)
def test_rewrite_splits_only_large_day_partitions_into_multiple_files(
    spark, tmp_path, barcodes, change
):
    events = Table(
        spark, tmp_path, schemas.EVENT_HISTORY_SCHEMA, day_of="processedtime"
    )
    rows = [event(str(barcode)) for barcode in barcodes]
    rows += [event(f"next-{n}", loaded=86_400) for n in range(20)]
    events.append(make_df(spark, rows, schemas.EVENT_HISTORY_SCHEMA).coalesce(1))
    original_rows = collect_sorted_rows(events.read())
    small_task_conf = {
        ROWS_PER_TASK: 50,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_task_conf):
        events.rewrite(change)
    large_day_row_counts, small_day_row_counts = (
        [pq.read_metadata(file).num_rows for file in partition_dir.glob("*.parquet")]
        for partition_dir in sorted(tmp_path.glob("load=*/load_day=*"))
    )
    assert max(large_day_row_counts) < 500 and small_day_row_counts == [20]
    assert collect_sorted_rows(events.read()) == original_rows


def test_corrections_rewrite_only_affected_loads_and_are_idempotent(
    spark, events, tmp_path
):
    unaffected_load = store(events, event("kept"), event(""), event(""))
    store(events, event("fixed"), event("fixed"), event("neighbour"))
    uploads = [
        ("old.json", at(0), payload(document("fixed", total="1"))),
        ("a.json", at(9), payload(document("fixed", total="2"))),
        ("b.json", at(9), payload(document("fixed", total="3"))),
        ("c.json.tmp", at(99), payload(document("fixed", total="4"))),
        ("new.json", at(0), payload(document("new", total="5"))),
        ("blank.json", at(0), payload(document(""))),
        ("broken.json", at(0), b"{"),
    ]
    quarantine = Table(
        spark, tmp_path / "quarantine", maintenance.FILE_QUARANTINE_SCHEMA
    )
    for _ in range(2):
        uploads_df = make_df(spark, uploads, schemas.UPLOADED_FILE_SCHEMA)
        maintenance.merge_corrections(events, uploads_df, quarantine)
        assert collect_sorted_rows(events.read(), "barcode", "tender_total") == [
            ("", "10.00"),
            ("", "10.00"),
            ("fixed", "3"),
            ("kept", "10.00"),
            ("neighbour", "10.00"),
            ("new", "5"),
        ]
        assert collect_sorted_rows(
            quarantine.read(), "file_name", "reject_reason", "file_bytes"
        ) == [
            ("blank.json", "empty_barcode", payload(document(""))),
            ("broken.json", "malformed_json", b"{"),
        ]
    assert unaffected_load in events.loads()


def test_write_typed_loads_valid_rows_and_quarantines_invalid_rows(
    spark, events, tmp_path
):
    invalid_row = event("bad", day="2024-02-30", total="4.505")
    events_df = make_df(
        spark,
        [event("good", lines=["1.5", "N/A"]), invalid_row],
        schemas.EVENT_HISTORY_SCHEMA,
    )
    typed_table = maintenance.typed_history(spark, tmp_path / "typed")
    for _ in range(2):
        maintenance.write_typed(events_df, typed_table, quarantine=events)
    assert collect_sorted_rows(
        typed_table.read(), "business_date", "line_amount", "lines.amount"
    ) == [(date(2024, 3, 4), Decimal("1.5"), [Decimal("1.5"), None])]
    assert (
        events.read().collect()
        == make_df(spark, [invalid_row], schemas.EVENT_HISTORY_SCHEMA).collect()
    )
    assert list(tmp_path.glob("typed/*/business_date=2024-03-04"))
