"""Tests for erasing removed members' data. All members and dead-letter records are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.samples import at, make_df, response, tier_row
from tests.support import collect_sorted_rows
from tillworks import schemas
from tillworks.plans.erasure import MemberTables, erase_removed_members
from tillworks.sources.tables import Table

ROWS = {
    "response": [("gone", response(party="old-party")), ("back", response(party="2"))],
    "update": [
        (1, "gone", at(5), response(party="new-party")),
        (2, "gone", at(5), None),
        (3, "back", at(9), response(party="2")),
        (4, "back", at(8), None),
    ],
    "tier": [tier_row(party, 0) for party in ("old-party", "new-party", "2", "2", "")],
    "dead": [
        ([("member", "back"), ("member", "gone")], "private", b"private"),
        ([("id", "gone"), ("member", "GONE")], "kept", b"kept"),
        ([], "bare", b"bare"),
    ],
}
TABLE_SCHEMAS = (
    schemas.LOYALTY_RESPONSE_SCHEMA,
    schemas.LOYALTY_UPDATE_SCHEMA,
    schemas.TIER_HISTORY_SCHEMA,
    schemas.DEAD_LETTER_SCHEMA,
)


@pytest.fixture
def tables(spark, tmp_path):
    member_tables = MemberTables(
        *(
            Table(spark, tmp_path / name, schema)
            for name, schema in zip(ROWS, TABLE_SCHEMAS)
        )
    )
    for table in member_tables:
        table.append(make_df(spark, ROWS[table.name], table.schema))
    return member_tables


def test_retry_completes_failed_erasure_and_purges_rows_from_disk(
    tables, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(tables.response, "rewrite", None)
        erase_removed_members(tables)
    assert erase_removed_members(tables) == []
    loads_before = [table.loads() for table in tables]
    erase_removed_members(tables)
    assert [table.loads() for table in tables] == loads_before
    assert collect_sorted_rows(tables.response.read(), "member_key") == [("back",)]
    assert collect_sorted_rows(tables.update.read(), "update_id") == [(2,), (3,), (4,)]
    assert collect_sorted_rows(tables.tier.read(), "party_id") == [
        ("",),
        ("2",),
        ("2",),
    ]
    assert collect_sorted_rows(tables.dead.read(), "payloadstring") == [
        ("bare",),
        ("kept",),
    ]
    file_contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in tmp_path.rglob("*.parquet")
        ]
    )
    assert "-party" not in file_contents and "private" not in file_contents


def test_erasure_returns_paths_of_retired_loads_from_other_runs(spark, tables):
    other_run_df = make_df(
        spark, [tier_row("old-party", 1)], schemas.TIER_HISTORY_SCHEMA
    )
    other_run_df.write.parquet(f"{tables.tier.folder.path}/load=earlier")
    assert erase_removed_members(tables) == [
        f"{tables.tier.folder.path}/_retired/load=earlier"
    ]
    assert spark.read.parquet(tables.tier.folder.path).count() == 3
