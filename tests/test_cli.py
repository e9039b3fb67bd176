"""End-to-end CLI tests that follow operator workflows. The malformed document is synthetic."""

import shlex

import pytest

from tests.samples import (
    RECEIPTS_PATH,
    changed,
    document,
    event,
    make_df,
    make_message,
    payload,
    update,
)
from tests.support import collect_sorted_rows
from tillworks import schemas
from tillworks.cli import main
from tillworks.sources import topics
from tillworks.sources.warehouse import Warehouse


@pytest.fixture
def run(spark, tmp_path, own_catalog):
    def run_command(command):
        command = command.replace(
            "TABLES", "--warehouse @warehouse --prefix shop --namespace retail"
        )
        main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])
        return Warehouse(spark, tmp_path / "warehouse", "shop", "retail")

    return run_command


def test_publish_to_replay_end_to_end(spark, run, tmp_path):
    receipts = document("lone")["Transaction"]["stmt:TransactionExtension"][
        "stmt:Receipt"
    ]
    (tmp_path / "uploads").mkdir()
    uploads = {"a": document("a"), "b": changed(RECEIPTS_PATH, receipts[1:]), "c": b"{"}
    for name, content in uploads.items():
        (tmp_path / "uploads" / f"{name}.json").write_bytes(payload(content))

    run("publish --folder @uploads --topic @topic")
    run("stream --topic @topic TABLES")
    run("replay TABLES --receipt-index 0 --still-failing hopeless")
    run("republish TABLES --topic @retry")
    run("backfill --folder @uploads TABLES")
    assert collect_sorted_rows(
        run("compact TABLES").event_history.read(), "barcode"
    ) == [("a",), ("lone",)]
    assert topics.read_topic(spark, f"{tmp_path}/retry").count() == 2

    (tmp_path / "uploads" / "a.json").write_bytes(payload(document("a", total="1")))
    warehouse = run("correct TABLES --folder @uploads")
    assert collect_sorted_rows(warehouse.event_history.read(), "tender_total") == [
        ("1",),
        ("30.78",),
    ]
    assert collect_sorted_rows(
        warehouse.table("hopeless", schemas.DEAD_LETTER_SCHEMA).read()
    ) == [([], "{", b"{")]


def test_scheduled_loads_with_response_table(spark, run, tmp_path):
    topics.publish(make_df(spark, [make_message("a", member="M")]), f"{tmp_path}/topic")
    make_df(spark, [update(1, "M", 0)], schemas.LOYALTY_UPDATE_SCHEMA).write.parquet(
        f"{tmp_path}/updates"
    )
    load_command = "load --topic @topic TABLES --responses @responses --period monday"
    with pytest.raises(SystemExit, match="no response table"):
        run(load_command)
    run("merge-responses --updates @updates --responses @responses")
    run(load_command)
    run(load_command)
    statement = "SELECT loyalty_member_current_tier FROM shop_loyalty_tier_history"
    run(f"sql '{statement}' TABLES --output @tiers")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/tiers")) == [("Gold",)]


def test_watch_ingests_files_and_tidy_compacts_small_loads(run, tmp_path, capsys):
    (tmp_path / "uploads").mkdir()
    for name in ("_a", "b", "c:d"):
        (tmp_path / "uploads" / f"{name}.json").write_bytes(payload(document(name)))
        events = run("watch --folder @uploads TABLES").event_history
    other_run_df = make_df(
        events.spark, [event("earlier")], schemas.EVENT_HISTORY_SCHEMA
    )
    other_run_df.write.parquet(
        f"{events.folder.path}/load=by-another-run/load_day=2024-03-04"
    )
    assert len(events.loads()) > 3
    run("tidy TABLES")
    assert collect_sorted_rows(events.read(), "barcode") == [
        ("_a",),
        ("b",),
        ("c:d",),
        ("earlier",),
    ]
    assert len(events.loads()) == 1
    assert (
        f"{events.folder.path}/_retired/load=by-another-run"
        in capsys.readouterr().out.split()
    )


def connect_in_vain():
    raise LookupError


def test_stream_calls_configured_service(spark, run, tmp_path):
    topics.publish(make_df(spark, [make_message("a")]), f"{tmp_path}/topic")
    run(f"stream --topic @topic TABLES --service {__name__}:connect_in_vain")
    failed_calls_df = spark.table("retail.shop_failed_calls")
    assert collect_sorted_rows(failed_calls_df, "barcode", "service_error") == [
        ("a", "LookupError")
    ]


def test_query_writes_parquet_output(spark, run, tmp_path, data_root):
    run(f"query tender_mix --data {data_root}/sf0.001 --output @mix")
    assert "transaction_share" in spark.read.parquet(f"{tmp_path}/mix").columns
