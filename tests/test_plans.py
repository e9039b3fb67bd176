"""Check physical plans for JSON parsing, shuffles and column pruning."""

import re

import pytest
from pyspark.sql.functions import col

from tests.samples import make_df, make_message
from tillworks.catalog import all_queries
from tillworks.functions.envelope import dedup_key
from tillworks.operators import history
from tillworks.operators.dedup import deduplicate_by_key
from tillworks.operators.enrichment import constant_response
from tillworks.operators.parsing import is_valid, sales
from tillworks.sources.dataset import read_table
from tillworks.streaming.dedup import deduplicate_map_side


@pytest.fixture
def feed(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "pos_messages")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffled_columns(plan):
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_routing_parses_once_in_jvm_without_shuffle(feed, plan_of):
    routed = history.route(feed).filter(is_valid() & (col("barcode") != ""))
    plan = plan_of(constant_response()(routed))
    assert plan.count("from_json(") == plan_of(history.route(feed)).count("from_json(")
    assert len([node for node in plan.split("\n\n") if "from_json(" in node]) == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_jobs_parse_only_required_line_item_fields(feed, plan_of):
    jobs = sales(feed), history.route(feed), sales(feed, detailed=True)
    parsed = [
        [field in plan_of(job) for field in ("UnitListPrice", "ItemID")] for job in jobs
    ]
    assert parsed == [[False, False], [True, False], [True, True]]


def test_partial_dedup_runs_before_single_shuffle(feed, plan_of):
    plan = plan_of(deduplicate_by_key(history.route(feed)))
    assert len(shuffled_columns(plan)) == 1 and "row_number(), 1, Partial" in plan


def test_only_required_columns_are_shuffled(feed, plan_of):
    required_columns = {
        "dedup_key",
        "publish_time",
        "message_id",
        "reject_reason",
        "barcode",
    }
    assert shuffled_columns(plan_of(sales(feed).select("barcode"))) == [
        required_columns
    ]


def test_map_side_dedup_does_not_send_payloads_to_python(spark, plan_of):
    rows = [
        make_message("a", id="1"),
        make_message("b", id="1"),
        make_message("c"),
        make_message("c"),
        make_message("d"),
    ]
    deduplicated = deduplicate_map_side(make_df(spark, rows).coalesce(1), dedup_key())
    assert deduplicated.collect() == make_df(spark, rows[::2]).collect()
    (udf_args,) = re.findall(
        r"\) \w*Arrow\w*\nInput .*\nArguments: (.*)", plan_of(deduplicated)
    )
    assert "payload" not in udf_args


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("dedup_ten_minute_horizon", "payload"),
        ("broker_offset_gaps", "record_value"),
        ("tender_mix", "line_items"),
        ("totals_reconciliation", "unit_list_price"),
        ("member_cohort_retention", "loyalty_acct_id"),
    ],
)
def test_scans_prune_unused_columns(spark, data_root, plan_of, name, unread):
    plan = plan_of(all_queries()[name](spark, f"{data_root}/sf0.001"))
    read_schemas = re.findall("ReadSchema: .*", plan)
    assert read_schemas and not any(unread in schema for schema in read_schemas)
