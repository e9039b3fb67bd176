"""Tests for loyalty response parsing, lookups, service calls and upserts. All members are synthetic."""

import re
from itertools import permutations

import pytest

from tests.samples import ABSENT, make_df, make_message, response, update
from tests.support import collect_sorted_rows, settings
from tillworks import schemas
from tillworks.operators import enrichment
from tillworks.operators.parsing import sales
from tillworks.plans import loyalty

TIER_COLUMN = "loyalty_member_current_tier"


def responses(spark, rows):
    return make_df(spark, rows, schemas.LOYALTY_RESPONSE_SCHEMA)


def test_response_parsing_stops_at_first_missing_field(spark):
    raw_responses = {
        "complete": response(),
        "empty tier": response(tier=""),
        "no gender": response(gender=ABSENT),
        "null party": response(party_id=None),
        "numeric party": response(party_id=12),
        "cut off": response()[:-1],
        "list": f"[{response()}]",
        "null": None,
    }
    parsed_df = enrichment.parse_responses(responses(spark, raw_responses.items()))
    assert collect_sorted_rows(
        parsed_df, "member_key", "fields_filled", "party_id", TIER_COLUMN
    ) == [
        ("complete", 7, "7", "Gold"),
        ("cut off", 0, "", ""),
        ("empty tier", 7, "7", ""),
        ("list", 0, "", ""),
        ("no gender", 2, "7", ""),
        ("null", 0, "", ""),
        ("null party", 0, "", ""),
        ("numeric party", 7, "12", "Gold"),
    ]


def test_lookup_rejects_duplicate_member_keys(spark):
    with pytest.raises(ValueError, match="'M1' has 2 responses"):
        enrichment.make_lookup_enricher(
            responses(spark, [("M1", None), ("M1", None), ("M2", None)])
        )


def test_unchanged_response_table_is_parsed_once(spark, tmp_path, monkeypatch):
    original_parse = enrichment.parse_responses
    parse_calls = []
    monkeypatch.setattr(
        enrichment,
        "parse_responses",
        lambda df: parse_calls.append(1) or original_parse(df),
    )
    table = loyalty.ResponseTable(spark, tmp_path / "responses")
    table.merge(responses(spark, [("M", response("Bronze"))]))
    enrich = table.lookup()
    batch_df = spark.createDataFrame([("M",)], "member_key string")
    assert [enrich(batch_df).first()[TIER_COLUMN] for _ in range(3)] == [
        "Bronze"
    ] * 3 and len(parse_calls) == 1
    table.merge(make_df(spark, [update(1, "M", 0)], schemas.LOYALTY_UPDATE_SCHEMA))
    assert enrich(batch_df).first()[TIER_COLUMN] == "Gold" and len(parse_calls) == 2


def test_small_batch_lookup_does_not_parse_or_shuffle_large_response_table(
    spark, capsys
):
    responses_df = responses(
        spark, [(f"M{n}", response(party=str(n))) for n in range(2000)]
    )
    batch_df = spark.createDataFrame(
        [("M7",), ("M7",), ("stranger",), (None,)], "member_key string"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        enriched_df = enrichment.make_lookup_enricher(responses_df)(batch_df)
        enriched_df.explain()
    assert not re.search("json|hashpartitioning", capsys.readouterr().out)
    assert collect_sorted_rows(enriched_df, "party_id") == [
        ("",),
        ("",),
        ("7",),
        ("7",),
    ]


def test_failed_service_calls_keep_sales_with_empty_loyalty_fields(spark, tmp_path):
    gold_response = response("Gold")
    call_log = tmp_path / "calls"

    def connect():
        def fake_service(request):
            member_key = request["member_key"]
            with call_log.open("a") as log:
                log.write(f"{member_key}\n")
            if member_key == "down" or (
                member_key == "flaky" and call_log.read_text().count("flaky") < 2
            ):
                raise TimeoutError
            return {
                "good": gold_response,
                "flaky": gold_response,
                "garbled": "<html>",
                "odd": 5,
            }[member_key]

        return fake_service

    member_keys = ["good", "flaky", "down", "garbled", "odd", "unknown"]
    sales_df = sales(
        make_df(
            spark,
            [make_message(member_key, member=member_key) for member_key in member_keys],
        )
    )
    enriched_df = enrichment.make_service_enricher(connect, first_wait_seconds=0.01)(
        sales_df
    )
    assert collect_sorted_rows(
        enriched_df, "barcode", TIER_COLUMN, "service_error"
    ) == [
        ("down", "", "TimeoutError"),
        ("flaky", "Gold", None),
        ("garbled", "", None),
        ("good", "Gold", None),
        ("odd", "", "TypeError"),
        ("unknown", "", "KeyError"),
    ]
    assert sorted(call_log.read_text().split()) == sorted(
        [*member_keys, "flaky", "down", "down"]
    )


def test_sales_are_kept_when_service_is_unreachable(spark):
    def connect():
        raise ConnectionRefusedError

    enriched_df = enrichment.make_service_enricher(connect, attempts=1)(
        sales(make_df(spark, [make_message("a")]))
    )
    assert collect_sorted_rows(
        enriched_df, "barcode", TIER_COLUMN, "service_error"
    ) == [("a", "", "ConnectionRefusedError")]


@pytest.mark.parametrize(
    "breaker, calls", [({}, 3 * 20), ({"outage_after": 6}, 2 * 3 + 18)]
)
def test_circuit_breaker_stops_retries_only_when_configured(
    spark, tmp_path, breaker, calls
):
    call_log = tmp_path / "calls"

    def failing_service(_):
        with call_log.open("a") as log:
            log.write(".")
        raise ConnectionRefusedError

    sales_df = sales(
        make_df(spark, [make_message(f"{n}") for n in range(20)])
    ).coalesce(1)
    enrich = enrichment.make_service_enricher(
        lambda: failing_service, 3, 0, calls_per_task=1, **breaker
    )
    assert (
        collect_sorted_rows(enrich(sales_df), "service_error")
        == [("ConnectionRefusedError",)] * 20
    )
    assert len(call_log.read_text()) == calls


@pytest.mark.parametrize("data_dir", ["awkward", "sf0.001"], indirect=True)
def test_custom_service_can_enrich_members_only(spark, data_dir):
    def members_only_service(request, response_text=enrichment.PLACEHOLDER_RESPONSE):
        if request["member_key"] is None:
            raise LookupError
        return response_text

    baseline_df = loyalty.enrich_constant(spark, data_dir)
    enriched_df = loyalty.loyalty_service_enrichment(
        spark, data_dir, members_only_service
    )
    assert enriched_df.count() == baseline_df.count()
    successful_df = enriched_df.filter("service_error IS NULL").drop("service_error")
    assert collect_sorted_rows(successful_df) == collect_sorted_rows(
        baseline_df.filter("member_key IS NOT NULL")
    )


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_upserts_are_order_independent(spark, tmp_path, order):
    update_batches = [
        [update(1, "removed", 10), update(5, "tied", 10, "Silver")],
        [update(2, "removed", 20, None), update(9, "back", 5, None)],
        [update(4, "tied", 10, "Bronze"), update(3, "back", 30, "Platinum")],
    ]
    table = loyalty.ResponseTable(spark, tmp_path / "responses")
    table.merge(responses(spark, [("removed", response()), ("untouched", None)]))
    for index in (*order, order[0]):
        table.merge(
            make_df(spark, update_batches[index], schemas.LOYALTY_UPDATE_SCHEMA)
        )
    assert collect_sorted_rows(table.read(), "member_key", "update_id", "response") == [
        ("back", 3, response("Platinum")),
        ("tied", 5, response("Silver")),
        ("untouched", None, None),
    ]


def test_sale_joins_membership_as_of_publish_time(spark):
    publish_seconds = {"a": 9, "b": 10, "c": 5000, "d": 9000}
    rows = [
        make_message(name, second=second, member="M")
        for name, second in publish_seconds.items()
    ]
    updates = [
        update(2, "M", 10, "Silver"),
        update(1, "M", 10),
        update(3, "M", 9000, None),
    ]
    joined_df = loyalty.join_membership_as_of(
        sales(
            make_df(
                spark, [*rows, make_message("e"), make_message("f", member="stranger")]
            )
        ),
        responses(spark, [("M", response("Bronze"))]),
        make_df(spark, updates, schemas.LOYALTY_UPDATE_SCHEMA),
    )
    assert collect_sorted_rows(
        joined_df, "message_id", "origin", "update_id", TIER_COLUMN
    ) == [
        ("a", "snapshot", None, "Bronze"),
        ("b", "update", 2, "Silver"),
        ("c", "update", 2, "Silver"),
        ("d", "removed", 3, ""),
        ("e", "none", None, ""),
        ("f", "none", None, ""),
    ]
