"""Test field extraction and document reject reasons. All malformed inputs are synthetic."""

import pytest
from pyspark.sql.functions import array_size

from tests.samples import (
    ABSENT,
    LINE_ITEMS_PATH,
    RECEIPTS_PATH,
    REQUEST_PATH,
    card_line,
    changed,
    document,
    iter_paths,
    make_df,
    make_message,
    payload,
    sale_line,
    write_tables,
)
from tests.support import assert_matches_sql, connect_duckdb, collect_sorted_rows
from tillworks.catalog import all_queries, get_reference_sql
from tillworks.functions import poslog
from tillworks.operators import history
from tillworks.operators.parsing import parse_messages, sales
from tillworks.schemas import LOYALTY_FIELDS, SALE_FIELDS

VALID_PAYLOAD = payload(document())
SAMPLE_RECEIPT = document()["Transaction"]["stmt:TransactionExtension"]["stmt:Receipt"][
    1
]
REQUIRED_PATHS = [f"Transaction/{path}" for path in poslog.HEADER_PATHS.values()] + [
    f"{REQUEST_PATH}/{path}" for path in poslog.RECEIPT_PATHS.values()
]
PAYLOADS_BY_OUTCOME = {
    "malformed_json": [
        b"",
        b" \r\n",
        b"a\xffb",
        b"\xef\xbb\xbf" + VALID_PAYLOAD,
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace(b",", b"", 1),
        b"<Transaction/>",
        b"404 Not Found",
        b"[" * 100_000,
        VALID_PAYLOAD.decode().encode("utf-16-le"),
        VALID_PAYLOAD[:-1] + b",}",
        VALID_PAYLOAD.replace(b'"Transaction"', b"Transaction"),
        VALID_PAYLOAD.replace(b'"', b"'"),
    ],
    "missing_transaction": [
        {},
        b"null",
        [document()],
        {"Transaction": "text"},
        {"transaction": document()["Transaction"]},
    ],
    "missing_receipt": [
        changed(RECEIPTS_PATH, [SAMPLE_RECEIPT]),
        changed(RECEIPTS_PATH, SAMPLE_RECEIPT),
        changed(RECEIPTS_PATH, {"1": SAMPLE_RECEIPT}),
        changed(REQUEST_PATH, "text"),
        changed(RECEIPTS_PATH, ABSENT, changed(LINE_ITEMS_PATH, ABSENT)),
    ],
    "missing_field": [
        *(
            changed(path.replace(".", "/"), value)
            for path in REQUIRED_PATHS
            for value in (ABSENT, None)
        ),
        VALID_PAYLOAD.replace(b"BARCODE", b"barcode"),
        changed(f"{REQUEST_PATH}/TENDER", [{"TENDER_TYPE": "Cash"}]),
        changed("Transaction/OperatorID", '{"-OperatorName": "Zoë"}'),
        changed(f"{REQUEST_PATH}/BARCODE", ABSENT, changed(LINE_ITEMS_PATH, [5])),
    ],
    "bad_line_items": [
        changed(LINE_ITEMS_PATH, lines)
        for lines in (ABSENT, None, sale_line(), [5], [{}, None], [[]], ["{}"])
    ],
    None: [
        document(lines=[]),
        document(lines=[{}, {"Sale": "text"}]),
        document(store=""),
        changed(f"{RECEIPTS_PATH}/0", 5),
        changed(f"{RECEIPTS_PATH}/0/receipt/request/TENDER", []),
        changed("Transaction/-CancelFlag", "true"),
        VALID_PAYLOAD.replace(b"Zo\\u00eb", b"Zo\xeb"),
        VALID_PAYLOAD + b" trailing text",
    ],
}


def parse_single_message(spark, content, **kwargs):
    return parse_messages(
        make_df(spark, [make_message("m", content)]), detailed=True, **kwargs
    ).first()


@pytest.mark.parametrize("reason", PAYLOADS_BY_OUTCOME)
def test_assigns_expected_reject_reason(spark, reason):
    messages = [
        make_message(f"{i:02}", content)
        for i, content in enumerate(PAYLOADS_BY_OUTCOME[reason])
    ]
    actual = collect_sorted_rows(
        parse_messages(make_df(spark, messages)), "message_id", "reject_reason"
    )
    assert actual == [(row[0], reason) for row in messages]


def test_extracts_second_receipt_fields_and_price_paid(spark):
    row = parse_single_message(spark, document(), lines=poslog.sale_lines())
    header = ["0042", "007", "2024-03-04", "Zoë", "3"]
    assert [row[name] for name in SALE_FIELDS] == [
        *header,
        "30.78",
        "Cash",
        "4.50",
        "2.28",
        "B1",
    ]
    assert row.lines == [("0", "Stock", "12.00", "9.50", "28.50", "3.00")]


@pytest.mark.parametrize(
    "path, oddity",
    [
        ("Transaction/Unknown", "plain"),
        (f"{RECEIPTS_PATH}/0/receipt/request/TENDER", []),
        (f"{RECEIPTS_PATH}/0", 5),
        (f"{LINE_ITEMS_PATH}/1/Sale", "text"),
    ],
)
def test_unrelated_schema_mismatch_does_not_affect_values_or_validation(
    spark, path, oddity
):
    content = changed(path, oddity, document(lines=[sale_line(quantity=10**45), {}]))
    duplicate_keys = b'"x": 1, "x": 2, "BARCODE": "B1", "BARCODE": %d' % (10**40 + 1)
    text = payload(content).replace(b'"BARCODE": "B1"', duplicate_keys)
    row = parse_single_message(spark, text, lines=poslog.sale_lines())
    assert (row.reject_reason, row.barcode) == (None, str(10**40 + 1))
    assert [line.quantity for line in row.lines] == [str(10**45)]


def test_document_exceeding_parser_limits_is_quarantined(spark):
    for extra in (b'"x":' + b"[" * 1100 + b"]" * 1100, b'"' + b"k" * 60_000 + b'":1'):
        assert (
            parse_single_message(
                spark, b"{" + extra + b"," + VALID_PAYLOAD[1:]
            ).reject_reason
            == "malformed_json"
        )


@pytest.mark.parametrize(
    "name", ["validate_transactions", "json_string_fields", "line_item_extract"]
)
def test_matches_reference_sql_on_mutated_and_truncated_payloads(spark, tmp_path, name):
    original = document(lines=[sale_line(), card_line("0000")])
    replacements = [
        ABSENT,
        None,
        "",
        "text",
        7,
        True,
        {},
        [],
        [[]],
        [5],
        [None],
        {"key": [{}]},
    ]
    contents = [
        changed(path, value, original)
        for path in iter_paths(original)
        for value in replacements
    ]
    text = payload(original)
    contents += [text[:end] for end in range(len(text))]
    # Keep opening braces: deleting one closes the document early, and trailing text is ignored.
    contents += [
        text[:i] + text[i + 1 :] for i in range(len(text)) if text[i] != ord("{")
    ]
    messages = [make_message(f"{i}", content) for i, content in enumerate(contents)]
    data_dir = write_tables(tmp_path, pos_messages=messages)
    assert_matches_sql(
        all_queries()[name](spark, data_dir),
        connect_duckdb(data_dir),
        get_reference_sql(name),
    )


def test_receipt_index_is_configurable(spark):
    assert parse_single_message(spark, document(), receipt_index=0).barcode == "decoy"
    assert (
        parse_single_message(spark, document(), receipt_index=2).reject_reason
        == "missing_receipt"
    )
    with pytest.raises(ValueError):
        poslog.receipt_fields(-1)


def test_values_are_preserved_as_raw_strings(spark):
    row = parse_single_message(
        spark, document(barcode=10**24, store=True, total=" 12,50 ")
    )
    assert (row.barcode, row.retailstoreid, row.tender_total) == (
        str(10**24),
        "true",
        " 12,50 ",
    )


def test_sale_lines_exclude_incomplete_and_live_lines_also_exclude_voided(spark):
    lines = [
        sale_line("a"),
        sale_line("b", quantity=None),
        sale_line("c", quantity=""),
        sale_line("d", VoidFlag="true"),
        sale_line("e", VoidFlag=True),
        sale_line("f", VoidFlag="TRUE"),
    ]
    extra_columns = {
        "kept": poslog.sale_lines("sku")["sku"],
        "live": poslog.live_lines("sku")["sku"],
    }
    row = parse_single_message(spark, document(lines=lines), **extra_columns)
    assert (row.kept, row.live) == (list("acdef"), list("acf"))
    row = parse_single_message(
        spark,
        changed("Transaction/-CancelFlag", "true", document(lines=lines)),
        **extra_columns,
    )
    assert (row.kept, row.live) == (list("acdef"), [])


def test_item_id_may_be_array_single_object_or_absent(spark):
    sku = {"-Type": "SKU", "#text": "1"}
    item_ids = [
        sku,
        [5, sku, sku | {"#text": "2"}],
        [{"-Type": "SKU"}, sku],
        [],
        "1",
        ABSENT,
    ]
    lines = [changed("Sale/ItemID", item_id, sale_line()) for item_id in item_ids]
    row = parse_single_message(
        spark, document(lines=lines), skus=poslog.sale_lines("sku")["sku"]
    )
    assert row.skus == ["1", "1", None, None, None, None]


def test_card_numbers_are_distinct_and_non_empty(spark):
    lines = [
        card_line("0000"),
        card_line(""),
        card_line("0000"),
        {"Tender": []},
        sale_line(),
    ]
    assert parse_single_message(
        spark, document(lines=lines), cards=poslog.card_numbers()
    ).cards == ["0000"]


def test_dedup_selects_first_message_per_key_even_if_rejected(spark):
    messages = [
        make_message("cut-off", VALID_PAYLOAD[:50], id="x"),
        make_message("whole", second=1, id="x"),
        make_message("9", id="tie"),
        make_message("10", id="tie"),
        make_message("y", VALID_PAYLOAD),
        make_message("z", VALID_PAYLOAD, id="y"),
        make_message("blank", VALID_PAYLOAD, id=""),
        make_message("blank", VALID_PAYLOAD, id=""),
        make_message("cased", VALID_PAYLOAD, ID="tie"),
    ]
    actual = collect_sorted_rows(sales(make_df(spark, messages)), "message_id")
    assert actual == [("10",), ("blank",), ("cased",), ("y",), ("z",)]


def test_working_record_preserves_raw_json_and_has_empty_loyalty_fields(spark):
    record = history.build_working_records(
        sales(make_df(spark, [make_message("m", b" " + VALID_PAYLOAD)]))
    ).first()
    assert record.poslog_json == " " + VALID_PAYLOAD.decode()
    empty_fields = (
        *LOYALTY_FIELDS,
        "total_point_balance",
        "loyalty_event_time",
        "loyalty_json",
    )
    assert {record[name] for name in empty_fields} == {""}


def test_routing_retains_payload_only_for_rejected_messages(spark):
    routed = history.route(
        make_df(
            spark, [make_message("bad", b"{", id="1"), make_message("good", id="2")]
        )
    )
    actual = collect_sorted_rows(
        routed, "message_id", "payload", array_size("line_items")
    )
    assert actual == [("bad", b"{", None), ("good", None, 1)]
