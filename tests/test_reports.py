"""Test reports and audits against hand-computed results on small synthetic datasets.

Second 0 and day 0 are noon UTC on Monday 2024-03-04. Expected rows are pipe-delimited strings.
"""

import pytest

from tests.samples import (
    ABSENT,
    RECEIPTS_PATH,
    REQUEST_PATH,
    at,
    card_line,
    changed,
    document,
    event,
    make_message,
    payload,
    sale_line,
    tier_row,
    write_tables,
)
from tests.support import ROWS_PER_TASK, settings
from tillworks.catalog import all_queries
from tillworks.schemas import EVENT_HISTORY_SCHEMA

HOUR, DAY = 3600, 86_400


def _format_value(value):
    return (
        "-"
        if value is None
        else f"{value:.4g}" if isinstance(value, float) else str(value)
    )


@pytest.fixture
def report(request, spark, tmp_path):
    """Return a runner for the query under test. The test must be named ``test_<query name>``."""
    query = all_queries()[request.node.originalname.removeprefix("test_")]

    def run_query(**tables):
        rows = query(spark, write_tables(tmp_path, **tables)).collect()
        return sorted("|".join(map(_format_value, row)) for row in rows)

    return run_query


def feed(*documents, **attributes):
    return [
        make_message(f"m{index}", doc, **attributes)
        for index, doc in enumerate(documents)
    ]


def basket(skus):
    return document(lines=[sale_line(sku) for sku in skus])


def event_with(row, **overrides):
    return tuple(
        overrides.get(name, value)
        for name, value in zip(EVENT_HISTORY_SCHEMA.names, row)
    )


def record(offset, value=None, publisher_id=None, partition=0, second=0):
    headers = publisher_id and [("id", b"overruled"), ("id", publisher_id.encode())]
    return "t", partition, offset, at(second), None, headers, value and payload(value)


def test_daily_store_sales(report):
    archive = [
        event(),
        event(),
        event(total="-0.50"),
        event(total="1,5"),
        event(day="2024-02-30"),
    ]
    archive += [
        event_with(event(total="1.005"), workstationid="7"),
        event(store="42", total=""),
    ]
    assert report(
        event_archive=archive, pos_messages=feed(document(total="2.5")) * 2
    ) == [
        "0042|2024-03-04|6|4|22.00|2.28|4.50|5.5|2",
        "42|2024-03-04|1|0|0.00|0.00|0.00|-|1",
    ]


def test_region_sales_rollup(report):
    stores = [("1", "", "", "TX", "South", None), ("2", "", "", None, "South", None)]
    archive = [
        event(store="1"),
        event(store="2", total="N/A"),
        event(store="01", day="2024-03-31"),
    ]
    assert report(event_archive=archive, store_directory=stores) == [
        "2024-03-01|chain|*|*|*|3|20.00",
        "2024-03-01|region|South|*|*|2|10.00",
        "2024-03-01|region|unknown|*|*|1|10.00",
        "2024-03-01|state|South|TX|*|1|10.00",
        "2024-03-01|state|South|unknown|*|1|0.00",
        "2024-03-01|state|unknown|unknown|*|1|10.00",
        "2024-03-01|store|South|TX|1|1|10.00",
        "2024-03-01|store|South|unknown|2|1|0.00",
        "2024-03-01|store|unknown|unknown|01|1|10.00",
    ]


def test_tender_mix(report):
    archive = [
        event_with(event(), tender_type=tender)
        for tender in (" CASH ", "cash", "cash\t", "  ")
    ]
    assert report(event_archive=[*archive, event(day="2024-04-01", total="-3")]) == [
        "0042|2024-03-01|cash\t|1|10.00|0.25",
        "0042|2024-03-01|cash|2|20.00|0.5",
        "0042|2024-03-01|unknown|1|10.00|0.25",
        "0042|2024-04-01|cash|1|-3.00|1",
    ]


def test_store_sales_trend(report):
    totals = {"2024-02-26": "1", "2024-03-01": "20", "2024-03-04": "300"}
    assert report(
        event_archive=[event(day=day, total=totals[day]) for day in totals]
    ) == [
        "0042|2024-02-26|1.00|1.00|1.00|-",
        "0042|2024-02-27|0.00|1.00|1.00|-",
        "0042|2024-02-28|0.00|1.00|1.00|-",
        "0042|2024-02-29|0.00|1.00|1.00|-",
        "0042|2024-03-01|20.00|21.00|20.00|-",
        "0042|2024-03-02|0.00|21.00|20.00|-",
        "0042|2024-03-03|0.00|21.00|20.00|-",
        "0042|2024-03-04|300.00|320.00|320.00|1.00",
    ]


def test_local_hour_traffic(report):
    # Daylight saving time starts in New York between the first and second Mondays.
    stores = [
        ("NY", "", "", "", "", "America/New_York"),
        ("X", "", "", "", "", "Nowhere/Land"),
    ]
    sales = [document(store="NY", ended=week * 7 * DAY, total="1") for week in range(3)]
    sales += [
        document(store="NY", ended=-8 * HOUR, total="2"),
        document(store="X", total=""),
    ]
    assert report(pos_messages=feed(*sales), store_directory=stores) == [
        "NY|1|7|1|1|1.00",
        "NY|1|8|2|2|2.00",
        "NY|7|23|1|1|2.00",
        "X|1|12|1|1|0.00",
    ]


def test_operator_void_rates(report):
    voided = document(lines=[sale_line(VoidFlag="true"), sale_line(VoidFlag="TRUE")])
    cancelled = changed("Transaction/-CancelFlag", "true", basket("ab"))
    empty_basket = changed("Transaction/OperatorID/-EmployeeID", "09", basket(""))
    assert report(pos_messages=feed(voided, cancelled, empty_basket)) == [
        "0042|09|1|0|0|0|-|0.25",
        "0042|9|2|1|4|1|0.25|-",
    ]


def test_top_skus_per_store(report):
    lines = [sale_line(str(sku), "5", "1") for sku in range(1, 12)]
    lines += [
        sale_line("7", "2", "x"),
        sale_line("1", "N/A"),
        sale_line("2", VoidFlag="true"),
    ]
    refund = document(lines=[sale_line("7", "-1", "-0.25")])
    tied_skus = zip(range(2, 11), "1 10 11 2 3 4 5 6 8".split())
    assert report(pos_messages=feed(document(lines=lines), refund)) == sorted(
        [
            "0042|1|7|6.00|0.75|2",
            *(f"0042|{rank}|{sku}|5.00|1.00|1" for rank, sku in tied_skus),
        ]
    )


def test_tax_by_authority(report):
    tax = {
        "TaxAuthority": "City",
        "Percent": "8.00",
        "TaxableAmount": "-10",
        "Amount": "-0.8",
    }
    multi_tax_line = changed("Sale/Tax", [tax, tax, tax | {"Amount": ""}], sale_line())
    sunday = document(lines=[sale_line(), multi_tax_line], ended=6 * DAY)
    monday = document(ended=7 * DAY)
    assert report(pos_messages=feed(sunday, monday)) == [
        "2024-03-04|City|8.00|3|1|8.50|0.40",
        "2024-03-11|City|8.00|1|1|28.50|2.00",
    ]


def test_item_type_markdown(report):
    prices = [("A", "10", "7.5", "2"), ("A", "5", "5.00", "1"), ("A", "5", "", "1")]
    lines = [
        ("0", item_type, *rest, "0", qty)
        for item_type, *rest, qty in [*prices, (None, "0", "1", "-1")]
    ]
    assert report(event_archive=[event_with(event(), line_items=lines)]) == [
        "2024-03-01|A|2|1|3.00|25.0000|20.0000|0.2",
        "2024-03-01||1|0|-1.00|0.0000|-1.0000|-",
    ]


def test_basket_pairs(report):
    baskets = map(basket, ["ab", "bac", "abbc", "a", "d", ""])
    assert report(pos_messages=feed(*baskets)) == ["a|b|3|4|3|0.75|1.25"]


def test_frequent_itemsets(report):
    baskets = map(basket, ["abcd"] * 4 + ["cba", "a", "e", "e", ""])
    assert report(pos_messages=feed(*baskets)) == [
        "a,b,c|3|5|0.625",
        "a,b|2|5|0.625",
        "a,c|2|5|0.625",
        "a|1|6|0.75",
        "b,c|2|5|0.625",
        "b|1|5|0.625",
        "c|1|5|0.625",
    ]


def test_member_current_tier(report):
    rows = [
        tier_row("1", 0),
        tier_row("1", 2, "Gold"),
        tier_row("1", 2, "GOLD"),
        tier_row("", 9),
    ]
    rows += [(*tier_row("2", 0)[:-1], None)]
    assert report(tier_archive=rows * 2) == [
        "1|A1|Active|Gold|2024-03-04 12:00:00|2024-03-06 12:00:00|3"
    ]


@pytest.mark.parametrize("rows_per_task", [250_000, 1], ids=["calm", "crowded"])
def test_member_tier_periods(spark, report, rows_per_task):
    daily_tiers = [(0, "Gold"), (1, "Gold"), (2, "Silver"), (2, "Bronze"), (3, "Gold")]
    with settings(spark, {ROWS_PER_TASK: rows_per_task}):
        assert report(
            tier_archive=[tier_row("1", *entry) for entry in daily_tiers * 2]
        ) == [
            "1|1|Gold|2024-03-04 12:00:00|2024-03-06 12:00:00|False|2",
            "1|2|Bronze|2024-03-06 12:00:00|2024-03-06 12:00:00|False|1",
            "1|3|Silver|2024-03-06 12:00:00|2024-03-07 12:00:00|False|1",
            "1|4|Gold|2024-03-07 12:00:00|-|True|1",
        ]


def test_tier_transition_matrix(report):
    # Every row has Silver as its previous tier. Day 28 is April 1.
    rows = [tier_row(party, day, "Silver") for party in "12" for day in (0, 1)]
    assert report(tier_archive=[*rows, tier_row("1", 27), tier_row("1", 28)]) == [
        "2024-03-01|Silver|Gold|1|1|0|0.3333",
        "2024-03-01|Silver|Silver|2|2|0|0.6667",
        "2024-04-01|Gold|Gold|1|1|1|1",
    ]


def test_tier_population_daily(report):
    rows = [tier_row("1", 0), tier_row("2", 29), tier_row("2", 31, "Silver")]
    daily_counts = report(tier_archive=rows)
    assert daily_counts[:29] == [f"{at(day * DAY):%F}|Gold|1|1" for day in range(29)]
    assert daily_counts[29:] == [
        "2024-04-02|Gold|2|2",
        "2024-04-03|Gold|2|1",
        "2024-04-04|Gold|1|0",
        "2024-04-04|Silver|1|1",
    ]


def test_member_cohort_retention(report):
    visits = [("1", 0), ("1", 14), ("1", 20), ("2", 6), ("3", 7)]
    assert report(tier_archive=[tier_row(*visit) for visit in visits]) == [
        "2024-03-04|0|2|2|1",
        "2024-03-04|1|2|0|0",
        "2024-03-04|2|2|1|0.5",
        "2024-03-11|0|1|1|1",
        "2024-03-11|1|1|0|0",
    ]


def test_tier_projection(report):
    # One of the two weekly transitions from Silver goes to Gold. There are none from Gold.
    rows = [tier_row("1", 0, "Silver"), tier_row("1", 7), tier_row("2", 0, "Silver")]
    expected = [
        f"{week}|{tier}|{parties:.4g}"
        for week in range(14)
        for tier, parties in dict(
            Bronze=0, Silver=2**-week, Gold=2 - 2**-week, Platinum=0
        ).items()
    ]
    assert report(tier_archive=[*rows, tier_row("2", 30, "GOLD")]) == sorted(expected)


def test_member_rfm(report):
    purchases = [
        ("A", 0, "5"),
        ("B", 3, "5"),
        ("C", 3, "9"),
        ("C", 1, "-8"),
        ("A", 9, "N/A"),
    ]
    messages = [
        make_message(
            f"{member}{day}", document(ended=day * DAY, total=total), member=member
        )
        for member, day, total in purchases
    ]
    assert report(pos_messages=messages) == [
        "A|3|1|5.00|1|1|2",
        "B|0|1|5.00|2|1|2",
        "C|0|2|1.00|2|4|1",
    ]


def test_member_households(report):
    cards = {"C": "1", "B": "12", "D": "2", "E": "3", "F": "", "M000000000": "13"}
    messages = [
        make_message(
            member, document(lines=[*map(card_line, cards[member])]), member=member
        )
        for member in cards
    ]
    assert report(pos_messages=messages) == [
        "B|B|3|2",
        "C|B|3|2",
        "D|B|3|2",
        "E|E|1|1",
        "F|F|1|0",
    ]


def test_ingest_audit(report):
    size = len(payload(document()))
    messages = [
        make_message("a", b"{", id="1"),
        make_message("b", document(), 12 * HOUR, id="1"),
    ]
    messages += [make_message("c", document(), 12 * HOUR - 1)] * 2 + [
        make_message("d", b"{}")
    ]
    assert report(pos_messages=messages) == [
        f"2024-03-04|duplicate|1|{size}|0|0",
        "2024-03-04|malformed_json|1|1|0|0",
        "2024-03-04|missing_transaction|1|2|0|0",
        f"2024-03-04|valid|1|{size}|1|1",
        f"2024-03-05|duplicate|1|{size}|0|0",
    ]


def test_missing_field_report(report):
    no_barcode = changed(f"{REQUEST_PATH}/BARCODE", None, document(store=""))
    messages = [
        make_message("a", no_barcode, 0, firmware="v1"),
        make_message(
            "b",
            changed(f"{REQUEST_PATH}/TENDER", [], no_barcode),
            5,
            None,
            firmware="v1",
        ),
        make_message("c", changed(RECEIPTS_PATH, ABSENT)),
    ]
    assert report(pos_messages=messages) == [
        "v1|barcode|2|1|2024-03-04 12:00:00|2024-03-04 12:00:05",
        "v1|tender_type|1|0|2024-03-04 12:00:05|2024-03-04 12:00:05",
    ]


def test_id_conflict_audit(report):
    records = [record(9, document("a"), "tie"), record(10, document("b"), "tie")]
    records += [
        record(1, None, "cut"),
        *(record(offset, document("c"), "cut") for offset in (2, 3)),
    ]
    records += [record(4, document(), "same"), record(5, document(), "same")]
    assert report(broker_records=records * 2) == [
        "cut|3|2|t/0/1|False|1",
        "tie|2|2|t/0/10|True|1",
    ]


def test_broker_offset_gaps(report):
    records = [
        record(5),
        record(6, second=9),
        record(2**33, second=1),
        record(8, partition=1),
    ]
    assert report(broker_records=records * 2) == [
        "t|0|7|8589934591|8589934585|2024-03-04 12:00:09|2024-03-04 12:00:01"
    ]


def test_till_sequence_gaps(report):
    sales = [document(sequence=number) for number in ("2", "03", "3", "7", "5x")]
    sales += [
        changed(RECEIPTS_PATH, [], document(sequence="4")),
        document(sequence="6", ended=DAY),
    ]
    assert report(pos_messages=feed(*sales)) == ["0042|007|2024-03-04|4|6|3"]


def test_repeated_sales_audit(report):
    sales = [document("thrice", total="4")] * 3 + [
        document("thrice", total="4.0"),
        document("once"),
    ]
    assert report(pos_messages=feed(*sales) * 2) == ["0042|1|2|8.00"]


def test_files_feed_reconciliation(report):
    uploads = {
        "same": document("a"),
        "other": document("a", total="30.780"),
        "lost": document("b"),
    }
    uploads |= {"blank": document(""), "broken": b"{", ".hidden": document("a")}
    files = [
        (f"{name}.json", at(0), payload(content)) for name, content in uploads.items()
    ]
    loaded_tables = {
        "pos_messages": feed(document("a")),
        "event_archive": [event("a")] * 2,
    }
    assert report(order_files=files, **loaded_tables) == [
        "blank.json||no_barcode|0|0",
        "broken.json|-|rejected|0|0",
        "lost.json|b|missing|0|0",
        "other.json|a|different|3|0",
        "same.json|a|same|3|1",
    ]


def test_receipt_disagreement(report):
    first_receipt = {
        "BARCODE": "B1",
        "TAXTOTAL": "2.280",
        "TENDER_TOTAL": "30.78",
        "TENDER": [],
    }
    first_receipt["TRANSACTION_DISCOUNTS"] = {
        "DISCOUNT_LINE": {"TRANSACTION_DISCOUNT_AMOUNT": "4.50"}
    }
    assert report(
        pos_messages=feed(changed(f"{RECEIPTS_PATH}/0/receipt/request", first_receipt))
    ) == [
        "m0|taxtotal|2.280|2.28",
        "m0|tender_type|-|Cash",
    ]


def test_totals_reconciliation(report):
    archive = [event("fine", lines=["12", "-2"]), event("short", lines=["9.99"])]
    archive += [event("odd", lines=["10", "x"])]
    archive += [event_with(event("none", total="0"), itemcount="2")]
    assert report(event_archive=archive) == [
        "none|0042|2024-03-04 12:00:00|0|0.00|0.00|2",
        "odd|0042|2024-03-04 12:00:00|2|-|-|0",
        "short|0042|2024-03-04 12:00:00|1|9.99|0.01|0",
    ]


def test_publish_lag_by_store(report):
    lags = [-1, 0, 2, 600, 600.000001, 900]
    messages = [make_message(str(lag), second=lag) for lag in lags]
    assert report(pos_messages=messages) == ["0042|6|2000000|900000000|900000000|2|1"]


def test_document_path_profile(report):
    messages = [
        make_message("a", b'{"k": [1, 2.5, "3", null]}', 5),
        make_message("b", b'{"k": []}', 1),
    ]
    assert report(pos_messages=[*messages, messages[0], make_message("c", b"{")]) == [
        "$.k[]|null|1|1|2024-03-04 12:00:05",
        "$.k[]|number|1|2|2024-03-04 12:00:05",
        "$.k[]|string|1|1|2024-03-04 12:00:05",
        "$.k|array|2|2|2024-03-04 12:00:01",
        "$|object|2|2|2024-03-04 12:00:01",
    ]
