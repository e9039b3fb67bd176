"""Edge-case rows for every input table. Card numbers and corrupt payloads are synthetic."""

from tests.samples import (
    ABSENT,
    LINE_ITEMS_PATH,
    RECEIPTS_PATH,
    REQUEST_PATH,
    at,
    card_line,
    changed,
    document,
    event,
    make_message,
    payload,
    response,
    sale_line,
    tier_row,
    update,
)

DAY = 86_400


def edge_case_documents():
    bundle_lines = [sale_line(sku) for sku in ("a", "b", "b", "", "é", "😀", "￮")]
    taxes = [
        {"TaxAuthority": "", "Percent": percent, "TaxableAmount": "1", "Amount": "-1"}
        for percent in ("8", "8", "8.00", "x")
    ]
    max_amount = "999999999.99"
    receipts = document()["Transaction"]["stmt:TransactionExtension"]["stmt:Receipt"]
    discounts = [{"TRANSACTION_DISCOUNT_AMOUNT": text} for text in ("1.5", "N/A", "2")]
    return [
        *(
            document(f"bundle{n}", bundle_lines, ended=300 * n, sequence=f"0{3 * n}")
            for n in range(6)
        ),
        document(
            "cards",
            [card_line("0000"), card_line("0001"), card_line("")],
            store="zoned",
        ),
        document("shared card", [card_line("0001")], store="zoned", ended=6 * DAY),
        document("", [], store="", total="", sequence="-1"),
        document(
            "huge", [sale_line(amount=max_amount, paid=max_amount)], total=max_amount
        ),
        document(
            "return", [sale_line(amount="-5", quantity="-1", VoidFlag=True)], total="-5"
        ),
        document("unknown zone", store="nowhere", ended=-400 * DAY),
        changed(f"{LINE_ITEMS_PATH}/0/Sale/Tax", [*taxes, 5, None]),
        changed("Transaction/-CancelFlag", True),
        changed("Transaction/EndDateTime", "2024-02-30T00:00:00Z"),
        changed("Transaction/BusinessDayDate", "2024-3-4"),
        changed("Transaction/OperatorID/-EmployeeID", ABSENT),
        changed("Transaction/a.b[]", {"": [[], {}, [None, 1.5, -7, False]]}),
        changed(f"{RECEIPTS_PATH}/0", None),
        changed(f"{RECEIPTS_PATH}/1", "text"),
        changed(RECEIPTS_PATH, receipts[1]),
        changed(RECEIPTS_PATH, receipts[1:]),
        changed(RECEIPTS_PATH, []),
        changed(
            f"{REQUEST_PATH}/TENDER",
            [{"TENDER_TYPE": "Cash"}, {}, 5, {"TENDER_TYPE": ""}],
        ),
        changed(f"{REQUEST_PATH}/TRANSACTION_DISCOUNTS/DISCOUNT_LINE", discounts),
        changed("Transaction/RetailTransaction", None),
        changed(LINE_ITEMS_PATH, [None]),
        payload(document("latin")).replace(b"Zo\\u00eb", b"Zo\xeb\xed\xa0\x80"),
        b'{"PrimaryAccountNumber" : "00001',
        b"null",
        b"",
    ]


def odd_tables():
    payloads = [payload(content) for content in edge_case_documents()]
    members = ["M1", "M2", "M000000000", "m1 ", "", None, "M3"]
    messages = [
        make_message(
            f"{n}",
            content,
            n * DAY // 3,
            None,
            id=f"id{n}",
            member=members[n % 7],
            firmware=None,
        )
        for n, content in enumerate(payloads)
    ]
    resends = [
        (f"again{n}", at(n * DAY + 600), *row[2:])
        for n, row in enumerate(messages[::4])
    ]
    headers = [None, [], [("id", b"\xff")], [("id", b"1"), ("id", None)]]
    headers += [[(None, b""), ("id", b"1")]]
    records = [
        ("t", n % 2, n * n + 2**33, at(n // 9), None, headers[n % 5], content)
        for n, content in enumerate([None, *payloads])
    ]
    filename_templates = [
        "{}.json",
        "_{}.json",
        ".{}.json",
        "{} (1).json",
        "{}.JSON",
        "{}%20#?*.json",
    ]
    events = [
        event("bundle0", lines=["1", "N/A", None]),
        event("", store="", day="2024-02-30", total=" 1"),
        event("B1", day="2023-12-31", total="-0.00"),
        event("B2", day="2024-02-19", lines=["4", "6"]),
        event("B3", store="nowhere", day="2024-01-05", total="1e2", lines=["-3"]),
    ]
    tiers = ["Gold", "Gold", "", "GOLD", "Bronze", "Gold", "Platinum"]
    day_offsets = [-90, -60, -60, -60, -30, -29, 0]
    attribute_pairs = [("b", "1"), ("a", None), ("b", "2")]
    return {
        "pos_messages": [
            *messages,
            *messages[:3],
            *resends,
            (*make_message("bare")[:3], None, b"{}"),
        ],
        "broker_records": records + records[:4],
        "order_files": [
            (filename_templates[n % 6].format(n), at(0), content)
            for n, content in enumerate(payloads)
        ],
        "loyalty_responses": [
            ("M1", response()),
            ("M2", None),
            ("M3", response(gender=None)),
        ],
        "loyalty_updates": [
            update(
                n // 2, members[n // 2 % 3], n // 4 * 300, [*tiers, None][n // 2 % 8]
            )
            for n in range(40)
        ],
        "event_archive": events + events[:2],
        "tier_archive": [
            *(
                tier_row("7", day, tier)
                for day, tier in zip(day_offsets, tiers, strict=True)
            ),
            *[
                tier_row("8", -45, "Silver"),
                tier_row("", 9),
                (*tier_row("9", 0)[:-1], None),
            ]
            * 2,
        ],
        "deadletter_archive": [
            (attribute_pairs[: n % 4], content.decode(errors="replace"), content)
            for n, content in enumerate(payloads * 2)
        ],
        "store_directory": [
            ("zoned", None, None, "NL", None, "America/St_Johns"),
            ("nowhere", None, None, None, "unknown", "Mars/Olympus"),
            ("0042", None, None, None, None, None),
        ],
    }
