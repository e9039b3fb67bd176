"""Column expressions for parsing, extracting fields from and validating POSLog documents.

Documents are JSON converted from XML: attributes are keys that start with ``-``, and element text
is ``#text``. The expressions here read the parsed document from the ``document`` column. Large
expressions are cached, since building them takes longer than evaluating them on a small batch.
"""

from functools import cache, reduce
from operator import and_, getitem

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    forall,
    get,
    struct,
    transform,
    when,
)

from tillworks.functions.envelope import decode
from tillworks.functions.json_values import as_list, read_json, string_struct_type
from tillworks.functions.values import instant
from tillworks.schemas import LINE_FIELDS, SALE_FIELDS

DOCUMENT = "document"

# Event history stores the second receipt of a sale, regardless of its type.
DEFAULT_RECEIPT_INDEX = 1

# Line items make up most of a document, so each job picks the narrowest schema it needs: minimal
# (object check only), basic (event-history fields) or detailed (adds item IDs, taxes and cards).
_LINE_FIELDS_DDL = "SequenceNumber: string, `-VoidFlag`: string, `-EntryMethod`: string"
_SALE_FIELDS_DDL = """`-ItemType`: string, UnitListPrice: string, ActualSalesUnitPrice: string,
    ExtendedDiscountAmount: string, Quantity: string"""
MINIMAL_LINE_SCHEMA = "struct<SequenceNumber: string>"
BASIC_LINE_SCHEMA = f"struct<{_LINE_FIELDS_DDL}, Sale: struct<{_SALE_FIELDS_DDL}>>"
DETAILED_LINE_SCHEMA = f"""struct<{_LINE_FIELDS_DDL}, Sale: struct<{_SALE_FIELDS_DDL}, ItemID: variant, Tax: variant>,
    Tender: struct<CreditDebit: struct<PrimaryAccountNumber: string>>>"""

# The transaction fields used by at least one job. The parser skips all others.
_TRANSACTION_SCHEMA = """struct<
    RetailStoreID: string, WorkstationID: string, BusinessDayDate: string,
    SequenceNumber: string, EndDateTime: string, `-CancelFlag`: string,
    OperatorID: struct<`-OperatorName`: string, `-EmployeeID`: string>,
    RetailTransaction: struct<ItemCount: string, LineItem: array<{lines}>>,
    `stmt:TransactionExtension`: struct<
        `stmt:Receipt`: array<struct<
            `-ReceiptTextType`: string,
            receipt: struct<request: struct<
                BARCODE: string, TAXTOTAL: string, TENDER_TOTAL: string,
                TENDER: struct<TENDER_TYPE: string>,
                TRANSACTION_DISCOUNTS: struct<
                    DISCOUNT_LINE: struct<TRANSACTION_DISCOUNT_AMOUNT: string>>>>>>>>"""

# Event-history columns and their paths under the transaction.
HEADER_PATHS = {
    "retailstoreid": "RetailStoreID",
    "workstationid": "WorkstationID",
    "businessdaydate": "BusinessDayDate",
    "operatorname": "OperatorID.-OperatorName",
    "itemcount": "RetailTransaction.ItemCount",
}

# Event-history columns and their paths under a receipt's request.
RECEIPT_PATHS = {
    "tender_total": "TENDER_TOTAL",
    "tender_type": "TENDER.TENDER_TYPE",
    "transaction_discount_amount": (
        "TRANSACTION_DISCOUNTS.DISCOUNT_LINE.TRANSACTION_DISCOUNT_AMOUNT"
    ),
    "taxtotal": "TAXTOTAL",
    "barcode": "BARCODE",
}

# Line columns and their paths under a LineItem element. Two names are misleading: the "regular"
# price is the price actually paid, and the "discount amount" is the line amount after discount.
LINE_PATHS = {
    "sequence_number": "SequenceNumber",
    "item_type": "Sale.-ItemType",
    "unit_list_price": "Sale.UnitListPrice",
    "regular_sales_unit_price": "Sale.ActualSalesUnitPrice",
    "extended_discount_amount": "Sale.ExtendedDiscountAmount",
    "quantity": "Sale.Quantity",
}

_ITEM_ID_SCHEMA = string_struct_type("-Type", "#text")
_TAX_ENTRY_SCHEMA = string_struct_type(
    "TaxAuthority", "Percent", "TaxableAmount", "Amount"
)


@cache
def parse(payload: str, lines: str = BASIC_LINE_SCHEMA) -> Column:
    """Parse a binary column into the ``document`` struct, or null if it is not valid JSON."""
    return read_json(
        decode(payload), "Transaction", _TRANSACTION_SCHEMA.format(lines=lines)
    )


def _get_nested_field(column: Column, path: str) -> Column:
    return reduce(getitem, path.split("."), column)


def transaction_value(path: str) -> Column:
    """Return the field at a dotted path under the transaction."""
    return _get_nested_field(col(DOCUMENT), f"Transaction.{path}")


@cache
def header_fields() -> dict[str, Column]:
    return {name: transaction_value(path) for name, path in HEADER_PATHS.items()}


def receipts() -> Column:
    return transaction_value("stmt:TransactionExtension.stmt:Receipt")


def _receipt_request(receipt_index: int) -> Column:
    if receipt_index < 0:
        raise ValueError(f"receipts are counted from 0, got {receipt_index}")
    return _get_nested_field(get(receipts(), receipt_index), "receipt.request")


@cache
def receipt_fields(receipt_index: int = DEFAULT_RECEIPT_INDEX) -> dict[str, Column]:
    request = _receipt_request(receipt_index)
    return {
        name: _get_nested_field(request, path) for name, path in RECEIPT_PATHS.items()
    }


def has_transaction() -> Column:
    return col(DOCUMENT)["Transaction"].isNotNull()


def has_receipt(receipt_index: int = DEFAULT_RECEIPT_INDEX) -> Column:
    return _receipt_request(receipt_index).isNotNull()


def end_time() -> Column:
    """Return the transaction's end timestamp, or null if it is missing or invalid."""
    return instant(transaction_value("EndDateTime"))


def employee_id() -> Column:
    return transaction_value("OperatorID.-EmployeeID")


def is_cancelled() -> Column:
    return transaction_value("-CancelFlag").eqNullSafe("true")


def _line_item_elements() -> Column:
    return transaction_value("RetailTransaction.LineItem")


def count_line_elements() -> Column:
    """Count the LineItem elements of all types."""
    return array_size(_line_item_elements())


def _item_id(element: Column, id_type: str) -> Column:
    entries = as_list(_get_nested_field(element, "Sale.ItemID"), _ITEM_ID_SCHEMA)
    return get(F.filter(entries, lambda entry: entry["-Type"] == id_type), 0)["#text"]


def _line_value(element: Column, name: str) -> Column:
    match name:
        case "voided":
            return element["-VoidFlag"].eqNullSafe("true")
        case "keyed":
            return element["-EntryMethod"].eqNullSafe("Keyed")
        case "sku":
            return _item_id(element, "SKU")
        case "department":
            return _item_id(element, "POSDepartment")
        case "taxes":
            return as_list(_get_nested_field(element, "Sale.Tax"), _TAX_ENTRY_SCHEMA)
    return _get_nested_field(element, LINE_PATHS[name])


@cache
def all_lines(*details: str) -> Column:
    """Return every LineItem in document order, as a struct of the line fields and ``details``.

    Supported details are ``voided`` and ``keyed``, plus ``sku``, ``department`` and ``taxes`` for
    documents parsed with ``DETAILED_LINE_SCHEMA``.
    """
    return transform(
        _line_item_elements(),
        lambda element: struct(
            *(_line_value(element, name).alias(name) for name in LINE_FIELDS + details)
        ),
    )


def is_sale_line(line: Column) -> Column:
    """Check that all six line fields are non-null, which excludes tax, discount and tender lines."""
    return reduce(and_, (line[name].isNotNull() for name in LINE_FIELDS))


@cache
def sale_lines(*details: str) -> Column:
    """Return the sale lines stored in event history, including voided lines."""
    return F.filter(all_lines(*details), is_sale_line)


@cache
def live_lines(*details: str) -> Column:
    """Return the non-voided sale lines, or an empty array if the transaction was cancelled."""
    lines = F.filter(
        all_lines("voided", *details), lambda line: is_sale_line(line) & ~line["voided"]
    )
    return when(is_cancelled(), array()).otherwise(lines)


def card_numbers() -> Column:
    """Return the transaction's distinct payment card numbers. Requires ``DETAILED_LINE_SCHEMA``."""
    numbers = _get_nested_field(
        _line_item_elements(), "Tender.CreditDebit.PrimaryAccountNumber"
    )
    return array_distinct(F.filter(numbers, lambda number: number != ""))


@cache
def reject_reason(receipt_index: int = DEFAULT_RECEIPT_INDEX) -> Column:
    """Return the reason code of the first failed validation, or null if the document is valid.

    Requires the header and receipt columns in addition to ``document``.
    """
    has_required_fields = reduce(and_, (col(name).isNotNull() for name in SALE_FIELDS))
    lines_are_objects = forall(
        _line_item_elements(), lambda element: element.isNotNull()
    ).eqNullSafe(True)
    return (
        when(col(DOCUMENT).isNull(), "malformed_json")
        .when(~has_transaction(), "missing_transaction")
        .when(~has_receipt(receipt_index), "missing_receipt")
        .when(~has_required_fields, "missing_field")
        .when(~lines_are_objects, "bad_line_items")
    )
