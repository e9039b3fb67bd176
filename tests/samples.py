"""Builders for small test inputs. All names, card numbers and corrupt documents are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks import schemas
from tillworks.sources.dataset import TABLE_SCHEMAS, table_path

START = datetime(2024, 3, 4, 12, 0, tzinfo=UTC)
ABSENT = object()
RECEIPTS_PATH = "Transaction/stmt:TransactionExtension/stmt:Receipt"
REQUEST_PATH = f"{RECEIPTS_PATH}/1/receipt/request"
LINE_ITEMS_PATH = "Transaction/RetailTransaction/LineItem"


def at(seconds):
    return START + timedelta(seconds=seconds)


def naive_timestamp(seconds):
    """Return ``at(seconds)`` as a naive datetime, matching what Spark returns."""
    return at(seconds).replace(tzinfo=None)


def sale_line(
    sku="0001", amount="28.50", quantity="3.00", department="11", paid="9.50", **flags
):
    """Build a sale line with a distinct value per price field. ``flags`` become XML attributes."""
    return {
        **{f"-{name}": value for name, value in flags.items()},
        "SequenceNumber": "0",
        "Sale": {
            "-ItemType": "Stock",
            "ItemID": [
                {"-Type": "POSDepartment", "#text": department},
                {"-Type": "SKU", "#text": sku},
            ],
            "UnitListPrice": "12.00",
            "RegularSalesUnitPrice": "11.00",
            "ActualSalesUnitPrice": paid,
            "ExtendedDiscountAmount": amount,
            "Quantity": quantity,
            "Tax": {
                "TaxAuthority": "City",
                "Percent": "8",
                "TaxableAmount": amount,
                "Amount": "2",
            },
        },
    }


def card_line(number):
    return {
        "SequenceNumber": "9",
        "Tender": {"CreditDebit": {"PrimaryAccountNumber": number}},
    }


def _receipt(barcode, tax, total, tender_type, discount):
    request = {
        "BARCODE": barcode,
        "TAXTOTAL": tax,
        "TENDER_TOTAL": total,
        "TENDER": {"TENDER_TYPE": tender_type},
        "TRANSACTION_DISCOUNTS": {
            "DISCOUNT_LINE": {"TRANSACTION_DISCOUNT_AMOUNT": discount}
        },
    }
    return {"receipt": {"request": request}}


def document(
    barcode="B1", lines=None, store="0042", total="30.78", ended=0, sequence="1"
):
    """Build a valid sale document with a dummy receipt before the real one."""
    if lines is None:
        lines = [sale_line(), {"SequenceNumber": "1", "Tax": {"Amount": "2.28"}}]
    receipts = [
        _receipt("decoy", "0", "0", "decoy", "0"),
        _receipt(barcode, "2.28", total, "Cash", "4.50"),
    ]
    return {
        "Transaction": {
            "RetailStoreID": store,
            "WorkstationID": "007",
            "SequenceNumber": sequence,
            "BusinessDayDate": f"{at(ended):%Y-%m-%d}",
            "EndDateTime": f"{at(ended):%Y-%m-%dT%H:%M:%SZ}",
            "OperatorID": {"-OperatorName": "Zoë", "-EmployeeID": "9"},
            "RetailTransaction": {"ItemCount": "3", "LineItem": lines},
            "stmt:TransactionExtension": {"stmt:Receipt": receipts},
        }
    }


def changed(path, value, original=None):
    """Copy a document and set the value at a slash-separated path, or delete it if ``ABSENT``."""
    root = parent = json.loads(json.dumps(original or document()))
    *parent_keys, leaf_key = (
        int(key) if key.isdigit() else key for key in path.split("/")
    )
    for key in parent_keys:
        parent = parent[key]
    if value is ABSENT:
        del parent[leaf_key]
    else:
        parent[leaf_key] = value
    return root


def iter_paths(value, prefix=""):
    """Yield the slash-separated path of every nested value in a document."""
    if isinstance(value, dict | list):
        for key in value if isinstance(value, dict) else range(len(value)):
            yield f"{prefix}{key}"
            yield from iter_paths(value[key], f"{prefix}{key}/")


def payload(content):
    return content if isinstance(content, bytes) else json.dumps(content).encode()


def make_message(message_id, content=None, second=0, store="0042", **attributes):
    content = document(message_id) if content is None else content
    return message_id, at(second), store, attributes, payload(content)


def response(tier="Gold", party="7", **overrides):
    values = [party, f"A{party}", "U", "Active", tier, "Silver", "Order_Placed"]
    loyalty = dict(zip(schemas.LOYALTY_FIELDS, values, strict=True)) | overrides
    return json.dumps(
        {"Loyalty": {k: v for k, v in loyalty.items() if v is not ABSENT}}
    )


def update(update_id, member, second, tier="Gold"):
    return update_id, member, at(second), None if tier is None else response(tier)


def event(
    barcode="B1", store="0042", day="2024-03-04", total="10.00", lines=(), loaded=0
):
    header = (
        store,
        "007",
        day,
        "Zoë",
        str(len(lines)),
        total,
        "Cash",
        "0.00",
        "0.00",
        barcode,
    )
    return (
        *header,
        at(loaded),
        [("0", "Stock", "5", "4", amount, "1") for amount in lines],
    )


def tier_row(party, day, tier="Gold"):
    return (
        party,
        f"A{party}",
        "Active",
        tier,
        "Silver",
        "Order_Placed",
        START + timedelta(day),
    )


def arrow_table(rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema=schemas.MESSAGE_SCHEMA):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(folder, name)
        )
    return str(folder)


class StreamSource:
    """A Parquet-backed streaming source that tests can append rows to."""

    def __init__(self, spark, folder, schema=schemas.MESSAGE_SCHEMA):
        folder.mkdir()
        self._folder, self._schema = folder, schema
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def send(self, *rows):
        filename = f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(arrow_table(rows, self._schema), self._folder / f".{filename}")
        (self._folder / f".{filename}").rename(self._folder / filename)
        return self.stream
