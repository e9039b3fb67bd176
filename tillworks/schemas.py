"""Explicit schemas for the feeds and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HEADER_FIELDS = (
    "retailstoreid",
    "workstationid",
    "businessdaydate",
    "operatorname",
    "itemcount",
)
RECEIPT_FIELDS = (
    "tender_total",
    "tender_type",
    "transaction_discount_amount",
    "taxtotal",
    "barcode",
)
SALE_FIELDS = HEADER_FIELDS + RECEIPT_FIELDS
LINE_FIELDS = (
    "sequence_number",
    "item_type",
    "unit_list_price",
    "regular_sales_unit_price",
    "extended_discount_amount",
    "quantity",
)
# The fields sent to a loyalty service for each sale.
REQUEST_FIELDS = ("message_id", "member_key", *SALE_FIELDS)

# The keys of a loyalty response, in the order in which they are populated.
LOYALTY_FIELDS = (
    "party_id",
    "loyalty_acct_id",
    "gender",
    "loyalty_member_status",
    "loyalty_member_current_tier",
    "loyalty_member_previous_tier",
    "loyalty_event_type",
)
TIER_FIELDS = tuple(name for name in LOYALTY_FIELDS if name != "gender")


def _build_schema(*string_fields: str, **typed_fields: DataType) -> StructType:
    columns = {**dict.fromkeys(string_fields, StringType()), **typed_fields}
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGE_SCHEMA = _build_schema(
    message_id=StringType(),
    publish_time=TimestampType(),
    ordering_key=StringType(),
    attributes=MapType(StringType(), StringType()),
    payload=BinaryType(),
)
BROKER_RECORD_SCHEMA = _build_schema(
    topic=StringType(),
    partition_no=LongType(),
    record_offset=LongType(),
    record_time=TimestampType(),
    record_key=StringType(),
    headers=ArrayType(_build_schema("key", value=BinaryType())),
    record_value=BinaryType(),
)
UPLOADED_FILE_SCHEMA = _build_schema(
    "file_name", modified_time=TimestampType(), file_bytes=BinaryType()
)
LOYALTY_RESPONSE_SCHEMA = _build_schema("member_key", "response")
LOYALTY_UPDATE_SCHEMA = _build_schema(
    update_id=LongType(),
    member_key=StringType(),
    response_time=TimestampType(),
    response=StringType(),
)
STORE_SCHEMA = _build_schema(
    "store_id",
    "store_address",
    "store_city",
    "store_state",
    "store_region",
    "time_zone",
)

EVENT_HISTORY_SCHEMA = _build_schema(
    *SALE_FIELDS,
    processedtime=TimestampType(),
    line_items=ArrayType(_build_schema(*LINE_FIELDS))
)
TIER_HISTORY_SCHEMA = _build_schema(*TIER_FIELDS, loyalty_event_time=TimestampType())
DEAD_LETTER_SCHEMA = _build_schema(
    attributes=ArrayType(_build_schema("key", "value")),
    payloadstring=StringType(),
    payloadbytes=BinaryType(),
)
FAILED_CALL_SCHEMA = _build_schema(
    *REQUEST_FIELDS, "service_error", processedtime=TimestampType()
)
REJECTION_SCHEMA = _build_schema(
    "message_id", "store_key", "reject_reason", processedtime=TimestampType()
)
INGEST_METRIC_SCHEMA = _build_schema(
    "store_key", "metric", total=LongType(), processedtime=TimestampType()
)
