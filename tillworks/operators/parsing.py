"""Convert messages to sales: parse each payload once, validate it and extract the required fields.

Parsing is a narrow transformation, so it runs before deduplication. The shuffle then moves only the
fields a job needs instead of whole documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillworks.functions import envelope, poslog
from tillworks.operators.dedup import deduplicate_by_key


def parse_documents(
    df: DataFrame,
    payload_col: str = "payload",
    receipt_index: int = poslog.DEFAULT_RECEIPT_INDEX,
    line_schema: str = poslog.BASIC_LINE_SCHEMA,
) -> DataFrame:
    """Add the parsed ``document``, its header and receipt fields, and ``reject_reason``."""
    return (
        df.withColumn(poslog.DOCUMENT, poslog.parse(payload_col, line_schema))
        .withColumns({**poslog.header_fields(), **poslog.receipt_fields(receipt_index)})
        .withColumn("reject_reason", poslog.reject_reason(receipt_index))
    )


def parse_messages(
    messages: DataFrame,
    receipt_index: int = poslog.DEFAULT_RECEIPT_INDEX,
    detailed: bool = False,
    **extra_cols: Column,
) -> DataFrame:
    """Add parsed fields, ``reject_reason``, ``dedup_key`` and ``member_key`` to every message.

    ``extra_cols`` are extracted from the document before it is dropped. Set ``detailed`` if they
    use articles, taxes or cards. If neither is given, line item details are not parsed.
    """
    key_cols = {"dedup_key": envelope.dedup_key(), "member_key": envelope.member_key()}
    line_schema = poslog.BASIC_LINE_SCHEMA if extra_cols else poslog.MINIMAL_LINE_SCHEMA
    if detailed:
        line_schema = poslog.DETAILED_LINE_SCHEMA
    parsed = parse_documents(messages, "payload", receipt_index, line_schema)
    return parsed.withColumns({**key_cols, **extra_cols}).drop(poslog.DOCUMENT)


def is_valid() -> Column:
    return col("reject_reason").isNull()


def filter_valid_sales(parsed: DataFrame) -> DataFrame:
    """Keep the first parsed message for each dedup key, provided its document is valid.

    Deduplication runs first, so a valid resend does not replace a rejected first attempt.
    """
    return deduplicate_by_key(parsed).filter(is_valid())


def sales(
    messages: DataFrame, detailed: bool = False, **extra_cols: Column
) -> DataFrame:
    """Return one row per valid sale, with ``extra_cols`` extracted from its document."""
    return filter_valid_sales(parse_messages(messages, detailed=detailed, **extra_cols))
