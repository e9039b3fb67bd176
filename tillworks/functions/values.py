"""Strict parsing of raw strings into typed values, and exact decimal arithmetic.

POS terminals send every value as a string and history stores it that way. Spark's casts accept
padding, exponents and partial dates, so each parser validates the format first and returns null
for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, lit, try_divide, when

AMOUNT_TYPE = "decimal(11,2)"
TOTAL_TYPE = "decimal(20,2)"

_DIGITS_PATTERN = r"[0-9]{1,9}"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def number(text: Column | str) -> Column:
    """Parse a decimal with an optional minus sign, 1 to 9 digits and up to 2 decimal places."""
    return _cast_if_matches(
        text, rf"-?{_DIGITS_PATTERN}(?:\.[0-9]{{1,2}})?", AMOUNT_TYPE
    )


def whole_number(text: Column | str) -> Column:
    """Parse an unsigned integer of 1 to 9 digits."""
    return _cast_if_matches(text, _DIGITS_PATTERN, "int")


def calendar_date(text: Column | str) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def instant(text: Column | str) -> Column:
    """Parse a valid timestamp in strict ``yyyy-MM-ddTHH:mm:ssZ`` format."""
    return _cast_if_matches(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z", "timestamp")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of the non-null amounts, or 0 if there are none."""
    return null_to_zero(F.sum(amount)).cast(TOTAL_TYPE)


def array_sum(amounts: Column) -> Column:
    """Return the exact sum of an array of amounts: 0 if empty, null if any element is null."""
    return aggregate(
        amounts, lit(0).cast(TOTAL_TYPE), lambda acc, x: (acc + x).cast(TOTAL_TYPE)
    )


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles without rounding, returning null if the divisor is 0."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )
