"""Mask payment card numbers in text that may not be valid JSON."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    overlay,
    regexp_count,
    regexp_extract,
    split,
    transform,
    translate,
)

MASKED_DIGITS = 12

# No closing quote is required, so card numbers in truncated text still match.
_CARD_KEY_PATTERN = r'"PrimaryAccountNumber"[ \t\r\n]*:[ \t\r\n]*"'


def count_cards(text: Column | str) -> Column:
    return regexp_count(text, lit(f"{_CARD_KEY_PATTERN}[0-9]"))


def mask_cards(text: Column | str) -> Column:
    """Replace the first twelve digits of every card number with ``*``."""

    def mask_prefix(segment: Column) -> Column:
        prefix = regexp_extract(
            segment, rf"\A{_CARD_KEY_PATTERN}[0-9]{{1,{MASKED_DIGITS}}}", 0
        )
        return overlay(segment, translate(prefix, "0123456789", "*" * 10), 1)

    segments = split(text, f"(?={_CARD_KEY_PATTERN}[0-9])")
    return array_join(transform(segments, mask_prefix), "")
