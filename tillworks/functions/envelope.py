"""Column expressions for the message envelope: ids, attributes and payload bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    map_entries,
    map_from_entries,
    reverse,
    sha2,
    size,
    sort_array,
    transform,
)

from tillworks.functions.values import as_column, empty_to_null, null_to_empty


def decode(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD and preserving any BOM."""
    return make_valid_utf8(as_column(data).cast("string"))


def sha256(data: Column | str) -> Column:
    return sha2(data, 256)


def attribute(name: str) -> Column:
    return col("attributes")[name]


def member_key() -> Column:
    """Return the message's loyalty member key, or null if it is missing or empty."""
    return empty_to_null(attribute("member"))


def publisher_id() -> Column:
    """Return the publisher-assigned message id, or null if it is missing or empty."""
    return empty_to_null(attribute("id"))


def dedup_key() -> Column:
    """Build the deduplication key from the publisher id, falling back to the transport id.

    The prefixes prevent collisions between publisher and transport ids with the same value.
    """
    return coalesce(
        concat(lit("id:"), publisher_id()), concat(lit("msg:"), "message_id")
    )


def attribute_pairs(attributes: Column | str) -> Column:
    """Convert a map to key/value pairs sorted by key. A null map becomes an empty array."""
    return coalesce(sort_array(map_entries(attributes)), array())


def attribute_map(pairs: Column | str) -> Column:
    """Convert key/value pairs to a map, keeping the last value per key and dropping null keys."""
    pairs = as_column(pairs)
    reversed_keys = reverse(pairs["key"])
    deduplicated_pairs = F.filter(
        pairs,
        lambda pair, i: array_position(reversed_keys, pair["key"]) == size(pairs) - i,
    )
    return map_from_entries(coalesce(deduplicated_pairs, array()))


def format_pairs(pairs: Column | str) -> Column:
    """Format key/value pairs as ``key=value;key=value`` for display and comparison."""
    formatted = transform(
        pairs, lambda pair: concat_ws("=", pair["key"], null_to_empty(pair["value"]))
    )
    return array_join(formatted, ";")
