"""Parse JSON that may not match the expected schema."""

from collections.abc import Callable
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    explode,
    from_json,
    lit,
    regexp_replace,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_CORRUPT_RECORD_COLUMN = "_misfit"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Matches string elements that start with a brace, which look like objects when parsed as strings.
_QUOTED_BRACE_PATTERN = r'[\[,]\s*"(?=\{|\\u007[bB])'


def string_struct_type(*keys: str) -> str:
    """Return the DDL for a struct with one string field per key."""
    return f"struct<{','.join(f'`{key}`:string' for key in keys)}>"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def read_json(text: Column, key: str, ddl_type: str) -> Column:
    """Return a generator expression yielding one struct per row: root ``key`` as ``ddl_type``.

    The struct is null if the text is not valid JSON. Otherwise, a value that doesn't match the
    schema, at any depth, becomes null without affecting other values.

    ``from_json`` marks both schema mismatches and syntax errors as corrupt records, and cannot
    recover after a mismatched array element. The few corrupt records are therefore checked for
    syntax only, then reparsed one array element at a time. This way, the same parser handles all
    leaf values and validates the syntax of all objects. Using a generator stops Spark from
    duplicating the parse expression in downstream filters.
    """
    schema = StructType.fromDDL(f"`{key}` {ddl_type}")

    def parse(fields_ddl: str) -> Column:
        return from_json(
            text, f"{fields_ddl}, {_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
        )

    def is_valid(parsed: Column) -> Column:
        return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()

    # Parsers stop after the first value, so "404 Not Found" would otherwise parse as a number.
    is_single_value = try_parse_json(concat(lit('{"":'), text, lit("}"))).isNotNull()
    is_other_json = try_parse_json(text).isNotNull() & is_single_value
    reparsed = when(
        _evaluate_once(parse("_unused string"), is_valid),
        _read_by_element(regexp_replace(text, _QUOTED_BRACE_PATTERN, "$0 "), schema),
    ).when(is_other_json, struct(lit(None).cast(ddl_type).alias(key)))

    def reparse_if_corrupt(parsed: Column) -> Column:
        return when(is_valid(parsed), struct(parsed[key].alias(key))).otherwise(
            reparsed
        )

    return explode(
        array(_evaluate_once(parse(f"`{key}` {ddl_type}"), reparse_if_corrupt))
    )


def _read_by_element(text: Column, schema: StructType) -> Column:
    """Parse a JSON object one array element at a time. Non-object elements become null."""
    element_types = {}

    def stringify_arrays(data_type: DataType, path: tuple[str, ...]) -> DataType:
        if isinstance(data_type, ArrayType):
            element_types[path] = data_type.elementType
            return ArrayType(StringType())
        if not isinstance(data_type, StructType):
            return data_type
        return StructType(
            [
                StructField(f.name, stringify_arrays(f.dataType, (*path, f.name)))
                for f in data_type
            ]
        )

    def parse_elements(elements: Column, element_type: StructType) -> Column:
        return transform(
            elements,
            lambda x: when(x.startswith("{"), _read_by_element(x, element_type)),
        )

    def parse_arrays(parsed: Column) -> Column:
        result = parsed
        for path, element_type in element_types.items():
            field_path = ".".join(f"`{name}`" for name in path)
            result = result.withField(
                field_path, parse_elements(reduce(getitem, path, parsed), element_type)
            )
        return result

    return _evaluate_once(
        from_json(text, stringify_arrays(schema, ()), _STRICT_JSON_OPTIONS),
        parse_arrays,
    )


def as_list(value: Column, element_type: str) -> Column:
    """Normalize a VARIANT holding a repeatable XML element to an array of ``element_type``.

    The value may be an array, a single object or missing. Non-object array elements become null
    and keep their position.
    """
    return coalesce(
        try_variant_get(value, "$", f"array<{element_type}>"),
        array_compact(array(try_variant_get(value, "$", element_type))),
    )
