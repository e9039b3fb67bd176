"""Edge-case tests for column functions. Card numbers and invalid byte sequences are synthetic."""

import re
from datetime import date, datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from tests import support
from tillworks.functions import cards, envelope, times, values

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def apply_column_function(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in inputs], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_number_parses_exact_decimal_or_returns_null(spark):
    valid = ["0", "-0.5", "007.10", "999999999.99"]
    invalid = [
        "",
        " 4.50",
        "4.50\n",
        "+1",
        "1e2",
        "4.505",
        "12,50",
        ".5",
        "5.",
        "1234567890",
    ]
    invalid += ["\N{ARABIC-INDIC DIGIT ONE}", None]
    assert apply_column_function(spark, values.number, valid + invalid) == [
        *map(Decimal, valid),
        *[None] * len(invalid),
    ]


def test_whole_number_rejects_signs_and_decimal_points(spark):
    inputs = ["007", "-1", "1.0", "1234567890", ""]
    assert apply_column_function(spark, values.whole_number, inputs) == [
        7,
        None,
        None,
        None,
        None,
    ]


def test_calendar_date_requires_valid_full_iso_date(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-09T00:00:00",
        " 2024-02-09",
        "0000-01-01",
        "2024",
    ]
    actual = apply_column_function(
        spark, values.calendar_date, ["2024-02-29", *invalid]
    )
    assert actual == [date(2024, 2, 29), *[None] * len(invalid)]


def test_instant_requires_valid_utc_timestamp(spark):
    invalid = [
        "2024-03-04T24:00:00Z",
        "2024-03-04T10:00:60Z",
        "2024-03-04T10:00:00",
        "2024-03-04",
    ]
    actual = apply_column_function(
        spark, values.instant, ["2024-03-04T23:59:59Z", *invalid]
    )
    assert actual == [datetime(2024, 3, 4, 23, 59, 59), *[None] * len(invalid)]


def test_time_functions_ignore_session_timezone_and_handle_pre_epoch_values(spark):
    def extract_time_parts(text):
        timestamp = text.cast("timestamp")
        hour_start = times.floor_timestamp(timestamp, times.HOUR)
        return struct(times.utc_date(timestamp), times.utc_hour(timestamp), hour_start)

    with support.settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        actual = apply_column_function(
            spark,
            extract_time_parts,
            ["2024-03-04T00:10:00Z", "1969-12-31T23:59:59.5Z"],
        )
    assert actual == [
        (date(2024, 3, 4), 0, datetime(2024, 3, 4)),
        (date(1969, 12, 31), 23, datetime(1969, 12, 31, 23)),
    ]


def test_processing_time_is_truncated_to_milliseconds(spark):
    time_columns = times.processing_time(times.REPLAY_CLOCK), times.processing_time()
    fixed, now = spark.range(1).select(*time_columns).first()
    assert fixed == datetime(2024, 6, 1, 12, 0, 0, 123000)
    assert (
        now.microsecond % 1000 == 0 and abs(now - datetime.now()).total_seconds() < 60
    )


@few_examples
@given(st.lists(st.binary(max_size=12), min_size=50, max_size=80))
def test_decode_matches_python(spark, blobs):
    blobs = [*blobs, b"\xef\xbb\xbfa", b"\xed\xa0\x80", b"\xf0\x9f\x98"]
    expected = [blob.decode(errors="replace") for blob in blobs]
    assert apply_column_function(spark, envelope.decode, blobs, "binary") == expected


def test_attribute_map_keeps_last_value_for_duplicate_keys(spark):
    pairs = [[("a", "1"), (None, "2"), ("A", "3"), ("a", "4")], [], None, [None]]
    actual = apply_column_function(
        spark, envelope.attribute_map, pairs, "array<struct<key:string,value:string>>"
    )
    assert actual == [{"A": "3", "a": "4"}, {}, {}, {}]


def test_formatted_attributes_are_sorted_by_key(spark):
    def format_attributes(attributes):
        return envelope.format_pairs(envelope.attribute_pairs(attributes))

    maps = [{"a-b": "1", "a": None, "B": "3"}, {}, None]
    assert apply_column_function(
        spark, format_attributes, maps, "map<string,string>"
    ) == ["B=3;a=;a-b=1", "", ""]


CARD_KEY = '"PrimaryAccountNumber'
CARD_FRAGMENTS = [f'{CARD_KEY}":"', CARD_KEY, '"', ":", " \r\n", "0000123", "é"]


@few_examples
@given(
    st.lists(
        st.lists(st.sampled_from(CARD_FRAGMENTS)).map("".join), min_size=40, max_size=60
    )
)
def test_card_masking_matches_python_regex_substitution(spark, texts):
    texts = [*texts, '{"PrimaryAccountNumber"\t: "0000111122223333","BARCODE":"123"}']
    card_pattern = re.compile(
        r'("PrimaryAccountNumber"[ \t\r\n]*:[ \t\r\n]*")([0-9]{1,12})'
    )
    expected = [
        card_pattern.subn(lambda match: match[1] + "*" * len(match[2]), text)
        for text in texts
    ]

    def mask_and_count(text):
        return struct(cards.mask_cards(cards.mask_cards(text)), cards.count_cards(text))

    assert apply_column_function(spark, mask_and_count, texts) == expected
