"""Helpers for comparing results and temporarily overriding Spark session settings."""

import math
from contextlib import contextmanager

import duckdb

from tillworks.sources.dataset import TABLE_SCHEMAS, table_path


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def _row_sort_key(row):
    return [(value is None, value) for value in row if not isinstance(value, float)]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    df = df.select(*columns) if columns else df
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def assert_matches_sql(df, connection, sql):
    """Assert schema and rows match the DuckDB query, ignoring row order and float rounding."""
    expected = connection.sql(sql)
    spark_type_names = {"VARCHAR": "string", "INTEGER": "int"}
    types = [
        spark_type_names.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types, strict=True))
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(expected.fetchall(), key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


ROWS_PER_TASK = "spark.tillworks.rowsPerTask"

# Force large-input code paths on small inputs: key splitting, many partitions and no broadcasts.
LARGE_INPUT_CONF = {
    ROWS_PER_TASK: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}
