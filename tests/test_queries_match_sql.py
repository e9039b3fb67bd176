"""Check that every query with a fixed expected result matches its DuckDB reference SQL."""

from pathlib import Path

import pytest

from tests.support import LARGE_INPUT_CONF, assert_matches_sql, connect_duckdb, settings
from tillworks.catalog import all_queries, get_reference_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(name)
}


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql_on_sample_tables(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        connect_duckdb(data_dir),
        get_reference_sql(name),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql_on_edge_cases_with_non_default_session_conf(
    spark, data_root, name
):
    data_dir = f"{data_root}/odd"
    if not Path(data_dir).exists():
        data_dir = f"{data_root}/sf0.001"
    conf_overrides = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, LARGE_INPUT_CONF | conf_overrides):
        assert_matches_sql(
            QUERIES[name](spark, data_dir),
            connect_duckdb(data_dir),
            get_reference_sql(name),
        )
