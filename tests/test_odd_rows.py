"""Run every query against edge-case rows and empty tables."""

import pytest

from tests.support import assert_matches_sql, connect_duckdb
from tillworks.catalog import all_queries, get_reference_sql

QUERIES = all_queries()


@pytest.mark.filterwarnings("ignore:.*no lapse model")
@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_edge_cases_and_empty_tables(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    if sql := get_reference_sql(name):
        assert_matches_sql(result, connect_duckdb(data_dir), sql)
    else:
        nullable_columns = {
            "member_key",
            "service_error",
            "loyalty_event_time",
            "top_signal",
        }
        nullable_columns |= {"employee_id", "amount", "discount_percent"}
        nullable_columns |= {"barcode"} if name == "stream_broker_catchup" else set()
        assert not any(None in row for row in result.drop(*nullable_columns).collect())
