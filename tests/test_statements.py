"""Check that every query with a SQL equivalent matches DuckDB's result for that statement."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from tripmart.catalog import QUERIES
from tripmart.sql import has_statement, load_statement

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if has_statement(query)]

# Surrogate keys whose exact values are unspecified; test_streaming and test_revenue_mart cover them.
SURROGATE_KEYS = {
    "stream_star_load": {"time_id", "distance_id"},
    "publish_revenue_mart": {"pu_zone_key", "do_zone_key", "payment_key"},
}


def assert_query_matches_sql(spark, query_name, data_dir):
    result = QUERIES[query_name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, load_statement(QUERIES[query_name]))
    assert_same_rows(
        result, expected, ignore={"trip_id", *SURROGATE_KEYS.get(query_name, ())}
    )
    if "trip_id" in result.schema.names:
        assert len(result["trip_id"].drop_null().unique()) == result.num_rows
    return result


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_realistic_trips(spark, city, name):
    assert assert_query_matches_sql(spark, name, city).num_rows > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_large_data_code_paths_match_sql_on_edge_cases(
    spark, awkward, as_if_large, name
):
    assert assert_query_matches_sql(spark, name, awkward).num_rows > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty, name):
    if name in QUERIES_WITH_SQL:
        assert_query_matches_sql(spark, name, empty)
    else:
        assert QUERIES[name](spark, empty).count() == (
            5 if name == "sample_estimates" else 0
        )
