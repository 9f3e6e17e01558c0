"""Test each query against its DuckDB reference SQL, where available, and on empty tables."""

import pytest

from starsift.queries.catalog import all_queries, get_reference_sql
from starsift.sources.tables import ALL_TABLES
from tests.helpers import assert_matches_sql, write_table

parametrize_queries = pytest.mark.parametrize(
    "query",
    [
        pytest.param(query, id=name)
        for name, query in all_queries().items()
        if get_reference_sql(query)
    ],
)


@parametrize_queries
def test_query_matches_reference_sql_on_sample_tables(spark, data_root, query):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


@parametrize_queries
def test_query_matches_reference_sql_on_edge_cases(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), get_reference_sql(query), odd_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty-tables"))
    for table in ALL_TABLES:
        write_table(table, [], table.location(data_dir))
    return data_dir


@pytest.mark.parametrize("name", all_queries())
def test_query_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert all_queries()[name](spark, empty_dir).collect() == []
