"""Tests that compare query results with their SQL definitions run in DuckDB."""

import duckdb
import pytest

from depcensus.llm import definitions, queries
from tests.builders import to_multiset, collect_multiset

SQL_BY_QUERY = {
    queries.exact_duplicates: definitions.EXACT_DUPLICATES_SQL,
    queries.url_verdicts: definitions.URL_VERDICTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_definition(spark, data_dir, query):
    connection = duckdb.connect()
    for table in "documents", "pages":
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    result_df = query(spark, data_dir)
    expected = connection.sql(SQL_BY_QUERY[query])
    assert result_df.columns == expected.columns
    assert collect_multiset(result_df) == to_multiset(expected.fetchall())
