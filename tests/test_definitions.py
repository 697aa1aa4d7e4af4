"""Test that every query with an SQL definition matches DuckDB's result for that definition."""

import pytest

from depcensus.queries.catalog import named_queries
from depcensus.queries.definitions import defined_names, sql_definition
from tests.builders import (
    to_multiset,
    run_sql_definition,
    copy_with_rows,
    collect_multiset,
)
from tests.odd_rows import generate_edge_case_rows

QUERIES_WITH_SQL = [name for name in named_queries() if name in defined_names()]


@pytest.fixture(scope="module")
def roughened(session, data_dir, tmp_path_factory):
    """Return the path to a copy of the data folder with edge-case rows added to its tables."""
    folder = tmp_path_factory.mktemp("roughened")
    copy_with_rows(data_dir, folder, generate_edge_case_rows(seed=9))
    return str(folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, roughened, name):
    result_df = named_queries()[name](spark, roughened)
    expected = run_sql_definition(name, roughened)
    assert result_df.columns == expected.columns
    expected_rows = to_multiset(expected.fetchall())
    assert expected_rows
    assert collect_multiset(result_df) == expected_rows


def test_every_sql_definition_is_used_by_a_query():
    statements = "".join(map(sql_definition, QUERIES_WITH_SQL))
    assert [
        name for name in defined_names() if f"{name} AS MATERIALIZED" not in statements
    ] == []
