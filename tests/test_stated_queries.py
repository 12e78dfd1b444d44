"""Test that every query with a SQL equivalent returns the same result as that SQL."""

import pytest

from plantlog.queries.sql import list_sql_queries, get_query_sql
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize("job_name", list_sql_queries())
def test_query_matches_sql_equivalent(result, tables, job_name):
    expected = tables.run(get_query_sql(job_name))
    if expected:
        assert result.columns == list(expected[0])
    assert_same_rows(result, expected)
