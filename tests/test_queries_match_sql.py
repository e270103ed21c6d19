"""Tests that each query with a SQL equivalent matches its columns, types and rows."""

import pytest

from oncoloom.catalog import get_named_queries
from oncoloom.plans.sql import SQL_FOLDER, SqlStatements
from tests.support.compare import assert_matches_sql

SQL_STATEMENTS = SqlStatements(SQL_FOLDER)
QUERIES = get_named_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL_STATEMENTS])
def test_query_matches_its_sql(spark, dataset, name):
    assert_matches_sql(
        QUERIES[name](spark, dataset), dataset, SQL_STATEMENTS.compose(name)
    )
