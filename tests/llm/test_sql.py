"""Test that corpus queries return the same schema and rows as their SQL equivalents, if any."""

import pytest

from oncoloom.llm import queries
from oncoloom.llm.sql import STATEMENTS
from tests.support.compare import assert_matches_sql


@pytest.mark.parametrize("name", [name for name in dir(queries) if name in STATEMENTS])
def test_query_matches_sql_equivalent(spark, generated_dataset, name):
    result = getattr(queries, name)(spark, generated_dataset)
    sql = STATEMENTS.compose(name)
    assert_matches_sql(result, generated_dataset, sql, tables=["documents", "pages"])
