"""Check that each query with a SQL specification returns exactly the same result as that SQL."""

import inspect

import pytest

from locuslake.cli import QUERIES
from tests.compare import assert_matches_sql

SPECIFICATIONS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SPECIFICATIONS)
def test_query_matches_sql_specification(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, SPECIFICATIONS[name], data_dir)
