"""Test that each query with a SQL equivalent returns the same rows as that SQL."""

import pytest

from skysift.plans import archive, balancing, encoding, evaluation, feed, files
from tests.comparison import assert_matches_sql

QUERIES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()), sql, id=name.lower()
    )
    for module in (archive, balancing, encoding, evaluation, feed, files)
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query_matches_sql(spark, request, query, sql, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
