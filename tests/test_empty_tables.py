"""Check that iterative, model-fitting and streaming jobs succeed on empty input."""

import pytest

from furlong.catalog import all_queries
from tests.support import write_tables

QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__.split(".")[1] in ("graphs", "models", "plans", "streaming")
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
