"""Check that each query with DuckDB reference SQL returns the same rows on the sample and edge-case tables."""

import pytest

from furlong.catalog import all_queries
from furlong.expected import get_expected_sql
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
SLICED_QUERIES = "stable_history career_record_gaps runner_revisions speed_figures win_percent_frequencies".split()


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_expected_sql(query)]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        run_sql(data_dir, get_expected_sql(QUERIES[name])),
    )


@pytest.mark.parametrize("name", SLICED_QUERIES)
def test_query_matches_reference_sql_when_groups_span_slices(
    spark, awkward_dir, many_slices, name
):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir),
        run_sql(awkward_dir, get_expected_sql(QUERIES[name])),
    )
