"""Tests that every query with a SQL definition returns the same rows as that definition."""

from pathlib import Path

import pytest

import deskgauge
from deskgauge.cli import PACKAGES, discover_queries
from deskgauge.definitions import resolve_definition
from tests.support import assert_matches_sql, get_data_dir, run_concurrently

QUERIES = {
    name: query
    for package in PACKAGES
    for name, query in discover_queries(package).items()
}
SQL_STATEMENT_NAMES = {
    path.stem for path in Path(deskgauge.__file__).parent.glob("*/sql/*.sql")
}
QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_STATEMENT_NAMES]

# The stream jobs are compared after stops and restarts in test_stream_jobs.
BATCH_QUERIES_WITH_SQL = [
    name for name in QUERIES_WITH_SQL if name not in discover_queries("streaming")
]


@pytest.fixture(scope="module")
def comparisons(request, spark, messy):
    def compare_with_sql(name):
        assert_matches_sql(
            QUERIES[name](spark, messy.path), messy.path, resolve_definition(name)
        )

    return run_concurrently(request, compare_with_sql)


@pytest.mark.parametrize("name", BATCH_QUERIES_WITH_SQL)
def test_query_matches_sql_on_dirty_data(comparisons, name):
    comparisons[name].result()


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_shared_dataset(spark, name):
    data_dir = get_data_dir("sf0.01")
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, resolve_definition(name)
    )


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, folder, name):
    result_df = QUERIES[name](spark, folder.path)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, folder.path, resolve_definition(name))
    else:
        assert result_df.count() == (48 if name == "feed_column_profile" else 0)
