"""Check that each job with a reference SQL query matches that query's result in DuckDB."""

from functools import partial

import pytest

from tablewright.cli import discover_jobs
from tablewright.plans import sql
from tests.support import assert_matches_sql, precompute_test_results

JOBS_WITH_SQL = {
    job.__name__: job for job in discover_jobs().values() if job.__name__ in sql.names()
}
JOBS_WITH_JOINS = [
    "acquire_property_sales",
    "cleaning_funnel",
    "value_counts",
    "quantiles",
    "outlier_rows",
    "box_stats",
    "group_density",
]


def compare(spark, data_dir: str, name: str) -> None:
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, data_dir), data_dir, sql.build_query(name)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    return precompute_test_results(
        request, test_job_matches_its_statement, partial(compare, spark, data_dir)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_statement(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_job_matches_sql_without_broadcast_joins(spark, rough_dir, no_broadcasts, name):
    compare(spark, rough_dir, name)
