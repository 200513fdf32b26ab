"""Test that every job with a reference SQL query returns the same result as that query."""

import pytest

from martkit.expected import get_expected_sql
from martkit.jobs import JOBS
from tests.support import assert_matches_sql

EXACT_JOBS = [job for job in JOBS.values() if get_expected_sql(job)]


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_matches_sql_on_generated_tables(spark, medium, job):
    assert_matches_sql(spark, job, medium)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_matches_sql_on_edge_cases_with_many_partitions(
    spark, shop, many_partitions, job
):
    assert_matches_sql(spark, job, shop)
