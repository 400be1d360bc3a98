"""Tests that every job with a reference SQL query matches that query's result."""

import pytest

from tests.ahead import run_ahead
from tests.comparing import assert_matches_sql
from tests.stated_jobs import JOB_TO_SQL

parametrize_sql_jobs = pytest.mark.parametrize(
    "case", JOB_TO_SQL, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    with run_ahead(
        request, "on_sample", lambda job: job(spark, sample_dir).toArrow()
    ) as get_result:
        yield get_result


@pytest.fixture(scope="module")
def on_odd(request, large_spark, odd_dir):
    with run_ahead(
        request, "on_odd", lambda job: job(large_spark, odd_dir).toArrow()
    ) as get_result:
        yield get_result


@parametrize_sql_jobs
def test_job_matches_sql_on_sample_data(case, on_sample, sample_dir):
    assert_matches_sql(on_sample(case), sample_dir, JOB_TO_SQL[case])


@parametrize_sql_jobs
def test_job_matches_sql_on_dirty_data_with_large_table_plans(case, on_odd, odd_dir):
    assert_matches_sql(on_odd(case), odd_dir, JOB_TO_SQL[case])
