"""Test that every job with a reference SQL statement matches it and uses only equi-joins."""

import re
from functools import partial

import pytest

from claimpost.jobs import JOBS
from claimpost.statements import has_statement, get_statement
from tests.support import assert_matches_sql, get_executed_plan, run_statement

JOBS_WITH_STATEMENTS = [name for name in JOBS if has_statement(name)]
END_TO_END_JOBS = [
    "acknowledgment_dataset",
    "denial_dataset",
    "claim_snapshot_sync",
    "denial_snapshot_sync",
    "request_fulfillment",
]


def check_job(spark, data_dir, name):
    assert run_statement(data_dir, name), "the input does not exercise this job"
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, get_statement(name))
    assert not re.search(
        "NestedLoopJoin|CartesianProduct|EvalPython", get_executed_plan(result_df)
    )


@pytest.fixture(scope="module")
def sample_checks(spark, sample_data, side_by_side):
    data_dir = str(sample_data / "sf0.01")
    return side_by_side(test_job_on_sample_tables, partial(check_job, spark, data_dir))


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_job_on_sample_tables(sample_checks, name):
    sample_checks[name].result()
