"""Compare each job's output with its reference SQL."""

import pytest

from pledgeline.jobs import JOBS, get_jobs_with_sql
from tests.support import assert_matches_reference_sql


@pytest.mark.parametrize(
    ("job", "result"), get_jobs_with_sql().items(), ids=get_jobs_with_sql()
)
def test_job_matches_reference_sql(spark, sources, job, result):
    assert assert_matches_reference_sql(JOBS[job](spark, sources), sources, result) > 0
