"""Check jobs that cannot be expressed in SQL against row-by-row reference implementations."""

import pytest

from tests.brute_force import crawl_jobs, request_jobs
from tests.tables import assert_same_rows
from trawline.jobs import discover_jobs

JOBS = discover_jobs()
BRUTE_FORCE_JOBS = {
    name: function
    for module in (request_jobs, crawl_jobs)
    for name, function in vars(module).items()
    if name in JOBS
}


@pytest.mark.parametrize("job", BRUTE_FORCE_JOBS)
def test_job_matches_brute_force(results, tables, job):
    expected = list(BRUTE_FORCE_JOBS[job](tables))
    assert expected
    assert_same_rows(results[job].result(), expected)
