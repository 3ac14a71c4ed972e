"""Check each relational job against its reference SQL query."""

import pytest

from tests.tables import assert_same_rows
from trawline.jobs import discover_jobs
from trawline.plans.sql import fetching, frontier, reports, texts, urls
from trawline.streaming import sql as streams

JOBS = discover_jobs()
SQL_STATEMENTS = {
    name.lower(): statement
    for module in (urls, frontier, fetching, reports, texts, streams)
    for name, statement in vars(module).items()
    if name.isupper() and name.lower() in JOBS
}


@pytest.mark.parametrize("job", SQL_STATEMENTS)
def test_job_matches_reference_sql(results, database, job):
    expected = database.sql(SQL_STATEMENTS[job])
    rows = results[job].result()
    assert rows and rows[0].__fields__ == expected.columns
    assert_same_rows(rows, expected.fetchall())
