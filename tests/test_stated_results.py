"""Check that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rallylab.cli import get_jobs
from rallylab.plans import sql
from tests.comparison import assert_same_rows, run_reference_sql

JOBS_WITH_SQL = [name for name in get_jobs() if name in sql.names()]


@pytest.fixture(
    scope="module",
    params=[("spark", "sample_logs"), ("at_scale", "messy_logs")],
    ids=["sample", "messy"],
)
def outcomes(request):
    """Yield the data directory and a future for each selected job. The jobs are small, so they run concurrently."""
    session, data_dir = map(request.getfixturevalue, request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_job(name: str):
        return get_jobs()[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield data_dir, {
        name: pool.submit(run_job, name)
        for name in JOBS_WITH_SQL
        if name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(outcomes, name):
    data_dir, futures = outcomes
    expected = run_reference_sql(data_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(futures[name].result(), expected)
