"""Parity tests: every job with a SQL equivalent must return the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from earshot import jobs
from earshot.sql_twins import has_sql_equivalent, build_equivalent_sql
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL_EQUIVALENTS = [name for name in jobs.__all__ if has_sql_equivalent(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, rough, empty):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    sources = {"rough": rough, "empty": empty}

    def compare(job_name, dataset):
        source = sources[dataset]
        assert_matches_sql(
            getattr(jobs, job_name)(spark, source),
            build_equivalent_sql(job_name),
            source,
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["rough", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL_EQUIVALENTS)
def test_job_matches_equivalent_sql(comparisons, name, data):
    comparisons[name, data].result()
