"""Compare every job that is expressible in SQL with its reference query, run by DuckDB on the same raw tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketloom.catalog import JOBS
from marketloom.sql_checks import has_check
from tests.compare import assert_matches_sql
from tests.tables import LARGE_TABLE_SETTINGS


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons for one dataset concurrently, because a single one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for setting, value in (
        LARGE_TABLE_SETTINGS.items() if request.param == "messy_dir" else ()
    ):
        session.conf.set(setting, value)

    def compare_job(job_name):
        assert_matches_sql(JOBS[job_name](session, data_dir), job_name, data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    job_names = [
        case["name"] for case in selected_cases if case["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield {job_name: pool.submit(compare_job, job_name) for job_name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if has_check(name)])
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
