"""Check the physical plans of reports for operators that do not scale to large inputs."""

import re

import pytest

from marketloom.catalog import JOBS

REPORTS = [
    name
    for name, job in JOBS.items()
    if job.__module__.startswith("marketloom.reports")
]


@pytest.fixture
def plan(spark, small_dir, capsys, as_if_large):
    def explain(job_name):
        JOBS[job_name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_cartesian_joins_or_python_udfs(plan, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow",
        plan(name),
    )
