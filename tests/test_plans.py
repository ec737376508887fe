"""Physical-plan checks over every job: no product of two tables, no window
over all rows in one task, and Python only where the similarity scorer runs."""

import re

import pytest

from helpers import tables_dir
from kontor.__main__ import jobs

# Jobs that run a stream or a batch loop to completion before returning.
INCREMENTAL = {"payment_rates_stream", "latest_contracts_merge", "contract_version_history", "live_stock_position"}
JOBS = [
    (fn.__module__.rsplit(".", 1)[1], name, fn)
    for name, fn in sorted(jobs().items())
    if name not in INCREMENTAL
]


def _plan(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString()


@pytest.mark.parametrize("area,name,job", JOBS, ids=[f"{a}.{n}" for a, n, _ in JOBS])
def test_plan_has_no_product_no_global_window_and_python_only_for_scores(spark, area, name, job):
    plan = _plan(job(spark, tables_dir("sf0.001")))
    assert "CartesianProduct" not in plan, name
    assert "BroadcastNestedLoopJoin" not in plan, name
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"Window \[.*\], \[\], \[", line), f"{name}: window without partition"
    python = any(op in plan for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"))
    assert not python or area == "matching", f"{name} runs Python outside the scorer"


def test_there_are_jobs_to_check():
    assert len(JOBS) >= 55
