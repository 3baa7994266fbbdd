"""Physical-plan checks: no cartesian products, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import pytest

from aerodrift.plans import flights as fl
from aerodrift.plans import sessions as se


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [fl.control_chart_series, se.horizon_stats,
                                 se.label_two_sided, se.samples_around_fault, se.daily_risk])
def test_no_cartesian_or_python_rows(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_timeline_scan_prunes_columns(spark, sf0001):
    plan = plan_of(fl.value_range(spark, sf0001))
    assert "written_at" not in plan and "ias_capt" not in plan
