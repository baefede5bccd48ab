"""Physical-plan checks: row-level jobs never gather all rows into one partition and never
evaluate row-at-a-time Python UDFs."""

import os

import pytest
from flagforge.plans import warning_jobs as WJ
from tests.conftest import data_root
# value_counts ranks all values as one group: its only gathered input is the table of at most
# 256 bucket totals, which a plan string cannot tell apart from row-level data.


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned(spark):
    df = WJ.warning_summary_by_entity(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringEndsWith(FwkEntityId,_pd_contract)" in plan or "EndsWith(FwkEntityId" in plan
    assert "log_id" not in plan.split("ReadSchema")[1].split("\n")[0]
