"""Physical plans stay JVM-side, push filters and columns to the scans and never use a
cartesian product."""

import os

import pytest

from ledgerflow import queries as Q

NAMES = ["customer_behavior", "daily_transaction_summary", "customer_history", "account_current",
         "transaction_enriched", "large_transactions", "dormant_accounts", "late_arrival_report",
         "account_month_end_balance", "daily_summary_rollup"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_or_cartesian(spark, data_root, name):
    plan = _plan(getattr(Q, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(Q.account_monthly_flows(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan and "merchant" not in scan
    assert "PushedFilters" in scan and "IsNotNull(account_id)" in scan
