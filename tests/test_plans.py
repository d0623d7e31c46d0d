"""Physical plans: no Python in the hot path, pruned scans, no rows through the driver."""

from __future__ import annotations

import pytest

from vendra import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["commission_detail", "seller_summary", "client_report",
                                  "duplicate_invoice_audit", "catalog_merge"])
def test_no_python_udfs(spark, small_data, name):
    text = plan_text(getattr(jobs, name)(spark, small_data))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in text


def test_register_scan_reads_only_needed_columns(spark, small_data):
    text = plan_text(jobs.invoice_validity_breakdown(spark, small_data))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line
             and "invoice_register" in line]
    assert scans
    assert all("memo" not in s and "currency" not in s for s in scans)


def test_ledger_scan_prunes_columns(spark, small_data):
    text = plan_text(jobs.latest_payment(spark, small_data))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scans and all("journal" not in s and "amount" not in s for s in scans)
