"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import duckdb
import pytest

from compare import diff, register_tables
from vendra import jobs
from vendra.sql import available, reference_sql

TABLES = ["catalog_sheet", "invoice_register", "payment_ledger", "file_manifest", "rate_card",
          "collection_bands", "period_requests"]


@pytest.fixture(scope="module")
def duck(small_data):
    con = duckdb.connect()
    register_tables(con, small_data, TABLES)
    yield con
    con.close()


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, small_data, duck, name):
    want = duck.execute(reference_sql(name)).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, small_data).collect()]
    problem = diff(got, want)
    assert not problem, problem
