"""Late postings per requested period, and periods added up from sums, against priced detail."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from compare import diff
from vendra import jobs
from vendra.plans import true_up
from vendra.plans.periods import Period

TABLES = ("catalog_sheet", "invoice_register", "payment_ledger", "rate_card", "collection_bands", "period_requests")
REQUESTS = "request_id long, period_start date, period_end date, requested_at timestamp_ntz, requested_by string"
DAY = dt.date


@pytest.fixture
def inputs(small_data, tmp_path):
    """A copy of the small inputs, of which a test may replace tables."""
    for table in TABLES:
        shutil.copy(f"{small_data}/{table}.parquet", tmp_path / f"{table}.parquet")

    def replace(table, df):
        (tmp_path / f"{table}.parquet").unlink()
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
    return str(tmp_path), replace


def nets(spark, root, period):
    return {r.seller: r.net for r in jobs.seller_summary(spark, root, period).collect()}


def test_true_up_equals_two_runs(spark, small_data, inputs, tmp_path_factory):
    root, replace = inputs
    asked = dt.datetime(2025, 2, 20, 12, 30)
    periods = [(1, DAY(2025, 1, 1), DAY(2025, 1, 31)), (2, DAY(2024, 12, 10), DAY(2025, 2, 20)),
               (3, DAY(2025, 1, 7), DAY(2025, 1, 7)), (4, DAY(2025, 1, 2), DAY(2025, 1, 1)), (5, DAY(2031, 1, 1), DAY(2031, 1, 2))]
    replace("period_requests", spark.createDataFrame(
        [(i, a, b, asked if i != 3 else dt.datetime(2025, 1, 7), None) for i, a, b in periods], REQUESTS))
    # One payment in the last second of a period counts, one within the second after it does not.
    ledger = spark.read.parquet(f"{small_data}/payment_ledger.parquet")
    edge = F.when(F.col("line_id") % 50 == 0, F.lit("2025-01-31 23:59:59")).when(
        F.col("line_id") % 50 == 1, F.lit("2025-01-31 23:59:59.5")).cast("timestamp_ntz")
    ledger = ledger.withColumn("paid_at", F.coalesce(edge, "paid_at"))
    replace("payment_ledger", ledger)

    known = {}
    for when in (asked, dt.datetime(2025, 1, 7)):
        folder = tmp_path_factory.mktemp("known")
        for table in TABLES[:2] + TABLES[3:5]:
            shutil.copy(f"{root}/{table}.parquet", folder / f"{table}.parquet")
        ledger.where(F.col("posted_at") <= F.lit(when)).write.parquet(str(folder / "payment_ledger.parquet"))
        known[when] = str(folder)
    expected = []
    for i, start, end in periods[:3]:
        then = nets(spark, known[asked if i != 3 else dt.datetime(2025, 1, 7)], Period(start, end))
        now = nets(spark, root, Period(start, end))
        expected += [(i, s, then.get(s, 0), now.get(s, 0), now.get(s, 0) - then.get(s, 0)) for s in {*then, *now}]
    got = [tuple(r) for r in jobs.commission_true_up(spark, root).collect()]
    assert not diff(got, expected)
    assert any(row[4] < 0 for row in got) and any(row[4] > 0 for row in got)
    rejected = spark.read.parquet(f"{true_up.true_up_folder(spark, root)}/rejected").collect()
    assert [r.request_id for r in rejected] == [4]


def test_absurd_numbers_do_not_stop_a_job(spark, small_data, inputs):
    root, replace = inputs
    before = jobs.commission_detail(spark, root).count()
    register = spark.read.parquet(f"{small_data}/invoice_register.parquet")
    paid = [r.invoice_no for r in jobs.commission_detail(spark, root).limit(3).collect()]
    totals = F.create_map(*(F.lit(x) for pair in zip(paid, ("1e30", "1e999", "-1e17")) for x in pair))
    replace("invoice_register", register.withColumn("total", F.coalesce(F.try_element_at(totals, F.trim("invoice_no")), "total")))
    sheets = spark.read.parquet(f"{small_data}/catalog_sheet.parquet")
    replace("catalog_sheet", sheets.withColumn("cells", F.when(F.col("row_no") % 5 == 1, F.transform(
        "cells", lambda c: F.when(c.isin("2023", "2024"), "-1234567890").otherwise(c))).otherwise(F.col("cells"))))
    detail = jobs.commission_detail(spark, root).collect()
    assert len(detail) == before
    assert {r.base for r in detail if r.invoice_no == paid[0]} == {None}
    assert max(r.age for r in detail) == 2 ** 31 - 1
    issues = {r.invoice_no for r in jobs.invoice_parse_issues(spark, root).collect() if r.bad_total}
    assert issues >= set(paid)
    assert jobs.global_summary(spark, root).count() > 1
    assert jobs.commission_backfill(spark, root).count() > 0


def test_global_summary_without_sellers_has_its_total(spark, small_data):
    rows = jobs.global_summary(spark, small_data, Period(DAY(2031, 1, 1), DAY(2031, 1, 31))).collect()
    assert [tuple(r) for r in rows] == [("⬛ TOTAL", 0, 0, 0, None, 0.0, "")]
