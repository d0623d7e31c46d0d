"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb

from compare import register_tables
from vendra import jobs
from vendra.operators import reports as RP
from vendra.sql import reference_sql


def test_days_late_quantiles_are_close_in_rank(spark, small_data):
    detail = RP.reportable(jobs.commission_detail(spark, small_data, jobs.HISTORY_PERIOD))
    values = defaultdict(list)
    for r in detail.select("seller", "days_late").collect():
        values[r.seller].append(r.days_late)
    got = {r.seller: r for r in jobs.days_late_quantiles(spark, small_data).collect()}
    assert set(got) == set(values)
    for seller, days in values.items():
        days.sort()
        n = len(days)
        assert got[seller].invoices == n
        for q, v in ((0.5, got[seller].p50), (0.9, got[seller].p90)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(days) if d == v]
            assert ranks, (seller, q, v)
            assert min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


def test_monthly_partner_count_within_five_percent(spark, small_data):
    con = duckdb.connect()
    register_tables(con, small_data, ["catalog_sheet", "invoice_register", "payment_ledger",
                                      "rate_card", "collection_bands"])
    # The reference chain's paid join, grouped by payment month.
    exact_sql = reference_sql("invoice_payment_join").replace(
        "SELECT invoice_no, partner, invoiced_at, total, paid_at FROM joined",
        "SELECT CAST(date_trunc('month', paid_at) AS DATE), count(*), count(DISTINCT partner) "
        "FROM joined WHERE paid_at IS NOT NULL GROUP BY 1")
    exact = {m: (n, p) for m, n, p in con.execute(exact_sql).fetchall()}
    got = {r.month: (r.invoices, r.partners)
           for r in jobs.monthly_partner_count(spark, small_data).collect()}
    assert set(got) == set(exact)
    for month, (n, p) in exact.items():
        assert got[month][0] == n
        assert abs(got[month][1] - p) <= 0.05 * p
