"""Ready-to-run jobs over a folder of input tables.

Each job takes a session and the folder holding the input tables
(``catalog_sheet``, ``invoice_register``, ``payment_ledger``,
``file_manifest``, ``rate_card``, ``collection_bands``, ``period_requests``)
and returns a DataFrame.  Jobs priced for a period use the quarter
:data:`REPORT_PERIOD` unless a period is passed.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra import policy
from vendra.functions import normalize as N
from vendra.functions import dates as D
from vendra.functions.dates import with_text_timestamps
from vendra.operators import aliases as A
from vendra.operators import catalog as C
from vendra.operators import invoices as I
from vendra.operators import merge as M
from vendra.operators import payments as PAY
from vendra.operators import pricing as PR
from vendra.operators import reconcile as R
from vendra.operators import reports as RP
from vendra.operators import worklist as W
from vendra.plans import backfill, publish, run, true_up
from vendra.plans.periods import Period
from vendra.plans.pipeline import CommissionPlan
from vendra.sources import manifest as MF
from vendra.sources import sheets as S
from vendra.streaming import ledger_stream

REPORT_PERIOD = Period(date(2025, 1, 1), date(2025, 3, 31))
HISTORY_PERIOD = Period(date(2023, 1, 1), date(2025, 12, 31))
WORKLIST_TIME = datetime(2025, 3, 31, 23, 59, 59)

_MERGED_COLUMNS = C.CATALOG_COLUMNS + ("aliases",)


def _plan(spark: SparkSession, root: str) -> CommissionPlan:
    return CommissionPlan(spark, root)


# ── catalog sheets ──────────────────────────────────────────────────────────

def ragged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cells of every catalog row bound to their sheet's trimmed headers (long form)."""
    return S.ragged_rows(_plan(spark, root).sheet_rows)


def column_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows of the three sheets with one column per common field."""
    return _plan(spark, root).mapped


def schema_validate(spark: SparkSession, root: str) -> DataFrame:
    """Findings for empty main/fallback sheets and missing required headers."""
    return S.schema_findings(_plan(spark, root).sheet_rows)


def seller_filter(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog row's seller and whether it passes its sheet's rule."""
    return C.seller_decisions(_plan(spark, root).mapped)


def plan_normalize(spark: SparkSession, root: str) -> DataFrame:
    m = _plan(spark, root).mapped
    return m.select("path", "sheet", "row_no", F.col("plan").alias("raw_plan"),
                    N.plan("plan").alias("plan"))


def sale_type_normalize(spark: SparkSession, root: str) -> DataFrame:
    m = _plan(spark, root).mapped
    return m.select("path", "sheet", "row_no", F.col("sale_type").alias("raw_sale_type"),
                    N.sale_type("sale_type").alias("sale_type"))


def lifecycle_normalize(spark: SparkSession, root: str) -> DataFrame:
    m = _plan(spark, root).mapped
    return m.select("path", "sheet", "row_no", F.col("lifecycle").alias("raw_lifecycle"),
                    N.lifecycle("lifecycle").alias("lifecycle"))


def channel_normalize(spark: SparkSession, root: str) -> DataFrame:
    m = _plan(spark, root).mapped.filter(F.col("sheet") == policy.SHEET_WING)
    return m.select("path", "row_no", F.col("channel").alias("raw_channel"),
                    N.channel("channel").alias("channel"))


def seller_title_case(spark: SparkSession, root: str) -> DataFrame:
    m = _plan(spark, root).mapped.filter((F.col("sheet") == policy.SHEET_WING)
                                         & F.col("seller").isNotNull())
    return m.select("path", "row_no", F.col("seller").alias("raw_seller"),
                    N.wing_seller("seller").alias("seller"))


def numeric_coerce(spark: SparkSession, root: str) -> DataFrame:
    return C.numeric_fields(_plan(spark, root).mapped)


def catalog_main(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_main(_plan(spark, root).mapped)


def catalog_fallback(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_fallback(_plan(spark, root).mapped)


def catalog_wing(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_wing(_plan(spark, root).mapped)


def alias_keys(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).cleaned.select("source", "path", "row_no", "aliases")


def catalog_merge(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept by the priority merge, with their match keys."""
    return _plan(spark, root).merged.select(*_MERGED_COLUMNS)


def catalog_merge_rejects(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    return M.rejects(plan.cleaned_stable, plan.merged)


def alias_index(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).alias_index


def alias_owner_conflicts(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    return A.owner_conflicts(plan.merged, plan.alias_index)


def seller_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    return A.spelling_variants(_plan(spark, root).merged)


def handoff_flag(spark: SparkSession, root: str) -> DataFrame:
    merged = _plan(spark, root).merged
    return merged.select("source", "path", "row_no", "handoff",
                         N.is_handoff("handoff").alias("is_handoff"))


def account_age(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    """Each alias owner's account age at the period end."""
    index = _plan(spark, root).alias_index
    return index.select("alias", "start_month", "start_year",
                        D.account_age("start_month", "start_year", F.lit(period.end)).alias("age"))


# ── invoices and payments ───────────────────────────────────────────────────

def invoice_clean(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).clean_invoices


def fiscal_filter(spark: SparkSession, root: str) -> DataFrame:
    return I.fiscal_filter(_plan(spark, root).clean_invoices)


def date_parse(spark: SparkSession, root: str) -> DataFrame:
    reg = _plan(spark, root).register
    raw = reg.select(F.col("invoiced_at").alias("raw"))
    return with_text_timestamps(raw, {"invoiced_at": "raw"})


def tax_exclusive_base(spark: SparkSession, root: str) -> DataFrame:
    clean = _plan(spark, root).clean_invoices
    return R.with_amounts(clean.withColumn("paid_at", F.lit(None).cast("timestamp_ntz"))) \
        .select("invoice_no", "total", "base")


def invoice_validity_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return I.validity_breakdown(_plan(spark, root).clean_invoices)


def duplicate_invoice_audit(spark: SparkSession, root: str) -> DataFrame:
    return I.duplicate_numbers(_plan(spark, root).valid_keys)


def paid_filter(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).paid_lines


def latest_payment(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).latest


def payment_date_range(spark: SparkSession, root: str) -> DataFrame:
    return PAY.payment_date_range(_plan(spark, root).paid_lines)


def ledger_reference_audit(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    return PAY.unknown_references(plan.paid_lines, plan.register)


def invoice_payment_join(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).joined


def days_late(spark: SparkSession, root: str) -> DataFrame:
    rows = R.with_amounts(_plan(spark, root).joined)
    return rows.select("invoice_no", "invoiced_at", "paid_at", "days_late")


def _days_late_values(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    return R.with_amounts(plan.joined).select("days_late").distinct()


def collection_band(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    return PR.with_band(_days_late_values(spark, root), plan.bands).select("days_late", "band")


def collection_factor(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    return PR.with_band(_days_late_values(spark, root), plan.bands).select("days_late", "factor")


def period_filter(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return _plan(spark, root).latest.filter(period.contains(F.col("paid_at")))


def paid_invoices(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    paid = _plan(spark, root).paid_in(period)
    return paid.select("partner", "invoice_no", "invoiced_at", "paid_at", "total", "base",
                       "days_late")


def late_payment_shift(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    plan = _plan(spark, root)
    return PAY.moved_out_of_period(plan.paid_lines, plan.joined, period.lo, period.hi)


def monthly_partner_count(spark: SparkSession, root: str) -> DataFrame:
    """Paid rows and approximate distinct partners per payment month."""
    rows = _plan(spark, root).joined.filter(F.col("paid_at").isNotNull())
    return (rows.groupBy(F.trunc(F.col("paid_at").cast("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.approx_count_distinct("partner", rsd=0.01).alias("partners")))


def partner_period_volume(spark: SparkSession, root: str,
                          period: Period = REPORT_PERIOD) -> DataFrame:
    vol = R.partner_volume(_plan(spark, root).paid_in(period))
    return vol.select("partner", F.col("invoices").cast("bigint").alias("invoices"), "volume",
                      "high_volume")


# ── matching and pricing ────────────────────────────────────────────────────

def client_match(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    plan = _plan(spark, root)
    m = plan.matches(plan.paid_in(period))
    return m.select("invoice_no", "partner", "matched", "source", "path", "row_no", "client",
                    "seller")


def unmatched_partners(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    plan = _plan(spark, root)
    return (RP.unmatched_partners(plan.matches(plan.paid_in(period))).select("partner")
            .orderBy("partner"))


def unmatched_partner_exposure(spark: SparkSession, root: str,
                               period: Period = REPORT_PERIOD) -> DataFrame:
    plan = _plan(spark, root)
    exp = RP.unmatched_exposure(plan.matches(plan.paid_in(period)))
    return exp.select("partner", F.col("invoices").cast("bigint").alias("invoices"), "base",
                      "first_paid", "last_paid")


def _priced(spark: SparkSession, root: str, period: Period) -> DataFrame:
    plan = _plan(spark, root)
    return plan.priced_rows(plan.paid_in(period))


def rate_lookup(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return _priced(spark, root, period).select("invoice_no", "channel", "plan", "inbound_base",
                                               "inbound_high", "outbound")


def commission_rate(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return _priced(spark, root, period).select("invoice_no", "role", "rate", "note")


def commission_amounts(spark: SparkSession, root: str,
                       period: Period = REPORT_PERIOD) -> DataFrame:
    return _priced(spark, root, period).select("invoice_no", "base", "rate", "gross", "factor",
                                               "net")


def commission_detail(spark: SparkSession, root: str,
                      period: Period = REPORT_PERIOD) -> DataFrame:
    return PR.detail_columns(_priced(spark, root, period))


# ── reports ─────────────────────────────────────────────────────────────────

def _reportable(spark: SparkSession, root: str, period: Period) -> DataFrame:
    plan = _plan(spark, root)
    return RP.reportable(plan.detail(plan.paid_in(period)))


def seller_list(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return RP.seller_list(_reportable(spark, root, period)).select("seller").orderBy("seller")


def client_rollup(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    r = RP.client_rollup(_reportable(spark, root, period))
    return r.select("seller", *RP.ROLLUP_KEYS, F.col("invoices").cast("bigint").alias("invoices"),
                    "collected", "base", "gross", "net", "rate")


def client_collection_factor(spark: SparkSession, root: str,
                             period: Period = REPORT_PERIOD) -> DataFrame:
    f = RP.client_collection_factor(_reportable(spark, root, period))
    return f.select("seller", "client", "gross", "net", "factor")


def client_band_mix(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return RP.client_band_mix(_reportable(spark, root, period)).select("seller", "client", "band")


REPORT_COLUMNS = ("seller", "period_start", "period_end", "client", "fiscal_name", "plan",
                  "sale_type", "channel", "lifecycle", "age", "invoices", "collected", "base",
                  "rate", "gross", "band", "factor", "net", "impact")


def client_report(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    r = RP.client_report(_reportable(spark, root, period))
    return r.withColumn("invoices", F.col("invoices").cast("bigint")).select(*REPORT_COLUMNS)


def lifecycle_counts(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return RP.lifecycle_counts(_reportable(spark, root, period)).select(
        "seller", "active_clients", "hunter", "farmer", "executive_sponsor", "transition")


def seller_statement(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    s = RP.seller_statement(RP.seller_totals(_reportable(spark, root, period)))
    return s.select("seller", "line_no", "concept", "text_value", "num_value")


SUMMARY_COLUMNS = ("seller", "clients", "base", "net", "impact", "effective_rate",
                   "effective_pct", "file_name")


def seller_summary(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return RP.seller_summary(_reportable(spark, root, period)).select(*SUMMARY_COLUMNS)


GLOBAL_COLUMNS = ("seller", "clients", "base", "net", "impact", "effective_rate", "file_name")


def global_summary(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    g = RP.global_summary(RP.seller_summary(_reportable(spark, root, period)), period.start, period.end)
    return g.select(*GLOBAL_COLUMNS)


def report_order(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    g = RP.summary_positions(RP.global_summary(
        RP.seller_summary(_reportable(spark, root, period)), period.start, period.end))
    return g.select("seller", "net", "position")


def report_labels(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    labels = RP.report_labels(RP.seller_list(_reportable(spark, root, period)))
    return labels.select("seller", "period_label", "statement_period", "slug", "file_name",
                         "global_name")


def period_kpis(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    plan = _plan(spark, root)
    paid = plan.paid_in(period)
    summary = RP.seller_summary(RP.reportable(plan.detail(paid)))
    return RP.period_kpis(paid, summary, period.start, period.end)


def collection_aging(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    a = RP.collection_aging(_reportable(spark, root, period))
    return a.select("seller", "band", F.col("invoices").cast("bigint").alias("invoices"), "base",
                    "gross", "net", "impact")


def collection_worklist(spark: SparkSession, root: str, at: datetime = WORKLIST_TIME) -> DataFrame:
    """Valid invoices unpaid at a moment, with the days left before their commission is cut further."""
    plan = _plan(spark, root)
    unpaid = plan.stage(W.unpaid_invoices(plan.register, plan.paid_lines, at))
    return W.collection_worklist(unpaid, plan.alias_index, plan.bands)


def days_late_quantiles(spark: SparkSession, root: str,
                        period: Period = HISTORY_PERIOD) -> DataFrame:
    q = RP.days_late_quantiles(_reportable(spark, root, period))
    return q.select("seller", F.col("invoices").cast("bigint").alias("invoices"), "p50", "p90")


def seller_monthly_commissions(spark: SparkSession, root: str) -> DataFrame:
    """Seller summary for every payment month, each month priced as its own period."""
    plan = _plan(spark, root)
    summary = RP.seller_summary(RP.reportable(plan.detail(plan.paid_by_month())))
    return summary.select(F.col("period_start").alias("month"), "seller", "clients", "base",
                          "gross", "net", "impact")


# ── upload listings ─────────────────────────────────────────────────────────

def file_classify(spark: SparkSession, root: str) -> DataFrame:
    c = MF.classify(_plan(spark, root).inputs.file_manifest())
    return c.select("path", "name", "source", "canonical_name", "valid", "oversize", "top_level")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest recognised file per folder and source; reports folders lacking a source."""
    return publish.latest_snapshot(spark, root)


def source_intake(spark: SparkSession, root: str) -> DataFrame:
    return publish.source_intake(spark, root)


def snapshot_replace(spark: SparkSession, root: str) -> DataFrame:
    return publish.snapshot_replace(spark, root)


# ── published runs ──────────────────────────────────────────────────────────

def catalog_refresh(spark: SparkSession, root: str) -> DataFrame:
    return publish.catalog_refresh(spark, root)


def catalog_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return publish.catalog_quarantine(spark, root)


def invoice_parse_issues(spark: SparkSession, root: str) -> DataFrame:
    return publish.invoice_parse_issues(spark, root)


def commission_run(spark: SparkSession, root: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return run.commission_run(spark, root, period)


def seller_report_export(spark: SparkSession, root: str,
                         period: Period = REPORT_PERIOD) -> DataFrame:
    return run.seller_report_export(spark, root, period)


def global_report_export(spark: SparkSession, root: str,
                         period: Period = REPORT_PERIOD) -> DataFrame:
    return run.global_report_export(spark, root, period)


def commission_backfill(spark: SparkSession, root: str) -> DataFrame:
    return backfill.commission_backfill(spark, root)


def commission_true_up(spark: SparkSession, root: str) -> DataFrame:
    """Commission to add or take back per requested period, for payments posted since."""
    return true_up.commission_true_up(spark, root)


# ── streams ─────────────────────────────────────────────────────────────────

def payment_stream_commissions(spark: SparkSession, root: str,
                               period: Period = REPORT_PERIOD) -> DataFrame:
    return ledger_stream.payment_stream_commissions(spark, root, period)


def late_posting_monitor(spark: SparkSession, root: str) -> DataFrame:
    return ledger_stream.late_posting_monitor(spark, root)

