"""Reports built from the commission detail.

All functions take the detail keyed by ``period_id, period_start,
period_end`` and keep those keys, so one call serves one period or many.
Money is summed as ``decimal(18,2)``, which is exact and independent of how
rows are partitioned.  Per-seller figures are two-level aggregations (per
client first), so a seller with a large share of invoices is summed on every
executor before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendra import policy
from vendra.functions.dates import file_day_label, range_label
from vendra.functions.numbers import MONEY, money_sum, ratio_or, round_cents_exact
from vendra.functions.text import slug

P = ("period_id", "period_start", "period_end")
ROLLUP_KEYS = ("client", "fiscal_name", "plan", "sale_type", "channel", "lifecycle", "age")


def reportable(detail: DataFrame) -> DataFrame:
    """Detail rows of sellers who get reports (not blank, ``nan``, ``None`` or ``—``)."""
    return detail.filter(F.col("seller").isNotNull()
                         & ~F.col("seller").isin(*policy.UNREPORTED_SELLERS))


def seller_list(detail: DataFrame) -> DataFrame:
    return reportable(detail).select(*P, "seller").distinct()


def client_rollup(rep: DataFrame) -> DataFrame:
    """One line per seller and client attributes, with counts, sums and the blended rate."""
    return (rep.groupBy(*P, "seller", *ROLLUP_KEYS)
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("collected").alias("collected"),
                 money_sum("base").alias("base"),
                 money_sum("gross").alias("gross"),
                 money_sum("net").alias("net"))
            .withColumn("rate", ratio_or("gross", "base", 0.0)))


def client_collection_factor(rep: DataFrame) -> DataFrame:
    """Share of gross commission kept after lateness, per seller and client name."""
    return (rep.groupBy(*P, "seller", "client")
            .agg(money_sum("gross").alias("gross"), money_sum("net").alias("net"))
            .withColumn("factor", ratio_or("net", "gross", 1.0)))


def client_band_mix(rep: DataFrame) -> DataFrame:
    """Collection band per seller and client, or ``Mixto (N% puntual)`` across bands."""
    per_band = (rep.groupBy(*P, "seller", "client", "band")
                .agg(F.sum("base").alias("b")))
    punctual = F.when(F.col("band").isin(*policy.PUNCTUAL_BANDS), F.col("b"))
    per_client = per_band.groupBy(*P, "seller", "client").agg(
        F.count_if(F.col("b") > 0).alias("positive"),
        F.coalesce(F.sum(punctual), F.lit(0)).alias("punctual"),
        F.sum("b").alias("all_bands"),
        F.min(F.struct((-F.col("b")).alias("neg"), F.col("band"))).alias("top"))
    share = ratio_or("punctual", "all_bands", 0.0) * F.lit(100.0)
    mixed = F.concat(F.lit("Mixto ("), F.rint(share).cast("bigint").cast("string"),
                     F.lit("% puntual)"))
    return per_client.select(*P, "seller", "client",
                             F.when(F.col("positive") >= 2, mixed)
                             .otherwise(F.col("top.band")).alias("band"))


def client_report(rep: DataFrame) -> DataFrame:
    """Rollup lines with the client's band, collection factor, impact and period dates."""
    r = client_rollup(rep).alias("r")
    b = client_band_mix(rep).alias("b")
    f = client_collection_factor(rep).select(*P, "seller", "client", "factor").alias("f")

    def same_client(other: str) -> list[Column]:
        return ([F.col(f"r.{k}") == F.col(f"{other}.{k}") for k in (*P, "seller")]
                + [F.col("r.client").eqNullSafe(F.col(f"{other}.client"))])

    joined = r.join(b, same_client("b"), "left").join(f, same_client("f"), "left")
    return joined.select(
        *[F.col(f"r.{k}") for k in (*P, "seller", *ROLLUP_KEYS)],
        "r.invoices", "r.collected", "r.base", "r.rate", "r.gross",
        F.coalesce(F.col("b.band"), F.lit(policy.NO_BAND)).alias("band"),
        F.coalesce(F.col("f.factor"), F.lit(1.0)).alias("factor"),
        "r.net",
        (F.col("r.gross") - F.col("r.net")).cast(MONEY).alias("impact"))


def _per_client(rep: DataFrame) -> DataFrame:
    def has(label: str) -> Column:
        return F.max((F.col("lifecycle") == label).cast("int"))
    return rep.groupBy(*P, "seller", "client").agg(
        has("Hunter").alias("hunter"), has("Farmer").alias("farmer"),
        has("Executive Sponsor").alias("executive_sponsor"),
        has("Transition").alias("transition"),
        money_sum("base").alias("base"), money_sum("gross").alias("gross"),
        money_sum("net").alias("net"), F.count(F.lit(1)).alias("invoices"))


def seller_totals(rep: DataFrame) -> DataFrame:
    """Per seller: clients (NULL client counts once), lifecycle counts and money sums."""
    return _per_client(rep).groupBy(*P, "seller").agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum("hunter").cast("bigint").alias("hunter"),
        F.sum("farmer").cast("bigint").alias("farmer"),
        F.sum("executive_sponsor").cast("bigint").alias("executive_sponsor"),
        F.sum("transition").cast("bigint").alias("transition"),
        money_sum("base").alias("base"), money_sum("gross").alias("gross"),
        money_sum("net").alias("net"), F.sum("invoices").cast("bigint").alias("invoices"))


def lifecycle_counts(rep: DataFrame) -> DataFrame:
    t = seller_totals(rep)
    return t.select(*P, "seller", F.col("clients").cast("bigint").alias("active_clients"),
                    "hunter", "farmer", "executive_sponsor", "transition")


def report_file_name(seller: Column) -> Column:
    return F.concat(F.lit(policy.SELLER_REPORT_STEM + "_"), slug(seller), F.lit("_"),
                    file_day_label("period_start"), F.lit("_"), file_day_label("period_end"),
                    F.lit(policy.REPORT_SUFFIX))


def global_file_name() -> Column:
    return F.concat(F.lit(policy.GLOBAL_REPORT_STEM + "_"), file_day_label("period_start"),
                    F.lit("_"), file_day_label("period_end"), F.lit(policy.REPORT_SUFFIX))


def report_labels(sellers: DataFrame) -> DataFrame:
    return sellers.select(
        *P, "seller",
        range_label("period_start", "period_end", policy.PERIOD_LABEL_SEP).alias("period_label"),
        range_label("period_start", "period_end", policy.STATEMENT_PERIOD_SEP)
        .alias("statement_period"),
        slug("seller").alias("slug"),
        report_file_name(F.col("seller")).alias("file_name"),
        global_file_name().alias("global_name"))


def seller_summary(rep: DataFrame) -> DataFrame:
    """Per seller: clients, base, net, impact, effective rate and percentage, report name."""
    t = seller_totals(rep)
    rate = ratio_or("net", "base", 0.0)
    return t.select(
        *P, "seller", F.col("clients").cast("bigint").alias("clients"), "base", "net",
        (F.col("gross") - F.col("net")).cast(MONEY).alias("impact"),
        rate.alias("effective_rate"),
        round_cents_exact(rate * F.lit(100.0)).alias("effective_pct"),
        report_file_name(F.col("seller")).alias("file_name"),
        "gross")


def global_summary(summary: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Seller summary rows of one period plus a ``⬛ TOTAL`` row with a recomputed rate.

    Without sellers, the total is zero."""
    sellers = summary.select(*P, "seller", "clients", "base", "net", "impact",
                             "effective_rate", "file_name")
    none = F.lit(0).cast(MONEY)
    totals = summary.agg(
        F.coalesce(F.sum("clients"), F.lit(0)).cast("bigint").alias("clients"),
        F.coalesce(money_sum("base"), none).alias("base"), F.coalesce(money_sum("net"), none).alias("net"))
    total_rows = totals.select(
        F.lit(0).cast("bigint").alias("period_id"), F.lit(start).alias("period_start"), F.lit(end).alias("period_end"),
        F.lit(policy.TOTAL_ROW_LABEL).alias("seller"), "clients", "base", "net",
        F.lit(None).cast(MONEY).alias("impact"),
        ratio_or("net", "base", 0.0).alias("effective_rate"),
        F.lit("").alias("file_name"))
    return sellers.unionByName(total_rows)


def summary_positions(global_rows: DataFrame) -> DataFrame:
    """Position of each global summary row: net descending, ties by seller, total last.

    The window is per period; a period's summary has one row per seller, so
    no partition grows with the number of invoices.
    """
    is_total = F.col("seller") == policy.TOTAL_ROW_LABEL
    w = Window.partitionBy("period_id").orderBy(is_total.asc(), F.col("net").desc(),
                                                F.col("seller").asc())
    return global_rows.withColumn("position", F.row_number().over(w).cast("int"))


def client_positions(report: DataFrame) -> DataFrame:
    """Position of client report lines within each seller: net descending, then keys."""
    w = Window.partitionBy("period_id", "seller").orderBy(
        F.col("net").desc(), F.col("client").asc_nulls_first(),
        *[F.col(k).asc_nulls_first() for k in ROLLUP_KEYS[1:]])
    return report.withColumn("position", F.row_number().over(w).cast("int"))


def seller_statement(totals: DataFrame) -> DataFrame:
    """Eleven concept/value lines per seller."""
    concepts = policy.STATEMENT_CONCEPTS
    period = range_label("period_start", "period_end", policy.STATEMENT_PERIOD_SEP)
    no_text = F.lit(None).cast("string")

    def num(c):
        return F.col(c).cast(MONEY) if isinstance(c, str) else c.cast(MONEY)

    values = [
        (F.col("seller"), F.lit(None).cast(MONEY)),
        (period, F.lit(None).cast(MONEY)),
        (no_text, num("clients")),
        (no_text, num("hunter")),
        (no_text, num("farmer")),
        (no_text, num("executive_sponsor")),
        (no_text, num("transition")),
        (no_text, num("base")),
        (no_text, num("gross")),
        (no_text, num(F.col("gross") - F.col("net"))),
        (no_text, num("net")),
    ]
    lines = F.array(*[
        F.struct(F.lit(i + 1).alias("line_no"), F.lit(concepts[i]).alias("concept"),
                 text.alias("text_value"), number.alias("num_value"))
        for i, (text, number) in enumerate(values)])
    return (totals.select(*P, "seller", F.explode(lines).alias("l"))
            .select(*P, "seller", "l.line_no", "l.concept", "l.text_value", "l.num_value"))


def period_kpis(paid: DataFrame, summary: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Paid invoice count (matched or not), total base and commission of reported sellers.

    Always one row; a period without payments has zeros."""
    none = F.lit(0).cast(MONEY)
    rows = paid.select(F.lit(1).alias("n"), none.alias("base"), none.alias("net")).unionByName(
        summary.select(F.lit(0).alias("n"), "base", "net"))
    return rows.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_invoices"),
        F.coalesce(money_sum("base"), none).alias("total_base"),
        F.coalesce(money_sum("net"), none).alias("total_commission")).select(
        "*", range_label(F.lit(start), F.lit(end), policy.PERIOD_LABEL_SEP).alias("period"))


def collection_aging(rep: DataFrame) -> DataFrame:
    """Per seller and band: invoices, base, gross, net and the impact of lateness."""
    return (rep.groupBy(*P, "seller", "band")
            .agg(F.count(F.lit(1)).alias("invoices"), money_sum("base").alias("base"),
                 money_sum("gross").alias("gross"), money_sum("net").alias("net"))
            .withColumn("impact", (F.col("gross") - F.col("net")).cast(MONEY)))


def unmatched_partners(matches: DataFrame) -> DataFrame:
    return matches.filter(~F.col("matched")).select(*P, "partner").distinct()


def unmatched_exposure(matches: DataFrame) -> DataFrame:
    """Per unmatched partner: invoices, summed base and first and last payment."""
    return (matches.filter(~F.col("matched")).groupBy(*P, "partner")
            .agg(F.count(F.lit(1)).alias("invoices"), money_sum("base").alias("base"),
                 F.min("paid_at").alias("first_paid"), F.max("paid_at").alias("last_paid")))


def days_late_quantiles(rep: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days late per seller.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a seller with a large share of invoices is no hot task.  An
    accuracy of 10,000 bounds the rank error to 0.01% of the seller's rows.
    """
    q = F.percentile_approx("days_late", [0.5, 0.9], accuracy)
    return (rep.groupBy(*P, "seller")
            .agg(F.count(F.lit(1)).alias("invoices"), q.alias("q"))
            .select(*P, "seller", "invoices", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))
