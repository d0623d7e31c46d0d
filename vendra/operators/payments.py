"""Payment ledger: paid lines, the latest payment per invoice and ledger audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendra import policy
from vendra.functions.text import blank_to_null, is_text, quick_strip


def is_paid():
    return is_text("status", policy.LEDGER_PAID)


def paid_filter(ledger: DataFrame) -> DataFrame:
    """Paid ledger lines: ``line_id, invoice_no, paid_at``.

    The invoice cell is trimmed but never split, so a cell naming two
    invoices stays one value that matches neither.
    """
    return ledger.filter(is_paid()).select(
        "line_id", blank_to_null(quick_strip("invoice_no")).alias("invoice_no"), "paid_at")


def latest_payment(paid: DataFrame) -> DataFrame:
    """Latest payment time per invoice over the whole ledger (NULL if no line has one)."""
    return (paid.filter(F.col("invoice_no").isNotNull())
            .groupBy("invoice_no").agg(F.max("paid_at").alias("paid_at")))


def payment_versions(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Latest payments as they became known, as changes between report times.

    A line belongs to the ``version`` named by the first ``requested_at`` not before it
    was posted; NULL after the last one.  Each change gives the new latest payment a
    ``sign`` of 1 and the replaced one -1.  Adding up the changes up to a report time
    leaves each invoice's latest payment as known then.  The window holds at most one
    row per report time.
    """
    times = requests.select(F.array_sort(F.collect_set("requested_at"))).scalar()
    lines = ledger.filter(is_paid()).select(
        blank_to_null(quick_strip("invoice_no")).alias("invoice_no"), "paid_at", "posted_at", times.alias("times"))
    version = F.get(F.filter("times", lambda t: t >= F.col("posted_at")), F.lit(0))
    newest = (lines.filter(F.col("invoice_no").isNotNull() & F.col("paid_at").isNotNull())
              .groupBy("invoice_no", version.alias("version")).agg(F.max("paid_at").alias("paid_at")))
    earlier = (Window.partitionBy("invoice_no").orderBy(F.col("version").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    changed = newest.withColumn("replaced", F.max("paid_at").over(earlier)).where(
        "replaced IS NULL OR paid_at > replaced")
    changes = F.array(F.struct("paid_at", F.lit(1).alias("sign")),
                      F.struct(F.col("replaced").alias("paid_at"), F.lit(-1).alias("sign")))
    return changed.select("invoice_no", "version", F.inline(changes)).where("paid_at IS NOT NULL")


def payment_date_range(paid: DataFrame) -> DataFrame:
    """One row: calendar dates of the first and last payment among paid lines."""
    return paid.agg(F.to_date(F.min("paid_at")).alias("first_date"),
                    F.to_date(F.max("paid_at")).alias("last_date"))


def unknown_references(paid: DataFrame, register: DataFrame) -> DataFrame:
    """Paid lines whose invoice cell is blank or names no register invoice."""
    numbers = (register.select(blank_to_null(quick_strip("invoice_no")).alias("invoice_no"))
               .filter(F.col("invoice_no").isNotNull()).distinct())
    blank = paid.filter(F.col("invoice_no").isNull())
    unknown = paid.filter(F.col("invoice_no").isNotNull()).join(numbers, "invoice_no", "left_anti")
    reason = (F.when(F.col("invoice_no").isNull(), F.lit("blank"))
              .when(F.col("invoice_no").contains(","), F.lit("several"))
              .otherwise(F.lit("unknown")))
    return blank.unionByName(unknown).select("line_id", "invoice_no", "paid_at",
                                             reason.alias("reason"))


def moved_out_of_period(paid: DataFrame, valid: DataFrame, lo, hi) -> DataFrame:
    """Invoices with a paid line inside [lo, hi] whose latest payment is after ``hi``."""
    in_period = F.col("paid_at").between(F.lit(lo), F.lit(hi))
    per_invoice = (paid.filter(F.col("invoice_no").isNotNull())
                   .groupBy("invoice_no")
                   .agg(F.min(F.when(in_period, F.col("paid_at"))).alias("first_paid_in_period"),
                        F.max("paid_at").alias("latest_paid")))
    moved = per_invoice.filter(F.col("first_paid_in_period").isNotNull()
                               & (F.col("latest_paid") > F.lit(hi)))
    return moved.join(valid.select("invoice_no").distinct(), "invoice_no", "left_semi")
