"""Reconciling valid invoices with their latest payment.

Payments are reduced to one row per invoice before the join, so the join
never multiplies invoice rows.  The period bound applies to that latest
payment over the whole ledger: a later paid line moves the whole invoice to
a later period, so the bound must never be pushed below the ``max``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendra import policy
from vendra.operators import invoices as I
from vendra.functions.dates import floor_days_between
from vendra.functions.numbers import money_sum, round_cents_half_even, to_money


def invoice_payment_join(valid_keys: DataFrame, latest: DataFrame,
                         most_match: bool = False) -> DataFrame:
    """Each valid invoice row with its invoice's latest payment time.

    Takes valid register lines whose dates and total are still text
    (:func:`vendra.operators.invoices.valid_invoice_keys`).  Partners are trimmed
    and the texts parsed after the join, so neither is done for lines without a
    payment (or outside a period).  Where ``most_match``, as over the whole history,
    dates and totals are parsed before the join, which then shuffles numbers instead
    of longer texts.  Further columns of ``latest`` are kept.  Repeated invoice rows each appear with their own total;
    invoices without a paid line drop out.  Both sides are hash-partitioned
    on the invoice number, which is close to unique, so the join has no hot
    key.
    """
    keys = valid_keys.select("invoice_no", F.col("_partner_text").alias("partner"), "_invoiced_text", "_total_text")
    if most_match:
        joined = I.parse_values(keys, due_date=False).join(latest, "invoice_no")
    else:
        joined = I.parse_values(keys.join(latest, "invoice_no"), due_date=False)
    return joined.withColumn("partner", I.partner_key("partner")).select(
        "invoice_no", "partner", "invoiced_at", "total", *(c for c in latest.columns if c != "invoice_no"))


def with_amounts(rows: DataFrame) -> DataFrame:
    """Add the tax-exclusive base (double and exact) and whole days late."""
    base_amount = round_cents_half_even(F.col("total") / F.lit(policy.TAX_FACTOR))
    return (rows.withColumn("base_amount", base_amount)
            .withColumn("base", to_money("base_amount"))
            .withColumn("days_late", floor_days_between("invoiced_at", "paid_at")))


def partner_volume(paid: DataFrame, keys=("period_id", "period_start", "period_end")) -> DataFrame:
    """Rows and summed base per period and partner spelling (NULL partner is one group).

    A plain aggregation: each executor sums its share of a partner before the
    shuffle, so a partner holding a large share of invoices costs no more
    than any other.
    """
    return (paid.groupBy(*keys, "partner")
            .agg(F.count(F.lit(1)).alias("invoices"), money_sum("base").alias("volume"))
            .withColumn("high_volume", F.col("volume") > F.lit(policy.HIGH_VOLUME_THRESHOLD)))
