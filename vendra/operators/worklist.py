"""Unpaid invoices, and how long each keeps its collection factor."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra.operators import invoices as I
from vendra.operators.joins import salted_join
from vendra.operators.pricing import with_band
from vendra.operators.reconcile import with_amounts


def unpaid_invoices(register: DataFrame, paid: DataFrame, at: datetime) -> DataFrame:
    """Fiscally valid register lines, repeats included, without a payment at or before ``at``.

    Adds ``base`` and ``days_open``, the days late if they were paid at that moment.
    Lines invoiced later are left out; those without a readable date or without a
    number stay.  Dates and totals are parsed for unpaid lines only.
    """
    moment = F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
    numbers = paid.filter(F.col("paid_at") <= moment).select("invoice_no").distinct()
    lines = I.fiscal_filter(I.invoice_keys(register)).join(numbers, "invoice_no", "left_anti")
    rows = I.parse_values(lines.withColumn("_due_text", F.lit(None).cast("string")), due_date=False)
    opened = rows.filter(F.col("invoiced_at").isNull() | (F.col("invoiced_at") <= moment))
    return with_amounts(opened.withColumn("paid_at", moment)).select(
        "invoice_no", "partner", "base", F.col("days_late").alias("days_open"))


def days_left(bands: DataFrame) -> Column:
    """Whole days from ``days_open`` until ``factor`` drops; NULL if it never does.

    Bands with the same factor count as one: paying early earns no more than paying on time."""
    last = F.when(F.count("max_days") == F.count(F.lit(1)), F.max("max_days"))
    per_factor = bands.groupBy("factor").agg(last.alias("last"))
    last_days = per_factor.select(F.map_from_entries(F.collect_list(F.struct("factor", "last")))).scalar()
    return (F.try_element_at(last_days, F.col("factor")) - F.col("days_open")).cast("int")


def collection_worklist(unpaid: DataFrame, index: DataFrame, bands: DataFrame) -> DataFrame:
    """Owner, collection band and factor per unpaid invoice, and the days left with that factor.

    ``unpaid`` holds stored rows of :func:`unpaid_invoices` with a stable ``row_id``;
    partners that no catalog names have a NULL client and seller.
    """
    owners = index.select(F.col("alias").alias("partner"), "client", "seller")
    rows = with_band(salted_join(unpaid, owners, ["partner"], "left"), bands, "days_open")
    return rows.withColumn("days_left", days_left(bands)).select(
        "invoice_no", "partner", "client", "seller", "base", "days_open", "band", "factor", "days_left")
