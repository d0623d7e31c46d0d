"""Invoice register cleaning, the fiscal filter and register audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra import policy
from vendra.functions.cols import ColumnOrName
from vendra.functions.dates import with_text_timestamps
from vendra.functions.numbers import parse_decimal, to_money
from vendra.functions.text import blank_to_null, is_text, quick_strip, strip, strip_or_null

INVOICE_COLUMNS = ("invoice_no", "partner", "invoiced_at", "due_at", "status", "cfdi_status",
                   "sat_status", "total")


def partner_key(c: ColumnOrName) -> Column:
    """The partner's name trimmed and upper-cased, NULL when blank."""
    return F.upper(blank_to_null(quick_strip(c)))


def invoice_keys(register: DataFrame) -> DataFrame:
    """Register lines with trimmed keys and statuses; dates and total still text.

    Parsing is costly, and so is trimming names.  Jobs that keep only some lines
    (the fiscally valid ones paid in a period) filter and join on this form and
    parse only the lines they keep, with :func:`parse_values`.  For them,
    ``_partner_text`` holds the partner as written.
    """
    return register.select(
        blank_to_null(quick_strip("invoice_no")).alias("invoice_no"),
        partner_key("partner").alias("partner"),
        F.col("partner").alias("_partner_text"),
        F.col("invoiced_at").alias("_invoiced_text"),
        F.col("due_at").alias("_due_text"),
        strip_or_null("status").alias("status"),
        strip_or_null("cfdi_status").alias("cfdi_status"),
        strip_or_null("sat_status").alias("sat_status"),
        F.col("total").alias("_total_text"),
    )


def parse_values(keyed: DataFrame, due_date: bool = True) -> DataFrame:
    """Parse the date texts and the total of :func:`invoice_keys` rows."""
    dates = {"invoiced_at": "_invoiced_text"}
    if due_date:
        dates["due_at"] = "_due_text"
    parsed = with_text_timestamps(keyed, dates)
    total = F.coalesce(parse_decimal("_total_text"), F.lit(0.0)).alias("total")
    return parsed.drop("_partner_text", "_invoiced_text", "_due_text").withColumn("total", total) \
        .drop("_total_text")


def invoice_clean(register: DataFrame) -> DataFrame:
    """Every register line, cleaned; the row count is unchanged.

    Keys and statuses are trimmed (case kept, blank to NULL), the partner is
    trimmed and upper-cased, dates are parsed from their text layouts and the
    total is a plain decimal number or 0.
    """
    return parse_values(invoice_keys(register)).select(*INVOICE_COLUMNS)


def is_fiscally_valid():
    return ((F.col("status") == policy.INVOICE_REGISTERED)
            & (F.col("cfdi_status") == policy.CFDI_SIGNED)
            & (F.col("sat_status") == policy.SAT_VALIDATED))


def fiscal_filter(clean: DataFrame) -> DataFrame:
    """Registered, signed and tax-authority validated invoices (exact, case-sensitive)."""
    return clean.filter(is_fiscally_valid())


def valid_invoices(register: DataFrame) -> DataFrame:
    """Fiscally valid, cleaned invoices with an invoice number."""
    return parse_values(valid_invoice_keys(register)).select(*INVOICE_COLUMNS)


def valid_invoice_keys(register: DataFrame) -> DataFrame:
    """Fiscally valid register lines with a number, dates and total not yet parsed."""
    valid = register.filter(is_text("status", policy.INVOICE_REGISTERED)
                            & is_text("cfdi_status", policy.CFDI_SIGNED)
                            & is_text("sat_status", policy.SAT_VALIDATED))
    return invoice_keys(valid).filter(F.col("invoice_no").isNotNull())


def parse_issues(register: DataFrame) -> DataFrame:
    """Register lines whose number, date or total cannot be read, or is too large to be one."""
    raw = register.select(
        strip_or_null("invoice_no").alias("invoice_no"),
        F.col("invoiced_at").alias("raw_invoiced_at"),
        F.col("total").alias("raw_total"))
    parsed = with_text_timestamps(raw, {"_invoiced_at": "raw_invoiced_at"})
    rows = parsed.select(
        "invoice_no", "raw_invoiced_at", "raw_total",
        F.col("invoice_no").isNull().alias("blank_number"),
        ((F.coalesce(strip("raw_invoiced_at"), F.lit("")) != "")
         & F.col("_invoiced_at").isNull()).alias("bad_date"),
        to_money(parse_decimal("raw_total")).isNull().alias("bad_total"))
    return rows.filter(F.col("blank_number") | F.col("bad_date") | F.col("bad_total"))


def validity_breakdown(clean: DataFrame) -> DataFrame:
    """Rows and summed totals per status triple, and whether the triple is valid."""
    return (clean.groupBy("status", "cfdi_status", "sat_status")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("total").alias("total"))
            .withColumn("valid", F.coalesce(is_fiscally_valid(), F.lit(False))))


def duplicate_numbers(valid_keys: DataFrame) -> DataFrame:
    """Invoice numbers on two or more fiscally valid rows.

    Takes :func:`valid_invoice_keys`.  Numbers are counted on the trimmed
    keys first, so only rows of repeated numbers are parsed; then distinct
    full rows are counted per number in one chain of partial aggregations,
    so one number with very many rows is no hot task.
    """
    repeated = (valid_keys.groupBy("invoice_no").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= 2).select("invoice_no"))
    rows = parse_values(valid_keys.join(repeated, "invoice_no", "left_semi"))
    distinct_rows = rows.groupBy(*INVOICE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_number = distinct_rows.groupBy("invoice_no").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("total").alias("distinct_totals"),
        F.array_sort(F.collect_set("partner")).alias("partners"))
    return per_number.select(
        "invoice_no",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_totals").cast("bigint").alias("distinct_totals"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_copies"),
        "partners")
