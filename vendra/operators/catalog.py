"""Cleaning the three client catalogs.

``main`` (sheet Margen_Tarifario) and ``fallback`` (the live ``clientes``
sheet) share headers; ``wing`` has its own.  Each sheet has its own seller
rule, and rows failing it are dropped before the merge, so they claim no
alias.  Every cleaned row keeps ``source``, ``path`` and ``row_no``, because
source and row order decide which row owns a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra import policy
from vendra.functions import normalize as N
from vendra.functions.numbers import parse_decimal_or, parse_whole_or
from vendra.functions.text import strip, strip_or_null

CATALOG_COLUMNS = ("source", "path", "row_no", "client", "fiscal_name", "alt_name", "seller",
                   "plan", "sale_type", "start_month", "start_year", "lifecycle", "handoff",
                   "channel")


def seller_kept(sheet: Column | None = None) -> Column:
    """The seller rule of each sheet, over column_mapping's raw ``seller``."""
    sheet = F.col("sheet") if sheet is None else sheet
    return (F.when(sheet == policy.SHEET_MAIN, N.main_seller_kept("seller"))
            .when(sheet == policy.SHEET_FALLBACK, N.fallback_seller_kept("seller"))
            .when(sheet == policy.SHEET_WING, N.wing_seller_kept("seller"))
            .otherwise(F.lit(False)))


def clean_seller(sheet: Column | None = None) -> Column:
    """Trimmed seller, title-cased in the wing sheet, NULL when blank."""
    sheet = F.col("sheet") if sheet is None else sheet
    trimmed = strip_or_null("seller")
    return F.when(sheet == policy.SHEET_WING, F.nullif(N.wing_seller("seller"), F.lit("")))\
        .otherwise(trimmed)


def _clean(mapped: DataFrame, source: str | Column, seller: Column, handoff: Column,
           channel: Column) -> DataFrame:
    source_col = F.lit(source) if isinstance(source, str) else source
    return mapped.select(
        source_col.alias("source"),
        "path",
        "row_no",
        strip_or_null("client").alias("client"),
        strip_or_null("fiscal_name").alias("fiscal_name"),
        strip_or_null("alt_name").alias("alt_name"),
        seller.alias("seller"),
        N.plan("plan").alias("plan"),
        N.sale_type("sale_type").alias("sale_type"),
        parse_whole_or("start_month", policy.DEFAULT_START_MONTH).alias("start_month"),
        parse_whole_or("start_year", policy.DEFAULT_START_YEAR).alias("start_year"),
        N.lifecycle("lifecycle").alias("lifecycle"),
        handoff.alias("handoff"),
        channel.alias("channel"),
    )


def catalog_main(mapped: DataFrame) -> DataFrame:
    """Main catalog rows passing the strict seller rule; channel WMS, handoff kept."""
    rows = mapped.filter((F.col("sheet") == policy.SHEET_MAIN) & N.main_seller_kept("seller"))
    return _clean(rows, policy.SOURCE_MAIN, strip("seller"), strip_or_null("handoff"),
                  F.lit(policy.CATALOG_CHANNEL))


def catalog_fallback(mapped: DataFrame) -> DataFrame:
    """Fallback rows passing the loose, case-sensitive rule; no handoff, channel WMS."""
    rows = mapped.filter((F.col("sheet") == policy.SHEET_FALLBACK)
                         & N.fallback_seller_kept("seller"))
    return _clean(rows, policy.SOURCE_FALLBACK, F.coalesce(strip("seller"), F.lit("")),
                  F.lit(None).cast("string"), F.lit(policy.CATALOG_CHANNEL))


def catalog_wing(mapped: DataFrame) -> DataFrame:
    """Wing rows with title-cased sellers and their own normalised channel."""
    rows = mapped.filter((F.col("sheet") == policy.SHEET_WING) & N.wing_seller_kept("seller"))
    return _clean(rows, policy.SOURCE_WING, N.wing_seller("seller"), strip_or_null("handoff"),
                  N.channel("channel"))


def cleaned_catalogs(mapped: DataFrame) -> DataFrame:
    """All cleaned rows of the three catalogs, with ``src_rank`` for merge order.

    One pass over the bound rows: the per-sheet rules of :func:`catalog_main`,
    :func:`catalog_fallback` and :func:`catalog_wing` are chosen by sheet.
    """
    sheet = F.col("sheet")
    is_main = sheet == policy.SHEET_MAIN
    is_fallback = sheet == policy.SHEET_FALLBACK
    is_wing = sheet == policy.SHEET_WING
    source = (F.when(is_main, F.lit(policy.SOURCE_MAIN))
              .when(is_fallback, F.lit(policy.SOURCE_FALLBACK))
              .otherwise(F.lit(policy.SOURCE_WING)))
    rows = mapped.filter(sheet.isin(*policy.SHEET_HEADERS) & seller_kept())
    cleaned = _clean(
        rows, source, clean_seller(),
        F.when(is_fallback, F.lit(None).cast("string")).otherwise(strip_or_null("handoff")),
        F.when(is_wing, N.channel("channel")).otherwise(F.lit(policy.CATALOG_CHANNEL)))
    rank = (F.when(F.col("source") == policy.SOURCE_MAIN, 0)
            .when(F.col("source") == policy.SOURCE_FALLBACK, 1).otherwise(2))
    return cleaned.withColumn("src_rank", rank)


def seller_decisions(mapped: DataFrame) -> DataFrame:
    """Per catalog row: ``path, sheet, row_no, seller, kept`` under its sheet's rule."""
    return mapped.select("path", "sheet", "row_no", clean_seller().alias("seller"),
                         seller_kept().alias("kept"))


def quarantine(mapped_with_dropped: DataFrame) -> DataFrame:
    """Rows the loaders drop, with the reason: ``path, sheet, row_no, reason, seller``.

    Takes :func:`vendra.sources.sheets.column_mapping` with ``keep_dropped``.
    """
    reason = (F.when(F.col("blank_client"), F.lit("blank_client"))
              .when(~seller_kept(), F.lit("seller")))
    return (mapped_with_dropped.select("path", "sheet", "row_no", reason.alias("reason"),
                                       F.col("seller"))
            .filter(F.col("reason").isNotNull()))


def numeric_fields(mapped: DataFrame) -> DataFrame:
    """Start month, start year and margin as numbers with their defaults."""
    return mapped.select(
        "path", "sheet", "row_no",
        parse_whole_or("start_month", policy.DEFAULT_START_MONTH).alias("start_month"),
        parse_whole_or("start_year", policy.DEFAULT_START_YEAR).alias("start_year"),
        parse_decimal_or("margin", policy.DEFAULT_MARGIN).alias("margin"),
    )
