"""The alias index: which merged catalog row owns each name.

Per name, the offering row with the latest start (year, then month) wins;
ties go to the row later in merge order.  Ownership ignores periods: a start
after a period still wins the name for that period.  The index is one
``groupBy`` with a ``max`` over a struct, so it aggregates partially on each
executor before any shuffle, however many rows share a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendra.functions.text import strip

OWNER_FIELDS = ("source", "path", "row_no", "client", "fiscal_name", "seller", "plan",
                "sale_type", "start_month", "start_year", "lifecycle", "handoff", "channel")

INDEX_COLUMNS = ("alias",) + OWNER_FIELDS


def alias_index(merged: DataFrame) -> DataFrame:
    """One row per alias with the owning row's attributes."""
    offers = merged.select(F.explode("aliases").alias("alias"), "src_rank", *OWNER_FIELDS)
    ranked = F.struct(F.col("start_year").alias("rank_year"),
                      F.col("start_month").alias("rank_month"), "src_rank", *OWNER_FIELDS)
    owners = offers.groupBy("alias").agg(F.max(ranked).alias("o"))
    return owners.select("alias", *[F.col(f"o.{f}").alias(f) for f in OWNER_FIELDS])


def owner_conflicts(merged: DataFrame, index: DataFrame) -> DataFrame:
    """Aliases offered by rows with at least two distinct sellers, and who owns them."""
    offers = merged.select(F.explode("aliases").alias("alias"), "seller")
    per_seller = offers.groupBy("alias", "seller").agg(F.count(F.lit(1)).alias("n"))
    per_alias = per_seller.groupBy("alias").agg(
        F.sum("n").alias("rows"),
        F.array_sort(F.collect_list("seller")).alias("sellers"))
    contested = per_alias.filter(F.size("sellers") >= 2)
    return contested.join(index.select("alias", F.col("seller").alias("owner_seller")),
                          "alias", "left").select(
        "alias", F.col("rows").cast("bigint").alias("rows"), "sellers", "owner_seller")


def seller_key(c: str = "seller"):
    """Seller trimmed, lower-cased, inner white space collapsed to one space."""
    return F.regexp_replace(F.lower(strip(c)), r"(?U)\s+", " ")


def spelling_variants(merged: DataFrame) -> DataFrame:
    """Seller keys written in two or more exact spellings."""
    per_spelling = (merged.select(seller_key().alias("seller_key"), "seller")
                    .groupBy("seller_key", "seller").agg(F.count(F.lit(1)).alias("n")))
    per_key = per_spelling.groupBy("seller_key").agg(
        F.array_sort(F.collect_list("seller")).alias("spellings"),
        F.sum("n").cast("bigint").alias("rows"))
    return per_key.filter(F.size("spellings") >= 2)
