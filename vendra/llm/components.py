"""Connected components of a graph of links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendra.llm.staging import staged

LINKS_PER_TASK = 250_000


def _to_smallest(links: DataFrame, at: str, other: str) -> DataFrame:
    """Link every ``other`` to the smallest node around its ``at``.

    A minimum joined back, not a window: a node may have any number of links,
    and the join splits them over tasks.
    """
    smallest = links.groupBy(at).agg(F.least(F.min(other), F.first(at)).alias("root"))
    return links.join(smallest, at).select(F.col(other).alias("a"), F.col("root").alias("b"))


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links with ``a`` > ``b``."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _to_smallest(both, "a", "b").where("a > b").distinct()
    smallest = large.groupBy("a").agg(F.min("b").alias("root"))
    small = large.join(smallest, "a")
    return small.select(F.col("b").alias("a"), F.col("root").alias("b")).where("a > b").unionAll(
        smallest.select("a", F.col("root").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its component's smallest id) of all linked ids.

    ``links`` has the columns ``a`` and ``b``; order, repeats and self-links do
    not matter.  Alternating star steps shorten all paths at once, so the number
    of rounds grows with the logarithm of the largest component.  An id without
    a link to another has no row.
    """
    links = staged(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            break
        # As many partitions as the links need; a single one needs no shuffle.
        mark, links = state, staged(_round(links.coalesce(-(-state[0] // LINKS_PER_TASK))))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
