"""Numbering and ordering rows of groups of any size in many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendra.llm.staging import staged

ROWS_PER_BUCKET = 2000
MOST_BUCKETS = 4096


def bucket_count(rows: DataFrame) -> int:
    """Buckets over which to spread ``rows``, a stored table: one for every 2000
    rows, up to 4096."""
    return max(1, min(MOST_BUCKETS, rows.count() // ROWS_PER_BUCKET))


def numbered(rows: DataFrame, group: str, order: list[str], into: str) -> DataFrame:
    """Number the rows of every group from 0 without gaps.

    Rows are spread over buckets by a hash of ``order``; a row's number is the
    rows in earlier buckets of its group plus its place in its own bucket, so a
    group that holds most rows is still numbered in many tasks.
    """
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(bucket_count(rows))))
    counts = rows.groupBy(group, "_bucket").count()
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(counts.select(group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return rows.withColumn("_place", place).join(starts, [group, "_bucket"]).withColumn(
        into, (F.col("_start") + F.col("_place")).cast("long")).drop("_bucket", "_place", "_start")
