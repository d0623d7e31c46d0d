"""Upload listings: recognising source files and choosing the snapshot a run reads.

A listing row is ``path, name, modified_at, size``; ``path`` is
``<folder>/<name>`` for a top-level file.  Four sources are recognised by a
case-sensitive name prefix, and only ``.xlsx`` names that are not editor
lock files (``~$``) count.  Everything here is a filter or a small
aggregation per (folder, source).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra import policy

ALL_SOURCES = tuple(src for _, src in policy.SOURCE_PREFIXES)

# Stored snapshots that one task writes; each is a file in a folder of its own.
SNAPSHOTS_PER_TASK = 16


def folder_of(path: Column) -> Column:
    return F.substring_index(path, "/", 1)


def is_top_level(path: Column) -> Column:
    return (F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))) == 1


def classify(manifest: DataFrame) -> DataFrame:
    """Per listed file: ``path, name, source, canonical_name, valid, oversize, top_level``."""
    name = F.col("name")
    valid = name.endswith(policy.WORKBOOK_SUFFIX) & ~name.startswith(policy.LOCK_FILE_PREFIX)
    source = None
    canonical = None
    for prefix, src in policy.SOURCE_PREFIXES:
        cond = valid & name.startswith(prefix)
        source = F.when(cond, F.lit(src)) if source is None else source.when(cond, F.lit(src))
        canon = F.lit(prefix + policy.WORKBOOK_SUFFIX)
        canonical = F.when(cond, canon) if canonical is None else canonical.when(cond, canon)
    return manifest.select(
        "path", "name", source.alias("source"), canonical.alias("canonical_name"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        (F.col("size") > policy.MAX_UPLOAD_BYTES).alias("oversize"),
        is_top_level(F.col("path")).alias("top_level"),
        "modified_at", "size")


def _candidates(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.col("valid") & F.col("top_level") & F.col("source").isNotNull())
            .withColumn("folder", folder_of(F.col("path"))))


def _newest(rows: DataFrame, keys: tuple[str, ...], fields: tuple[str, ...]) -> DataFrame:
    order = F.struct("modified_at", "path")
    picked = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*fields), order).alias("pick"),
        F.count(F.lit(1)).alias("uploads"))
    return picked.select(*keys, *[F.col(f"pick.{f}").alias(f) for f in fields],
                         F.col("uploads").cast("bigint").alias("uploads"))


def latest_snapshot(classified: DataFrame) -> DataFrame:
    """Newest recognised top-level file per folder and source (size not checked)."""
    newest = _newest(_candidates(classified), ("folder", "source"), ("path", "name", "modified_at"))
    return newest.select("folder", "source", "path", "name", "modified_at")


def missing_sources(classified: DataFrame, accepted_only: bool = False) -> DataFrame:
    """Findings ``folder, source`` for each folder lacking a recognised file of a source."""
    folders = classified.select(folder_of(F.col("path")).alias("folder")).distinct()
    wanted = folders.select("folder", F.explode(F.array(*[F.lit(s) for s in ALL_SOURCES]))
                            .alias("source"))
    present = _candidates(classified)
    if accepted_only:
        present = present.filter(~F.col("oversize"))
    return wanted.join(present.select("folder", "source").distinct(), ["folder", "source"],
                       "left_anti")


def accepted_uploads(classified: DataFrame) -> DataFrame:
    """Recognised, top-level files within the size limit (zero bytes included)."""
    return _candidates(classified).filter(~F.col("oversize"))


def rejected_files(classified: DataFrame) -> DataFrame:
    """Files that are not accepted, with the reason: unrecognised, nested or oversize."""
    reason = (F.when(~F.col("valid") | F.col("source").isNull(), F.lit("unrecognised"))
              .when(~F.col("top_level"), F.lit("not_top_level"))
              .when(F.col("oversize"), F.lit("oversize")))
    return (classified.select("path", "name", "size", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def source_intake(classified: DataFrame) -> DataFrame:
    """Newest accepted file per folder and source, with its canonical name and upload count."""
    newest = _newest(accepted_uploads(classified), ("folder", "source"),
                     ("path", "modified_at", "size", "canonical_name"))
    return newest.select("folder", "source", "path", "modified_at", "size", "canonical_name",
                         "uploads")


def snapshot_actions(classified: DataFrame) -> DataFrame:
    """Per folder and canonical name: the last applied upload and whether it created the snapshot."""
    newest = _newest(accepted_uploads(classified), ("folder", "canonical_name"),
                     ("path", "modified_at", "size"))
    action = F.when(F.col("uploads") == 1, F.lit("created")).otherwise(F.lit("replaced"))
    return newest.select("folder", "canonical_name", "path", action.alias("action"), "uploads",
                         "modified_at", "size")


def spread_snapshots(actions: DataFrame) -> DataFrame:
    """Deal snapshots out evenly, so that many tasks write them.

    A snapshot is one short row but takes a whole file, so partitions sized by their
    bytes would leave all files to one task.  ``actions`` is read twice and should be
    stored.
    """
    return actions.repartition(max(1, math.ceil(actions.count() / SNAPSHOTS_PER_TASK)))


def write_snapshots(actions: DataFrame, store: str) -> None:
    """Store each snapshot under its folder and canonical name.

    Dynamic partition overwrite replaces only the (folder, name) partitions
    present in ``actions``; other stored snapshots stay untouched.
    """
    (actions.select("path", "modified_at", "size", "folder", "canonical_name")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("folder", "canonical_name").parquet(store))
