"""Jobs that publish cleaned inputs: catalog refresh, quarantines and source intake."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra import policy
from vendra.operators import catalog as C
from vendra.operators import invoices as I
from vendra.plans.outputs import Publication, output_space
from vendra.plans.pipeline import CommissionPlan
from vendra.session import checkpoint_dir
from vendra.sources import manifest as MF
from vendra.sources import sheets as S

log = logging.getLogger(__name__)


def catalog_folder(spark: SparkSession, root: str) -> str:
    return f"{output_space(spark, root)}/catalog"


def catalog_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Validate, clean and merge the catalogs and publish the alias index.

    Any finding of the sheet validation fails the job before anything is
    written.  The cleaned catalogs (with source and row order), the merged
    catalog and the alias index replace their earlier versions together.
    """
    plan = CommissionPlan(spark, root)
    folder = catalog_folder(spark, root)
    S.require_valid_sheets(plan.sheet_rows, f"{folder}/findings")
    cleaned_cols = [*C.CATALOG_COLUMNS, "aliases"]
    with Publication(spark, folder) as run:
        run.write(plan.cleaned.select(*cleaned_cols).orderBy("source", "path", "row_no"), "cleaned")
        run.write(plan.merged.select(*cleaned_cols), "merged")
        return run.write(plan.alias_index, "alias_index")


def catalog_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Publish the catalog rows the loaders drop, beside the cleaned catalogs."""
    plan = CommissionPlan(spark, root)
    rows = C.quarantine(S.column_mapping(plan.sheet_rows, keep_dropped=True))
    with Publication(spark, catalog_folder(spark, root)) as run:
        return run.write(rows, "quarantine")


def invoice_parse_issues(spark: SparkSession, root: str) -> DataFrame:
    """Publish register lines with an unreadable number, date or total."""
    plan = CommissionPlan(spark, root)
    with Publication(spark, f"{output_space(spark, root)}/register") as run:
        return run.write(I.parse_issues(plan.register), "parse_issues")


def intake_folder(spark: SparkSession, root: str) -> str:
    return f"{output_space(spark, root)}/intake"


def _report_missing(run: Publication, classified: DataFrame, accepted_only: bool) -> None:
    missing = run.write(MF.missing_sources(classified, accepted_only=accepted_only), "missing_sources").count()
    if missing:
        log.warning("%d source files are missing; see missing_sources in %s", missing, run.folder)


class MissingSourceError(ValueError):
    """An upload folder lacks one of the source files a run reads."""


def require_sources(spark: SparkSession, root: str, folder: str) -> None:
    """Raise :class:`MissingSourceError` if ``folder`` lacks an accepted source file."""
    classified = MF.classify(CommissionPlan(spark, root).inputs.file_manifest())
    present = {r.source for r in MF.source_intake(classified).where(F.col("folder") == folder).select("source").collect()}
    missing = sorted({source for _, source in policy.SOURCE_PREFIXES} - present)
    if missing:
        raise MissingSourceError(f"folder {folder} has no {', '.join(missing)} source file")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot per folder and source; folders lacking a source are reported."""
    classified = MF.classify(CommissionPlan(spark, root).inputs.file_manifest())
    with Publication(spark, intake_folder(spark, root)) as run:
        _report_missing(run, classified, accepted_only=False)
    return MF.latest_snapshot(classified)


def snapshot_replace(spark: SparkSession, root: str) -> DataFrame:
    """Apply accepted uploads to the snapshot store; report created or replaced."""
    classified = MF.classify(CommissionPlan(spark, root).inputs.file_manifest())
    folder = intake_folder(spark, root)
    checkpoint_dir(spark)
    actions = MF.snapshot_actions(classified).checkpoint(eager=True)  # counted, written and returned
    MF.write_snapshots(MF.spread_snapshots(actions), f"{folder}/snapshots")
    return actions.select("folder", "canonical_name", "path", "action", "uploads")


def source_intake(spark: SparkSession, root: str) -> DataFrame:
    """Accept recognised uploads within the size limit and publish the newest per source.

    Unrecognised, nested and oversize files are written to ``rejected``;
    accepted uploads update the snapshot store, and ``actions`` tells which
    snapshots they created or replaced; folders lacking a source are reported.
    """
    classified = MF.classify(CommissionPlan(spark, root).inputs.file_manifest())
    folder = intake_folder(spark, root)
    with Publication(spark, folder) as run:
        run.write(MF.rejected_files(classified), "rejected")
        actions = run.write(MF.snapshot_actions(classified), "actions")
        _report_missing(run, classified, accepted_only=True)
        current = run.write(MF.source_intake(classified), "current")
        MF.write_snapshots(MF.spread_snapshots(actions), f"{folder}/snapshots")
    return current.select(
        "folder", "source", "path", "modified_at", "size", "canonical_name", "uploads")
