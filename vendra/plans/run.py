"""End-to-end commission runs and their published reports.

A run for one period:

1. validates the main and fallback catalog sheets (any finding fails the run);
2. stages the period's paid invoice rows once (one pass over register and
   ledger, checkpointed) and writes the alias index once;
3. prices matched rows and writes the commission detail;
4. builds every report from the written detail: one statement and one client
   report per reportable seller, the global summary with its total row, the
   unmatched partner list (only when it has rows) and the period figures.

Outputs for a period live in one folder named by the period's dates.  They appear
together when the run is done, in place of those of an earlier run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra import policy
from vendra.operators import pricing as PR
from vendra.operators import reconcile as R
from vendra.operators import reports as RP
from vendra.plans.outputs import Publication, output_space, replace_table
from vendra.plans.periods import Period
from vendra.plans.pipeline import CommissionPlan
from vendra.sources import sheets as S
from vendra.sources.tables import require_tables

log = logging.getLogger(__name__)


class NoCommissionsError(RuntimeError):
    """No paid invoice of the period matches a catalog client."""


def period_folder(spark: SparkSession, root: str, period: Period) -> str:
    return f"{output_space(spark, root)}/reports/{period.file_dates}"


class PeriodRun:
    """Staged tables of one period's run, shared by its reports."""

    def __init__(self, spark: SparkSession, root: str, period: Period, validate: bool = True):
        self.spark = spark
        self.root = root
        self.period = period
        self.plan = CommissionPlan(spark, root)
        self.folder = period_folder(spark, root, period)
        if validate:
            require_tables(spark, root)
            S.require_valid_sheets(self.plan.sheet_rows, f"{output_space(spark, root)}/catalog/findings")
        self.publication = Publication(spark, self.folder)
        self._paid = None
        self._detail = None
        self._index = None

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/_stage/{name}"
        replace_table(df, path)
        return self.spark.read.parquet(path)

    @property
    def paid(self) -> DataFrame:
        """The period's paid invoice rows (matched or not), checkpointed once."""
        if self._paid is None:
            self._paid = self.plan.paid_in(self.period)
        return self._paid

    @property
    def index(self) -> DataFrame:
        if self._index is None:
            self._index = self._stage(self.plan.alias_index, "alias_index")
        return self._index

    def _owners(self) -> DataFrame:
        return PR.partner_owners(R.partner_volume(self.paid), self.index)

    def matches(self) -> DataFrame:
        return PR.client_match(self.paid, self._owners())

    @property
    def detail(self) -> DataFrame:
        """Priced detail of matched rows, written to ``detail``; fails when empty."""
        if self._detail is None:
            priced = PR.price_partners(self._owners(), self.plan.rates)
            rows = PR.priced_rows(self.paid, priced, self.plan.bands)
            if rows.isEmpty():
                raise NoCommissionsError(
                    f"no paid invoice between {self.period.start} and {self.period.end} "
                    "matches a catalog client")
            self._detail = self.publication.write(PR.detail_columns(rows, keep_period=True), "detail")
        return self._detail

    @property
    def reportable(self) -> DataFrame:
        return RP.reportable(self.detail)

    # ── seller reports ──────────────────────────────────────────────────────
    def seller_outputs(self) -> tuple[DataFrame, DataFrame]:
        """Statement lines and ordered client report lines, each tagged with its report stem."""
        rep = self.reportable
        stem = F.regexp_replace(RP.report_file_name(F.col("seller")),
                                F.lit(r"\.xlsx$"), F.lit(""))
        statements = RP.seller_statement(RP.seller_totals(rep)).withColumn("report", stem)
        clients = RP.client_positions(RP.client_report(rep)).withColumn("report", stem)
        return statements, clients

    def write_seller_reports(self) -> DataFrame:
        """Write one statement and one client report per seller; return what was written."""
        statements, clients = self.seller_outputs()
        # Sellers may share a file name, and one may have very many lines: files are
        # ranges of a seller's lines, in order, in a folder of that seller.
        written = []
        for kind, name, lines, order in (("statement", "statements", statements, "line_no"),
                                         ("clients", "clients", clients, "position")):
            keys = ["report", "_seller", order]
            df = self.publication.write(lines.withColumn("_seller", F.sha1("seller")).repartitionByRange(*keys)
                                        .sortWithinPartitions(*keys), name, ("report", "_seller"))
            written.append(df.groupBy("seller", "report")
                           .agg(F.count(F.lit(1)).alias("rows"))
                           .select("seller",
                                   F.concat("report", F.lit(policy.REPORT_SUFFIX)).alias("file_name"),
                                   F.lit(kind).alias("kind"),
                                   F.col("rows").cast("bigint").alias("rows")))
        return written[0].unionByName(written[1])

    # ── global report ───────────────────────────────────────────────────────
    def global_rows(self) -> DataFrame:
        return RP.summary_positions(RP.global_summary(
            RP.seller_summary(self.reportable), self.period.start, self.period.end))

    def unmatched(self) -> DataFrame:
        return RP.unmatched_partners(self.matches())

    def write_global_report(self) -> DataFrame:
        """Write the global summary and, when not empty, the unmatched partners."""
        name = f"{policy.GLOBAL_REPORT_STEM}_{self.period.file_dates}"
        written = {"summary": self.publication.write(self.global_rows().select(
            "position", "seller", "clients", "base", "net", "impact", "effective_rate", "file_name")
            .repartitionByRange("position").sortWithinPartitions("position"), f"{name}/summary")}
        unmatched = self.unmatched().select("partner")
        if unmatched.isEmpty():
            self.publication.withdraw(f"{name}/unmatched")
        else:
            written["unmatched"] = self.publication.write(
                unmatched.repartitionByRange("partner").sortWithinPartitions("partner"), f"{name}/unmatched")
        counts = [table.agg(F.count("*").alias("rows")).select(
            F.lit(f"{name}{policy.REPORT_SUFFIX}").alias("file_name"), F.lit(kind).alias("kind"), "rows")
            for kind, table in written.items()]
        return counts[0] if len(counts) == 1 else counts[0].unionByName(counts[1])

    def write_kpis(self) -> DataFrame:
        kpis = RP.period_kpis(self.paid, RP.seller_summary(self.reportable), self.period.start, self.period.end)
        return self.publication.write(kpis, "kpis")


def commission_run(spark: SparkSession, root: str, period: Period) -> DataFrame:
    """Price a period and publish every report; returns the commission detail."""
    run = PeriodRun(spark, root, period)
    detail = run.detail
    run.write_seller_reports()
    run.write_global_report()
    kpis = run.write_kpis().first()
    run.publication.publish()
    log.info("period %s: %s paid invoices, base %s, commission %s", kpis.period,
             kpis.total_invoices, kpis.total_base, kpis.total_commission)
    return detail.select(*PR.DETAIL_COLUMNS)


def seller_report_export(spark: SparkSession, root: str, period: Period) -> DataFrame:
    run = PeriodRun(spark, root, period)
    with run.publication:
        return run.write_seller_reports()


def global_report_export(spark: SparkSession, root: str, period: Period) -> DataFrame:
    run = PeriodRun(spark, root, period)
    with run.publication:
        return run.write_global_report()
