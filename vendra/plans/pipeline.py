"""The commission plan, from raw tables to priced detail.

:class:`CommissionPlan` holds the lazily built stages shared by every job:

    catalog sheets -> bind headers -> clean three catalogs -> priority merge -> alias index
    invoice register -> clean -> fiscal filter ----------------------------┐
    payment ledger -> paid lines -> latest payment per invoice ------------┴-> join
        -> assign periods -> base and days late -> volume per partner
        -> owner per partner -> rate, role and note per partner -> priced rows

Only the catalog merge runs actions while the plan is built (one small job
per round); everything else stays lazy until the caller acts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra.operators import aliases as A
from vendra.operators import catalog as C
from vendra.operators import invoices as I
from vendra.operators import merge as M
from vendra.operators import payments as PAY
from vendra.operators import pricing as PR
from vendra.operators import reconcile as R
from vendra.operators.joins import hot_keys
from vendra.session import checkpoint_dir
from vendra.plans.periods import Period, assign_months, assign_single
from vendra.sources import sheets as S
from vendra.sources.tables import CATALOG_SHEET, Inputs, table_path


# Merged catalogs already computed in this application, by input fingerprint.
_MERGED_CATALOGS: dict[tuple, tuple[DataFrame, DataFrame]] = {}


def input_fingerprint(spark: SparkSession, path: str) -> tuple:
    """Paths, sizes and modification times of the files under ``path``.

    A listing of file metadata only; any rewrite of the input changes it.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    files = fs.listFiles(hpath, True)
    entries = []
    while files.hasNext():
        st = files.next()
        entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return (spark.sparkContext.applicationId, tuple(sorted(entries)))


class CommissionPlan:
    """Lazy stages of a commission computation over one set of input tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.inputs = Inputs(spark, root)

    # ── catalogs ────────────────────────────────────────────────────────────
    @cached_property
    def sheet_rows(self) -> DataFrame:
        return self.inputs.catalog_sheet()

    @cached_property
    def mapped(self) -> DataFrame:
        """Catalog rows bound to their headers, one string column per field."""
        return S.column_mapping(self.sheet_rows)

    @cached_property
    def cleaned(self) -> DataFrame:
        """Cleaned rows of all three catalogs with ``aliases`` and merge position ``ord``."""
        return M.with_aliases(C.cleaned_catalogs(self.mapped))

    @cached_property
    def _merged_catalog(self) -> tuple[DataFrame, DataFrame]:
        """Checkpointed cleaned catalogs and the merge's kept positions.

        The merge reads the cleaned rows in every round and the alias index
        reads them again; the checkpoint keeps each of those from re-running
        the text cleaning.  Jobs of the same application over unchanged
        catalog input reuse one merge.
        """
        key = input_fingerprint(self.spark, table_path(self.inputs.root, CATALOG_SHEET))
        if key not in _MERGED_CATALOGS:
            checkpoint_dir(self.spark)
            stable = self.cleaned.checkpoint(eager=True)
            _MERGED_CATALOGS[key] = (stable, M.kept_positions(stable))
        return _MERGED_CATALOGS[key]

    @property
    def cleaned_stable(self) -> DataFrame:
        return self._merged_catalog[0]

    @property
    def kept_positions(self) -> DataFrame:
        return self._merged_catalog[1]

    @cached_property
    def merged(self) -> DataFrame:
        return M.kept_rows(self.cleaned_stable, self.kept_positions)

    @cached_property
    def alias_index(self) -> DataFrame:
        return A.alias_index(self.merged)

    # ── invoices and payments ───────────────────────────────────────────────
    @cached_property
    def register(self) -> DataFrame:
        return self.inputs.invoice_register()

    @cached_property
    def clean_invoices(self) -> DataFrame:
        return I.invoice_clean(self.register)

    @cached_property
    def valid_invoices(self) -> DataFrame:
        return I.valid_invoices(self.register)

    @cached_property
    def valid_keys(self) -> DataFrame:
        return I.valid_invoice_keys(self.register)

    @cached_property
    def hot_partners(self) -> list[int]:
        """Partners with so many valid invoices that joins must spread them."""
        return hot_keys(self.valid_keys, ["partner"])

    @cached_property
    def paid_lines(self) -> DataFrame:
        return PAY.paid_filter(self.inputs.payment_ledger())

    @cached_property
    def latest(self) -> DataFrame:
        return PAY.latest_payment(self.paid_lines)

    @cached_property
    def joined(self) -> DataFrame:
        return R.invoice_payment_join(self.valid_keys, self.latest, most_match=True)

    # ── policy tables ───────────────────────────────────────────────────────
    @cached_property
    def rates(self) -> DataFrame:
        return PR.rate_table(self.inputs.rate_card())

    @cached_property
    def bands(self) -> DataFrame:
        return self.inputs.collection_bands()

    # ── periods ─────────────────────────────────────────────────────────────
    def stage(self, df: DataFrame) -> DataFrame:
        """Compute paid rows once into the checkpoint folder, with a stable ``row_id``.

        Paid rows feed both the per-partner volume and the join back to the
        invoices; staging them keeps the register and ledger from being
        scanned and cleaned twice, and cuts the lineage a lost executor
        would replay.  The id, fixed by the checkpoint, spreads a hot
        partner's rows over the buckets of the salted join back.
        """
        checkpoint_dir(self.spark)
        return df.withColumn("row_id", F.monotonically_increasing_id()).checkpoint(eager=True)

    def paid_in(self, period: Period) -> DataFrame:
        """Paid invoice rows of one period, with base and days late (staged).

        The period bound is applied to the per-invoice latest payment before
        the join, which shrinks the join's payment side to the period.
        """
        latest = self.latest.filter(period.contains(F.col("paid_at")))
        joined = R.invoice_payment_join(self.valid_keys, latest)
        return self.stage(R.with_amounts(assign_single(joined, period)))

    def paid_by_month(self) -> DataFrame:
        return self.stage(R.with_amounts(assign_months(self.joined)))

    def owners(self, paid: DataFrame) -> DataFrame:
        return PR.partner_owners(R.partner_volume(paid), self.alias_index)

    def priced_partners(self, paid: DataFrame) -> DataFrame:
        return PR.price_partners(self.owners(paid), self.rates)

    def matches(self, paid: DataFrame) -> DataFrame:
        return PR.client_match(paid, self.owners(paid))

    def priced_rows(self, paid: DataFrame) -> DataFrame:
        return PR.priced_rows(paid, self.priced_partners(paid), self.bands)

    def detail(self, paid: DataFrame, keep_period: bool = True) -> DataFrame:
        return PR.detail_columns(self.priced_rows(paid), keep_period=keep_period)
