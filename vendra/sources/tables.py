"""Reading the input tables of a commission run.

Inputs are Parquet tables in one folder, one table per file or folder named
``<table>.parquet``.  Readers select only the columns a job needs, so the scan
reads no other column chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_SHEET = "catalog_sheet"
INVOICE_REGISTER = "invoice_register"
PAYMENT_LEDGER = "payment_ledger"
FILE_MANIFEST = "file_manifest"
RATE_CARD = "rate_card"
COLLECTION_BANDS = "collection_bands"
PERIOD_REQUESTS = "period_requests"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


#: Columns without which a run cannot start.
REQUIRED_COLUMNS = {
    INVOICE_REGISTER: ("invoice_no", "partner", "invoiced_at", "due_at", "status", "cfdi_status",
                       "sat_status", "total"),
    PAYMENT_LEDGER: ("invoice_no", "status", "paid_at"),
}


class InputTableError(ValueError):
    """The invoice register or payment ledger is empty or lacks columns."""


def require_tables(spark: SparkSession, root: str) -> None:
    """Raise :class:`InputTableError` naming every empty table and missing column."""
    problems = []
    for name, columns in REQUIRED_COLUMNS.items():
        table = read_table(spark, root, name)
        missing = [c for c in columns if c not in table.columns]
        if missing:
            problems.append(f"{name} lacks {', '.join(missing)}")
        elif table.isEmpty():
            problems.append(f"{name} is empty")
    if problems:
        raise InputTableError("; ".join(problems))


class Inputs:
    """Lazy handles on the input tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def catalog_sheet(self) -> DataFrame:
        return self._read(CATALOG_SHEET).select("path", "sheet", "row_no", "cells")

    def invoice_register(self) -> DataFrame:
        return self._read(INVOICE_REGISTER)

    def payment_ledger(self) -> DataFrame:
        return self._read(PAYMENT_LEDGER)

    def file_manifest(self) -> DataFrame:
        return self._read(FILE_MANIFEST).select("path", "name", "modified_at", "size")

    def rate_card(self) -> DataFrame:
        return self._read(RATE_CARD).select("channel", "schedule", "plan", "rate")

    def collection_bands(self) -> DataFrame:
        return self._read(COLLECTION_BANDS).select("max_days", "factor", "band")

    def period_requests(self) -> DataFrame:
        return self._read(PERIOD_REQUESTS)
