"""Binding ragged sheet rows to their headers.

A catalog arrives as sheet rows ``(path, sheet, row_no, cells)``; row 0 of
each ``(path, sheet)`` is its header.  Rows may be shorter than the header
(missing trailing cells) or longer (stray cells past the last header).

Headers are reduced to one small row per sheet, a map from trimmed header
to cell position.  Data rows are then joined to that map.  Adaptive execution
broadcasts the maps once their measured size allows it, and otherwise splits a
large sheet over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra import policy
from vendra.functions.text import strip


def header_positions(sheet_rows: DataFrame) -> DataFrame:
    """One row per sheet: ``path, sheet, positions`` (trimmed header -> 0-based cell index).

    Blank headers are dropped; a header repeated after trimming maps to its
    first position.
    """
    heads = (sheet_rows.filter(F.col("row_no") == 0)
             .select("path", "sheet", F.posexplode("cells").alias("pos", "header"))
             .select("path", "sheet", "pos", strip("header").alias("field"))
             .filter(F.col("field").isNotNull() & (F.col("field") != "")))
    first = heads.groupBy("path", "sheet", "field").agg(F.min("pos").alias("pos"))
    return first.groupBy("path", "sheet").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "pos"))).alias("positions"))


def _cell(header: str) -> Column:
    """Cell under ``header`` of the bound row, workbook missing markers as NULL."""
    pos = F.element_at(F.col("positions"), F.lit(header))
    value = F.try_element_at(F.col("cells"), pos + 1)
    is_marker = (F.col("sheet") != policy.SHEET_FALLBACK) & value.isin(*policy.MISSING_MARKERS)
    return F.when(~is_marker, value)


def _bind(sheet_rows: DataFrame) -> DataFrame:
    """Data rows (row_no >= 1) with their sheet's header positions attached."""
    data = sheet_rows.filter(F.col("row_no") >= 1)
    return data.join(header_positions(sheet_rows), ["path", "sheet"], "left")


def _fallback_client_blank() -> Column:
    client = F.coalesce(strip(_cell(policy.FALLBACK_HEADERS["client"])), F.lit(""))
    return (F.col("sheet") == policy.SHEET_FALLBACK) & (client == "")


def ragged_rows(sheet_rows: DataFrame) -> DataFrame:
    """One row per data row and kept header: ``path, sheet, row_no, field, value``.

    Live fallback rows whose client is blank are dropped; values are not trimmed.
    """
    bound = _bind(sheet_rows).filter(~_fallback_client_blank())
    cells = bound.select("path", "sheet", "row_no", "cells",
                         F.explode("positions").alias("field", "pos"))
    value = F.try_element_at(F.col("cells"), F.col("pos") + 1)
    is_marker = (F.col("sheet") != policy.SHEET_FALLBACK) & value.isin(*policy.MISSING_MARKERS)
    return cells.select("path", "sheet", "row_no", "field",
                        F.when(~is_marker, value).alias("value"))


def _field_header(field: str) -> Column:
    """Header text of ``field`` in the current row's sheet (NULL when the sheet has none)."""
    pairs = []
    for sheet, headers in policy.SHEET_HEADERS.items():
        if field in headers:
            pairs += [F.lit(sheet), F.lit(headers[field])]
    return F.element_at(F.create_map(*pairs), F.col("sheet"))


def column_mapping(sheet_rows: DataFrame, keep_dropped: bool = False) -> DataFrame:
    """Catalog rows of the three known sheets, one string column per field.

    Columns: ``path, sheet, row_no`` and every field of
    :data:`vendra.policy.CATALOG_FIELDS`, NULL when the sheet lacks the header.
    With ``keep_dropped`` the live-sheet rows with a blank client stay, marked
    by ``blank_client``, so they can be quarantined.

    Each field is one lookup (sheet -> header -> position -> cell); missing
    markers are blanked in a second projection so no cell is read twice.
    """
    known = sheet_rows.filter(F.col("sheet").isin(*policy.SHEET_HEADERS))
    bound = _bind(known)
    raw = bound.select(
        "path", "sheet", "row_no",
        *[F.try_element_at(F.col("cells"),
                           F.element_at(F.col("positions"), _field_header(f)) + 1).alias(f)
          for f in policy.CATALOG_FIELDS])
    workbook = F.col("sheet") != policy.SHEET_FALLBACK
    cleaned = raw.select(
        "path", "sheet", "row_no",
        *[F.when(~(workbook & F.col(f).isin(*policy.MISSING_MARKERS)), F.col(f)).alias(f)
          for f in policy.CATALOG_FIELDS])
    blank = ((F.col("sheet") == policy.SHEET_FALLBACK)
             & (F.coalesce(strip("client"), F.lit("")) == ""))
    if keep_dropped:
        return cleaned.withColumn("blank_client", blank)
    return cleaned.filter(~blank)


def schema_findings(sheet_rows: DataFrame) -> DataFrame:
    """Problems of main and fallback sheets: ``path, sheet, problem, column``.

    A sheet without data rows gives one ``empty`` finding; otherwise each
    required header absent from its header row gives a ``missing`` finding.
    Clean sheets give no row.
    """
    checked = sheet_rows.filter(F.col("sheet").isin(*policy.VALIDATED_SHEETS))
    sheets = checked.groupBy("path", "sheet").agg(
        F.max((F.col("row_no") >= 1).cast("int")).alias("has_data"))
    joined = sheets.join(header_positions(checked), ["path", "sheet"], "left")
    required = F.array(*[F.lit(h) for h in policy.REQUIRED_HEADERS])
    missing = F.filter(
        required,
        lambda h: ~F.coalesce(F.map_contains_key(F.col("positions"), h), F.lit(False)))
    problems = F.when(
        F.col("has_data") == 0,
        F.array(F.struct(F.lit("empty").alias("problem"), F.lit(None).cast("string").alias("column"))),
    ).otherwise(F.transform(missing, lambda h: F.struct(F.lit("missing").alias("problem"),
                                                           h.alias("column"))))
    return (joined.select("path", "sheet", F.explode(problems).alias("f"))
            .select("path", "sheet", "f.problem", "f.column"))


class CatalogValidationError(ValueError):
    """A main or fallback catalog sheet is empty or lacks required headers."""


def require_valid_sheets(sheet_rows: DataFrame, report: str) -> None:
    """Write all findings to the table ``report``; raise if there are any."""
    schema_findings(sheet_rows).write.mode("overwrite").parquet(report)
    found = sheet_rows.sparkSession.read.parquet(report).count()
    if found:
        raise CatalogValidationError(f"catalog sheets failed validation: {found} findings, listed in {report}")
