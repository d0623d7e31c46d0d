"""Published runs: outputs, replacement, resumption and failure cases."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from compare import diff
from vendra import jobs
from vendra.plans import backfill, publish
from vendra.plans.outputs import read_published
from vendra.plans.periods import Period, PeriodError
from vendra.plans.run import NoCommissionsError, PeriodRun
from vendra.sources.sheets import CatalogValidationError
from vendra.sources.tables import InputTableError


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_commission_run_publishes_reports(spark, small_data):
    detail = jobs.commission_run(spark, small_data)
    assert not diff(rows(detail), rows(jobs.commission_detail(spark, small_data)))
    run = PeriodRun(spark, small_data, jobs.REPORT_PERIOD)
    kpis = read_published(spark, run.folder, "kpis").first()
    assert kpis.total_invoices == jobs.paid_invoices(spark, small_data).count()
    statements = read_published(spark, run.folder, "statements")
    assert statements.groupBy("report").count().filter(F.col("count") != 11).count() == 0


def test_seller_export_round_trip(spark, small_data):
    written = jobs.seller_report_export(spark, small_data).collect()
    sellers = {r.seller for r in jobs.seller_list(spark, small_data).collect()}
    assert {(r.seller, r.kind) for r in written} == {(s, k) for s in sellers
                                                    for k in ("statement", "clients")}
    assert all(r.rows == 11 for r in written if r.kind == "statement")
    run = PeriodRun(spark, small_data, jobs.REPORT_PERIOD, validate=False)
    read_back = read_published(spark, run.folder, "statements").select(
        "seller", "line_no", "concept", "text_value", "num_value")
    assert not diff(rows(read_back), rows(jobs.seller_statement(spark, small_data)))
    clients = read_published(spark, run.folder, "clients")
    for seller in list(sellers)[:3]:
        lines = sorted(clients.filter(F.col("seller") == seller).collect(), key=lambda r: r.position)
        nets = [r.net for r in lines]
        assert nets == sorted(nets, reverse=True)
    again = jobs.seller_report_export(spark, small_data).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, written))


def test_global_export(spark, small_data):
    written = {r.kind: r.rows for r in jobs.global_report_export(spark, small_data).collect()}
    assert written["summary"] == jobs.global_summary(spark, small_data).count()
    unmatched = jobs.unmatched_partners(spark, small_data).count()
    assert written.get("unmatched", 0) == unmatched
    folder = PeriodRun(spark, small_data, jobs.REPORT_PERIOD).folder
    names = read_published(spark, folder, "Resumen_Global_01-01-2025_31-03-2025/unmatched").collect()
    assert names == sorted(names) and len(names[0]) == 1


def test_period_errors(spark, small_data):
    with pytest.raises(PeriodError):
        jobs.paid_invoices(spark, small_data, Period(dt.date(2025, 3, 2), dt.date(2025, 3, 1)))
    with pytest.raises(NoCommissionsError):
        jobs.commission_run(spark, small_data, Period(dt.date(2031, 1, 1), dt.date(2031, 1, 31)))


def test_validation_failure_stops_the_run(spark, small_data, tmp_path):
    root = tmp_path / "broken"
    root.mkdir()
    for table in ("invoice_register", "payment_ledger", "rate_card", "collection_bands"):
        shutil.copy(f"{small_data}/{table}.parquet", root / f"{table}.parquet")
    sheets = spark.read.parquet(f"{small_data}/catalog_sheet.parquet")
    # Drop the KAM header of the main sheet by blanking it.
    broken = sheets.withColumn("cells", F.when(
        (F.col("row_no") == 0) & (F.col("sheet") == "Margen_Tarifario"),
        F.transform("cells", lambda c: F.when(c == "KAM", F.lit("")).otherwise(c)))
        .otherwise(F.col("cells")))
    broken.write.parquet(str(root / "catalog_sheet.parquet"))
    findings = rows(jobs.schema_validate(spark, str(root)))
    assert findings == [("catalogos/R000/Margen_Tarifario.xlsx", "Margen_Tarifario", "missing", "KAM")]
    with pytest.raises(CatalogValidationError):
        jobs.commission_run(spark, str(root))


def copy_inputs(source, target):
    target.mkdir()
    for table in ("catalog_sheet", "invoice_register", "payment_ledger", "rate_card", "collection_bands",
                  "period_requests"):
        shutil.copy(f"{source}/{table}.parquet", target / f"{table}.parquet")
    return str(target)


def test_backfill_resumes_after_a_failed_write(spark, small_data, tmp_path, monkeypatch):
    whole = rows(backfill.commission_backfill(spark, copy_inputs(small_data, tmp_path / "whole")))
    root = copy_inputs(small_data, tmp_path / "broken")
    write, calls = backfill.replace_table, []

    def failing(df, path, *rest):
        calls.append(path)
        if sum("/done/" in p for p in calls) == 2:
            raise OSError("no space left")
        write(df, path, *rest)
    monkeypatch.setattr(backfill, "replace_table", failing)
    with pytest.raises(OSError):
        backfill.commission_backfill(spark, root, batch_size=16)
    monkeypatch.setattr(backfill, "replace_table", write)
    assert not diff(rows(backfill.commission_backfill(spark, root, batch_size=16)), whole)
    assert [r.reason for r in backfill.rejected(spark, root).collect()] == ["end precedes start"]


def test_backfill_follows_changed_inputs(spark, small_data, tmp_path):
    root = copy_inputs(small_data, tmp_path / "inputs")
    before = backfill.commission_backfill(spark, root).collect()
    requests = spark.read.parquet(f"{root}/period_requests.parquet").collect()
    january = next(r for r in requests if r.period_start == dt.date(2025, 1, 1) and r.period_end == dt.date(2025, 1, 31))
    changed = [january.asDict() | {"period_end": dt.date(2025, 1, 20)}]
    (tmp_path / "inputs" / "period_requests.parquet").unlink()
    spark.createDataFrame(changed, spark.read.parquet(f"{small_data}/period_requests.parquet").schema).write.parquet(
        f"{root}/period_requests.parquet")

    def expected():
        part = jobs.seller_summary(spark, root, Period(dt.date(2025, 1, 1), dt.date(2025, 1, 20)))
        return rows(part.select("seller", "clients", "base", "net", "impact"))
    after = backfill.commission_backfill(spark, root)
    assert {r.request_id for r in before} > {r.request_id for r in after.collect()} == {january.request_id}
    assert not diff(rows(after.select("seller", "clients", "base", "net", "impact")), expected())
    half = spark.read.parquet(f"{small_data}/payment_ledger.parquet").where("line_id % 2 = 0")
    (tmp_path / "inputs" / "payment_ledger.parquet").unlink()
    half.write.parquet(f"{root}/payment_ledger.parquet")
    again = backfill.commission_backfill(spark, root)
    assert diff(rows(again), rows(after))
    assert not diff(rows(again.select("seller", "clients", "base", "net", "impact")), expected())


def test_failed_run_leaves_earlier_reports(spark, small_data, tmp_path):
    root = copy_inputs(small_data, tmp_path / "inputs")
    before = jobs.commission_run(spark, root).count()
    (tmp_path / "inputs" / "payment_ledger.parquet").unlink()
    ledger = spark.read.parquet(f"{small_data}/payment_ledger.parquet")
    ledger.where("line_id < 0").write.parquet(f"{root}/payment_ledger.parquet")
    with pytest.raises(InputTableError, match="payment_ledger is empty"):
        jobs.commission_run(spark, root)
    ledger.withColumn("status", F.lit("Borrador")).write.mode("overwrite").parquet(f"{root}/payment_ledger.parquet")
    with pytest.raises(NoCommissionsError):
        jobs.commission_run(spark, root)
    folder = PeriodRun(spark, root, jobs.REPORT_PERIOD).folder
    assert read_published(spark, folder, "detail").count() == before > 0
    assert [tuple(r)[:3] for r in jobs.period_kpis(spark, root).collect()] == [(0, 0, 0)]
    ledger.drop("paid_at", "status").write.mode("overwrite").parquet(f"{root}/payment_ledger.parquet")
    with pytest.raises(InputTableError, match="payment_ledger lacks status, paid_at"):
        jobs.commission_run(spark, root)


def test_intake_tells_replaced_from_created(spark, small_data):
    jobs.source_intake(spark, small_data)
    actions = read_published(spark, publish.intake_folder(spark, small_data), "actions")
    assert not diff(rows(actions.select("folder", "canonical_name", "path", "action", "uploads")),
                    rows(jobs.snapshot_replace(spark, small_data)))
    with pytest.raises(publish.MissingSourceError, match="fallback, invoices, main, payments"):
        publish.require_sources(spark, small_data, "no such folder")


def test_stream_takes_back_an_invoice_paid_again_later(spark, small_data, tmp_path):
    root = copy_inputs(small_data, tmp_path / "inputs")
    (tmp_path / "inputs" / "payment_ledger.parquet").unlink()
    ledger = spark.read.parquet(f"{small_data}/payment_ledger.parquet")
    ledger.repartition(5).write.parquet(f"{root}/payment_ledger.parquet")
    first = jobs.payment_stream_commissions(spark, root).collect()
    number = first[0].invoice_no
    late = ledger.where(F.trim("invoice_no") == number).where("status = 'Pagado'").limit(1)
    late.withColumn("paid_at", F.lit(dt.datetime(2025, 6, 1)).cast(ledger.schema["paid_at"].dataType)).write.mode(
        "append").parquet(f"{root}/payment_ledger.parquet")
    second = jobs.payment_stream_commissions(spark, root)
    assert number not in {r.invoice_no for r in second.collect()}
    assert not diff(rows(second), rows(jobs.commission_detail(spark, root)))


def test_streams_restart_without_double_counting(spark, small_data):
    first = rows(jobs.late_posting_monitor(spark, small_data))
    second = rows(jobs.late_posting_monitor(spark, small_data))
    assert not diff(first, second)
    ledger = spark.read.parquet(f"{small_data}/payment_ledger.parquet")
    assert sum(r[1] for r in first) == ledger.count()
    stream = rows(jobs.payment_stream_commissions(spark, small_data))
    assert not diff(stream, rows(jobs.commission_detail(spark, small_data)))
    assert not diff(rows(jobs.payment_stream_commissions(spark, small_data)), stream)
