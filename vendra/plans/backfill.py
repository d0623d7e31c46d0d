"""Seller summaries for many requested periods, resumable after a stop.

Requests may overlap or repeat; each is priced in full and on its own: an
invoice's latest payment is judged over the whole ledger, and partner volume
and account age within the request.  Commission sums per partner, day and month
(:mod:`vendra.plans.history`) and the alias index are staged once per run; pending
requests are added up from them in batches, one Spark job each.

Each batch writes one partition per request (dynamic partition overwrite,
committed with the job) and then a marker naming its requests and their
bounds.  A restart skips requests with a marker; a batch that stopped between
the two writes is priced again and its partitions are replaced, never
duplicated.  Results belong to one state of the input files: once any of these
changes, every request is priced anew in a folder of its own.
Requests whose end precedes their start are written to ``rejected``.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra.operators import reports as RP
from vendra.plans import history
from vendra.plans.outputs import output_space, replace_partitions, replace_table
from vendra.plans.periods import rejected_requests, valid_requests
from vendra.plans.pipeline import CommissionPlan, input_fingerprint
from vendra.session import list_dirs, path_exists
from vendra.sources.tables import (CATALOG_SHEET, COLLECTION_BANDS, INVOICE_REGISTER, PAYMENT_LEDGER,
                                   RATE_CARD, table_path)

log = logging.getLogger(__name__)

PRICED_TABLES = (CATALOG_SHEET, INVOICE_REGISTER, PAYMENT_LEDGER, RATE_CARD, COLLECTION_BANDS)
REQUEST = ("request_id", "period_start", "period_end")
RESULT_COLUMNS = ("request_id", "period_start", "period_end", "seller", "clients", "base", "net",
                  "impact", "effective_rate", "file_name")


def backfill_folder(spark: SparkSession, root: str) -> str:
    return f"{output_space(spark, root)}/backfill"


def _state_folder(spark: SparkSession, root: str) -> str:
    """Where results for the present input files lie."""
    # The first part of a fingerprint names the application; a restart must find its results.
    files = [input_fingerprint(spark, table_path(root, name))[1] for name in PRICED_TABLES]
    return f"{backfill_folder(spark, root)}/{hashlib.sha1(repr(files).encode()).hexdigest()[:16]}"


def _done(spark: SparkSession, folder: str) -> set[tuple]:
    markers = f"{folder}/done"
    if not list_dirs(spark, markers):
        return set()
    return {tuple(r) for r in spark.read.parquet(markers).select(*REQUEST).collect()}


def commission_backfill(spark: SparkSession, root: str, batch_size: int = 64) -> DataFrame:
    """Price every valid period request that has no result for the present inputs."""
    plan = CommissionPlan(spark, root)
    folder = _state_folder(spark, root)
    requests = plan.inputs.period_requests().select(*REQUEST, "requested_at")

    replace_table(rejected_requests(requests), f"{backfill_folder(spark, root)}/rejected")

    done = _done(spark, folder)
    # The request table is a short list of periods; its ids steer the batches.
    pending = sorted({tuple(r) for r in valid_requests(requests).select(*REQUEST).collect()} - done)
    batches = [pending[i:i + batch_size] for i in range(0, len(pending), batch_size)]

    if batches:
        stage = f"{folder}/_stage"
        replace_table(plan.alias_index, f"{stage}/alias_index")
        index = spark.read.parquet(f"{stage}/alias_index")
        payments = plan.joined.select("*", F.lit(1).alias("sign"), F.lit(None).cast("timestamp_ntz").alias("version"))
        days = history.daily_sums(payments, index, plan.rates, plan.bands, plan.hot_partners)
        replace_table(days, f"{stage}/days")
        replace_table(history.with_months(spark.read.parquet(f"{stage}/days")), f"{stage}/sums")
        sums = spark.read.parquet(f"{stage}/sums")
        for number, some in enumerate(batches):
            ids = [request[0] for request in some]
            batch = requests.filter(F.col("request_id").isin(ids))
            detail = history.request_detail(sums, batch, index, plan.rates)
            summary = (RP.seller_summary(RP.reportable(detail))
                       .withColumnRenamed("period_id", "request_id")
                       .select(*RESULT_COLUMNS))
            replace_partitions(summary, f"{folder}/results", ("request_id",))
            marker = spark.createDataFrame(some, "request_id bigint, period_start date, period_end date")
            replace_table(marker, f"{folder}/done/batch={uuid.uuid4().hex}")
            log.info("backfill batch %d: requests %s", number, ids)

    results = f"{folder}/results"
    if not path_exists(spark, results):
        return spark.createDataFrame([], _result_schema())
    written = spark.read.parquet(results)
    # A request that was withdrawn, or whose dates have changed since, gives no rows.
    return written.withColumn("request_id", F.col("request_id").cast("bigint")).join(
        requests, list(REQUEST), "left_semi").select(*RESULT_COLUMNS)


def _result_schema() -> str:
    return ("request_id bigint, period_start date, period_end date, seller string, "
            "clients bigint, base decimal(18,2), net decimal(18,2), impact decimal(18,2), "
            "effective_rate double, file_name string")


def rejected(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{backfill_folder(spark, root)}/rejected")
