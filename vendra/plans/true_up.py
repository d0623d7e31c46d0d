"""Commission to pay or take back because payments were posted after a report.

A requested period was reported from the ledger lines posted by then.  Later lines
may bring in invoices, or move them to another period, and with a partner's volume
its rate changes for every invoice.  Both versions come from one table of sums, for
which the register and the ledger are read once, however many requests there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra.functions.numbers import MONEY
from vendra.operators import payments as PAY
from vendra.operators import reconcile as R
from vendra.operators import reports as RP
from vendra.plans import history
from vendra.plans.outputs import output_space, replace_table
from vendra.plans.periods import rejected_requests
from vendra.plans.pipeline import CommissionPlan


def true_up_folder(spark: SparkSession, root: str) -> str:
    return f"{output_space(spark, root)}/true_up"


def commission_true_up(spark: SparkSession, root: str) -> DataFrame:
    """Net commission per request and seller as known at the request and now.

    Requests whose end precedes their start are written to ``rejected``."""
    plan = CommissionPlan(spark, root)
    folder = true_up_folder(spark, root)
    requests = plan.inputs.period_requests()
    replace_table(rejected_requests(requests), f"{folder}/rejected")

    replace_table(plan.alias_index, f"{folder}/_stage/alias_index")
    index = spark.read.parquet(f"{folder}/_stage/alias_index")
    payments = R.invoice_payment_join(
        plan.valid_keys, PAY.payment_versions(plan.inputs.payment_ledger(), requests))
    days = history.daily_sums(payments, index, plan.rates, plan.bands, plan.hot_partners)
    replace_table(days, f"{folder}/_stage/days")
    replace_table(history.with_months(spark.read.parquet(f"{folder}/_stage/days")), f"{folder}/_stage/sums")
    sums = spark.read.parquet(f"{folder}/_stage/sums")

    def net(as_requested: bool, name: str) -> DataFrame:
        detail = history.request_detail(sums, requests, index, plan.rates, as_requested)
        summary = RP.seller_summary(RP.reportable(detail))
        return summary.select(F.col("period_id").alias("request_id"), "seller", F.col("net").alias(name))

    both = net(True, "net_then").join(net(False, "net_now"), ["request_id", "seller"], "full").select(
        "request_id", "seller", *(F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("net_then", "net_now")))
    return both.withColumn("adjustment", (F.col("net_now") - F.col("net_then")).cast(MONEY))
