"""Reading the payment ledger as a stream.

Ledger files arrive as they are booked (in ``posted_at`` order); lines may
be posted up to months after the payment they record, and every one counts.

* :func:`payment_stream_commissions` keeps each invoice's latest payment in
  Spark's state store (one entry per invoice, updated as lines arrive) and
  writes each micro-batch's updates under its batch id, merging older ones
  so that a restart reads few folders.  The commission
  detail is then priced from the merged latest payments, so a late line
  that moves an invoice out of the period removes it, and volumes, rates
  and bands follow the final data.
* :func:`late_posting_monitor` counts lines per posting day; its state is
  one row per day.

Both queries keep their progress in a checkpoint folder below the shared
checkpoint directory; a restart resumes from it without reading a line
twice, and batch outputs are keyed by batch id, so a replayed batch
replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra.operators import payments as PAY
from vendra.operators import pricing as PR
from vendra.operators import reconcile as R
from vendra.plans.outputs import output_space
from vendra.plans.periods import Period, assign_single
from vendra.plans.pipeline import CommissionPlan
from vendra.session import path_exists
from vendra.sources.tables import PAYMENT_LEDGER, read_table, table_path
from vendra.streaming.updates import MergedUpdates

LATE_POSTING_DAYS = 30


def stream_source_path(path: str) -> str:
    """A glob matching exactly ``path``.

    The file stream source lists a folder or a glob; a table stored as a
    single file is named through a one-character class so it is globbed.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def ledger_stream(spark: SparkSession, root: str) -> DataFrame:
    """The payment ledger table read as a file stream."""
    schema = read_table(spark, root, PAYMENT_LEDGER).schema
    return (spark.readStream.schema(schema)
            .parquet(stream_source_path(table_path(root, PAYMENT_LEDGER))))


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_latest_payments(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Consume all available ledger lines; return the latest payment per invoice."""
    latest = PAY.latest_payment(PAY.paid_filter(ledger_stream(spark, root)))
    # The newest update of an invoice carries its maximum; the latest of all updates is the same.
    updates = MergedUpdates(spark, f"{folder}/latest", "invoice_no string, paid_at timestamp_ntz", PAY.latest_payment)

    query = (latest.writeStream.outputMode("update")
             .option("checkpointLocation", f"{folder}/checkpoint")
             .foreachBatch(updates.write)
             .trigger(availableNow=True)
             .start())
    _run_to_end(query)
    return updates.read()


def payment_stream_commissions(spark: SparkSession, root: str, period: Period) -> DataFrame:
    """Commission detail of ``period`` kept current from the streamed ledger."""
    folder = f"{output_space(spark, root)}/stream/payments"
    latest = stream_latest_payments(spark, root, folder)
    plan = CommissionPlan(spark, root)
    in_period = latest.filter(period.contains(F.col("paid_at")))
    joined = R.invoice_payment_join(plan.valid_keys, in_period)
    paid = plan.stage(R.with_amounts(assign_single(joined, period)))
    owners = PR.partner_owners(R.partner_volume(paid), plan.alias_index)
    priced = PR.price_partners(owners, plan.rates)
    return PR.detail_columns(PR.priced_rows(paid, priced, plan.bands))


def late_posting_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Lines per posting day, how many were booked over 30 days after payment, and paid ones."""
    folder = f"{output_space(spark, root)}/stream/late_postings"
    lines = ledger_stream(spark, root)
    late = (F.col("paid_at").isNotNull()
            & (F.col("posted_at") > F.col("paid_at") + F.expr(f"INTERVAL {LATE_POSTING_DAYS} DAYS")))
    counts = (lines.groupBy(F.to_date("posted_at").alias("posting_date"))
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count_if(late).alias("late_lines"),
                   F.count_if(late & PAY.is_paid()).alias("paid_late_lines")))
    result = f"{folder}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode: each batch carries every day, so the table is replaced whole.
        batch.write.mode("overwrite").parquet(result)

    query = (counts.writeStream.outputMode("complete")
             .option("checkpointLocation", f"{folder}/checkpoint")
             .foreachBatch(publish)
             .trigger(availableNow=True)
             .start())
    _run_to_end(query)
    if not path_exists(spark, result):
        return spark.createDataFrame(
            [], "posting_date date, lines bigint, late_lines bigint, paid_late_lines bigint")
    return spark.read.parquet(result).select(
        "posting_date", F.col("lines").cast("bigint"), F.col("late_lines").cast("bigint"),
        F.col("paid_late_lines").cast("bigint"))
