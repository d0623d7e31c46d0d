"""Commission sums by day and month, from which any period is added up.

What a partner's invoice earns depends on the period only through the partner's
rate, and a catalog row has few possible rates.  So each invoice is priced once, at
every rate its owner may get, and summed per partner and day.  A period adds up
whole months and the days at its edges, and takes the sums of the rate that holds in
it.  No invoice is read or copied per period, however many periods overlap.

Sums may carry a version: the first report time at which a payment was known.
Payments that a later one replaces are subtracted in the later one's version, so
sums up to a report time tell what was known then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra import policy
from vendra.functions.numbers import money_sum, round_cents_exact, to_money
from vendra.operators import pricing as PR
from vendra.operators import reconcile as R
from vendra.operators.joins import salted_join
from vendra.plans.periods import PERIOD_KEYS, valid_requests

# What a rate may be called in the sums; a rate of zero earns nothing.
FLAT = "flat"
POSSIBLE_RATES = (FLAT, *policy.SCHEDULES)
SUMS = ("base", *(f"{amount}_{rate}" for rate in POSSIBLE_RATES for amount in ("gross", "net")))

MONTH, DAY, DAY_END = "month", "day", "day end"  # day end: after 23:59:59, where a period's last day stops


def _signed(amount: Column) -> Column:
    return F.when(F.col("sign") < 0, -amount).otherwise(amount)


def daily_sums(payments: DataFrame, index: DataFrame, rates: DataFrame, bands: DataFrame,
               hot_partners: list[int]) -> DataFrame:
    """Invoices and amounts per matched partner, ``version`` and day of payment.

    ``payments`` has invoice rows with ``paid_at``, ``sign`` and ``version``.  Amounts
    are rounded per invoice before they are summed, as in the commission detail.
    ``hot_partners`` are those to spread over several tasks (``joins.hot_keys``)."""
    owners = PR.with_rates(index.withColumnRenamed("alias", "partner"), rates).select("partner", *policy.SCHEDULES)
    rows = salted_join(payments.where("paid_at IS NOT NULL"), owners, ["partner"],
                       spread_by="invoice_no", hot=hot_partners)
    rows = PR.with_band(R.with_amounts(rows), bands).withColumn(FLAT, F.lit(policy.FLAT_ACCOUNT_RATE))
    for rate in POSSIBLE_RATES:
        rows = rows.withColumn(f"gross_{rate}", round_cents_exact(F.col("base_amount") * F.col(rate)))
        rows = rows.withColumn(f"net_{rate}", round_cents_exact(F.col(f"gross_{rate}") * F.col("factor")))
    day = F.col("paid_at").cast("date")
    at_end = F.col("paid_at") > F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(23), F.lit(59), F.lit(59))
    return rows.groupBy("partner", "version", F.when(at_end, DAY_END).otherwise(DAY).alias("unit"), day.alias("start")).agg(
        F.sum("sign").alias("invoices"), *(money_sum(_signed(to_money(name))).alias(name) for name in SUMS))


def _total() -> list[Column]:
    return [F.sum("invoices").alias("invoices"), *(money_sum(name).alias(name) for name in SUMS)]


def with_months(days: DataFrame) -> DataFrame:
    """``days`` and the sums of whole months, without what follows 23:59:59 on their last day."""
    inside = days.where((F.col("unit") == DAY) | (F.col("start") < F.last_day("start")))
    months = inside.groupBy("partner", "version", F.lit(MONTH).alias("unit"), F.trunc("start", "month").alias("start")).agg(*_total())
    return days.unionByName(months)


def spans(requests: DataFrame) -> DataFrame:
    """The months, days and day ends that make up each valid request's period."""
    months = valid_requests(requests).select(
        F.col("request_id").cast("bigint").alias("period_id"), "period_start", "period_end", "requested_at",
        F.explode(F.sequence(F.trunc("period_start", "month"), F.trunc("period_end", "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"))
    last = F.last_day("month")
    whole = (F.col("month") >= F.col("period_start")) & (last <= F.col("period_end"))
    days = F.sequence(F.greatest("month", "period_start"), F.least(last, "period_end"), F.expr("INTERVAL 1 DAY"))

    def span(unit: str, start: Column) -> Column:
        return F.struct(F.lit(unit).alias("unit"), start.alias("start"))

    ends = F.filter(F.when(whole, F.array(last)).otherwise(days), lambda d: d < F.col("period_end"))
    parts = F.concat(F.when(whole, F.array(span(MONTH, F.col("month")))).otherwise(F.transform(days, lambda d: span(DAY, d))),
                     F.transform(ends, lambda d: span(DAY_END, d)))
    return months.select(*PERIOD_KEYS, "requested_at", F.inline(parts))


def request_detail(sums: DataFrame, requests: DataFrame, index: DataFrame, rates: DataFrame,
                   as_requested: bool = False) -> DataFrame:
    """One priced row per request and partner, with what reports per seller read.

    ``as_requested`` leaves out payments that were not known at ``requested_at``."""
    known = F.col("version") <= F.col("requested_at") if as_requested else F.lit(True)
    volume = (sums.join(spans(requests), ["unit", "start"]).where(known)
              .groupBy(*PERIOD_KEYS, "partner").agg(*_total()).where("invoices > 0").withColumn("volume", F.col("base")))
    priced = PR.price_partners(PR.partner_owners(volume, index), rates, keep=SUMS).withColumn(
        FLAT, F.lit(policy.FLAT_ACCOUNT_RATE))

    def earned(amount: str) -> Column:
        chosen = F.when(F.col("rate") == 0, F.lit(0))
        for rate in POSSIBLE_RATES:
            chosen = chosen.when(F.col("rate").eqNullSafe(F.col(rate)), F.col(f"{amount}_{rate}"))
        return to_money(chosen).alias(amount)

    return priced.select(*PERIOD_KEYS, "seller", "client", "lifecycle", "base", earned("gross"), earned("net"))
