"""Commission periods and how paid invoices are assigned to them.

Every pricing and report step is keyed by ``period_id, period_start,
period_end``.  A single run and a month-by-month history therefore share one
plan; only the assignment of invoice rows to periods differs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra import policy

PERIOD_KEYS = ("period_id", "period_start", "period_end")


class PeriodError(ValueError):
    """A period whose end precedes its start."""


@dataclass(frozen=True)
class Period:
    """Inclusive calendar period, from ``start`` 00:00:00 to ``end`` 23:59:59."""

    start: date
    end: date

    def __post_init__(self):
        if self.end < self.start:
            raise PeriodError(f"period end {self.end} precedes its start {self.start}")

    @property
    def lo(self) -> Column:
        return F.lit(f"{self.start.isoformat()} 00:00:00").cast("timestamp_ntz")

    @property
    def hi(self) -> Column:
        return F.lit(f"{self.end.isoformat()} 23:59:59").cast("timestamp_ntz")

    def contains(self, c: Column) -> Column:
        return c.between(self.lo, self.hi)

    @property
    def label(self) -> str:
        return f"{self.start:%d/%m/%Y}{policy.PERIOD_LABEL_SEP}{self.end:%d/%m/%Y}"

    @property
    def file_dates(self) -> str:
        return f"{self.start:%d-%m-%Y}_{self.end:%d-%m-%Y}"

    def columns(self) -> list[Column]:
        return [F.lit(0).cast("bigint").alias("period_id"),
                F.lit(self.start).alias("period_start"),
                F.lit(self.end).alias("period_end")]


def assign_single(joined: DataFrame, period: Period) -> DataFrame:
    """Rows whose latest payment lies in ``period``, tagged with it."""
    return joined.filter(period.contains(F.col("paid_at"))).select(*period.columns(), "*")


def assign_months(joined: DataFrame) -> DataFrame:
    """Every row with a payment time, tagged with its payment's calendar month."""
    start = F.trunc(F.col("paid_at").cast("date"), "month")
    return (joined.filter(F.col("paid_at").isNotNull())
            .select((F.year("paid_at") * 100 + F.month("paid_at")).cast("bigint").alias("period_id"),
                    start.alias("period_start"),
                    F.last_day(start).alias("period_end"),
                    "*"))


def valid_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("period_end") >= F.col("period_start"))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests whose end precedes their start, with the reason."""
    return (requests.filter(F.col("period_end") < F.col("period_start"))
            .select("request_id", "period_start", "period_end",
                    F.lit("end precedes start").alias("reason")))
