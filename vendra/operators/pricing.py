"""Matching paid invoices to catalog clients and pricing them.

Everything that decides a rate — the alias owner, the account age at the
period end and the partner's volume in the period — is a property of the
(period, partner) pair, not of the invoice.  Rates, roles and notes are
therefore computed once per pair on a small aggregated table, and joined
back to the invoice rows in one many-to-one salted join: the per-pair table
is repeated over a fixed number of buckets and each invoice row picks one by
its row id, so a partner holding a large share of invoices is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra import policy
from vendra.functions.dates import account_age, range_label
from vendra.functions.normalize import is_handoff
from vendra.functions.numbers import round_cents_exact, to_money
from vendra.operators.joins import salted_join

PERIOD_KEYS = ("period_id", "period_start", "period_end")

DETAIL_COLUMNS = ("invoice_no", "seller", "period", "client", "fiscal_name", "plan", "sale_type",
                  "channel", "lifecycle", "age", "collected", "base", "rate", "gross", "days_late",
                  "band", "factor", "net", "note", "role")


def rate_table(rate_card: DataFrame) -> DataFrame:
    """One row per (channel, plan) with the rate of each schedule.

    Only known channels, plans and schedules are kept, so the table has at
    most eight rows whatever the card holds, and is safe to broadcast.
    """
    known = rate_card.filter(F.col("channel").isin(*policy.CHANNELS)
                             & F.col("plan").isin(*policy.PLANS)
                             & F.col("schedule").isin(*policy.SCHEDULES))
    pivoted = (known.groupBy(F.col("channel").alias("rate_channel"), F.col("plan").alias("rate_plan"))
               .pivot("schedule", list(policy.SCHEDULES)).agg(F.max("rate")))
    return F.broadcast(pivoted)


def rate_channel(c: Column) -> Column:
    """The rate-card channel of an owner channel; unknown channels price as WING."""
    return F.when(c.isin(*policy.CHANNELS), c).otherwise(F.lit(policy.DEFAULT_CHANNEL))


def band_list(bands: DataFrame) -> Column:
    """The collection bands as one sorted array, evaluated once as a scalar subquery.

    Each band covers the days above the previous band's ``max_days`` up to
    its own; the band without ``max_days`` is open-ended.
    """
    open_end = F.lit(2 ** 31 - 1)
    entries = F.struct(F.coalesce("max_days", open_end).alias("max_days"), "factor", "band")
    return bands.select(F.array_sort(F.collect_list(entries)).alias("bands")).scalar()


def with_band(rows: DataFrame, bands: DataFrame, days: str = "days_late") -> DataFrame:
    """Add ``band`` and ``factor`` for a whole-days column."""
    tagged = rows.withColumn("_bands", band_list(bands))
    pick = F.element_at(F.filter("_bands", lambda b: F.col(days) <= b["max_days"]), 1)
    return (tagged.withColumn("_band", pick)
            .withColumn("band", F.col("_band.band"))
            .withColumn("factor", F.col("_band.factor"))
            .drop("_bands", "_band"))


def partner_owners(volume: DataFrame, index: DataFrame) -> DataFrame:
    """Each (period, partner) with its alias owner, if its name matches one exactly."""
    owner = index.withColumnRenamed("alias", "partner")
    return (volume.join(owner, "partner", "left")
            .withColumn("matched", F.col("row_no").isNotNull()))


def _rule(role: str, rate: Column, note: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), rate.cast("double").alias("rate"),
                    note.alias("note"))


def commission_rule(lifecycle: Column, sale_type: Column, volume: Column, age: Column,
                    handoff: Column, plan: Column, inbound_base: Column,
                    inbound_high: Column, outbound: Column) -> Column:
    """The first applicable of the eight commission rules, as ``struct(role, rate, note)``."""
    flat = F.lit(policy.FLAT_ACCOUNT_RATE)
    age_txt = age.cast("string")
    return (
        F.when(lifecycle.isin("Whale", "Executive Sponsor"),
               _rule(policy.ROLE_SPONSOR, flat, F.lit("Executive Sponsor")))
        .when(lifecycle == "Farmer", _rule(policy.ROLE_FARMER, flat, F.lit("Farmer")))
        .when((lifecycle == "Transition") & (age > policy.HUNTER_MAX_MONTHS),
              _rule(policy.ROLE_FARMER, flat, F.concat(F.lit("Farmer (mes "), age_txt, F.lit(")"))))
        .when(F.coalesce(sale_type == policy.OUTBOUND_SALE, F.lit(False)),
              _rule(policy.ROLE_HUNTER, outbound, F.concat(F.lit("Hunter Outbound Plan "), plan)))
        .when(volume > F.lit(policy.HIGH_VOLUME_THRESHOLD),
              _rule(policy.ROLE_HUNTER, inbound_high, F.lit("Hunter Inbound >150,000 MXN")))
        .when(age <= policy.YOUNG_ACCOUNT_MONTHS,
              _rule(policy.ROLE_HUNTER, inbound_base,
                    F.concat(F.lit("Hunter Inbound base mes "), age_txt)))
        .when(handoff,
              _rule(policy.ROLE_HUNTER, F.lit(0.0),
                    F.concat(F.lit("Hunter Inbound Handoff mes "), age_txt, F.lit(" (0%)"))))
        .otherwise(_rule(policy.ROLE_HUNTER, inbound_base,
                         F.concat(F.lit("Hunter Inbound mes "), age_txt)))
    )


def with_rates(owners: DataFrame, rates: DataFrame) -> DataFrame:
    """Catalog owners with the rates of their channel and plan, one column per schedule."""
    return owners.join(
        rates,
        (rate_channel(F.col("channel")) == F.col("rate_channel")) & (F.col("plan") == F.col("rate_plan")),
        "left")


def price_partners(owners: DataFrame, rates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Matched (period, partner) pairs with age, rates, role, rate and note.

    Columns named in ``keep`` are passed on."""
    rated = with_rates(owners.filter(F.col("matched")), rates)
    age = account_age("start_month", "start_year", "period_end")
    priced = (rated.withColumn("age", age)
              .withColumn("is_handoff", is_handoff("handoff"))
              .withColumn("rule", commission_rule(
                  F.col("lifecycle"), F.col("sale_type"), F.col("volume"), F.col("age"),
                  F.col("is_handoff"), F.col("plan"),
                  F.col(policy.SCHEDULE_INBOUND_BASE), F.col(policy.SCHEDULE_INBOUND_HIGH),
                  F.col(policy.SCHEDULE_OUTBOUND))))
    return priced.select(
        *PERIOD_KEYS, "partner", "volume", "source", "path", "row_no", "client", "fiscal_name",
        "seller", "plan", "sale_type", "channel", "lifecycle", "handoff", "is_handoff",
        "start_month", "start_year", "age",
        F.col(policy.SCHEDULE_INBOUND_BASE).alias("inbound_base"),
        F.col(policy.SCHEDULE_INBOUND_HIGH).alias("inbound_high"),
        F.col(policy.SCHEDULE_OUTBOUND).alias("outbound"),
        F.col("rule.role").alias("role"), F.col("rule.rate").alias("rate"),
        F.col("rule.note").alias("note"), *keep)


def client_match(paid: DataFrame, owners: DataFrame) -> DataFrame:
    """Every paid row with ``matched`` and its alias owner (NULLs when unmatched).

    ``paid`` must carry a stable ``row_id`` (staged paid rows do).
    """
    owner_cols = owners.select(*PERIOD_KEYS, "partner", "matched", "source", "path", "row_no",
                               "client", "seller").filter(F.col("matched"))
    return (salted_join(paid, owner_cols, [*PERIOD_KEYS, "partner"], "left")
            .withColumn("matched", F.coalesce("matched", F.lit(False))))


def priced_rows(paid: DataFrame, priced: DataFrame, bands: DataFrame) -> DataFrame:
    """Paid rows of matched partners with all pricing columns (internal, wide)."""
    rows = salted_join(paid, priced.drop("volume"), [*PERIOD_KEYS, "partner"])
    rows = with_band(rows, bands)
    gross = round_cents_exact(F.col("base_amount") * F.col("rate"))
    rows = rows.withColumn("gross_amount", gross)
    net = round_cents_exact(F.col("gross_amount") * F.col("factor"))
    return (rows.withColumn("net_amount", net)
            .withColumn("gross", to_money("gross_amount"))
            .withColumn("net", to_money("net_amount"))
            .withColumn("period", range_label("period_start", "period_end", policy.PERIOD_LABEL_SEP))
            .withColumnRenamed("total", "collected"))


def detail_columns(rows: DataFrame, keep_period: bool = False) -> DataFrame:
    cols = list(DETAIL_COLUMNS)
    if keep_period:
        cols = list(PERIOD_KEYS) + cols
    return rows.select(*cols)
