"""Boundary cases of the column expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vendra.functions import normalize as N
from vendra.functions.dates import account_age, floor_days_between, with_text_timestamps
from vendra.functions.numbers import parse_decimal, parse_whole_or
from vendra.functions.text import slug, strip, title_case_letters
from vendra.operators.pricing import commission_rule, with_band
from vendra.plans.periods import Period, PeriodError
from vendra.sources import manifest as MF

BANDS = [(0, 1.0, "Pago adelantado"), (30, 1.0, "0-30 días  (puntual)"),
         (60, 0.7, "31-60 días (70%)"), (90, 0.3, "61-90 días (30%)"),
         (None, 0.0, "+90 días   (sin comisión)")]


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_plan(spark):
    got = one_column(spark, ["a", "plan b", "Plan Custom", "custom", "PlanA", None, " b ", "Plan  B"],
                     N.plan)
    assert got == ["A", "B", "C", "D", "D", "D", "B", "B"]


def test_sale_type(spark):
    got = one_column(spark, ["OUTBOUND x", "inbound", "Referido", "  ", None, " INBOUND web"],
                     N.sale_type)
    assert got == ["Outbound Sale", "Inbound Sale", "Referido", None, None, "Inbound Sale"]


def test_lifecycle(spark):
    got = one_column(spark, ["Whale", "hunter", None, " Farmer ", ""], N.lifecycle)
    assert got == ["Whale", "Transition", "Transition", "Farmer", "Transition"]


def test_channel(spark):
    assert one_column(spark, [" wms", "otro", None, "Wing"], N.channel) == \
        ["WMS", "WING", "WING", "WING"]


def test_seller_rules(spark):
    names = ["Ana Ruiz Paz Sol", "Grupo Omega SA de CV", "NaT", "—", "NONE", "None", " ", None,
             "nan"]
    assert one_column(spark, names, N.main_seller_kept) == \
        [True, False, False, True, False, False, False, False, False]
    assert one_column(spark, names, N.fallback_seller_kept) == \
        [True, True, True, True, True, False, False, False, False]
    assert one_column(spark, names, N.wing_seller_kept) == \
        [True, True, True, True, False, False, False, False, False]


def test_title_case(spark):
    got = one_column(spark, ["o'neil ana-maría", "MARELA QUINTOZ", "nan", None], title_case_letters)
    assert got == ["O'Neil Ana-María", "Marela Quintoz", "Nan", None]


def test_strip_unicode_space(spark):
    # Made-up values with no-break and ideographic spaces around them.
    got = one_column(spark, ["\u00a0 FA/1\t", "\u3000x ", " \u00a0"], strip)
    assert got == ["FA/1", "x", ""]


def test_slug(spark):
    assert one_column(spark, ["José Pérez", "Ana (MX).", " a-b_c "], slug) == \
        ["José_Pérez", "Ana_MX", "a-b_c"]


def test_numbers(spark):
    assert one_column(spark, ["3.9", "marzo", " 7 ", "1e1", "-2.5", "n/a", None],
                      lambda c: parse_whole_or(c, 1)) == [3, 1, 7, 10, -2, 1, 1]
    got = one_column(spark, ["1,000", "$5", "5d", "NaN", " 12.5000 ", ".5", "-3"], parse_decimal)
    assert got == [None, None, None, None, 12.5, 0.5, -3.0]


def test_text_dates(spark):
    texts = ["3/4/2025", "2025-04-03", "03-04-2025", "2025/4/3", "31/02/2025", "pendiente",
             " 2025-04-03 10:11:12 ", "2025-4-3 10:00:00", None, "2025-04-03 24:00:00", "2025-02-31 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in with_text_timestamps(df, {"ts": "t"}).collect()]
    april3 = dt.datetime(2025, 4, 3)
    assert got == [april3, april3, april3, april3, None, None, dt.datetime(2025, 4, 3, 10, 11, 12),
                   None, None, None, None]


def test_account_age(spark):
    df = spark.createDataFrame([(7, 2025), (8, 2024), (7, 2024), (1, 2026)], "m int, y int")
    got = [r[0] for r in df.select(account_age("m", "y", F.lit(dt.date(2025, 7, 31)))).collect()]
    assert got == [1, 12, 13, 1]


def test_days_late(spark):
    rows = [(dt.datetime(2025, 1, 1, 23), dt.datetime(2025, 1, 2, 1)),
            (dt.datetime(2025, 1, 1, 12), dt.datetime(2025, 1, 1, 11)),
            (None, dt.datetime(2025, 1, 1)),
            (dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 31))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(floor_days_between("a", "b")).collect()] == [0, -1, 0, 30]


def test_bands(spark):
    bands = spark.createDataFrame(BANDS, "max_days int, factor double, band string")
    days = spark.createDataFrame([(d,) for d in (-1, 0, 30, 31, 60, 61, 90, 91)], "days_late int")
    got = [(r.days_late, r.factor, r.band) for r in with_band(days, bands).collect()]
    assert [g[1] for g in got] == [1.0, 1.0, 1.0, 0.7, 0.7, 0.3, 0.3, 0.0]
    assert got[0][2] == "Pago adelantado" and got[2][2] == "0-30 días  (puntual)"
    assert got[-1][2] == "+90 días   (sin comisión)"


def test_commission_rule_volume_and_handoff(spark):
    # WING plan B: inbound base 0.0135, inbound high 0.025, outbound 0.0235.
    rows = [("150000.00", 3, False), ("150000.01", 3, False), ("0", 6, True), ("0", 7, True),
            ("200000", 7, True), ("0", 13, False)]
    df = spark.createDataFrame(rows, "volume string, age int, handoff boolean")
    rule = commission_rule(F.lit("Hunter"), F.lit("Inbound Sale"),
                           F.col("volume").cast("decimal(18,2)"), F.col("age"), F.col("handoff"),
                           F.lit("B"), F.lit(0.0135), F.lit(0.025), F.lit(0.0235))
    got = [(r.r.rate, r.r.note) for r in df.select(rule.alias("r")).collect()]
    assert [g[0] for g in got] == [0.0135, 0.025, 0.0135, 0.0, 0.025, 0.0135]
    assert got[3][1] == "Hunter Inbound Handoff mes 7 (0%)"
    assert got[5][1] == "Hunter Inbound mes 13"


def test_transition_ages_into_farmer(spark):
    df = spark.createDataFrame([(12,), (13,)], "age int")
    rule = commission_rule(F.lit("Transition"), F.lit("Outbound Sale"), F.lit(0), F.col("age"),
                           F.lit(False), F.lit("A"), F.lit(0.015), F.lit(0.025), F.lit(0.025))
    got = [(r.r.role, r.r.rate, r.r.note) for r in df.select(rule.alias("r")).collect()]
    assert got == [("Hunter", 0.025, "Hunter Outbound Plan A"), ("Farmer", 0.01, "Farmer (mes 13)")]


def test_period_bounds(spark):
    period = Period(dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    rows = [(dt.datetime(2025, 3, 31, 23, 59, 59),), (dt.datetime(2025, 3, 31, 23, 59, 59, 500000),),
            (dt.datetime(2025, 3, 1),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    assert [r[0] for r in df.select(period.contains(F.col("t"))).collect()] == [True, False, True]
    with pytest.raises(PeriodError):
        Period(dt.date(2025, 3, 15), dt.date(2025, 3, 1))


def test_file_classify(spark):
    limit = 26_214_400
    rows = [("f/~$Asiento contable.xlsx", "~$Asiento contable.xlsx", limit),
            ("f/Asiento contable.XLSX", "Asiento contable.XLSX", 1),
            ("f/asiento contable.xlsx", "asiento contable.xlsx", 1),
            ("f/Asiento contable (2).xlsx", "Asiento contable (2).xlsx", limit),
            ("f/Catalogo BWMS.xlsx", "Catalogo BWMS.xlsx", limit + 1),
            ("f/historico/Margen_Tarifario.xlsx", "Margen_Tarifario.xlsx", 0)]
    df = spark.createDataFrame([(p, n, dt.datetime(2025, 1, 1), s) for p, n, s in rows],
                               "path string, name string, modified_at timestamp_ntz, size long")
    got = [(r.source, r.canonical_name, r.valid, r.oversize, r.top_level)
           for r in MF.classify(df).collect()]
    assert got == [
        (None, None, False, False, True),
        (None, None, False, False, True),
        (None, None, True, False, True),
        ("payments", "Asiento contable.xlsx", True, False, True),
        ("fallback", "Catalogo BWMS.xlsx", True, True, True),
        ("main", "Margen_Tarifario.xlsx", True, False, False),
    ]


def test_handoff_flag(spark):
    assert one_column(spark, ["No", "0", "Si", None, "", " none ", "N/A"], N.is_handoff) == \
        [True, True, True, False, False, False, True]


def test_alias_keys(spark):
    df = spark.createDataFrame([(" Logística X ", "LOGISTICA X", "nan"), (None, "", None)],
                               "a string, b string, c string")
    got = [r[0] for r in df.select(N.alias_keys("a", "b", "c")).collect()]
    assert got == [["LOGISTICA X", "LOGÍSTICA X"], []]
