"""Trimming of register lines before and after they meet their payment."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vendra.functions.text import WHITE_SPACE, is_text, quick_strip, strip
from vendra.operators.invoices import valid_invoice_keys
from vendra.operators.reconcile import invoice_payment_join
from vendra.plans.pipeline import CommissionPlan

REGISTER = ("invoice_no string, partner string, invoiced_at string, due_at string, status string, "
            "cfdi_status string, sat_status string, total string")


def joined(spark, most_match=False):
    valid = ("Registrado", "Firmado", "Validado")
    lines = [
        ("FA/1", "Ñandú sa", "2025-01-02", None, *valid, "1.5"),
        (" FA/2　", "\xa0acme Norte ", " 2/1/2025\t", None, " Registrado", "Firmado\xa0", "\tValidado", " 2 "),
        ("FA/3", "  ", "pendiente", None, *valid, "x"),
        ("FA/4", "acme", "2025-01-02", None, "No Registrado", "Firmado", "Validado", "4"),
        ("FA/5", "acme", "2025-01-02", None, "registrado", "Firmado", "Validado", "5"),
        ("FA/6", "acme", "2025-01-02", None, None, "Firmado", "Validado", "6"),
        ("\xa0", "acme", "2025-01-02", None, *valid, "7"),
        (None, "acme", "2025-01-02", None, *valid, "8"),
    ]
    paid = [(f"FA/{i}", dt.datetime(2025, 2, 1)) for i in range(1, 7)] + [("", dt.datetime(2025, 2, 1))]
    return invoice_payment_join(valid_invoice_keys(spark.createDataFrame(lines, REGISTER)),
                                spark.createDataFrame(paid, "invoice_no string, paid_at timestamp_ntz"), most_match)


@pytest.mark.parametrize("most_match", [False, True])
def test_joined_lines_are_trimmed_and_parsed(spark, most_match):
    day = dt.datetime(2025, 1, 2)
    got = [tuple(r) for r in joined(spark, most_match).orderBy("invoice_no")
           .select("invoice_no", "partner", "invoiced_at", "total").collect()]
    assert got == [("FA/1", "ÑANDÚ SA", day, 1.5), ("FA/2", "ACME NORTE", day, 2.0),
                   ("FA/3", None, None, 0.0)]


def test_partners_are_cleaned_only_on_joined_lines(spark):
    plan = joined(spark)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Join Inner")
    assert "upper(" in above
    assert "upper(" not in below


def test_whole_history_joins_numbers_instead_of_texts(spark, small_data):
    plan = CommissionPlan(spark, small_data).joined._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Join Inner")
    assert "translate(" not in above  # part of reading a date
    assert "translate(" in below


def test_quick_forms_agree_with_strip(spark):
    texts = [None, "", "a", "ñ", "a b", "\n", "a\n", "a\r\n", "\x00a", "é a é", "Pagado", "Pagado.", "pagado",
             *[w + "Pagado" for w in WHITE_SPACE], *[f"a{w}b{w}" for w in WHITE_SPACE]]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select(
        quick_strip("v").eqNullSafe(strip("v")).alias("same_text"),
        is_text("v", "Pagado").eqNullSafe(strip("v") == F.lit("Pagado")).alias("same_answer")).collect()
    assert all(r.same_text and r.same_answer for r in rows)
