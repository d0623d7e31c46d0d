"""A hand-computed period, end to end, on small tables built here.

Names, sellers and amounts are made up for the test.  The period is July
2025; expected values were worked out by hand from the commission rules.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from vendra import jobs
from vendra.plans.periods import Period

JULY = Period(dt.date(2025, 7, 1), dt.date(2025, 7, 31))

MAIN_HEADERS = ["Cliente", "Nombre Fiscal", "Partner/Nombre", "KAM", "Plan Comisiones",
                "Tipo de Venta", "Mes Inicio", "Año Inicio", "Sales Lifecycle", "Handoff", "Margen"]
MAIN = [
    ["Acme", "ACME SA", None, "Ana Ruiz", "Plan A", "Outbound", "3", "2025", "Hunter", None, None],
    ["Beta", "BETA SA", None, "Ana Ruiz", "b", "inbound web", "5", "2025", None, None, None],
    ["Gama", None, None, "Luis Paz", "C", "Inbound", "12", "2024", "Hunter", "No", None],
    ["Delta", None, None, "Luis Paz", "A", "Outbound", "1", "2024", "Transition", None, None],
    ["Delta", None, None, "Ana Ruiz", "A", "Outbound", "1", "2023", "Hunter", None, None],
    ["Omega", None, None, "Grupo Omega SA de CV", "A", "Outbound", "1", "2025", "Hunter", None, None],
]
FALLBACK_HEADERS = [" Cliente", "KAM", "Nombre Fiscal", "Plan Comisiones", "Tipo de Venta",
                    "Mes Inicio", "Año Inicio", "Sales Lifecycle", "Partner/Nombre", ""]
FALLBACK = [
    ["Acme Norte", "Eva Sol", "ACME SA", "A", "Outbound", "1", "2025", "Hunter", "Puente", "x"],
    ["Eco", "Luis Paz", "", "custom", "Inbound", "6", "2025", "Hunter", "Puente"],
    ["  ", "Luis Paz", "", "A", "Inbound", "6", "2025", "Hunter", ""],
]
WING_HEADERS = ["Name", "Nombre Fiscal", "Nombre2", "Vendedor", "Plan", "Tipo de Venta",
                "Mes Inicio", "Año Inicio", "Sales Lifecycle", "Handoff", "Canal"]
WING = [
    ["Eco", None, None, "eva sol", "A", "Outbound", "7", "2025", "Hunter", None, "wing"],
    ["Faro", None, None, "ana ruiz", "Plan Custom", "Outbound", "7", "2025", "Hunter", None, "x"],
    ["Golfo", None, None, "luis paz", "A", "Outbound", "1", "2025", "Whale", None, "wms"],
]

# invoice_no, partner, invoiced_at, total, sat_status, ledger status, payment times
INVOICES = [
    ("F1", "acme", "2025-06-20", "11600", "Validado", "Pagado", ["2025-07-20"]),
    ("F2", "ACME SA", "2025-06-01", "23200", "Validado", "Pagado", ["2025-06-15", "2025-07-02"]),
    ("F3", "Beta", "2025-07-10", "174000", "Validado", "Pagado", ["2025-07-10"]),
    ("F4", "BETA SA", "2025-05-01", "1160", "Validado", "Pagado", ["2025-07-01"]),
    ("F5", "Gama", "2025-07-01", "5800", "Validado", "Pagado", ["2025-07-15"]),
    ("F6", "Delta", "2025-04-01", "11600", "Validado", "Pagado", ["2025-07-01"]),
    ("F7", "Puente", "2025-07-20", "232000", "Validado", "Pagado", ["2025-07-15"]),
    ("F8", "Faro", None, "2320", "Validado", "Pagado", ["2025-07-31 23:59:59"]),
    ("F9", "Golfo", "2025-07-01", "-1160", "Validado", "Pagado", ["2025-07-05"]),
    ("F10", "Omega", "2025-07-01", "1160", "Validado", "Pagado", ["2025-07-05"]),
    ("F11", "Acme", "2025-07-01", "1160", "Validado", "Pagado", ["2025-07-10", "2025-08-02"]),
    ("F12", "Acme", "2025-07-01", "1160", "Cancelado", "Pagado", ["2025-07-10"]),
    ("F13", "Acme", "2025-07-01", "1160", "Validado", "Borrador", ["2025-07-10"]),
]

RATES = {
    ("WING", "inbound_base"): (0.0150, 0.0135, 0.0115, 0.0100),
    ("WING", "inbound_high"): (0.0250, 0.0250, 0.0250, 0.0250),
    ("WING", "outbound"): (0.0250, 0.0235, 0.0215, 0.0200),
    ("WMS", "inbound_base"): (0.0250, 0.0235, 0.0215, 0.0200),
    ("WMS", "inbound_high"): (0.0250, 0.0250, 0.0250, 0.0250),
    ("WMS", "outbound"): (0.0350, 0.0335, 0.0315, 0.0300),
}
BANDS = [(0, 1.0, "Pago adelantado"), (30, 1.0, "0-30 días  (puntual)"),
         (60, 0.7, "31-60 días (70%)"), (90, 0.3, "61-90 días (30%)"),
         (None, 0.0, "+90 días   (sin comisión)")]


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text if " " in text else text + " 00:00:00")


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    sheets = []
    for path, sheet, headers, rows in (
            ("catalogos/R/Margen_Tarifario.xlsx", "Margen_Tarifario", MAIN_HEADERS, MAIN),
            ("hojas/clientes-R", "clientes", FALLBACK_HEADERS, FALLBACK),
            ("catalogos/R/Margen_Tarifario.xlsx", "Wing", WING_HEADERS, WING)):
        sheets.append((path, sheet, 0, headers))
        sheets += [(path, sheet, i + 1, row) for i, row in enumerate(rows)]
    spark.createDataFrame(sheets, "path string, sheet string, row_no long, cells array<string>") \
        .write.parquet(f"{root}/catalog_sheet.parquet")
    register, ledger = [], []
    for no, partner, invoiced, total, sat, status, paid in INVOICES:
        register.append((no, partner, invoiced, None, "Registrado", "Firmado", sat, total, "MXN", None))
        for t in paid:
            ledger.append((len(ledger) + 1, f"P{len(ledger) + 1}", no, status, _ts(t), _ts(t), 0.0, "Banco"))
    spark.createDataFrame(register, "invoice_no string, partner string, invoiced_at string, "
                          "due_at string, status string, cfdi_status string, sat_status string, "
                          "total string, currency string, memo string") \
        .write.parquet(f"{root}/invoice_register.parquet")
    spark.createDataFrame(ledger, "line_id long, entry_no string, invoice_no string, status string, "
                          "paid_at timestamp_ntz, posted_at timestamp_ntz, amount double, "
                          "journal string").write.parquet(f"{root}/payment_ledger.parquet")
    cards = [(c, s, p, r) for (c, s), rates in RATES.items() for p, r in zip("ABCD", rates)]
    spark.createDataFrame(cards, "channel string, schedule string, plan string, rate double") \
        .write.parquet(f"{root}/rate_card.parquet")
    spark.createDataFrame(BANDS, "max_days int, factor double, band string") \
        .write.parquet(f"{root}/collection_bands.parquet")
    return root


def test_detail(spark, golden):
    rows = jobs.commission_detail(spark, golden, JULY).collect()
    got = sorted((r.invoice_no, r.seller, r.client, r.age, r.base, r.rate, r.gross, r.days_late,
                  r.net, r.note) for r in rows)
    D = Decimal
    want = sorted([
        ("F1", "Ana Ruiz", "Acme", 5, D("10000.00"), 0.035, D("350.00"), 30, D("350.00"),
         "Hunter Outbound Plan A"),
        ("F2", "Ana Ruiz", "Acme", 5, D("20000.00"), 0.035, D("700.00"), 31, D("490.00"),
         "Hunter Outbound Plan A"),
        ("F3", "Ana Ruiz", "Beta", 3, D("150000.00"), 0.0235, D("3525.00"), 0, D("3525.00"),
         "Hunter Inbound base mes 3"),
        ("F4", "Ana Ruiz", "Beta", 3, D("1000.00"), 0.0235, D("23.50"), 61, D("7.05"),
         "Hunter Inbound base mes 3"),
        ("F5", "Luis Paz", "Gama", 8, D("5000.00"), 0.0, D("0.00"), 14, D("0.00"),
         "Hunter Inbound Handoff mes 8 (0%)"),
        ("F6", "Luis Paz", "Delta", 19, D("10000.00"), 0.01, D("100.00"), 91, D("0.00"),
         "Farmer (mes 19)"),
        ("F7", "Luis Paz", "Eco", 2, D("200000.00"), 0.025, D("5000.00"), -5, D("5000.00"),
         "Hunter Inbound >150,000 MXN"),
        ("F8", "Ana Ruiz", "Faro", 1, D("2000.00"), 0.0215, D("43.00"), 0, D("43.00"),
         "Hunter Outbound Plan C"),
        ("F9", "Luis Paz", "Golfo", 7, D("-1000.00"), 0.01, D("-10.00"), 4, D("-10.00"),
         "Executive Sponsor"),
    ])
    assert got == want


def test_global_summary_and_kpis(spark, golden):
    rows = {r.seller: (r.clients, r.base, r.net, r.impact)
            for r in jobs.global_summary(spark, golden, JULY).collect()}
    assert rows == {
        "Luis Paz": (4, Decimal("214000.00"), Decimal("4990.00"), Decimal("100.00")),
        "Ana Ruiz": (3, Decimal("183000.00"), Decimal("4415.05"), Decimal("226.45")),
        "⬛ TOTAL": (7, Decimal("397000.00"), Decimal("9405.05"), None),
    }
    k = jobs.period_kpis(spark, golden, JULY).first()
    assert (k.total_invoices, k.total_base, k.total_commission, k.period) == \
        (10, Decimal("397000.00"), Decimal("9405.05"), "01/07/2025 – 31/07/2025")
    order = [r.seller for r in sorted(jobs.report_order(spark, golden, JULY).collect(),
                                      key=lambda r: r.position)]
    assert order == ["Luis Paz", "Ana Ruiz", "⬛ TOTAL"]


def test_bands_counts_and_range(spark, golden):
    bands = {r.client: r.band for r in jobs.client_band_mix(spark, golden, JULY).collect()}
    assert bands["Acme"] == "Mixto (33% puntual)"
    assert bands["Beta"] == "Mixto (99% puntual)"
    factors = {r.client: r.factor for r in jobs.client_collection_factor(spark, golden, JULY).collect()}
    assert factors["Acme"] == pytest.approx(0.8)
    counts = {r.seller: (r.active_clients, r.hunter, r.farmer, r.executive_sponsor, r.transition)
              for r in jobs.lifecycle_counts(spark, golden, JULY).collect()}
    assert counts["Luis Paz"] == (4, 2, 0, 0, 1)
    rng = jobs.payment_date_range(spark, golden).first()
    assert (rng.first_date, rng.last_date) == (dt.date(2025, 6, 15), dt.date(2025, 8, 2))
    assert [r.partner for r in jobs.unmatched_partners(spark, golden, JULY).collect()] == ["OMEGA"]


def test_merge_and_quarantine(spark, golden):
    rejects = {(r.source, r.row_no): (r.blocked_by_source, r.blocked_by_row_no, r.shared_alias)
               for r in jobs.catalog_merge_rejects(spark, golden).collect()}
    assert rejects == {("fallback", 1): ("main", 1, "ACME SA"), ("wing", 1): ("fallback", 2, "ECO")}
    quarantined = {(r.sheet, r.row_no): r.reason
                   for r in jobs.catalog_quarantine(spark, golden).collect()}
    assert quarantined == {("Margen_Tarifario", 6): "seller", ("clientes", 3): "blank_client"}


def test_statement_lines(spark, golden):
    lines = [r for r in jobs.seller_statement(spark, golden, JULY).collect() if r.seller == "Ana Ruiz"]
    lines.sort(key=lambda r: r.line_no)
    assert [r.concept for r in lines][:3] == ["Vendedor", "Período", "Clientes activos"]
    assert lines[1].text_value == "01/07/2025 — 31/07/2025"
    assert [r.num_value for r in lines[7:]] == [Decimal("183000.00"), Decimal("4641.50"),
                                                Decimal("226.45"), Decimal("4415.05")]
