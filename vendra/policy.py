"""Commission policy, fixed labels and input layouts.

Data values and labels stay in Spanish because they are what the business
reads in its reports; identifiers are English.
"""

from __future__ import annotations

# Value-added tax included in invoice totals (16%).
TAX_FACTOR = 1.16

# Partner volume in a period above which inbound sales earn the high rate.
HIGH_VOLUME_THRESHOLD = 150000

# Flat rate of Farmer and Executive Sponsor accounts.
FLAT_ACCOUNT_RATE = 0.01

# Transition accounts older than this many months are priced as Farmer.
HUNTER_MAX_MONTHS = 12

# Inbound accounts up to this age earn the base rate even after a handoff.
YOUNG_ACCOUNT_MONTHS = 6

# Commission plans and the channels of the rate card; unknown channels price as WING.
PLANS = ("A", "B", "C", "D")
DEFAULT_PLAN = "D"
CHANNELS = ("WING", "WMS")
DEFAULT_CHANNEL = "WING"
CATALOG_CHANNEL = "WMS"

# Rate-card schedules.
SCHEDULE_INBOUND_BASE = "inbound_base"
SCHEDULE_INBOUND_HIGH = "inbound_high"
SCHEDULE_OUTBOUND = "outbound"
SCHEDULES = (SCHEDULE_INBOUND_BASE, SCHEDULE_INBOUND_HIGH, SCHEDULE_OUTBOUND)

# Canonical sale types.
OUTBOUND_SALE = "Outbound Sale"
INBOUND_SALE = "Inbound Sale"

# Sales lifecycle labels a catalog may carry; anything else is Transition.
LIFECYCLES = ("Hunter", "Farmer", "Whale", "Executive Sponsor", "Transition")
DEFAULT_LIFECYCLE = "Transition"

# Roles a priced invoice can take.
ROLE_HUNTER = "Hunter"
ROLE_FARMER = "Farmer"
ROLE_SPONSOR = "Executive Sponsor"

# Invoice statuses of a fiscally valid invoice, and the paid ledger status.
INVOICE_REGISTERED = "Registrado"
CFDI_SIGNED = "Firmado"
SAT_VALIDATED = "Validado"
LEDGER_PAID = "Pagado"

# Collection band labels used by the report logic (they equal the band table).
BAND_EARLY = "Pago adelantado"
BAND_ON_TIME = "0-30 días  (puntual)"
PUNCTUAL_BANDS = (BAND_EARLY, BAND_ON_TIME)
NO_BAND = "—"

# Seller values that never get a report.
UNREPORTED_SELLERS = ("", "nan", "None", "—")

# Seller rules per catalog sheet.
MAIN_SELLER_BLOCKLIST_UPPER = ("NAN", "NONE", "NAT")
MAIN_SELLER_MAX_WORDS = 4
FALLBACK_SELLER_BLOCKLIST = ("", "nan", "None", "NaN")
WING_SELLER_BLOCKLIST = ("", "nan", "None", "NaN", "Nan")

# Upper-cased names that never act as match keys.
ALIAS_SENTINELS = ("NAN", "NONE")

# Handoff values (trimmed, upper-cased) that mean "no handoff".
NO_HANDOFF_UPPER = ("", "NAN", "NONE")

# Numeric defaults of catalog columns.
DEFAULT_START_MONTH = 1
DEFAULT_START_YEAR = 2024
DEFAULT_MARGIN = 0.30

# Cell texts that workbook sheets read as missing values (the live sheet keeps them).
MISSING_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Catalog sheets.
SHEET_MAIN = "Margen_Tarifario"
SHEET_FALLBACK = "clientes"
SHEET_WING = "Wing"
SOURCE_MAIN = "main"
SOURCE_FALLBACK = "fallback"
SOURCE_WING = "wing"
SOURCE_RANK = {SOURCE_MAIN: 0, SOURCE_FALLBACK: 1, SOURCE_WING: 2}
SHEET_SOURCE = {SHEET_MAIN: SOURCE_MAIN, SHEET_FALLBACK: SOURCE_FALLBACK, SHEET_WING: SOURCE_WING}

# Catalog field names, in output order.
CATALOG_FIELDS = ("client", "fiscal_name", "alt_name", "seller", "plan", "sale_type",
                  "start_month", "start_year", "lifecycle", "handoff", "channel", "margin")

# Header text of each field in the main and fallback sheets, and in the wing sheet.
MAIN_HEADERS = {
    "client": "Cliente",
    "fiscal_name": "Nombre Fiscal",
    "alt_name": "Partner/Nombre",
    "seller": "KAM",
    "plan": "Plan Comisiones",
    "sale_type": "Tipo de Venta",
    "start_month": "Mes Inicio",
    "start_year": "Año Inicio",
    "lifecycle": "Sales Lifecycle",
    "handoff": "Handoff",
    "margin": "Margen",
}
FALLBACK_HEADERS = {k: v for k, v in MAIN_HEADERS.items() if k != "handoff"}
WING_HEADERS = {
    "client": "Name",
    "fiscal_name": "Nombre Fiscal",
    "alt_name": "Nombre2",
    "seller": "Vendedor",
    "plan": "Plan",
    "sale_type": "Tipo de Venta",
    "start_month": "Mes Inicio",
    "start_year": "Año Inicio",
    "lifecycle": "Sales Lifecycle",
    "handoff": "Handoff",
    "channel": "Canal",
    "margin": "Margen",
}
SHEET_HEADERS = {SHEET_MAIN: MAIN_HEADERS, SHEET_FALLBACK: FALLBACK_HEADERS,
                 SHEET_WING: WING_HEADERS}

# Headers a main or fallback sheet must have.
REQUIRED_HEADERS = ("Cliente", "KAM", "Plan Comisiones", "Mes Inicio", "Año Inicio")
VALIDATED_SHEETS = (SHEET_MAIN, SHEET_FALLBACK)

# Source file prefixes (case-sensitive) and their logical sources.
SOURCE_PREFIXES = (
    ("Margen_Tarifario", "main"),
    ("Catalogo BWMS", "fallback"),
    ("Concentrado_Facturas", "invoices"),
    ("Asiento contable", "payments"),
)
WORKBOOK_SUFFIX = ".xlsx"
LOCK_FILE_PREFIX = "~$"
MAX_UPLOAD_BYTES = 25 * 1024 * 1024

# Report names and labels.
SELLER_REPORT_STEM = "Comisiones"
GLOBAL_REPORT_STEM = "Resumen_Global"
REPORT_SUFFIX = ".xlsx"
TOTAL_ROW_LABEL = "⬛ TOTAL"
PERIOD_LABEL_SEP = " – "      # en dash, detail and KPI labels
STATEMENT_PERIOD_SEP = " — "  # em dash, seller statements

# Seller statement concepts, in order.
STATEMENT_CONCEPTS = (
    "Vendedor",
    "Período",
    "Clientes activos",
    "  — Hunter",
    "  — Farmer",
    "  — Executive Sponsor",
    "  — Transition",
    "Base Comisionable MXN (÷1.16)",
    "Comisión base MXN",
    "Impacto cobranza MXN",
    "TOTAL COMISIÓN MXN",
)
