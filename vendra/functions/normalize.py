"""Catalog value normalisation: plans, sale types, lifecycles, channels, sellers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendra import policy
from vendra.functions.cols import ColumnOrName
from vendra.functions.text import strip, title_case_letters, upper_key, word_count

_PLAN_IN_TEXT = r"(?U)PLAN\s+([A-D])"


def plan(c: ColumnOrName) -> Column:
    """A, B, C or D.

    The trimmed, upper-cased text is kept when it is a plan letter; otherwise
    the letter after the first ``PLAN`` and white space (no word boundary,
    so ``Plan Custom`` is C); otherwise D.
    """
    u = upper_key(c)
    found = F.regexp_extract(u, _PLAN_IN_TEXT, 1)
    return (F.when(u.isin(*policy.PLANS), u)
            .when(found != "", found)
            .otherwise(F.lit(policy.DEFAULT_PLAN)))


def sale_type(c: ColumnOrName) -> Column:
    """``Outbound Sale`` / ``Inbound Sale`` by prefix; other text trimmed, blank to NULL."""
    t = strip(c)
    u = F.upper(t)
    return (F.when(u.startswith("OUTBOUND"), F.lit(policy.OUTBOUND_SALE))
            .when(u.startswith("INBOUND"), F.lit(policy.INBOUND_SALE))
            .otherwise(F.when(t != "", t)))


def lifecycle(c: ColumnOrName) -> Column:
    """One of the five lifecycle labels (exact, after trimming); otherwise Transition."""
    t = strip(c)
    return F.when(t.isin(*policy.LIFECYCLES), t).otherwise(F.lit(policy.DEFAULT_LIFECYCLE))


def channel(c: ColumnOrName) -> Column:
    """WING or WMS after trimming and upper-casing; anything else is WING."""
    u = upper_key(c)
    return F.when(u.isin(*policy.CHANNELS), u).otherwise(F.lit(policy.DEFAULT_CHANNEL))


def is_handoff(c: ColumnOrName) -> Column:
    """True for any handoff text except blank, ``NAN`` or ``NONE`` (in any case)."""
    return ~F.coalesce(upper_key(c), F.lit("")).isin(*policy.NO_HANDOFF_UPPER)


def main_seller_kept(seller_raw: ColumnOrName) -> Column:
    """Main sheet: not blank, not NAN/NONE/NAT in any case, at most four words."""
    t = F.coalesce(strip(seller_raw), F.lit(""))
    return ((t != "")
            & ~F.upper(t).isin(*policy.MAIN_SELLER_BLOCKLIST_UPPER)
            & (word_count(t) <= policy.MAIN_SELLER_MAX_WORDS))


def fallback_seller_kept(seller_raw: ColumnOrName) -> Column:
    """Live fallback sheet: trimmed text (NULL as empty) not exactly blank/nan/None/NaN."""
    t = F.coalesce(strip(seller_raw), F.lit(""))
    return ~t.isin(*policy.FALLBACK_SELLER_BLOCKLIST)


def wing_seller(seller_raw: ColumnOrName) -> Column:
    """Wing sellers are trimmed and title-cased."""
    return title_case_letters(strip(seller_raw))


def wing_seller_kept(seller_raw: ColumnOrName) -> Column:
    """Wing sheet: title-cased seller (NULL as ``nan``) not blank/nan/None/NaN/Nan."""
    t = F.coalesce(wing_seller(seller_raw), F.lit("Nan"))
    return ~t.isin(*policy.WING_SELLER_BLOCKLIST)


def alias_keys(*names: ColumnOrName) -> Column:
    """Sorted, distinct match keys of a catalog row.

    Each name is trimmed and upper-cased; NULL, empty, ``NAN`` and ``NONE``
    are left out.  Accents, punctuation and inner spaces are kept.
    """
    keys = F.array(*[upper_key(n) for n in names])
    usable = F.filter(keys, lambda k: k.isNotNull() & (k != "") & ~k.isin(*policy.ALIAS_SENTINELS))
    return F.array_sort(F.array_distinct(usable))
