"""Numeric parsing and the two cent-rounding rules of the commission policy.

* :func:`round_cents_half_even` rounds ``x * 100`` to the nearest integer with
  exact halves to even (NumPy's ``around``).  Tax-exclusive bases use it.
* :func:`round_cents_exact` rounds the exact binary value of ``x`` to cents,
  exact ties to even, like Python's ``round(x, 2)``.  ``2.675`` is stored as
  ``2.67499999…`` and so gives ``2.67``.  Commissions use it.

Spark's ``round`` (half up) and ``bround`` (half even on the decimal
rendering) agree with neither on a few thousandths of commission-like
products, so both are written out with native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendra.functions.cols import ColumnOrName, as_col
from vendra.functions.text import strip

# A plain decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent.  No NaN, infinities, separators or signs.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MONEY = "decimal(18,2)"

# Veltkamp splitter for doubles (2**27 + 1), used to get the exact error of x * 100.
_SPLITTER = 134217729.0


def parse_decimal(c: ColumnOrName) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else NULL.

    Numbers beyond the range of a double are NULL as well."""
    t = strip(c)
    number = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_TEXT) & (F.abs(number) < float("inf")), number)


def parse_decimal_or(c: ColumnOrName, default: float) -> Column:
    return F.coalesce(parse_decimal(c), F.lit(float(default)))


def parse_whole_or(c: ColumnOrName, default: int) -> Column:
    """Parsed number truncated toward zero, ``default`` when it does not parse."""
    return F.coalesce(parse_decimal(c).try_cast("int"), F.lit(int(default)))


def round_cents_half_even(c: ColumnOrName) -> Column:
    """``rint(x * 100) / 100`` as a double."""
    return F.rint(as_col(c) * F.lit(100.0)) / F.lit(100.0)


def round_cents_exact(c: ColumnOrName) -> Column:
    """Round the exact binary value of a double to cents, exact ties to even.

    ``p = x * 100`` is rounded once by the hardware.  Only when ``p`` lands
    exactly on a half can that rounding flip the result; the exact error of
    the product (Dekker's two-product with a Veltkamp split) then says on
    which side of the half the true value lies.
    """
    x = as_col(c)
    hundred = F.lit(100.0)
    p = x * hundred
    scaled = x * F.lit(_SPLITTER)
    high = scaled - (scaled - x)
    err = (high * hundred - p) + (x - high) * hundred
    nearest = F.rint(p)
    on_half = F.abs(p - nearest) == F.lit(0.5)
    adjusted = F.when(on_half & (err != F.lit(0.0)), p + F.signum(err) * F.lit(0.5)).otherwise(nearest)
    return adjusted / hundred


def to_money(c: ColumnOrName) -> Column:
    """A two-decimal amount held as an exact decimal; NULL from 10^16 on."""
    return as_col(c).try_cast(MONEY)


def money_sum(c: ColumnOrName) -> Column:
    """Exact sum of two-decimal amounts, kept at ``decimal(18,2)``; NULL from 10^16 on."""
    return F.sum(as_col(c)).try_cast(MONEY)


def ratio_or(num: ColumnOrName, den: ColumnOrName, default: float) -> Column:
    """``num / den`` as a double, ``default`` when ``den`` is zero or NULL."""
    n = as_col(num).cast("double")
    d = as_col(den).cast("double")
    return F.coalesce(F.try_divide(n, F.when(d != 0, d)), F.lit(float(default)))
