"""Date and time expressions: text dates, lateness, account age and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra.functions.cols import ColumnOrName, as_col
from vendra.functions.text import quick_strip

_DAY_MICROS = 86_400_000_000
LARGEST_AGE = 2 ** 31 - 1  # of accounts with an absurd start year

def _shapes(*patterns: str) -> tuple[str, ...]:
    """Digit shapes of a layout: ``d`` and ``M`` stand for one or two digits."""
    shapes = [""]
    for ch in patterns[0]:
        if ch in "dM":
            shapes = [s + w for s in shapes for w in ("9", "99")]
        elif ch == "y":
            shapes = [s + "9" for s in shapes]
        else:
            shapes = [s + ch for s in shapes]
    return tuple(shapes)


# Date-only layouts of register texts, in the order they are tried.
_DATE_LAYOUTS = ("yyyy-MM-dd", "d/M/yyyy", "yyyy-M-d", "d-M-yyyy", "yyyy/M/d")
_CLOCK_SHAPE = "9999-99-99 99:99:99"


def parse_text_timestamp(c: ColumnOrName) -> Column:
    """Parse a trimmed register date text into a local timestamp, NULL when invalid.

    Accepted layouts, tried in this order:
    ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd``, ``d/M/yyyy``, ``yyyy-M-d``,
    ``d-M-yyyy`` and ``yyyy/M/d`` (day and month with one or two digits,
    years with four).  Impossible calendar dates such as 31/02/2025 and any
    other text give NULL.

    Each layout is guarded by the text's digit shape (every ASCII digit
    replaced by 9), so only the matching built-in parser runs, and no
    longer digit run can slip through a lenient pattern.
    """
    t = as_col(c)
    shape = F.translate(t, "0123456789", "9999999999")
    day = F.substring(t, 1, 10).try_cast("date")  # faster than a parser with a pattern
    clock = [F.substring(t, i, 2).cast("int") for i in (12, 15, 18)]
    in_range = (clock[0] < 24) & (clock[1] < 60) & (clock[2] < 60)
    timed = F.when((shape == _CLOCK_SHAPE) & in_range, F.try_make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), *clock))
    dated = [F.when(shape.isin(*_shapes(layout)), F.try_to_date(t, layout))
             for layout in _DATE_LAYOUTS]
    return F.coalesce(timed, F.coalesce(*dated).cast("timestamp_ntz"))


def with_text_timestamps(df: DataFrame, columns: dict[str, ColumnOrName]) -> DataFrame:
    """Add timestamp columns parsed with :func:`parse_text_timestamp`.

    Texts are trimmed in a step of their own, as parsing refers to them many times.
    """
    trimmed = {f"_trimmed_{name}": quick_strip(text) for name, text in columns.items()}
    parsed = {name: parse_text_timestamp(f"_trimmed_{name}") for name in columns}
    return df.withColumns(trimmed).withColumns(parsed).drop(*trimmed)


def floor_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole 24-hour spans from ``start`` to ``end``, rounded down; 0 if either is NULL."""
    micros = F.timestamp_diff("MICROSECOND", as_col(start), as_col(end))
    day = F.lit(_DAY_MICROS)
    floored = ((micros - F.pmod(micros, day)) / day).cast("int")
    return F.coalesce(floored, F.lit(0))


def account_age(start_month: ColumnOrName, start_year: ColumnOrName,
                reference: ColumnOrName) -> Column:
    """Month number of an account at ``reference`` (1 in its first month, never below 1)."""
    ref = as_col(reference)
    months = ((F.year(ref) - as_col(start_year).cast("bigint")) * 12
              + (F.month(ref) - as_col(start_month)) + 1)
    return F.greatest(F.lit(1), F.least(months, F.lit(LARGEST_AGE))).cast("int")


def day_label(c: ColumnOrName) -> Column:
    return F.date_format(as_col(c), "dd/MM/yyyy")


def file_day_label(c: ColumnOrName) -> Column:
    return F.date_format(as_col(c), "dd-MM-yyyy")


def range_label(start: ColumnOrName, end: ColumnOrName, sep: str) -> Column:
    return F.concat(day_label(start), F.lit(sep), day_label(end))
