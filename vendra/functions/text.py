"""Text expressions: Unicode-aware trimming, case and slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendra.functions.cols import ColumnOrName, as_col

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# spaces U+2000 to U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               + "".join(chr(cp) for cp in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def strip(c: ColumnOrName) -> Column:
    """Remove surrounding Unicode white space (no-break spaces included)."""
    return F.btrim(as_col(c), F.lit(WHITE_SPACE))


def quick_strip(c: ColumnOrName) -> Column:
    """:func:`strip` for large tables whose texts seldom need it.

    Looking at both ends costs a fraction of trimming, so only texts that begin or
    end with something else than a printable ASCII character are trimmed.
    """
    col = as_col(c)
    return F.when(col.rlike("^[^!-~]|[^!-~]$"), strip(col)).otherwise(col)


def is_text(c: ColumnOrName, value: str) -> Column:
    """Whether the trimmed text is ``value``; only texts that contain more than it are trimmed."""
    col = as_col(c)
    return (col == value) | (col.contains(value) & (strip(col) == value))


def blank_to_null(c: ColumnOrName) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.nullif(as_col(c), F.lit(""))


def strip_or_null(c: ColumnOrName) -> Column:
    """Trimmed text, NULL when nothing is left."""
    return blank_to_null(strip(c))


def upper_key(c: ColumnOrName) -> Column:
    """Trimmed and upper-cased text, the form used to match names."""
    return F.upper(strip(c))


def title_case_letters(c: ColumnOrName) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Non-letters stay as they are, so ``o'neil ana-maría`` becomes
    ``O'Neil Ana-María``.
    """
    runs = F.regexp_extract_all(as_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(as_col(c).isNotNull(), F.array_join(fixed, ""))


def word_count(c: ColumnOrName) -> Column:
    """Number of white-space separated words of a trimmed text."""
    col = as_col(c)
    return F.when(col == "", F.lit(0)).otherwise(F.size(F.split(col, r"(?U)\s+")))


def slug(c: ColumnOrName) -> Column:
    """File-name slug: keep letters, digits, ``_``, ``-`` and spaces, trim, spaces to ``_``."""
    kept = F.regexp_replace(as_col(c), r"(?U)[^\p{L}\p{N}_\s-]", "")
    return F.regexp_replace(strip(kept), " ", "_")
