"""Quality rules whose limits follow the data.

Each document gets a few text measures.  Two base rules reject texts of under
ten words and texts that mostly repeat their own word sequences.  The other
limits are not fixed: for every language and source, quantile sketches of the
measures tell how much is normal there, and a document is rejected when one of
its measures lies far beyond that.  The sketches merge across partitions, so no
group is ever gathered in one place.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra.llm.staging import staged
from vendra.llm.words import WHITE_SPACE, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


OUTER, INNER = 0.05, 0.25
REACH = 6.0
LEAST_WIDTH = 0.05


@dataclass(frozen=True)
class Fence:
    """Limits of one ratio, set by the documents of a group in which it is not zero.

    Bad documents mostly lie high, so the low side tells what is normal: from its
    ``INNER`` quantile, the limit is ``REACH`` times as far as the ``OUTER`` one.
    With normally distributed values, that is 5.2 standard deviations above their
    mean.  Where values are all alike, ``LEAST_WIDTH`` of them is taken as the width.
    ``lower`` sets a limit as far below, too."""

    name: str
    top: str
    bottom: str
    lower: bool = False

    def ratio(self) -> Column:
        return F.when(F.col(self.bottom) > 0, F.col(self.top) / F.col(self.bottom))

    def limits(self) -> list[Column]:
        outer, inner = F.col(f"{self.name}_q0"), F.col(f"{self.name}_q1")
        reach = REACH * F.greatest(inner - outer, LEAST_WIDTH * inner)
        return [(inner - reach if self.lower else F.lit(None).cast("double")).alias(f"{self.name}_low"),
                (inner + reach).alias(f"{self.name}_high")]


FENCES = (
    Fence("symbol_ratio", "n_symbols", "word_chars"),
    Fence("dup_line_ratio", "n_dup_lines", "n_lines"),
    Fence("word_length", "word_chars", "n_words", lower=True),
)


def _with_window_hashes(rows: DataFrame) -> DataFrame:
    """Add ``_hashes``: one hash per five-word window, from the word hashes in
    ``_one``.  Pairs are joined to fours and fours to fives, each step over the
    whole array, which is much cheaper than five look-ups per window."""
    def join(left: str, right: str, distance: int) -> Column:
        return F.zip_with(left, F.slice(right, F.lit(distance + 1), F.size(right)), lambda a, b: F.xxhash64(a, b))
    rows = rows.withColumn("_two", join("_one", "_one", 1))
    rows = rows.withColumn("_four", join("_two", "_two", 2))
    rows = rows.withColumn("_five", join("_four", "_one", 4))
    windows = F.greatest(F.size("_one") - WINDOW + 1, F.lit(0))
    return rows.withColumn("_hashes", F.slice("_five", F.lit(1), windows)).drop("_one", "_two", "_four", "_five")


def _repeated_words(order: str) -> Column:
    """Words covered by windows that occur more than once.

    ``order`` holds (window hash, position) sorted, so equal windows are
    neighbours; each repeated window adds the words up to the next one.
    """
    starts = F.sort_array(F.filter(
        F.transform(F.col(order), lambda x, j: F.when(
            (x["h"] == F.get(F.col(order), j - 1)["h"]) | (x["h"] == F.get(F.col(order), j + 1)["h"]),
            x["i"])),
        lambda i: i.isNotNull()))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"])
    return F.when(F.size(order) > 0, covered).otherwise(0)


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``MEASURES`` and ``n_lines`` to ``docs``.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_lines``, lines with a word; ``n_dup_lines``, those equal to an earlier
    one; ``n_repeat_words``, words inside five-word windows that the text holds
    at least twice.  All are zero for a null text.  Windows are compared by a
    64-bit hash.  Columns of ``docs`` with these names are replaced.
    """
    names = [c for c in docs.columns if c not in (*MEASURES, "n_lines")]
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    first = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in names)).alias("_row"),
        (F.char_length(whole) - F.char_length(F.regexp_replace(whole, f"[{SYMBOLS}]+", "")))
        .cast("long").alias("n_symbols"),
        lines.alias("_lines"), words(F.col(text)).alias("_words"))
    second = first.select(
        "_row", "n_symbols", F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda x: F.xxhash64(x)).alias("_one"))
    second = _with_window_hashes(second)
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    third = second.withColumn("_order", F.when(repeats, F.sort_array(
        F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).otherwise(
        F.array().cast("array<struct<h:bigint,i:int>>")))
    return third.select("_row.*", *MEASURES[:4], "n_lines",
                        _repeated_words("_order").cast("long").alias("n_repeat_words"))


def _base_failed() -> Column:
    n, repeated = F.col("n_words"), F.col("n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)


def group_limits(measured: DataFrame, keys: tuple[str, ...] = ("lang", "source"),
                 wider_rows: int = 100) -> DataFrame:
    """Limits per language and source, from merged quantile sketches.

    Documents that fail the base rules do not count.
    A language's quantiles are averaged with those of the whole table, and a
    group's with those of its language.  The wider ones weigh as much as
    ``wider_rows`` documents, so limits change smoothly as a group grows.  Null
    keys form groups of their own.  Returns the keys (as ``_k0``, ``_k1``), and
    ``<name>_low`` and ``<name>_high`` per ratio, null where no document has any of it.
    """
    ids = [f"_k{i}" for i in range(len(keys))]
    rows = measured.where(~_base_failed()).select(*(F.struct(F.col(f"`{k}`").alias("v")).alias(i) for k, i in zip(keys, ids)),
                           *(F.when(f.ratio() > 0, f.ratio()).alias(f.name) for f in FENCES))
    levels = rows.rollup(*ids).agg(
        F.grouping_id().alias("_level"), *(F.count(f.name).alias(f"{f.name}_n") for f in FENCES),
        *(F.percentile_approx(f.name, [OUTER, INNER], 1000).alias(f.name) for f in FENCES))
    columns = {f"{f.name}_q{i}": f"{f.name}_n" for f in FENCES for i in (0, 1)}
    quantiles = staged(levels.select(*ids, "_level", *(f"{f.name}_n" for f in FENCES), *(
        F.get(f.name, F.lit(i)).alias(f"{f.name}_q{i}") for f in FENCES for i in (0, 1))))
    table = quantiles.where(F.col("_level") == 2 ** len(ids) - 1).first()

    def blended(column: str, wide: Column) -> Column:
        own, rows = F.col(column), F.col(columns[column])
        share = F.try_divide(rows, rows + wider_rows)
        return F.coalesce(share * own + (1 - share) * wide, own, wide).alias(column)

    wider = None
    for depth in range(1, len(ids) + 1):
        own = quantiles.where(F.col("_level") == 2 ** (len(ids) - depth) - 1)
        if wider is None:
            wide = {c: F.lit(table[c] if table else None).cast("double") for c in columns}
        else:
            match = reduce(lambda a, b: a & b, (F.col(i) == F.col(f"w{i}") for i in ids[:depth - 1]))
            own = own.join(wider.select(*(F.col(i).alias(f"w{i}") for i in ids[:depth - 1]),
                                        *(F.col(c).alias(f"w_{c}") for c in columns)), match)
            wide = {c: F.col(f"w_{c}") for c in columns}
        wider = own.select(*ids, *(blended(c, wide[c]) for c in columns))
    return wider.select(*ids, *(limit for f in FENCES for limit in f.limits()))


def with_verdicts(measured: DataFrame, limits: DataFrame,
                  keys: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows of :func:`with_measures`."""
    failed = _base_failed()
    outside = reduce(lambda a, b: a | b, (
        F.coalesce(f.ratio() > F.col(f"{f.name}_high"), F.lit(False))
        | F.coalesce(f.ratio() < F.col(f"{f.name}_low"), F.lit(False)) for f in FENCES))
    match = reduce(lambda a, b: a & b, (
        F.struct(measured[f"`{k}`"].alias("v")) == limits[f"_k{i}"] for i, k in enumerate(keys)))
    kept = [c for c in measured.columns if c not in ("base_failed", "kept")]
    return measured.join(limits, match, "left").select(
        *(measured[f"`{c}`"] for c in kept), failed.alias("base_failed"), (~failed & ~outside).alias("kept"))
