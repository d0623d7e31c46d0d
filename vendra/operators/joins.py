"""Joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Buckets a hot key is spread over by :func:`salted_join`.
SALT_BUCKETS = 16

# A key with more rows than one task should join alone is hot.
HOT_ROWS = 100_000

# Keys reported and tracked by the frequent-items sketch.  A key beyond the first
# thousand holds less than a thousandth of the rows and cannot delay a join.
MOST_HOT_KEYS = 1000
TRACKED_KEYS = 10_000


def _key_hash(on: list[str]) -> Column:
    return F.xxhash64(*(F.col(c) for c in on))


def hot_keys(rows: DataFrame, on: list[str], hot_rows: int = HOT_ROWS) -> list[int]:
    """Hashes of the keys with more than ``hot_rows`` rows, at most ``MOST_HOT_KEYS``.

    One pass with a frequent-items sketch, which merges across partitions; the
    driver gets the hashes only.
    """
    sketch = F.expr(f"approx_top_k(_key, {MOST_HOT_KEYS}, {TRACKED_KEYS})")
    frequent = rows.select(_key_hash(on).alias("_key")).agg(sketch.alias("top")).first()["top"]
    return sorted(entry["item"] for entry in frequent or [] if entry["count"] > hot_rows)


def salted_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                spread_by: str = "row_id", buckets: int = SALT_BUCKETS,
                hot: list[int] | None = None) -> DataFrame:
    """Join ``big`` to ``small``, unique on ``on``, with hot keys spread over buckets.

    Each ``big`` row of a hot key takes a bucket from a hash of ``spread_by`` (a
    stable row id), and the hot rows of ``small`` are repeated once per bucket.  A
    key holding a third of ``big`` is then split over ``buckets`` shuffle
    partitions instead of one, whatever the runtime statistics say.  All other
    rows of ``small`` are shuffled once.  Each ``big`` row still meets exactly one
    copy of its ``small`` row, so inner, left, semi and anti joins keep their
    meaning.

    ``hot`` holds hashes from :func:`hot_keys`; without it they are counted in
    ``big``, which should then be stored.  A key missing there costs time only.
    Keys must have the same types on both sides, as their hashes depend on these.
    """
    if [big.schema[c].dataType for c in on] != [small.schema[c].dataType for c in on]:
        raise ValueError(f"the types of {on} differ between the sides of the join")
    hot = hot_keys(big, on) if hot is None else hot
    if not hot:
        return big.join(small, on, how)
    is_hot = _key_hash(on).isin(hot)
    salt = F.when(is_hot, F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets)).cast("int")).otherwise(0)
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    return (big.withColumn("_salt", salt)
            .join(small.select("*", F.explode(copies).alias("_salt")), [*on, "_salt"], how).drop("_salt"))
