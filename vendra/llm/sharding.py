"""Splitting documents into shards of nearly equal size.

Documents with equal texts form a group that no cut may divide.  Groups have a
fixed order, that of a 64-bit hash of their text, and every shard takes a
contiguous run of them.  The capacity of a shard is the smallest with which
such a partition exists: a binary search tries capacities, and each trial fills
shard after shard greedily.  The cuts end up as a few hash values, so a row's
shard follows from its own text and the texts are never shuffled.

The trials need running totals over all groups.  They are held at two levels:
totals of hash ranges, of which there is a fixed number, and the groups inside
one range, which are read only where a trial puts a cut.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra.llm.numbering import numbered
from vendra.llm.staging import staged

RANGE_BITS = 12
LEAST_HASH = -(1 << 63)


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


class _Groups:
    """Group sizes in hash order, read range by range."""

    def __init__(self, groups: DataFrame):
        ordered = groups.withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
        self.groups = staged(ordered.repartitionByRange("key").sortWithinPartitions("key"))
        totals = self.groups.groupBy("range").agg(
            F.sum("size").alias("size"), F.max("size").alias("largest")).orderBy("range").collect()
        self.ranges = [r["range"] for r in totals]  # at most 2 ** RANGE_BITS
        self.ends = list(accumulate(r["size"] for r in totals))
        self.total = self.ends[-1] if totals else 0
        self.largest = max((r["largest"] for r in totals), default=0)
        self._inside: dict[int, tuple[list[int], list[int]]] = {}

    def inside(self, k: int) -> tuple[list[int], list[int]]:
        """Hashes of one range's groups, and the running total after each."""
        if k not in self._inside:
            low = self.ranges[k] << (64 - RANGE_BITS)
            high = low + (1 << (64 - RANGE_BITS)) - 1
            rows = self.groups.where(F.col("key").between(low, high)).orderBy("key").select("key", "size").collect()
            before = self.ends[k - 1] if k else 0
            self._inside[k] = ([r["key"] for r in rows],
                               list(accumulate((r["size"] for r in rows), initial=before))[1:])
        return self._inside[k]

    def fill(self, start: int, capacity: int) -> tuple[int, int | None]:
        """Running total and first hash left out, when a shard that begins at
        ``start`` takes all groups that fit."""
        if start + capacity >= self.total:
            return self.total, None
        keys, ends = self.inside(k := bisect_right(self.ends, start + capacity))
        if fits := bisect_right(ends, start + capacity):
            return ends[fits - 1], keys[fits]
        return (self.ends[k - 1] if k else 0), keys[0]

    def cuts(self, shards: int, capacity: int) -> list[int] | None:
        """First hash of every shard but the first, or None if more shards are needed."""
        at, found = 0, []
        for _ in range(shards):
            at, key = self.fill(at, capacity)
            if key is None:
                return found
            found.append(key)
        return None


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Hashes at which shards begin, for the smallest possible largest shard.

    ``groups`` has one row per ``key`` (64-bit) with its ``size``.  Fewer cuts
    than ``shards - 1`` are returned when the last shards stay empty.
    """
    sizes = _Groups(groups)
    low = max(sizes.largest, -(-sizes.total // shards))
    high = low + sizes.largest  # a greedy shard stays open by less than one group
    while low < high:
        middle = (low + high) // 2
        if sizes.cuts(shards, middle) is None:
            low = middle + 1
        else:
            high = middle
    return sizes.cuts(shards, low) or []


def shard_by_bytes(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every document a shard from 0 to ``shards - 1`` and a slot in it.

    A document's size is its text's UTF-8 bytes plus one; null texts count and
    group as empty ones.  Returns ``key``, ``size``, ``text_crc32``, ``shard``
    and ``slot`` (gapless from 0 in each shard), one row per input row; an
    empty table gives no rows.  The largest shard is as small as contiguous
    runs in hash order allow, so one group of copies may fill a shard.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = staged(docs.select(
        F.col(f"`{key}`").alias("doc"), (F.octet_length(whole) + 1).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"), text_key(F.col(text)).alias("key")))
    cuts = minimax_cuts(rows.groupBy("key").agg(F.sum("size").alias("size")), shards)
    shard = sum(((F.col("key") >= cut).cast("int") for cut in cuts), F.lit(0))
    return numbered(rows.withColumn("shard", shard), "shard", ["doc", "key"], "slot").select(
        F.col("doc").alias(key), "size", "text_crc32", "shard", "slot")
