"""Near-duplicate texts by SimHash fingerprints.

Every text gets a 64-bit fingerprint of its word shingles.  Fingerprints are
split into blocks; two that differ in at most ``distance`` bits agree in all but
``distance`` blocks, so they share a key made of the other blocks.  Texts are
linked after their bit distance is checked.

A block shared by very many fingerprints would mean all pairs among them.
Instead, candidates meet at the values one flipped bit away from them: any two
fingerprints at most two bits apart share such a value, and at most 65
different fingerprints can be there.  Equal fingerprints are one candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendra.llm.components import components
from vendra.llm.staging import staged

SEED = 42
BITS = 64
BLOCKS = 5
MOST_DISTANCE = 2
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Bits set in over half of the hashes of the text's word shingles.

    Words are separated by ASCII white space, A-Z count as lower case, and
    repeated shingles count each time.  A text of fewer words than ``shingle``
    is one shingle; one without words has fingerprint 0.
    """
    found = text.encode().lower().split() if text else []
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = (ends - np.fromiter(map(len, found), np.int64, len(found))).tolist()
    ends = ends.tolist()
    last = max(len(found) - shingle, 0)
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(BITS, np.int64)
    for low in range(0, last + 1, CHUNK):
        high = min(low + CHUNK, last + 1)
        hashes = np.fromiter(
            (digest(joined[a:b], SEED) for a, b in zip(starts[low:high], ends[min(shingle, len(found)) - 1 + low:])),
            np.uint64, high - low)
        set_bits += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                                  bitorder="little").sum(axis=0, dtype=np.int64)
    bits = set_bits * 2 > last + 1
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key`` and ``print`` (a signed long with the fingerprint's bits) per row."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(x.as_py(), shingle) for x in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(prints.view(np.int64))], ["key", "print"])
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(read, rows.select("key", F.lit(0).cast("long").alias("print")).schema)


def _block_keys(blocks: int, distance: int) -> F.Column:
    """For each choice of all but ``distance`` blocks: its number and their bits."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for n, chosen in enumerate(combinations(masks, blocks - distance)):
        mask = sum(chosen)
        keys.append(F.struct(F.lit(n).alias("n"), F.col("print").bitwiseAND(
            F.lit(mask - (1 << BITS) if mask >> 63 else mask)).alias("bits")))
    return F.array(*keys)


def close_prints(prints: DataFrame, distance: int = MOST_DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a``, ``b`` that connect all different values of ``print`` at most
    ``distance`` (0 to 2) bits apart; every link is itself such a pair."""
    if not 0 <= distance <= MOST_DISTANCE < blocks:
        raise ValueError(f"distance must be 0 to {MOST_DISTANCE}, and blocks more than that")
    keyed = prints.select("print", F.explode(_block_keys(blocks, distance)).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("print").alias("low"), F.max("print").alias("high")).where("low != high")
    candidates = keyed.join(shared.select("key"), "key").select("print").distinct()
    flips = [0] + [1 << i for i in range(BITS - 1)] + [-(1 << (BITS - 1))]
    meeting = candidates.select("print", F.explode(F.array(*(
        F.col("print").bitwiseXOR(F.lit(x)) for x in flips))).alias("near"))
    groups = meeting.groupBy("near").agg(F.collect_list("print").alias("prints")).where("size(prints) > 1")
    pairs = groups.select(F.explode("prints").alias("a"), "prints").select("a", F.explode("prints").alias("b"))
    return pairs.where("a > b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = MOST_DISTANCE) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``key``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest key reachable over links between fingerprints
    at most ``distance`` bits apart.  Null and blank texts have fingerprint zero
    and are linked like any other.  One row per input row.
    """
    prints = staged(with_fingerprints(docs, key, text, shingle))
    first = staged(prints.groupBy("print").agg(F.min("key").alias("first")))
    linked = components(close_prints(first.select("print"), distance))
    grouped = first.join(linked, first["print"] == linked["id"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = staged(grouped.join(smallest, "component").select("print", "component_id"))
    return prints.join(ids, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
