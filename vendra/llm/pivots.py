"""Near-duplicate vectors through a pivot-permutation index.

A sample of the vectors serves as pivots.  Every vector is described by its
nearest pivots, and close vectors have nearly the same ones.  Inverted lists
hold the vectors by the pivots they share: a list belongs to a set of
``SHARED`` pivots, so two vectors meet in a list exactly when they have at least
that many of their nearest pivots in common.  Pairs in a list are then checked
by their cosine.

Vectors of many sources lie in a narrow cone around their mean, where plain
cosines hardly tell them apart.  So pivots are directions from the mean, and the
closer vectors lie together, the more of the nearest pivots describe them.
Where links are too common for any index, one list holds all vectors.

There are about as many lists as vectors, since pivots grow with the square root
of the rows.  A list longer than a block is cut into blocks, and every pair of
its blocks is checked on its own.  Pairs are never written out: a block pair
returns, per vector, the number of its links and one vector to connect it with.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra.llm.components import components
from vendra.llm.staging import staged

FEWEST_NEAREST, MOST_NEAREST = 5, 16
SHARED = 2
LEAST_MET = 0.95  # share of links that must meet in a list, tried on a sample
FEWEST_LINKS = 20
TRIED = 2048
SPACING = 0.7
FEWEST_PIVOTS, MOST_PIVOTS = 64, 4096
BLOCK = 512


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _apart(vectors: np.ndarray, spacing: float, most: int) -> np.ndarray:
    """The first ``most`` unit vectors whose cosine to all taken before is below ``spacing``."""
    taken, n = np.empty((min(most, len(vectors)), vectors.shape[1])), 0
    for vector in vectors:
        if n == most:
            break
        if not n or (taken[:n] @ vector).max() < spacing:
            taken[n], n = vector, n + 1
    return taken[:n]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny)


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray, mean: np.ndarray, nearest: int) -> np.ndarray:
    """Numbers of the nearest pivots of each row, ascending."""
    order = np.argsort(-((_unit(rows) - mean) @ pivots.T), axis=1, kind="stable")
    return np.sort(order[:, :nearest], axis=1)


def _shared(near: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which of the pivots in ``near`` the same row of ``other`` has too."""
    found = np.zeros(near.shape, bool)
    for column in other.T:
        found |= near == column[:, None]
    return found


def nearest_needed(sample: np.ndarray, pivots: np.ndarray, mean: np.ndarray, least: float) -> int | None:
    """How many nearest pivots must describe a vector for its links to be met.

    Tried on the links in the sample, if there are some, and on neighbours at a
    cosine of exactly ``least``, in directions in which vectors of the sample
    differ.  None if ``MOST_NEAREST`` are too few.
    """
    rand = np.random.default_rng(0)
    away = sample[rand.permutation(len(sample))] - sample[rand.permutation(len(sample))]
    away = _unit(away - (away * sample).sum(axis=1, keepdims=True) * sample)
    neighbours = least * sample + max(1 - least ** 2, 0.0) ** 0.5 * away
    a, b = np.nonzero(np.triu(sample @ sample.T >= least, 1))
    some = rand.permutation(len(a))[:1 << 14]
    a, b = a[some], b[some]
    for nearest in range(FEWEST_NEAREST, MOST_NEAREST + 1):
        near, other = (nearest_pivots(x, pivots, mean, nearest) for x in (sample, neighbours))
        met = [_shared(near, other), *([_shared(near[a], near[b])] if len(a) >= FEWEST_LINKS else [])]
        if all((x.sum(axis=1) >= SHARED).mean() >= LEAST_MET for x in met):
            return nearest
    return None


def choose_pivots(vectors: DataFrame, rows: int, least: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Pivots, the mean they start from, and how many of them describe a vector.

    Pivots are unit vectors from a bounded sample: about twice the square root of
    ``rows``, 64 to 4096 (from four times as many candidates).  Of linked
    candidates only one counts, for the mean too, so that a large group of near
    copies has one pivot and not many.  Where this index would miss links, the
    pivots are ``SHARED`` equal ones, which put all vectors into one list.
    """
    most = int(min(MOST_PIVOTS, max(FEWEST_PIVOTS, 2 * rows ** 0.5)))
    found = vectors.orderBy(F.xxhash64("id"), "id").select("vector").limit(max(4 * most, TRIED)).collect()
    sample = _unit(np.array([row[0] for row in found], np.float64))
    different = _apart(sample[:4 * most], max(least, SPACING), 2 * most)
    mean = different.mean(axis=0)
    if len(different) >= SHARED:
        pivots = _apart(_unit(different - mean), SPACING, most)
        nearest = nearest_needed(sample[-TRIED:], pivots, mean, least)
        if nearest and len(pivots) >= SHARED:
            return pivots, mean, nearest
    return np.repeat(different[:1], SHARED, axis=0), mean, SHARED


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def with_nearest_pivots(vectors: DataFrame, pivots: np.ndarray, mean: np.ndarray, nearest: int) -> DataFrame:
    """Add ``near``: numbers of the nearest pivots, ascending."""
    shared = vectors.sparkSession.sparkContext.broadcast((pivots, mean))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                numbers = nearest_pivots(_matrix(batch["vector"]), *shared.value, nearest)
                near = pa.array(numbers.tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], near], ["id", "vector", "near"])
    return vectors.mapInArrow(read, "id long, vector array<double>, near array<int>")


def _smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """Per row of a symmetric link matrix, the first row of its component."""
    labels = np.arange(len(linked))
    while True:
        least = np.where(linked, labels[None, :], len(linked)).min(axis=1, initial=len(linked))
        new = np.minimum(labels, least)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _check_block_pair(key: list[int], side: np.ndarray, ids: np.ndarray, rows: np.ndarray, near: np.ndarray,
                      least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids with links, the links counted here, and an id each is connected with.

    ``side`` is 0 and 1 for the two blocks, 2 for the rows of a block paired with
    itself.  A pair that meets in several lists counts in the first of them.
    """
    rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = rows @ rows.T >= least
    linked &= (side[:, None] != side[None, :]) | (side == 2)[:, None]
    np.fill_diagonal(linked, False)
    a, b = np.nonzero(linked)
    common = _shared(near[a], near[b])
    first = np.cumsum(common, axis=1) <= len(key)
    counted = (np.where(common & first, near[a], -1).max(axis=1, initial=-1) == key[-1])
    for k in key[:-1]:
        counted &= ((near[a] == k) & common & first).any(axis=1)
    counts = np.bincount(a[counted], minlength=len(ids))
    some = linked.any(axis=1)
    return ids[some], counts[some], ids[_smallest_reachable(linked)][some]


def _check_lists(entries: DataFrame, least: float) -> DataFrame:
    """Links found in all block pairs; ``entries`` come sorted by list and pair."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            unit = batch["unit"].to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(unit)) + 1).tolist(), len(batch)]
            for a, b in zip(starts, starts[1:]):
                if held and held[0]["unit"][0].as_py() != unit[a]:
                    yield from check(held)
                    held = []
                held.append(batch.slice(a, b - a))
        if held:
            yield from check(held)

    def check(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        near = np.array(table["near"].to_pylist())
        keys = np.array(table["key"].to_pylist())
        pairs = table["pair"].to_numpy()
        for which in {(*k, p) for k, p in zip(keys.tolist(), pairs.tolist())}:  # one, unless hashes collide
            at = (keys == which[:-1]).all(axis=1) & (pairs == which[-1])
            rows = _matrix(table["vector"].combine_chunks().filter(pa.array(at)))
            found = _check_block_pair(list(which[:-1]), table["side"].to_numpy()[at], table["id"].to_numpy()[at],
                                      rows, near[at], least)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["id", "links", "other"])
    return entries.mapInArrow(read, "id long, links long, other long")


def links(vectors: DataFrame, least: float) -> DataFrame:
    """``id``, ``links`` and ``other`` for usable vectors of one length: link
    counts to be summed per id, and links that connect all that belong together."""
    rows = vectors.count()
    if not rows:
        return vectors.sparkSession.createDataFrame([], "id long, links long, other long")
    pivots, mean, nearest = choose_pivots(vectors, rows, least)
    described = staged(with_nearest_pivots(vectors, pivots, mean, nearest))
    sets = list(combinations(range(1, min(nearest, len(pivots)) + 1), SHARED))
    keys = F.filter(F.array(*(F.array(*(F.try_element_at("near", F.lit(i)) for i in s)) for s in sets)),
                    lambda k: F.forall(k, lambda x: x.isNotNull()))
    listed = described.select("id", F.explode(keys).alias("key"))
    blocks = listed.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n"))
    blocks = staged(blocks.where("n > 1").drop("n"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    entries = described.select("id", "vector", "near", F.explode(keys).alias("key")).join(blocks, "key").select(
        "id", "vector", "near", "key", "blocks", block.alias("block"), other.alias("with")).select(
        "id", "vector", "near", "key", (F.least("block", "with").cast("long") * F.col("blocks") + F.greatest("block", "with")).alias("pair"),
        F.when(F.col("block") == F.col("with"), 2).when(F.col("block") < F.col("with"), 0).otherwise(1).alias("side"))
    entries = entries.withColumn("unit", F.xxhash64("key", "pair"))
    return _check_lists(entries.repartition("unit").sortWithinPartitions("unit"), least)


def near_duplicates(table: DataFrame, least: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``least``.

    Returns ``key``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest key reachable) and ``kept`` (whether that is its own), one row per
    input row.  Null and zero vectors, and vectors with null or non-finite
    components, have no links; nor do vectors of another length than most.
    """
    rows = table.select(F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    usable = staged(rows.where(_usable(F.col("vector"))))
    common = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    found = staged(links(usable.where(F.size("vector") == (common["n"] if common else 0)), least))
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    component = F.coalesce("component", "id")
    return rows.select("id").join(counts, "id", "left").join(groups, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))
