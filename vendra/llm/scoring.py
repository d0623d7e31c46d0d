"""Language-model scores of documents, from n-gram counts over all of them.

Stupid backoff gives a word the share of its n-gram among those with the same
beginning, or else 0.4 times its score with a beginning one word shorter.  Each
word is scored by the rest of the table: its own occurrence is taken off all
counts, so a text without likeness elsewhere scores low although its words were
counted.

Documents are put together in chunks.  A chunk asks once for each different
n-gram in it, and the answers come back in the order of the questions, so its
words are scored where they stand.  However frequent an n-gram is, few rows ask
for it.  Questions are answered one slice of the n-grams after the other, and
answers joined to one slice of the chunks after the other, which needs the disk
of one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendra.llm.staging import staged
from vendra.llm.words import words

BACKOFF = math.log(0.4)
UNSEEN = 0.5  # occurrences that a word seen nowhere else counts for
FREQUENT = 1 << 19  # words of a chunk: a frequent n-gram is asked for once in so many
SLICES = 4  # of all n-grams and of all chunks, handled one after the other; a power of two
GROUP = 1 << 21  # n-grams that are counted together, about
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _lists(values: np.ndarray | pa.Array, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), values)


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy()


def _chunks(docs: DataFrame, size: int) -> DataFrame:
    """Rows of ``key`` and ``words`` (hashes) put together until they have about
    ``size`` words: ``chunk``, ``keys``, ``lengths``, the different words as
    ``vocabulary``, and ``words`` as places in it."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            lengths = pc.list_value_length(batch["words"]).to_numpy()
            starts = np.cumsum(lengths, dtype=np.int64) - lengths
            first = np.unique(starts // size, return_index=True)[1].tolist()
            for a, b in zip(first, [*first[1:], len(batch)]):
                found = batch["words"].slice(a, b - a).flatten().dictionary_encode()
                columns = [batch["key"].slice(a, b - a), pa.array(lengths[a:b], pa.int32()), found.dictionary, found.indices]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk]), *(_lists(c, [len(c)]) for c in columns)],
                    ["chunk", "keys", "lengths", "vocabulary", "words"])
                chunk += 1
    places = F.array(F.lit(0))
    return docs.mapInArrow(join, docs.select(
        F.lit(0).cast("long").alias("chunk"), F.array("key").alias("keys"), places.alias("lengths"),
        F.col("words").alias("vocabulary"), places.alias("words")).schema)


def _places(lengths: np.ndarray) -> np.ndarray:
    """Place of every word in its document."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _grams(hashes: np.ndarray, places: np.ndarray, order: int) -> np.ndarray:
    """Hashes of all n-grams of 1 to ``order`` words, by n and then by last word."""
    grams = [hashes.view(np.uint64)]
    for _ in range(1, order):
        longer = grams[0].copy()
        longer[1:] += grams[-1][:-1] * MULTIPLIER
        grams.append(longer)
    return np.concatenate([g[places >= n] for n, g in enumerate(grams)])


def _counts(chunks: DataFrame, order: int, part: int, bits: int) -> DataFrame:
    """For every chunk and range of hashes in slice ``part``: how often its different
    n-grams there occur in all chunks, as ``totals`` in the order of their hashes.
    A range is the first ``bits`` bits of a hash."""
    shift, ranges = np.uint64(64 - bits), (1 << bits) // SLICES
    low = part * ranges

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                lengths, vocabulary, found = (batch[c][i].values.to_numpy() for c in ("lengths", "vocabulary", "words"))
                grams = _grams(vocabulary[found], _places(lengths), order)
                span = grams >> shift
                grams, counts = np.unique(grams[(span >= low) & (span < low + ranges)], return_counts=True)
                ends = np.searchsorted(grams >> shift, np.arange(low, low + ranges, dtype=np.uint64), "right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(ranges, batch["chunk"][i].as_py())), pa.array(np.arange(low, low + ranges)),
                     _lists(grams.view(np.int64), ends), _lists(counts.astype(np.int32), ends)],
                    ["chunk", "range", "grams", "counts"])

    def answer(asked: pa.Table) -> pa.Table:
        place = np.unique(_flat(asked["grams"]), return_inverse=True)[1]
        totals = np.bincount(place, _flat(asked["counts"])).astype(np.int64)
        ends = np.cumsum(pc.list_value_length(asked["grams"]).to_numpy())
        return pa.table({"chunk": asked["chunk"], "range": asked["range"], "totals": _lists(totals[place], ends)})
    asked = chunks.select("chunk", "lengths", "vocabulary", "words").mapInArrow(
        ask, "chunk long, range long, grams array<long>, counts array<int>")
    return asked.groupBy("range").applyInArrow(answer, "chunk long, range long, totals array<long>")


def _scored(chunks: DataFrame, counts: DataFrame, order: int, total: int) -> DataFrame:
    """``key``, ``n`` (words) and ``score`` of every document."""
    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        lengths, vocabulary, found = (_flat(chunk[c]) for c in ("lengths", "vocabulary", "words"))
        places = _places(lengths)
        asked = np.unique(_grams(vocabulary[found], places, order), return_inverse=True)[1]
        others = _flat(answers.sort_by("range")["totals"])[asked] - 1
        scores = shorter = None
        for n in range(order):
            here = places >= n
            own, others = np.split(others, [np.count_nonzero(here)])
            seen = np.zeros(len(places), np.int64)
            seen[here] = own
            if n == 0:
                scores = np.log(np.maximum(seen, UNSEEN) / (total - 1))
            else:
                scores[here] += BACKOFF
                again = np.flatnonzero(seen)
                scores[again] = np.log(seen[again] / shorter[again - 1])
            shorter = seen
        document = np.repeat(np.arange(len(lengths)), lengths)
        return pa.table({"key": pc.list_flatten(chunk["keys"]), "n": lengths.astype(np.int64),
                         "score": np.bincount(document, scores, len(lengths))})
    shape = chunks.select(F.explode("keys").alias("key"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("score")).schema
    return chunks.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(score, shape)


def scores(docs: DataFrame, order: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``log_score`` (sum of the words' natural logarithms)
    and ``mean_log_score`` of every row.

    Null and blank texts have no words, and so a count and sum of 0 and a null
    mean.  Rows with equal keys are scored as one document.  An empty table gives
    no rows.
    """
    hashed = F.transform(words(F.lower(F.col(f"`{text}`"))), lambda w: F.xxhash64(w))
    chunks = staged(_chunks(docs.select(F.col(f"`{key}`").alias("key"), hashed.alias("words")), FREQUENT))
    total = max(chunks.agg(F.sum(F.size("words").cast("long"))).first()[0] or 0, 2)
    bits = max(total * order // GROUP, SLICES).bit_length()
    counts = reduce(DataFrame.unionByName, (staged(_counts(chunks, order, i, bits)) for i in range(SLICES)))
    part = F.pmod(F.xxhash64("chunk"), F.lit(SLICES))
    scored = reduce(DataFrame.unionByName, (
        staged(_scored(chunks.where(part == i), counts.where(part == i), order, total)) for i in range(SLICES)))
    summed = scored.groupBy("key").agg(F.sum("n").alias("n_words"), F.sum("score").alias("log_score"))
    ids = scored.select(F.col("key").alias("id"))
    return ids.join(summed, ids["id"].eqNullSafe(summed["key"])).select(
        F.col("id").alias(key), "n_words", "log_score",
        F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score"))
