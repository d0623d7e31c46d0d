"""Packing documents into training sequences of a fixed length, in order.

The documents of a part form one stream of token ids, which is cut into
windows of at most ``length`` ids.  Cuts cost the padding of the window they
end, plus a penalty where they fall inside a document: little at the end of a
sentence, more elsewhere.  The cheapest cuts follow from dynamic programming;
its transitions look back over one window's length, whose minimum a monotone
queue holds.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vendra.llm.tokens import MOST_PIECES, encoder

SENTENCE_CUT = 1.0
WORD_CUT = 4.0
LONGEST_GAP = 32
STREAM_IDS = 1 << 19
PIECES = ("key long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long, padded_length long")


def best_cuts(points: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Cuts of least cost from 0 to the last of ``points``, itself included.

    ``points`` ascend, each less than ``length`` beyond the one before.  The cost
    is the sum over windows of their padding and their cut's penalty.  With
    ``c(i)`` the cost up to point i, that of a window from i to j is
    ``c(i) + i + length - j``, so only the least ``c(i) + i`` in reach matters.
    """
    at, queue, best, back = points.tolist(), deque([(0.0, 0, -1)]), 0.0, []
    for j, (point, penalty) in enumerate(zip(at, penalties.tolist())):
        while queue[0][1] < point - length:
            queue.popleft()
        least, _, source = queue[0]
        back.append(source)
        best = least + length - point + penalty + point
        while queue and queue[-1][0] >= best:
            queue.pop()
        queue.append((best, point, j))
    cuts, j = [], len(at) - 1
    while j >= 0:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def cut_points(doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window may end, and their penalties.  Stretches without a
    document's or sentence's end get a place every ``LONGEST_GAP`` ids."""
    ends = np.union1d(doc_ends, sentence_ends)
    gaps = np.diff(ends, prepend=0)
    inner = [np.arange(e - g + LONGEST_GAP, e, LONGEST_GAP) for e, g in zip(ends[gaps > LONGEST_GAP], gaps[gaps > LONGEST_GAP])]
    points = np.union1d(ends, np.concatenate(inner)) if inner else ends
    cost = np.full(len(points), WORD_CUT)
    cost[np.searchsorted(points, sentence_ends)] = SENTENCE_CUT
    cost[np.searchsorted(points, doc_ends)] = 0.0
    return points, cost


def powers(size: int) -> list[int]:
    """``size`` as falling powers of two."""
    return [1 << b for b in range(size.bit_length() - 1, -1, -1) if size >> b & 1]


@lru_cache(maxsize=4)
def sentence_end_table(tokenizer: str) -> np.ndarray:
    """Per id, whether its text ends with a full stop, question or exclamation mark or a new line."""
    vocabulary = Tokenizer.from_file(tokenizer).get_vocab()
    table = np.zeros(max(vocabulary.values()) + 2, bool)
    for token, i in vocabulary.items():
        table[i] = token.removesuffix("</w>").endswith((".", "!", "?", "Ċ"))  # the byte-level sign for \n
    return table


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, key: str = "doc_id",
         text: str = "text", order: Column | None = None, most_pieces: int = MOST_PIECES) -> DataFrame:
    """Cut all documents into pieces and put these into sequences, in key order or another.

    Every id of every text, and the ``end_id`` after it, lies in exactly one
    piece.  Returns ``key``, ``start`` (ids of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``padded_length``.  Sequences
    are padded to ``length``, except that the ids left at the end of a part go
    into a few sequences whose lengths are powers of two and need no padding.
    Null texts are empty, and an empty table gives no pieces.  Rows with equal keys are
    packed one after the other, unless ``order`` sets them apart.  ``most_pieces`` bounds
    what a worker remembers of the tokenizer's results.
    """
    end = np.array([end_id], np.uint32).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        encode, is_end = encoder(tokenizer, most_pieces).encode, sentence_end_table(tokenizer)
        keys, ids, sizes, done, size = [], [], [], [], 0  # done: ids of each held document already packed

        def cut(last: bool) -> pa.RecordBatch | None:
            """Pack what is held; keep the last window's ids unless the part ends here."""
            nonlocal sequence, keys, ids, sizes, done, size
            raw = b"".join(ids)
            held = np.array([len(x) // 4 for x in ids], np.int64)
            doc_ends = np.cumsum(held)
            points, penalties = cut_points(doc_ends, np.flatnonzero(is_end[np.frombuffer(raw, np.uint32)]) + 1)
            cuts = best_cuts(points, penalties, length)
            padded = [length] * len(cuts)
            if last:
                start = cuts[-2] if len(cuts) > 1 else 0
                padded[-1:] = powers(cuts[-1] - start)
                cuts[-1:] = (start + np.cumsum(padded[len(cuts) - 1:])).tolist()
            else:
                cuts, padded = cuts[:-1], padded[:-1]
            cuts = np.array(cuts, np.int64)
            to = np.union1d(cuts, doc_ends[doc_ends <= cuts[-1]])
            at = np.concatenate(([0], to[:-1]))
            doc = np.searchsorted(doc_ends, at, side="right")
            window = np.searchsorted(cuts, at, side="right")
            columns = [
                pa.array([keys[d] for d in doc], pa.int64()),
                pa.array(np.array(done, np.int64)[doc] + at - (doc_ends - held)[doc]),
                pa.array(to - at), pa.array([raw[4 * a:4 * b] for a, b in zip(at, to)], pa.binary()),
                pa.array(np.array(sizes, np.int64)[doc]), pa.array(sequence + window),
                pa.array(at - np.concatenate(([0], cuts))[window]), pa.array(np.array(padded, np.int64)[window])]
            sequence += len(cuts)
            first = int(np.searchsorted(doc_ends, cuts[-1], side="right"))
            if first < len(ids):
                packed = int(cuts[-1] - (doc_ends - held)[first])
                ids[first] = ids[first][4 * packed:]
                done[first] += packed
            keys, ids, sizes, done = keys[first:], ids[first:], sizes[first:], done[first:]
            size = sum(len(x) for x in ids) // 4
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for k, t in zip(batch["key"], batch["text"]):
                keys.append(k.as_py())
                ids.append(encode(t.as_py()) + end)
                sizes.append(len(ids[-1]) // 4)
                done.append(0)
                size += sizes[-1]
                if size >= STREAM_IDS:
                    yield cut(last=False)
        if keys:
            yield cut(last=True)

    names = [c.split()[0] for c in PIECES.split(", ")]
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"),
                       (F.col(f"`{key}`").cast("long") if order is None else order).alias("order"))
    pieces = rows.repartitionByRange("order").sortWithinPartitions("order").drop("order").mapInArrow(write, PIECES)
    return pieces.withColumnRenamed("key", key)
