"""Removing long stretches of text that occur more than once in a table.

Every stretch of ``length`` bytes that also starts anywhere else is removed.
Content-defined anchors bring equal stretches together: texts fall into runs of
windows, one for each anchor, and equal windows are in runs of equal anchors.
Runs that occur twice as a whole are repeated throughout, whatever their number.
Where runs agree in their anchor but not as a whole, one copy of each different
run goes to the shard of its anchor.  There, external induced sorting of all
suffixes finds the windows that occur again.  A passage that very many documents
hold in different surroundings would fill one shard; the windows around its
anchors are counted by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendra.llm.anchors import window_runs
from vendra.llm.induced import repeated_starts
from vendra.llm.staging import staged

SHARD_BYTES = 1 << 21
ROWS = 1 << 18
MOST_RUNS = 1 << 14  # about 5 MB of text
SEPARATOR = b"\xff"  # never part of UTF-8
RUN = "key long, text_hash long, first long, last long, anchor long, content long"


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows are named by key and text, so that repeated keys stay apart."""
    return docs.withColumn("_key", F.col(f"`{key}`").cast("long")).withColumn(
        "_text", F.coalesce(F.col(f"`{text}`"), F.lit(""))).withColumn("_hash", F.xxhash64("_text"))


def _runs(texts: DataFrame, length: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RUN.split(", ")]
        for batch in batches:
            found, size = [], 0
            for key, text_hash, text in zip(batch["_key"], batch["_hash"], batch["_text"]):
                first, last, anchor, content = window_runs(text.as_py().encode(), length)
                if len(first):
                    same = np.ones(len(first), np.int64)
                    row = None if key.as_py() is None else key.as_py()
                    found.append([pa.array([row] * len(first), pa.int64()), pa.array(same * text_hash.as_py()),
                                  *map(pa.array, (first.astype(np.int64), last.astype(np.int64), anchor, content))])
                    size += len(first)
                if size > ROWS:
                    yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*found)], names)
                    found, size = [], 0
            if found:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*found)], names)
    return texts.select("_key", "_hash", "_text").mapInArrow(read, RUN)


def _cut_out(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Add the bytes that each run's windows cover.  The runs of a repeated row
    come once per row, which is harmless: its windows do occur again."""
    lists = runs.groupBy("key", "text_hash").agg(F.collect_list(F.struct("first", "last", "anchor", "heavy")).alias("runs"))
    joined = texts.select("_key", "_hash", F.col("_text").cast("binary").alias("bytes")).join(
        lists, F.col("_key").eqNullSafe(F.col("key")) & (F.col("_hash") == F.col("text_hash")))
    part = F.col("run")
    return joined.select("key", "text_hash", "bytes", F.explode("runs").alias("run")).select(
        "key", "text_hash", part["first"].alias("first"), part["anchor"].alias("anchor"), part["heavy"].alias("heavy"),
        F.substring("bytes", (part["first"] + 1).cast("int"), (part["last"] - part["first"] + length).cast("int")).alias("bytes"))


def _count_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated windows of anchors with too many different runs for one task: a
    row per window, counted by hash before any shuffle."""
    windows = pieces.select("key", "text_hash", "first", "anchor", "bytes", F.explode(
        F.sequence(F.lit(0), F.octet_length("bytes") - length)).alias("at")).select(
        "key", "text_hash", (F.col("first") + F.col("at")).alias("low"), "anchor",
        F.xxhash64(F.substring(F.col("bytes"), F.col("at") + 1, F.lit(length))).alias("window"))
    windows = staged(windows)
    again = windows.groupBy("anchor", "window").count().where("count > 1").drop("count")
    return windows.join(again, ["anchor", "window"], "left_semi").select(
        "key", "text_hash", "low", (F.col("low") + length).alias("high"))


def _sort_shards(pieces: DataFrame, length: int) -> DataFrame:
    """Stretches of repeated windows.  Whole anchors are sorted together, as many
    at a time as fill a shard's text; a larger one has a shard of its own."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, anchor = [], 0, None
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "key", "text_hash", "first", "bytes"))):
                if size >= SHARD_BYTES and row[0] != anchor:
                    yield find(held)
                    held, size = [], 0
                anchor = row[0]
                held.append(row[1:])
                size += len(row[-1]) + 1
        if held:
            yield find(held)

    def find(held: list[tuple]) -> pa.RecordBatch:
        text = np.frombuffer(SEPARATOR.join(h[-1] for h in held), np.uint8)
        sizes = np.array([len(h[-1]) for h in held], np.int64)
        starts = np.cumsum(sizes + 1) - sizes - 1
        found = repeated_starts(text, length)
        place = np.flatnonzero(found)
        owner = np.searchsorted(starts, place, side="right") - 1
        inside = place + length <= starts[owner] + sizes[owner]
        place, owner = place[inside], owner[inside]
        new = np.ones(len(place), bool)
        new[1:] = (np.diff(place) != 1) | (np.diff(owner) != 0)
        low = np.flatnonzero(new)
        high = np.append(low[1:], len(place)) - 1 if len(low) else low
        rows = owner[low]
        first = np.array([h[2] for h in held], np.int64)[rows] + place[low] - starts[rows]
        return pa.RecordBatch.from_arrays(
            [pa.array([held[r][0] for r in rows], pa.int64()), pa.array([held[r][1] for r in rows], pa.int64()),
             pa.array(first), pa.array(first + place[high] - place[low] + length)], ["key", "text_hash", "low", "high"])
    return pieces.mapInArrow(read, "key long, text_hash long, low long, high long")


def repeated_spans(texts: DataFrame, length: int, most_runs: int = MOST_RUNS) -> DataFrame:
    """Byte ranges (``low`` to before ``high``) of repeated stretches, which may overlap.

    An anchor with more than ``most_runs`` different runs is not sorted in one
    task; its windows are counted one by one, with the same result.
    """
    runs = staged(_runs(texts, length))
    # Stored first, so that the join is free to split a very common anchor.
    common = staged(runs.groupBy("anchor").count().where("count > 1").select("anchor"))
    shared = staged(runs.join(common, "anchor", "left_semi"))
    alike = staged(shared.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_hash", "key", "first", "last")).alias("one")))
    whole = shared.join(alike.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi").select(
        "key", "text_hash", F.col("first").alias("low"), (F.col("last") + length).alias("high"))
    # Where all runs of an anchor occur twice as a whole, nothing is left to find.
    unsettled = staged(alike.groupBy("anchor").agg(F.count("*").alias("runs"), F.min("copies").alias("least")).where(
        "runs > 1 AND least = 1").select("anchor", (F.col("runs") > most_runs).alias("heavy")))
    pieces = staged(_cut_out(texts, alike.join(unsettled, "anchor").select("one.*", "anchor", "heavy"), length))
    light = pieces.where("NOT heavy").drop("heavy")
    sorted_parts = _sort_shards(light.repartition("anchor").sortWithinPartitions("anchor"), length)
    return whole.unionAll(sorted_parts).unionAll(_count_windows(pieces.where("heavy"), length))


def without_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text",
                    most_runs: int = MOST_RUNS, whole_characters: bool = False) -> DataFrame:
    """Documents without the bytes covered by a repeated stretch of ``length`` bytes.

    Returns the columns of ``docs`` with ``text`` replaced by ``kept`` (binary: a
    cut may fall inside a character), and ``n_bytes``, ``n_removed`` and ``spans``
    (the removed byte ranges, joined where they touch).  Repeats count within a
    document and between documents, never across their border, and are judged on
    the texts as given.  Null texts are empty.  Rows that are equal in key and
    text are copies of each other like any others.  ``most_runs`` bounds what one
    task sorts for an anchor and does not change the result.  With
    ``whole_characters``, what a cut leaves of a character goes too, and counts in
    ``n_removed``.
    """
    texts = _keyed(docs, key, text)
    spans = repeated_spans(texts, length, most_runs).groupBy("key", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("low", "high"))).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, joined = [], [], []
            for whole, found in zip(batch["_bytes"], batch["found"]):
                whole, spans, parts, at = whole.as_py(), [], [], 0
                for span in found.as_py() or ():
                    if spans and span["low"] <= spans[-1]["high"]:
                        spans[-1]["high"] = max(spans[-1]["high"], span["high"])
                    else:
                        spans.append(span)
                for span in spans:
                    parts.append(whole[at:span["low"]])
                    at = span["high"]
                parts.append(whole[at:])
                if whole_characters and spans:
                    parts = [part.decode(errors="ignore").encode() for part in parts]
                kept.append(b"".join(parts))
                removed.append(len(whole) - len(kept[-1]))
                joined.append(spans)
            yield pa.RecordBatch.from_arrays(
                [batch["_row"], pa.array(kept, pa.binary()), pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(joined, batch["found"].type)],
                ["_row", "kept", "n_bytes", "n_removed", "spans"])

    others = [c for c in docs.columns if c not in (text, "kept", "n_bytes", "n_removed", "spans")]
    rows = texts.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("_row"), "_key", "_hash",
                        F.col("_text").cast("binary").alias("_bytes"))
    joined = rows.join(spans, F.col("_key").eqNullSafe(F.col("key")) & (F.col("_hash") == F.col("text_hash")), "left").select(
        "_row", "_bytes", "found")
    schema = joined.select("_row", F.col("_bytes").alias("kept"), F.lit(0).cast("long").alias("n_bytes"),
                           F.lit(0).cast("long").alias("n_removed"), F.col("found").alias("spans")).schema
    return joined.mapInArrow(cut, schema).select("_row.*", "kept", "n_bytes", "n_removed", "spans")
