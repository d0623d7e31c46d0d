"""Token-id files: all ids of a table in key order, in word-aligned blocks.

A file set is a folder of Parquet files.  Each row is a block of whole
documents: their keys and id counts, where the block starts within its part,
and the ids as Simple-8b words.  Parts follow each other in key order, and so
do the blocks of a part.  Spark writes and reads the files, so a lost task
leaves no half-written part and any shared store will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendra.llm import simple8b
from vendra.llm.staging import staged
from vendra.llm.tokens import encoder

BLOCK_IDS = 1 << 17
BLOCKS = "part int, start long, keys array<long>, counts array<long>, words binary, escaped array<long>"


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
              text: str = "text") -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending key order.

    Null texts are empty.  ``key`` holds integers; rows with equal keys follow
    each other in any order.  An empty table writes no blocks.
    """
    end = np.array([end_id], np.uint32).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        keys, ids, size = [], [], 0
        encode = encoder(tokenizer).encode

        def block() -> pa.RecordBatch:
            words, escaped = simple8b.encode(np.frombuffer(b"".join(ids), np.uint32))
            row = {"part": part, "start": start, "keys": keys, "counts": [len(x) // 4 for x in ids],
                   "words": words.astype("<u8").tobytes(), "escaped": escaped.tolist()}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for k, t in zip(batch["key"], batch["text"]):
                keys.append(k.as_py())
                ids.append(encode(t.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    keys, ids, start, size = [], [], start + size, 0
        if keys:
            yield block()

    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("keys", pa.list_(pa.int64())),
                        ("counts", pa.list_(pa.int64())), ("words", pa.binary()), ("escaped", pa.list_(pa.int64()))])
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(write, BLOCKS).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read a file set back: per document ``key``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = simple8b.decode(np.frombuffer(row["words"], "<u8"), np.array(row["escaped"], np.int64))
                counts = np.array(row["counts"], np.int64)
                ends = np.cumsum(counts)
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], pa.int64()), pa.array(row["before"] + row["start"] + ends - counts),
                     pa.array(counts), pa.array([raw[4 * (b - n):4 * b] for n, b in zip(counts, ends)], pa.binary())],
                    ["key", "start", "n_tokens", "ids"])
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return blocks.join(starts, "part").mapInArrow(read, "key long, start long, n_tokens long, ids binary")
