"""Alignment of two tokenizers over the same texts.

The ends of all tokens cut a text into stretches.  Each tokenization is a sparse
matrix of tokens by stretches.  The product of one with the other's transpose links
the tokens that share bytes.  Places where
tokens of both end cut a text into groups; the products of the token-by-group
matrices link all tokens of a group.  Those links would grow with the square of a
group's size, so they are counted, and kept as the groups themselves.

How often two ids are linked in all texts tells which id stands for which.  Counts
are added up by pair of ids in Spark.  Texts are then judged by the counts of their
own chunk: a stretch of texts with a bounded number of links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vendra.llm.staging import staged
from vendra.llm.tokens import encoder

CHUNK_LINKS = 1 << 20
SPACE = "▁"
ALIGNED = ("key long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups string, "
           "chunk long, pairs array<long>, times array<int>")


@dataclass(frozen=True)
class Rows:
    """A sparse matrix of ones by rows: row i has the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, width: int) -> Rows:
        """The matrix with its ``width`` columns as rows."""
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        if (self.columns[1:] < self.columns[:-1]).any():
            rows = rows[np.argsort(self.columns, kind="stable")]
        return Rows(np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=width)))), rows)

    def times(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, columns and values of the entries of ``self @ other`` other than zero.

        Row i of the product adds up the rows of ``other`` that row i of ``self``
        names; entries that meet in one place are merged into one."""
        sizes = np.diff(other.starts)[self.columns]
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        inside = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        columns = other.columns[np.repeat(other.starts[:-1][self.columns], sizes) + inside]
        place = rows * (int(other.columns.max(initial=0)) + 1) + columns
        if (place[1:] < place[:-1]).any():
            order = np.argsort(place, kind="stable")
            rows, columns, place = rows[order], columns[order], place[order]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        return rows[first], columns[first], np.diff(first, append=len(place))


class Strings:
    """Byte strings kept in one array, so that many of them are joined at once."""

    def __init__(self, strings: list[bytes]):
        self.sizes = np.array(list(map(len, strings)), np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(strings), np.uint8)

    def joined(self, chosen: np.ndarray) -> bytes:
        """The strings at the places ``chosen``, one after the other."""
        sizes = self.sizes[chosen]
        at = np.repeat(self.starts[chosen] - np.cumsum(sizes) + sizes, sizes)
        return self.letters[at + np.arange(len(at))].tobytes()


def by_stretch(ends: np.ndarray, stretch_ends: np.ndarray) -> Rows:
    """Tokens by stretches, for tokens that end at ``ends`` and follow each other."""
    return Rows(np.concatenate(([0], np.searchsorted(stretch_ends, ends, side="right"))), np.arange(len(stretch_ends)))


def by_group(ends: np.ndarray, group_ends: np.ndarray) -> Rows:
    """Tokens by groups."""
    return Rows(np.arange(len(ends) + 1), np.searchsorted(group_ends, ends))


@lru_cache(maxsize=1)
def _byte_signs() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: printable
    characters of Latin-1 stand for themselves, other bytes for signs from 256 on."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteLevel:
    """Token ids of a byte-level tokenizer file, and the bytes of each."""

    def __init__(self, path: str):
        signs, tokenizer = _byte_signs(), Tokenizer.from_file(path)
        added = tokenizer.get_added_tokens_decoder()
        vocabulary = tokenizer.get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = token.encode() if i in added else bytes(signs[c] for c in token)
        self.ids = encoder(path).encode

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(self.ids(text), np.uint32) for text in texts]


class Pieces:
    """Token ids of a piece tokenizer's file, and the bytes of each."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(SPACE, " ").encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode(texts, num_threads=1)]


class GroupText:
    """Writes ``a1,a2|b1;a3|b2,b3``: the ids of both tokenizers, group by group."""

    def __init__(self, a_size: int, b_size: int):
        self.a_size = a_size
        self.signs = Strings([f"{i}{end}".encode() for size, last in ((a_size, "|"), (b_size, ";"))
                              for i in range(size) for end in (",", last)])

    def write(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> str:
        """``a_group`` and ``b_group`` hold each token's group; every group has both."""
        signs = np.empty(len(a) + len(b), np.int64)
        signs[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = 2 * a.astype(np.int64) + (np.diff(a_group, append=-1) != 0)
        signs[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = (
            2 * (self.a_size + b.astype(np.int64)) + (np.diff(b_group, append=-1) != 0))
        return self.signs.joined(signs)[:-1].decode()


@lru_cache(maxsize=2)
def _both(byte_level: str, pieces: str) -> tuple[ByteLevel, Pieces, Strings, Strings, GroupText]:
    a, b = ByteLevel(byte_level), Pieces(pieces)
    return a, b, Strings(a.bytes), Strings(b.bytes), GroupText(len(a.bytes), len(b.bytes))


def align(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every text by both tokenizers, and how they are linked.

    Texts get a space in front.  Per row: ``key``; ``n_a`` and ``n_b`` tokens;
    ``n_groups``; ``n_links`` between tokens that share bytes; ``n_group_links``
    between tokens of one group; ``groups``, the ids as in ``a1,a2|b1;a3|b2,b3``; and
    for ``with_counts`` the ``chunk``, the linked ``pairs`` of ids (a times 2^32 plus
    b), and how many ``times`` each is linked.  Null and empty texts, and those that
    a tokenizer changes, have no tokens.  Rows with equal keys are kept apart.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, a_bytes, b_bytes, groups_of = _both(byte_level, pieces)
        chunk, held = TaskContext.get().partitionId() << 33, 0

        def row(a: np.ndarray, b: np.ndarray, raw: bytes) -> tuple:
            if a_bytes.joined(a) != raw or b_bytes.joined(b) != raw:
                return nothing
            a_ends, b_ends = np.cumsum(a_bytes.sizes[a]), np.cumsum(b_bytes.sizes[b])
            ends_of = np.zeros((2, len(raw) + 1), bool)
            ends_of[0, a_ends] = ends_of[1, b_ends] = True
            stretches, ends = np.flatnonzero(ends_of.any(0)), np.flatnonzero(ends_of.all(0))
            at_a, at_b, _ = by_stretch(a_ends, stretches).times(by_stretch(b_ends, stretches).transposed(len(stretches)))
            pairs, times = np.unique(a[at_a].astype(np.int64) << 32 | b[at_b], return_counts=True)
            a_groups, b_groups = by_group(a_ends, ends), by_group(b_ends, ends).transposed(len(ends))
            in_groups = int(np.diff(b_groups.starts)[a_groups.columns].sum())
            groups = groups_of.write(a, b, a_groups.columns, np.repeat(np.arange(len(ends)), np.diff(b_groups.starts)))
            return len(a), len(b), len(ends), len(at_a), in_groups, groups, pairs, times

        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                texts = [f" {t}" if t else "" for t in part["text"].to_pylist()]
                rows, chunks = [], []
                for x, a, b in zip(texts, first.encode(texts), second.encode([t[1:] for t in texts])):
                    rows.append(row(a, b, x.encode()) if x else nothing)
                    if held > CHUNK_LINKS:
                        chunk, held = chunk + 1, 0
                    held += rows[-1][3]
                    chunks.append(chunk)
                *numbers, groups, pairs, times = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    part["key"], *(pa.array(n, pa.int64()) for n in numbers), pa.array(groups), pa.array(chunks, pa.int64()),
                    pa.array(pairs, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32()))], names)

    nothing = 0, 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int32)
    names = [c.split()[0] for c in ALIGNED.split(", ")]
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(link, ALIGNED).withColumnRenamed("key", key)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per ``chunk``, the pairs of ids linked in it, how often each is linked in all
    texts, and whether it is the ``best`` of its second id: linked most often, ties
    included."""
    links = aligned.select("chunk", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    by_chunk = staged(links.groupBy("chunk", F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("count")))
    counts = by_chunk.groupBy("pair").agg(F.sum("count").alias("count"))
    one_id = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))  # no more rows than the first vocabulary has ids
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(one_id))
    return by_chunk.select("chunk", "pair").join(counts, "pair")


def with_counts(aligned: DataFrame) -> DataFrame:
    """``aligned``, a stored table, with ``count_sum``, the counts of all links of a
    text added up, and ``n_best``, its links whose pair is the best of its second id."""
    def judge(key: tuple, rows: pa.Table, counted: pa.Table) -> pa.Table:
        counted = counted.sort_by("pair")
        known, counts = counted["pair"].to_numpy(), counted["count"].to_numpy()
        best = counted["best"].to_numpy()
        sums, bests = [], []
        for pairs, times in zip(rows["pairs"], rows["times"]):
            at, times = np.searchsorted(known, pairs.values.to_numpy()), times.values.to_numpy().astype(np.int64)
            sums.append(int((counts[at] * times).sum()))
            bests.append(int(times[best[at]].sum()))
        return rows.drop_columns(["pairs", "times"]).append_column("n_best", pa.array(bests, pa.int64())).append_column(
            "count_sum", pa.array(sums, pa.int64()))

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name not in ("pairs", "times")]
    return aligned.groupBy("chunk").cogroup(pair_counts(aligned).groupBy("chunk")).applyInArrow(
        judge, ", ".join([*columns, "n_best long", "count_sum long"]))
