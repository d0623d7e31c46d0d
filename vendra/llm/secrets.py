"""Secrets in texts: by their known forms, and by how new a string is to its surroundings.

Passwords in assignments, access keys and long hexadecimal strings have forms that
patterns find.  Other secrets have none, but nothing around them foretells them:
compressed along with their surroundings, they cost nearly a byte a character,
where names and placeholders cost half as much.  The compressor is primed with the
words that stand near such strings in all texts, so that common identifiers are
cheap as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendra.llm.staging import staged

ASSIGNED = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED = 6

SENSITIVE = re.compile(r"(?ai:access|auth|bearer|cert|credential|key|login|pass|private|pwd|secret|session|signature|token)")
UNNAMED = re.compile(r"[A-Za-z0-9+/_=~-]{16,}")
MIXED = re.compile(r"[A-Za-z][^A-Za-z0-9]*[0-9]|[0-9][^A-Za-z0-9]*[A-Za-z]")  # a letter and a digit
BY_START = itemgetter(1, 0)
BEFORE = 64  # code points before a string in which a sensitive word makes it a candidate
AROUND = 256  # code points on each side that count as its surroundings
NEW = 0.75  # compressed bytes a character from which a string is reported
WORDS = 4096  # in the dictionary
WORD = "[A-Za-z]{4,40}"
LEVEL = 19
#: Stands before the surroundings, so that no character costs more for being their first of its kind.
ALPHABET = "AzBy0CxDw1EvFu2GtHs3IrJq4KpLo5MnNm6OlPk7QjRi8ShTg9UfVe+WdXc/YbZa_=~-. "

KINDS = ("assign", "access", "hex", "new")
SPANS = "spans array<struct<kind: string, start: long, end: long, novelty: double>>"
FOUND = "key long, spans array<struct<kind: int, start: long, end: long, value: long>>, passages array<struct<start: long, text: string>>"


def find(text: str) -> list[tuple[int, int, int, int]]:
    """``(kind, start, end, start of the value)`` of all strings to report or to judge,
    in order.  A value of -1 is not judged."""
    known = [(0, *m.span(), m.start(2)) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= LEAST_ASSIGNED]
    for kind, pattern in ((1, ACCESS_KEY), (2, HEX)):
        known += [(kind, *m.span(), -1) for m in pattern.finditer(text)]
    known.sort(key=BY_START)
    candidates, at, reached = [], 0, 0
    for m in UNNAMED.finditer(text):
        start, end = m.span()
        while at < len(known) and known[at][1] < end:
            reached = max(reached, known[at][2])
            at += 1
        if reached <= start and MIXED.search(text, start, end) and SENSITIVE.search(text, max(0, start - BEFORE), start):
            candidates.append((3, start, end, start))
    return sorted(known + candidates, key=BY_START)


def passages(text: str, spans: list[tuple[int, int, int, int]]) -> list[tuple[int, str]]:
    """The text around all spans to judge, in stretches that do not overlap."""
    stretches = []
    for _, start, end, value in spans:
        if value >= 0:
            first, last = max(0, start - AROUND), end + AROUND
            if stretches and first <= stretches[-1][1]:
                stretches[-1][1] = max(last, stretches[-1][1])
            else:
                stretches.append([first, last])
    return [(first, text[first:last]) for first, last in stretches]


def common_words(found: DataFrame) -> list[str]:
    """The words that stand in the most different places around candidates, commonest last.

    A place is the word before, so that copies of a text count once."""
    words = found.select(F.explode("passages").alias("passage")).select(
        F.regexp_extract_all("passage.text", F.lit(WORD), F.lit(0)).alias("words"))
    places = words.select(F.inline(F.transform("words", lambda word, i: F.struct(
        word.alias("word"), F.when(i > 0, F.get("words", i - 1)).alias("before")))))
    places = places.distinct().groupBy("word").count().where("count > 1")
    return [r.word for r in places.orderBy(F.desc("count"), "word").limit(WORDS).collect()][::-1]


class Novelty:
    """Compressed bytes a character that a string adds to its surroundings."""

    def __init__(self, words: list[str]):
        content = (ALPHABET.swapcase() + " ".join(words)).encode()
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        self.compress = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False).compress

    def measure(self, text: str, start: int, end: int) -> float:
        """For ``text[start:end]``; where it occurs again nearby does not count."""
        value = text[start:end]
        around = f"{text[end:end + AROUND]}\n{text[max(0, start - AROUND):start]}".replace(value, "")
        known = (ALPHABET + around).encode()
        return (len(self.compress(known + value.encode())) - len(self.compress(known))) / len(value)


def secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans``: the kind, start, end and novelty of every secret of a text.

    Starts and ends count code points.  Assigned values, access keys and hexadecimal
    strings are always reported, other strings of at least 16 characters if they follow
    a sensitive word, overlap none of the former and are new to their surroundings.
    Novelty is measured for these and for assigned values, and is null for the others.
    Spans are ordered by start, then kind.  Null and empty texts have none; every row is
    returned, also those with equal keys.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = [t or "" for t in part["text"].to_pylist()]
                spans = list(map(find, texts))
                yield records(FOUND_TYPES, [part["key"], spans, list(map(passages, texts, spans))])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(words)
        for batch in batches:
            judged = []
            for spans, around in zip(batch["spans"].to_pylist(), batch["passages"].to_pylist()):
                row, at = [], 0
                for s in spans:
                    new = None
                    if s["value"] >= 0:
                        while s["end"] > around[at]["start"] + len(around[at]["text"]):
                            at += 1
                        first = around[at]["start"]
                        new = novelty.measure(around[at]["text"], s["value"] - first, s["end"] - first)
                    if s["kind"] < 3 or new >= NEW:
                        row.append((KINDS[s["kind"]], s["start"], s["end"], new))
                judged.append(row)
            yield records(SPAN_TYPES, [batch["key"], judged])

    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    found = staged(rows.mapInArrow(scan, FOUND))
    words = common_words(found)
    return found.mapInArrow(judge, f"key long, {SPANS}").withColumnRenamed("key", key)


def _structs(**fields: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct(list(fields.items())))


FOUND_TYPES = {"key": pa.int64(), "spans": _structs(kind=pa.int32(), start=pa.int64(), end=pa.int64(), value=pa.int64()),
               "passages": _structs(start=pa.int64(), text=pa.string())}
SPAN_TYPES = {"key": pa.int64(), "spans": _structs(kind=pa.string(), start=pa.int64(), end=pa.int64(), novelty=pa.float64())}


def records(types: dict[str, pa.DataType], columns: list) -> pa.RecordBatch:
    """Columns of tuples as records of the named types."""
    def column(kind: pa.DataType, rows: list | pa.Array) -> pa.Array:
        if isinstance(rows, pa.Array):
            return rows
        names = [f.name for f in kind.value_type]
        return pa.array([[dict(zip(names, item)) for item in row] for row in rows], kind)
    return pa.RecordBatch.from_arrays([column(t, c) for t, c in zip(types.values(), columns)], list(types))
