"""External induced sorting of the suffixes of a text, with common prefixes.

A suffix is L-type if it is larger than the one starting a place later, else
S-type; an S-type suffix after an L-type one is an LMS suffix.  Once the LMS
suffixes are sorted, one ascending scan puts all L-type suffixes in order, and
one descending scan all S-type ones: a scanned suffix places the one starting a
place before it.  The LMS suffixes are sorted by the same two scans over their
parts, which get names, and by recursion over the text of names.

The scans work on queues, one for each first symbol, from which suffixes leave
in order.  An entry is a suffix's start and the length of the prefix it shares
with the entry before it: one more than the least such length among the scanned
suffixes between those that placed the two.  Entries beyond ``memory`` wait in a
temporary file, so a text may need far more room than its task has.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

CHUNK = 1 << 16
CAP = 250  # longer common prefixes count as this
DIGIT = 1 << 16


class _Queues:
    """First-in, first-out queues of (start, shared length) for each first symbol.
    What was taken stays, so that a queue can also be read from its end."""

    def __init__(self, symbols: int, memory: int):
        self.parts: list[list[tuple]] = [[] for _ in range(symbols)]
        self.memory, self.held, self.file = memory, 0, None

    def put(self, symbol: int, starts: np.ndarray, shared: np.ndarray) -> None:
        if not self.parts[symbol]:
            shared[0] = 0
        self.parts[symbol].append((starts, shared))
        self.held += len(starts)
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for parts in self.parts:
            for i, (starts, shared) in enumerate(parts):
                if not isinstance(starts, int):
                    parts[i] = (self.file.tell(), len(starts))
                    self.file.write(starts.tobytes() + shared.tobytes())
        self.held = 0

    def _load(self, part: tuple) -> tuple[np.ndarray, np.ndarray]:
        if not isinstance(part[0], int):
            return part
        self.file.seek(part[0])
        return (np.frombuffer(self.file.read(8 * part[1]), np.int64), np.frombuffer(self.file.read(part[1]), np.uint8))

    def _joined(self, parts: list[tuple], step: int) -> tuple[np.ndarray, np.ndarray, int]:
        """As many parts from one end as fill a chunk, in order."""
        some, size = [], 0
        for part in parts[::step]:
            some.append(self._load(part))
            size += len(some[-1][0])
            if size >= CHUNK:
                break
        return *(np.concatenate(x) for x in zip(*some[::step])), len(some)

    def take(self, symbol: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Chunks in order, with those that are put meanwhile."""
        parts, at = self.parts[symbol], 0
        while at < len(parts):
            starts, shared, count = self._joined(parts[at:], 1)
            at += count
            yield starts, shared

    def back(self, symbol: int, last: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Chunks from the end, reversed, with what each entry shares with the one
        after it; for the very last entry that is ``last``."""
        parts, after = self.parts[symbol], np.array([last], np.uint8)
        high = len(parts)
        while high:
            starts, shared, count = self._joined(parts[:high], -1)
            high -= count
            lengths = np.concatenate((shared, after))[:0:-1]
            after = shared[:1]
            yield starts[::-1], lengths

    def end(self, symbol: int) -> int | None:
        """Start of the last entry."""
        return int(self._load(self.parts[symbol][-1])[0][-1]) if self.parts[symbol] else None


def _range_least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Least of ``values[low..high]``, both included, from minima over powers of two."""
    level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
    found, table = np.empty(len(low), values.dtype), values
    for k in range(int(level.max()) + 1):
        if k:
            table = np.minimum(table[:-(1 << k - 1)], table[1 << k - 1:])
        at = level == k
        found[at] = np.minimum(table[low[at]], table[high[at] - (1 << k) + 1])
    return found


class _Scan:
    """Places the suffixes before scanned ones; one scan of one direction."""

    def __init__(self, text: np.ndarray, queues: _Queues, with_shared: bool):
        self.text, self.queues, self.with_shared = text, queues, with_shared
        self.since = np.zeros(len(queues.parts), np.uint8) if with_shared else None

    def next_symbol(self) -> None:
        if self.with_shared:
            self.since[:] = 0

    def place(self, starts: np.ndarray, gaps: np.ndarray, wanted) -> None:
        """``gaps``: what each suffix shares with the one scanned before it."""
        before = starts - 1
        symbols = self.text[before]
        at = np.flatnonzero(wanted(symbols) & (before >= 0))
        order = at[np.argsort(symbols[at], kind="stable")]
        symbols = symbols[order]
        first = np.concatenate(([0], np.flatnonzero(np.diff(symbols)) + 1)) if len(order) else order
        shared = np.zeros(len(order), np.uint8)
        if self.with_shared:
            if len(order):
                low = np.concatenate(([0], order[:-1] + 1))
                low[first] = 0
                shared = _range_least(gaps, low, order)
                shared[first] = np.minimum(shared[first], self.since[symbols[first]])
                shared = np.minimum(shared, CAP - 1) + np.uint8(1)
            rest = np.append(np.minimum.accumulate(gaps[::-1])[::-1], np.uint8(CAP))
            np.minimum(self.since, rest[0], out=self.since)
            if len(order):
                last = np.append(first[1:], len(order)) - 1
                self.since[symbols[last]] = rest[order[last] + 1]
        before = before[order]
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(order)]):
            self.queues.put(int(symbols[a]), before[a:b], shared[a:b])


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bytes that the suffixes at ``a`` and ``b`` share, up to ``CAP``."""
    padded = np.concatenate((text, np.zeros(CAP + 16, np.uint8)))
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    found = np.full(len(a), CAP, np.int64)
    open_pairs = np.arange(len(a))
    for done in range(0, CAP, 8):
        differ = words[a[open_pairs] + done] ^ words[b[open_pairs] + done]
        ended = differ != 0
        lowest = differ[ended] & (~differ[ended] + np.uint64(1))
        found[open_pairs[ended]] = done + np.bitwise_count(lowest - np.uint64(1)) // 8
        open_pairs = open_pairs[~ended]
    return np.minimum(np.minimum(found, CAP), len(text) - np.maximum(a, b)).astype(np.uint8)


class _Marks:
    """Starts whose suffix shares ``length`` bytes with a neighbour."""

    def __init__(self, size: int, length: int):
        self.found, self.length, self.last = np.zeros(size, bool), length, 0

    def see(self, starts: np.ndarray, shared: np.ndarray) -> None:
        same = np.flatnonzero(shared >= self.length)
        self.found[starts[same]] = True
        self.found[np.where(same, starts[same - 1], self.last)] = True
        self.last = starts[-1]


def _induce(text: np.ndarray, symbols: int, lms: np.ndarray, memory: int, marks: _Marks | None = None,
            ordered: list | None = None) -> np.ndarray:
    """Sort all suffixes from ``lms``, which ascend at least by first symbol.

    Returns the LMS suffixes as sorted by the two scans; all suffixes go to
    ``ordered``, if given, largest first.
    """
    with_shared = marks is not None
    none = np.zeros(0, np.uint8)
    gaps = np.zeros(len(lms), np.uint8)
    if with_shared and len(lms):
        gaps[1:] = common_prefix(text, lms[:-1], lms[1:])
    edges = np.searchsorted(text[lms], np.arange(symbols + 1))
    larger, smaller = _Queues(symbols, memory), _Queues(symbols, memory)
    larger.put(int(text[-1]), np.array([len(text) - 1]), np.zeros(1, np.uint8))

    def seam(a: int | None, b: int | None) -> int:
        if not with_shared or a is None or b is None:
            return 0
        return int(common_prefix(text, np.array([a]), np.array([b]))[0])

    scan = _Scan(text, larger, with_shared)
    for c in range(symbols):
        low, high = edges[c], edges[c + 1]
        if not larger.parts[c] and low == high:
            continue
        scan.next_symbol()
        for starts, shared in larger.take(c):
            if marks:
                marks.see(starts, shared)
            scan.place(starts, shared, lambda t: t >= c)
        if low < high:
            gaps[low] = seam(larger.end(c), int(lms[low]))
            for at in range(low, high, CHUNK):
                scan.place(lms[at:min(at + CHUNK, high)], gaps[at:min(at + CHUNK, high)], lambda t: t > c)

    scan, found = _Scan(text, smaller, with_shared), []
    for c in range(symbols - 1, -1, -1):
        if not larger.parts[c] and not smaller.parts[c]:
            continue
        scan.next_symbol()
        for starts, shared in smaller.take(c):
            if marks:
                marks.see(starts, shared)
            if ordered is not None:
                ordered.append(starts)
            found.append(starts[(starts > 0) & (text[starts - 1] > c)])
            scan.place(starts, shared, lambda t: t <= c)
        between = seam(larger.end(c), smaller.end(c))
        if marks and between >= marks.length:
            marks.found[[larger.end(c), smaller.end(c)]] = True
        for starts, shared in larger.back(c, between):
            if ordered is not None:
                ordered.append(starts)
            scan.place(starts, shared if with_shared else none, lambda t: t < c)
    return np.concatenate(found)[::-1] if found else lms


def _lms_starts(text: np.ndarray) -> np.ndarray:
    """Starts of S-type suffixes after an L-type one, ascending."""
    rise = np.sign(np.diff(text.astype(np.int64)))
    places = np.flatnonzero(rise)
    following = np.searchsorted(places, np.arange(len(rise)))
    small = np.append(rise[places], -1)[following] > 0
    return np.flatnonzero(small[1:] & ~small[:-1]) + 1


def _names(text: np.ndarray, lms: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks of the parts between LMS starts, in text order; equal parts, equal ranks."""
    sizes = np.zeros(len(text), np.int64)
    sizes[lms[:-1]] = np.diff(lms) + 1
    a, b = order[:-1], order[1:]
    new = (sizes[a] != sizes[b]) | (sizes[a] == 0)
    same = np.flatnonzero(~new)
    k = 0
    while len(same):
        same = same[sizes[a[same]] > k]
        differ = text[a[same] + k] != text[b[same] + k]
        new[same[differ]] = True
        same = same[~differ]
        k += 1
    ranks = np.zeros(len(text), np.int64)
    ranks[order] = np.concatenate(([0], np.cumsum(new)))
    return ranks[lms]


def _sort_in_memory(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of ``names`` by at least their first ``CAP // 2``
    names, each of which stands for two symbols or more.

    A suffix's rank is the place of its first equal.  Each round doubles the
    names compared, and sorts only suffixes that still have an equal.
    """
    size = len(names)
    bits = int(names.max() + 1).bit_length()
    reach = min(max(1, 62 // bits), size)
    keys = np.zeros(size, np.int64)
    for k in range(reach):
        keys[:size - k] |= (names[k:] + 1) << (bits * (reach - 1 - k))
    order = np.argsort(keys, kind="stable")
    slots, sorted_keys, ranks = np.arange(size), keys[order], np.zeros(size, np.int64)
    while True:
        first = np.concatenate(([True], np.diff(sorted_keys) != 0))
        ranks[order[slots]] = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))]
        tied = ~(first & np.append(first[1:], True))
        slots = slots[tied]
        if reach >= CAP // 2 or not len(slots):
            return order
        some = order[slots]
        after = np.append(ranks + 1, 0)[np.minimum(some + reach, size)]
        keys = ranks[some] * (size + 1) + after
        inner = np.argsort(keys, kind="stable")
        order[slots], sorted_keys = some[inner], keys[inner]
        reach *= 2


def _sorted_lms(text: np.ndarray, symbols: int, memory: int) -> np.ndarray:
    lms = _lms_starts(text)
    if len(lms) < 2:
        return lms
    order = _induce(text, symbols, lms[np.argsort(text[lms], kind="stable")], memory)
    names = _names(text, lms, order)
    count = int(names.max()) + 1
    if count == len(names):
        return order
    digits = names if count <= DIGIT else np.column_stack((names // DIGIT, names % DIGIT)).ravel()
    if len(names) <= memory or len(digits) >= len(text):
        return lms[_sort_in_memory(names)]
    inner = suffix_order(digits, min(count, DIGIT), memory)
    if len(digits) > len(names):  # two digits a name
        inner = inner[inner % 2 == 0] // 2
    return lms[inner]


def suffix_order(text: np.ndarray, symbols: int, memory: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (values below ``symbols``), sorted by
    at least their first ``CAP`` symbols."""
    if len(text) < 2:
        return np.arange(len(text))
    ordered: list[np.ndarray] = []
    _induce(text, symbols, _sorted_lms(text, symbols, memory), memory, ordered=ordered)
    return np.concatenate(ordered)[::-1]


def repeated_starts(text: np.ndarray, length: int, memory: int = 1 << 23) -> np.ndarray:
    """Whether the ``length`` bytes from each place on also start elsewhere.

    ``text`` holds bytes, ``length`` is at most ``CAP``, and about ``memory``
    queue entries are kept outside files.
    """
    if not 0 < length <= CAP:
        raise ValueError(f"length must be 1 to {CAP}")
    marks = _Marks(len(text), length)
    if len(text) > 1:
        _induce(text, 256, _sorted_lms(text, 256, memory), memory, marks)
    return marks.found
