"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word select how many values its other 60 bits hold, and
so the bits of each.  Selector 0 is an escape: the next word is one value of
over 60 bits as it is.
"""

from __future__ import annotations

import numpy as np

#: Values in a word by selector; each takes 60 // count bits.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
LAST = len(COUNTS) - 1


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs most of the values from there on.

    ``most`` is the largest bit length among the next ``count`` values.  Lengths
    come from floating-point exponents; a value that rounds up to 2 ** 60 is
    escaped, which is right for any value.
    """
    bits = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    best = np.where(bits > 60, 0, LAST).astype(np.uint8)
    selectors = {int(n): i for i, n in enumerate(COUNTS) if i}
    most = bits.copy()
    for count in range(2, min(int(COUNTS.max()), len(values)) + 1):
        most = np.maximum(most[:-1], bits[count - 1:])
        if most.min() > 60 // count:
            break
        if count in selectors:
            best[:len(most)][most <= 60 // count] = selectors[count]
    return best


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, and the positions among them that hold an escaped value."""
    values = values.astype(np.uint64)
    best = _selectors(values)
    step, starts, at = COUNTS[best].tolist(), [], 0
    while at < len(step):
        starts.append(at)
        at += step[at]
    starts = np.array(starts, np.int64)
    selectors = best[starts]
    place = np.arange(len(starts)) + np.cumsum(selectors == 0) - (selectors == 0)
    words = np.zeros(len(starts) + int((selectors == 0).sum()), np.uint64)
    for selector in np.unique(selectors):
        at = np.flatnonzero(selectors == selector)
        first = starts[at]
        word = np.full(len(at), int(selector) << 60, np.uint64)
        if selector:
            for k in range(COUNTS[selector]):
                word |= values[first + k] << np.uint64(k * WIDTHS[selector])
        words[place[at]] = word
    escaped = place[selectors == 0] + 1
    words[escaped] = values[starts[selectors == 0]]
    return words, escaped


def decode(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The values of :func:`encode`, all words of a selector at a time."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[np.minimum(selectors, LAST)]
    selectors[escaped], counts[escaped] = -1, 0
    ends = np.cumsum(counts)
    values = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors[selectors >= 0]):
        at = np.flatnonzero(selectors == selector)
        starts = ends[at] - COUNTS[selector]
        if not selector:
            values[starts] = words[at + 1]
            continue
        mask, chosen = np.uint64((1 << int(WIDTHS[selector])) - 1), words[at]
        for k in range(COUNTS[selector]):
            values[starts + k] = (chosen >> np.uint64(k * WIDTHS[selector])) & mask
    return values
