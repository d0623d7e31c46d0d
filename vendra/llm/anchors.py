"""Content-defined anchors: places that equal stretches of text agree on.

Of all short grams inside a window of ``length`` bytes, the one with the least
hash is the window's anchor.  Equal windows have their anchor at the same offset,
wherever they lie.  Neighbouring windows mostly share an anchor, so a text falls
into runs of windows, one run for each anchor.
"""

from __future__ import annotations

import numpy as np

GRAM = 64
PLACE = np.uint64((1 << 32) - 1)
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(32))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values, from running minima of blocks."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    table = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    size = len(values) - width + 1
    return np.minimum(behind[:size], ahead[width - 1:width - 1 + size])


def window_runs(text: bytes, length: int, most: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of the windows of ``length`` bytes that share an anchor.

    Returns, per run, the first and last window's start, the hash of the anchor's
    gram, and a hash of all bytes that the run's windows cover together with the
    anchor's place in them.  Texts shorter than ``length`` have no windows.
    Long texts are read ``most`` windows at a time, which may cut a run in two.
    """
    if len(text) - length >= most:
        parts = [(low, window_runs(text[low:low + most + length - 1], length, most))
                 for low in range(0, len(text) - length + 1, most)]
        first, last = (np.concatenate([low + part[i] for low, part in parts]) for i in (0, 1))
        return first, last, *(np.concatenate([part[i] for _, part in parts]) for i in (2, 3))
    if len(text) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    data = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    back = _powers(INVERSE, len(text) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * _powers(BASE, len(text)), dtype=np.uint64)))
    grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * back[:len(text) - GRAM + 1])
    # The place in the low bits makes the leftmost of equal grams the least.
    places = np.arange(len(grams), dtype=np.uint64)
    owner = _sliding_least((grams & ~PLACE) | places, length - GRAM + 1) & PLACE
    first = np.concatenate(([0], np.flatnonzero(np.diff(owner)) + 1))
    last = np.concatenate((first[1:] - 1, [len(owner) - 1]))
    anchor = owner[first].astype(np.int64)
    covered = _mixed((sums[last + length] - sums[first]) * back[first])
    shape = ((last - first).astype(np.uint64) << np.uint64(32)) | (anchor - first).astype(np.uint64)
    return first, last, grams[anchor].view(np.int64), _mixed(covered + shape * MIX).view(np.int64)
