"""Identifiers of fixed-length windows over a sequence, and their minima.

A window's identifier is built from the identifiers of its two halves, as in
prefix doubling: single units first, then windows of 2, 4, 8, ... units, each
from the level before.  Equal windows get equal 64-bit identifiers in every
task, so no global ranking is needed to compare windows of different texts.
"""

from __future__ import annotations

import numpy as np

_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One identifier for each pair of identifiers."""
    out = left * _FIRST
    out ^= out >> _HALF
    out += right
    out *= _SECOND
    out ^= out >> _HALF
    return out


def window_ids(units: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Identifiers of all windows of each length (ascending lengths).

    The result for a length has one entry per start position, none when the
    sequence is shorter than the window.
    """
    ids, size, out = units.astype(np.uint64) + _FIRST, 1, []
    for length in lengths:
        while size * 2 <= length:
            ids = pair(ids[: max(0, len(ids) - size)], ids[size:])
            size *= 2
        rest = length - size
        out.append(pair(ids[: max(0, len(ids) - rest)], ids[rest:]) if rest else ids)
    return out


def window_minima(ids: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` neighbouring identifiers, the position of the
    smallest one, the rightmost on ties (compared by their upper 32 bits).
    A sequence shorter than the window counts as one run."""
    count = len(ids)
    if not count:
        return np.zeros(0, np.int64)
    window = min(window, count)
    last = np.uint64(count - 1)
    keys = (ids & ~_LOW) | (last - np.arange(count, dtype=np.uint64))
    size = 1
    while size * 2 <= window:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    if size < window:
        keys = np.minimum(keys[: size - window], keys[window - size :])
    return (last - (keys & _LOW)).astype(np.int64)
