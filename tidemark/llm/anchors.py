"""Anchors: places in a sequence that any repeated stretch of it shares.

In every window of fixed width the element with the smallest hash is marked.
Equal windows mark the same element, so repeats can be found by joining marks,
of which there are few.
"""

from __future__ import annotations

import numpy as np

PLACE = np.uint64((1 << 20) - 1)
PART = 1 << 19  # window starts handled at once


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every window of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if width > size else values


def anchors(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first start, last start, anchor) for each run of windows that share an
    anchor. Of equal hashes in a window the leftmost counts."""
    low, high, marks = [], [], []
    for i in range(0, max(0, len(hashes) - width + 1), PART):
        part = hashes[i : i + PART + width - 1]
        place = (sliding_minimum((part & ~PLACE) | np.arange(len(part), dtype=np.uint64), width) & PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        low.append(first + i)
        high.append(np.append(first[1:], len(place)) - 1 + i)
        marks.append(place[first] + i)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *low]), np.concatenate([none, *high]), np.concatenate([none, *marks])
