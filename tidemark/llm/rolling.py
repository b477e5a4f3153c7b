"""Vectorised hashes of words, word shingles and byte strings.

A prefix sum of ``value * BASE**i`` gives the hash of any slice in constant
time: subtract the sums at its ends and multiply by ``BASE**-start``. All
arithmetic is modulo 2**64, where an odd base has an inverse.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}

# A random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20250303).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# White space that separates words, and A-Z folded to a-z.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next call."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of ``values[i] * BASE**i``, one longer than ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=out[1:])
    return out


def slice_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the slices [start, end); equal slices have equal hashes."""
    return mix((sums[end] - sums[start]) * powers(INVERSE, len(sums))[start])


def words_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in an array of bytes."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word of a whole text, letters A-Z read as lower case."""
    if not text:
        return np.zeros(0, np.uint64)
    data = FOLD[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    start, end = words_of(data)
    return slice_hashes(prefix_sums(BYTE_VALUES[data]), start, end)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash per run of ``width`` words, in text order; a shorter text is one
    shingle, a text without words has none."""
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    total = np.zeros(n, np.uint64)
    for k, power in enumerate(powers(BASE, min(width, len(words)))):
        total += words[k : k + n] * power
    return mix(total + np.uint64(min(width, len(words))))
