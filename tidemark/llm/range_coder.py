"""An adaptive range coder for token ids that mixes predictions of order 0 to 2.

Ids are coded in blocks, each from a fresh start. All blocks of a call move in step,
one id of each at a time, so that numpy works on whole columns of blocks.

Per block the coder remembers which id last followed each pair of ids (order 2) and
each single id (order 1). Both are trusted as far as they were right so far in this
block; where they name the same id, their shares add up. What they leave goes to
order 0: how often each id occurs in the whole call, which is written ahead of the
blocks. The id's share of the current range becomes the next range; leading 32 bits
that are settled are written out.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048  # ids in a block
SLOTS = 2048  # remembered contexts of each order
SHARE = 8  # bits of a share that order 2, order 1 or order 0 gets
COUNT = 16  # bits of an id's share of order 0
U = np.uint64
LEAST = U(1 << 32)  # below this, the range grows by 32 bits


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids and how often each occurs, scaled to a sum of 2 ** COUNT."""
    counts = np.bincount(ids)
    names = np.flatnonzero(counts)
    often = 1 + counts[names] * ((1 << COUNT) - len(names)) // len(ids)
    often[often.argmax()] += (1 << COUNT) - often.sum()
    return names, often


class _Model:
    """What the ids so far say about the next one of each block. Ids are held plus
    one, as 0 stands for an unknown context; they must be below 65,535."""

    def __init__(self, blocks: int, names: np.ndarray, often: np.ndarray):
        self.often, self.below = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int32)
        self.often[names + 1], self.below[names + 1] = often, np.cumsum(often) - often
        self.named0 = np.repeat(names + 1, often).astype(np.int32)  # by place within order 0
        # What followed each context; the same context of all blocks lies together.
        self.after2, self.after1 = np.zeros((2, SLOTS * blocks), np.uint16)
        self.trust = np.full(4 * blocks, 1 << 14, np.int32)
        self.blocks, self.block = blocks, np.arange(blocks)
        self.slot2 = self.slot1 = self.block
        self.last = np.zeros(blocks, np.int64)

    def predict(self) -> None:
        """Sets the id named by order 2, or else by order 1, and its share."""
        named2, named1 = self.after2.take(self.slot2), self.after1.take(self.slot1)
        new = named2 == 0
        self.named = (named2 + named1 * new).astype(np.int32)
        self.now = self.block + ((named1 == named2) + new * np.int32(2)) * self.blocks
        self.trusted = self.trust.take(self.now)
        self.share = self.trusted >> (16 - SHARE)
        self.rest = np.int32(1 << SHARE) - self.share

    def find(self, place: np.ndarray) -> np.ndarray:
        """The ids at places within the range, in units of 2 ** -(SHARE + COUNT)."""
        behind = place - (self.share << COUNT)
        found = self.named0.take((behind / self.rest).astype(np.int64), mode="clip")
        return found + (behind < 0) * (self.named - found)

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the ids' shares, in the same units; they are known from now on."""
        right = ids == self.named
        ahead, size = self.share << COUNT, self.rest * self.often.take(ids)
        start = (ahead + self.rest * self.below.take(ids)) * ~right
        size += right * (ahead - size)
        # A share stays between 1/32 and 31/32, so that no id becomes impossible.
        self.trust[self.now] = self.trusted + ((right * np.int32(61440) + np.int32(2048) - self.trusted) >> 4)
        self.after2[self.slot2] = self.after1[self.slot1] = ids.astype(np.uint16)
        self.slot1 = (ids & (SLOTS - 1)) * self.blocks + self.block
        self.slot2 = ((ids * 40503 + self.last >> 3) & (SLOTS - 1)) * self.blocks + self.block
        self.last = ids * 30011
        return start.astype(U), size.astype(U)


def _settled(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The blocks whose leading 32 bits are settled, with these bits; their ranges are
    wide again. A narrow range across a boundary is cut to its larger side."""
    at = np.flatnonzero(span < LEAST)
    first, size = low[at], span[at]
    left = LEAST - (first & (LEAST - U(1)))
    across = left < size
    right = across & (size - left > left)
    first = np.where(right, first + left, first)
    size = np.where(right, size - left, np.where(across, left, size))
    low[at], span[at] = first << U(32), size << U(32)
    return at, first >> U(32)


def encode(ids: np.ndarray) -> list[bytes]:
    """The frequencies of ``ids`` and their blocks, each as bytes. The last block is
    filled up with the last id."""
    if not len(ids):
        return []
    blocks = -(-len(ids) // BLOCK)
    names, often = _frequencies(ids)
    columns = np.full(blocks * BLOCK, ids[-1], np.int64)
    columns[: len(ids)] = ids
    columns = np.ascontiguousarray(columns.reshape(blocks, BLOCK).T) + 1
    model, low, span = _Model(blocks, names, often), np.zeros(blocks, U), np.full(blocks, ~U(0))
    out, used = np.empty((blocks, BLOCK + 1), ">u4"), np.zeros(blocks, np.int64)
    for x in columns:
        model.predict()
        start, size = model.learn(x)
        unit = span >> U(SHARE + COUNT)
        low += unit * start
        span = unit * size
        at, word = _settled(low, span)
        out[at, used[at]] = word
        used[at] += 1
    # One more word, rounded up, lies within the range: the reader adds zeros.
    out[np.arange(blocks), used] = (low + (LEAST - U(1))) >> U(32)
    table = np.concatenate([np.diff(names, prepend=0), often - 1]).astype("<u2")
    return [zlib.compress(table.tobytes()), *(row[: n + 1].tobytes() for row, n in zip(out, used.tolist()))]


def decode(blocks: list[bytes], count: int) -> np.ndarray:
    """The first ``count`` ids of what ``encode`` gave."""
    if not blocks:
        return np.zeros(0, np.int64)
    steps, often = np.frombuffer(zlib.decompress(blocks[0]), "<u2").astype(np.int64).reshape(2, -1)
    blocks = blocks[1:]
    words = np.zeros((len(blocks), max(map(len, blocks)) // 4 + 2), U)
    for row, block in zip(words, blocks):
        row[: len(block) // 4] = np.frombuffer(block, ">u4")
    value, read = words[:, 0] << U(32) | words[:, 1], np.full(len(blocks), 2)
    model = _Model(len(blocks), np.cumsum(steps), often + 1)
    low, span = np.zeros(len(blocks), U), np.full(len(blocks), ~U(0))
    columns = np.empty((BLOCK, len(blocks)), np.int64)
    for x in columns:
        model.predict()
        unit = span >> U(SHARE + COUNT)
        x[:] = model.find(np.minimum((value - low) // unit, U((1 << SHARE + COUNT) - 1)).astype(np.int32))
        start, size = model.learn(x)
        low += unit * start
        span = unit * size
        at, _ = _settled(low, span)
        value[at] = value[at] << U(32) | words[at, np.minimum(read[at], words.shape[1] - 1)]
        read[at] += 1
    return columns.T.reshape(-1)[:count] - 1
