"""Benchmark passages in documents: q-gram lemma filter, then banded alignment.

If a passage of length m occurs with at most k edits, at least m - q + 1 - k*q
of its q-grams are found there, on diagonals (text position less passage
position) that differ by at most k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rolling import FOLD, IS_SPACE

Q = 8  # bytes of a q-gram, packed into one 64-bit number
EDITS = 0.1  # edits allowed for each byte of a passage
INDEX_BYTES = 4 << 20  # passage text that one index holds
BITS = np.uint64(64 - 22)


def folded(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes to compare, and where each stands in the text's UTF-8 form: A-Z as
    lower case, and one space for each run of white space."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    space = IS_SPACE[raw]
    at = np.flatnonzero(~(space & np.concatenate([[True], space[:-1]])))
    return np.where(space, np.uint8(32), FOLD[raw])[at], at


def grams(data: np.ndarray) -> np.ndarray:
    """The q-gram at each position, as a number."""
    out = data.astype(np.uint64)
    for width in (1, 2, 4):  # two halves side by side
        out = (out[:-width] << np.uint64(8 * width)) | out[width:]
    return out


def alignment(passage: np.ndarray, text: np.ndarray, fixed: bool = False, most: int = 1 << 30) -> tuple[int, int]:
    """Fewest edits between ``passage`` and any part of ``text`` (with ``fixed``,
    any start of it), and where the best such part ends. Ends early, with more
    than ``most``, once no part can do with ``most`` edits."""
    place = np.arange(len(text) + 1)
    cost = place.copy() if fixed else np.zeros(len(text) + 1, int)
    for i, byte in enumerate(passage, 1):
        new = cost + 1
        np.minimum(new[1:], cost[:-1] + (text != byte), out=new[1:])
        new[0] = i
        cost = np.minimum.accumulate(new - place) + place
        if i % 8 == 0 and cost.min() > most:
            return most + 1, 0
    end = int(cost.argmin())
    return int(cost[end]), end


class PassageIndex:
    """q-grams of a bounded set of passages, sorted for binary search."""

    def __init__(self, items: list[tuple[int, str]]):
        kept = [(i, data) for i, text in items if len(data := folded(text.strip())[0]) >= Q]
        self.ids = [i for i, _ in kept]
        self.passages = [data for _, data in kept]
        size = np.array([len(p) for p in self.passages], int)
        self.edits = np.minimum((size * EDITS).astype(int), (size - Q) // Q)
        self.least = size - Q + 1 - self.edits * Q
        found = [grams(p) for p in self.passages]
        every = np.concatenate([*found, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(found)), [len(g) for g in found])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in found), np.zeros(0, int)])[order]
        self.grams, self.first, self.times = np.unique(every[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self._slot(self.grams)] = True

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        return (values * np.uint64(0x9E3779B97F4A7C15)) >> BITS

    def _regions(self, data: np.ndarray) -> list[tuple[int, int, int]]:
        """(passage, first and last diagonal) wherever a band of diagonals holds
        enough shared q-grams. Bands overlap by half, so that every spread of
        diagonals that the edits allow lies in one."""
        text = grams(data)
        at = np.flatnonzero(self.seen[self._slot(text)])
        if not len(at) or not len(self.grams):
            return []
        slot = np.minimum(np.searchsorted(self.grams, text[at]), len(self.grams) - 1)
        same = self.grams[slot] == text[at]
        at, slot = at[same], slot[same]
        times = self.times[slot]
        entry = np.repeat(self.first[slot] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[entry]
        diagonal = np.repeat(at, times) - self.place[entry]
        width = 2 * self.edits[item] + 1
        cell, count = np.unique((item << 40) + (diagonal + (1 << 20)) // width, return_counts=True)
        beside = np.append(cell[1:] == cell[:-1] + 1, False) * np.append(count[1:], 0) if len(cell) else count
        out = []
        for c in cell[count + beside >= self.least[cell >> 40]].tolist():
            i = c >> 40
            start = (c & ((1 << 40) - 1)) * int(2 * self.edits[i] + 1) - (1 << 20)
            out.append((i, start, start + 2 * int(2 * self.edits[i] + 1)))
        return out

    def matches(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) of each passage in a whole text, in code
        points. Of overlapping matches of one passage the first best stays."""
        if not text:
            return []
        data, at = folded(text)
        if len(data) < Q:
            return []
        best: list[tuple[int, int, int, int]] = []
        for i, low, high in self._regions(data):
            passage, edits = self.passages[i], int(self.edits[i])
            start = max(0, low - edits)
            part = data[start : high + len(passage) + edits]
            same = part.tobytes().find(passage.tobytes())
            cost, end = (0, same + len(passage)) if same >= 0 else alignment(passage, part, most=edits)
            if cost <= edits:
                size = len(passage) if same >= 0 else alignment(passage[::-1], part[:end][::-1], fixed=True)[1]
                found = (i, start + end - size, start + end, cost)
                if best and best[-1][0] == i and found[1] < best[-1][2]:
                    if cost < best[-1][3]:
                        best[-1] = found
                else:
                    best.append(found)
        raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        points = np.cumsum((raw & 0xC0) != 0x80) if best else raw
        return [(self.ids[i], int(points[at[s]]) - 1, int(points[at[e - 1]]), cost) for i, s, e, cost in best]


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the passages of ``benchmark`` (item_id, text) in ``docs`` (doc_id,
    text), with up to one edit for ten bytes.

    Returns a row per occurrence: doc_id, item_id, start and end in the text
    (code points) and edits. Letter case and the amount of white space make no
    difference. Null texts, and passages of fewer than eight bytes, match
    nothing; other columns are ignored. Passages are indexed in blocks of
    bounded size, each searched against all documents, so the benchmark may be
    of any size.
    """
    items = benchmark.select("item_id", "text").filter("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // INDEX_BYTES) + 1
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(PassageIndex([(r.item_id, r.text) for r in rows]))
        part = docs.select("doc_id", "text").mapInArrow(_search(index), "doc_id long, item_id long, start int, end int, edits int")
        found = part if found is None else found.union(part)
    return found


def _search(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
            rows = [(doc, *found) for doc, text in pairs for found in index.value.matches(text)]
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "start", "end", "edits"])

    return run
