"""Byte-level BPE encoding and decoding with contiguous rank arrays."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# How byte-level vocabularies split a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SHORT = 64  # bytes of a word that is merged in a rank array
KEPT_WORDS = 400_000  # words whose ids a worker remembers
NONE = np.int64(1) << 40


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself
    where it prints, else the next free one from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merge ranks and token bytes of a tokenizer file (``tokenizers`` JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            said = json.load(f)
        letters, ids = byte_letters(), said["model"]["vocab"]
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.added = {t["content"]: t["id"] for t in said["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in self.added.items()}
        single = {b: i for i, b in self.bytes_of.items() if len(b) == 1}
        self.of_byte = np.array([single[bytes([b])] for b in range(256)], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in said["model"]["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        made = np.array([ids[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.made = pairs[order], order, made[order]
        self.merges = {p: (rank, i) for rank, (p, i) in enumerate(zip(pairs.tolist(), made.tolist()))}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each adjacent pair, ``NONE`` where it doesn't merge."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NONE)

    def encode_short(self, words: np.ndarray) -> list[bytes]:
        """Ids of words of one length, given as rows of bytes.

        Each row holds a word's parts and, beside them, the rank of each part
        with the next. The smallest rank is merged: a boundary goes, and only
        the ranks on both sides are looked up again.
        """
        parts, rows, out = self.of_byte[words], np.arange(len(words)), [b""] * len(words)
        ranks = np.full(parts.shape, NONE)
        ranks[:, :-1] = self.rank(parts[:, :-1], parts[:, 1:])
        while True:
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            done, go = np.flatnonzero(lowest == NONE), np.flatnonzero(lowest != NONE)
            for i, ids in zip(rows[done].tolist(), parts[done].astype("<u4")):
                out[i] = ids.tobytes()
            if not len(go):
                return out
            rows, at, parts, ranks = rows[go], at[go], parts[go], ranks[go]
            each, place = np.arange(len(rows)), np.arange(parts.shape[1] - 1)
            parts[each, at] = self.made[np.searchsorted(self.pairs, (parts[each, at] << 32) | parts[each, at + 1])]
            kept = place + (place > at[:, None])
            parts, ranks = np.take_along_axis(parts, kept, 1), np.take_along_axis(ranks, kept, 1)
            ranks[each, at] = NONE
            for left in (at - 1, at):
                near = np.flatnonzero((left >= 0) & (left + 1 < parts.shape[1]))
                ranks[near, left[near]] = self.rank(parts[near, left[near]], parts[near, left[near] + 1])

    def encode_long(self, word: bytes) -> bytes:
        """Ids of one long word; a heap finds the next merge in logarithmic time."""
        parts = self.of_byte[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        known = self.merges
        heap = [(known[p][0], i, p) for i, p in enumerate((a << 32) | b for a, b in zip(parts, parts[1:])) if p in known]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j < 0 or (parts[i] << 32) | parts[j] != pair:
                continue
            made = known[pair][1]
            parts[i], parts[j], after[i] = made, None, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (p := (parts[left] << 32) | parts[right]) in known:
                    heapq.heappush(heap, (known[p][0], left, p))
        return np.array([p for p in parts if p is not None], "<u4").tobytes()

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of each distinct word, as little-endian 32-bit integers."""
        out, sized = {}, {}
        for word in words:
            data = word.encode("utf-8", "surrogatepass")
            if len(data) > SHORT:
                out[word] = self.encode_long(data)
            else:
                sized.setdefault(len(data), []).append((word, data))
        for size, group in sized.items():
            rows = np.frombuffer(b"".join(d for _, d in group), np.uint8).reshape(-1, size)
            for i in range(0, len(group), 20_000):
                out.update(zip((w for w, _ in group[i : i + 20_000]), self.encode_short(rows[i : i + 20_000])))
        return out


def encode(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text; others ignored).

    ``ids`` holds the token ids of the whole text as little-endian 32-bit
    integers. Added tokens of the vocabulary are recognised in the text. A null
    or empty text has no tokens. ``path`` is read here, not by the executors.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voc, known = vocabulary.value, {}
        added = {t: np.array([i], "<u4").tobytes() for t, i in voc.added.items()}
        split = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        for batch in batches:
            texts = []
            for text in batch["text"].to_pylist():
                words, at = [], 0
                for m in split.finditer(text or ""):
                    words += [*WORD.findall(text[at : m.start()]), m[0]]
                    at = m.end()
                texts.append(words + WORD.findall((text or "")[at:]))
            if len(known) > KEPT_WORDS:
                known = {}
            known.update(voc.encode_words(set().union(*texts).difference(known, added)))
            known |= added
            ids = [b"".join(map(known.__getitem__, words)) for words in texts]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Turn (doc_id, ids, ...) back into text: adds ``text`` to its columns.

    Added tokens are written out; bytes that are no UTF-8 become U+FFFD; null
    ids give a null text. An id outside the vocabulary is an error.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary(path).bytes_of)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = vocabulary.value.__getitem__
        for batch in batches:
            texts = [
                None if ids is None else b"".join(map(of, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
                for ids in batch["ids"].to_pylist()
            ]
            yield batch.select(["doc_id", "ids"]).append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
