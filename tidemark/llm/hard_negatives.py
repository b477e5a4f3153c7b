"""Hard negatives for contrastive training, found through rotated one-bit codes.

An anchor's positives are its nearest vectors of the same label; the hard negatives
of a positive are the best vectors of other labels that stay clearly below it. Scores
are inner products of integers, so they are exact and ties are real.

Each vector is stored with a few codes. A code holds the signs of the rotated vector
and its alignment, which is how far the vector reaches in the direction of those
signs; the next code describes what is left, under another rotation. Popcounts of an
anchor's bits against the codes estimate the score. What no code describes is at most
as long as a stored remainder, so by Cauchy-Schwarz the score lies within an interval
around the estimate. Only vectors whose interval can matter are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import stored

SCALE = 256  # integer steps in 1.0
ROWS, ANCHORS = 4096, 512  # vectors and anchors in a block, on average
CODES = 3  # codes of a vector
PLANES = 6  # bits of a rotated anchor's components
WEIGHTS = np.float32(1 << np.arange(PLANES))
PACKED = "block int, ids binary, labels binary, vectors binary, asked array<array<long>>"


def _rotations(width: int) -> list[np.ndarray]:
    """Fixed random rotations; ``width`` is a multiple of 64."""
    rng = np.random.default_rng(20)
    return [np.linalg.qr(rng.normal(size=(width, width)))[0] for _ in range(CODES)]


class _Codes:
    """The vectors of a block as codes, alignments and remainders."""

    def __init__(self, vectors: np.ndarray, rotations: list[np.ndarray]):
        left, self.bits, self.ones, self.reach = vectors, [], [], []
        for turn in rotations:
            signs = np.where(left @ turn.T >= 0, 1.0, -1.0) / np.sqrt(len(turn))
            along = signs @ turn
            reach = np.einsum("ij,ij->i", left, along)
            left = left - reach[:, None] * along
            self.bits.append(np.ascontiguousarray(np.packbits(signs > 0, axis=1).view(np.uint64).T))
            self.ones.append((signs > 0).sum(axis=1))
            self.reach.append(reach)
        self.remainder = np.linalg.norm(left, axis=1)
        self.rounding = 1 + 1e-9 * np.linalg.norm(vectors, axis=1)

    def interval(self, anchor: np.ndarray, rotations: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the inner product of ``anchor`` with every vector."""
        length = np.linalg.norm(anchor)
        guess, error = 0.0, length * self.remainder + self.rounding * (1 + 1e-9 * length)
        for turn, bits, ones, reach in zip(rotations, self.bits, self.ones, self.reach):
            rotated, size = turn @ anchor, np.sqrt(len(turn))
            low = rotated.min()
            step = (rotated.max() - low) / ((1 << PLANES) - 1) or 1.0
            whole = np.rint((rotated - low) / step).astype(np.int64)
            masks = np.packbits(whole >> np.arange(PLANES)[:, None] & 1 == 1, axis=1).view(np.uint64)
            counts = sum(WEIGHTS @ np.bitwise_count(word & mask[:, None]).astype(np.float32) for word, mask in zip(bits, masks.T))
            with_signs = step * (2 * counts - whole.sum()) + low * (2 * ones - len(turn))
            guess = guess + reach * with_signs / size
            error = error + np.abs(reach) * np.abs(rotated - low - step * whole).sum() / size
        return guess - error, guess + error


def _best(chosen: np.ndarray, low: np.ndarray, high: np.ndarray, sure: np.ndarray, k: int) -> np.ndarray:
    """Those of the ``chosen`` that can be among the best k: vectors that k of the
    ``sure`` ones certainly beat are left out."""
    known = low[sure]
    if len(known) >= k:
        chosen = chosen[high[chosen] >= np.partition(known, len(known) - k)[-k]]
    return chosen


def _ranked(scores: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    if len(scores) > k:
        top = scores >= np.partition(scores, len(scores) - k)[-k]
        scores, ids = scores[top], ids[top]
    order = np.lexsort((ids, -scores))[:k]
    return list(zip(ids[order].tolist(), scores[order].astype(np.int64).tolist()))


def _positives(k: int) -> Callable:
    """Per anchor of a pair of blocks: the best ``k`` other vectors of its label."""

    def search(anchor, label, vector, asked, ids, labels, vectors, bounds):
        low, high = bounds()
        near = np.flatnonzero((labels == label) & (ids != anchor))
        near = _best(near, low, high, near, k)
        return [(anchor, None, *found) for found in _ranked(vectors[near] @ vector, ids[near], k)]

    return search


def _negatives(k: int, least: int, most: int) -> Callable:
    """Per anchor and positive score: the best ``k`` vectors of other labels that
    score from ``least`` to ``most`` percent of it."""

    def search(anchor, label, vector, asked, ids, labels, vectors, bounds):
        found = []
        low, high = bounds()
        other = np.flatnonzero((labels != label) & (high >= -(-least * min(asked) // 100)))
        for score in asked:
            first, last = -(-least * score // 100), most * score // 100
            near = other[(high[other] >= first) & (low[other] <= last)]
            near = _best(near, low, high, near[(low[near] >= first) & (high[near] <= last)], k)
            scores = vectors[near] @ vector
            fits = (scores >= first) & (scores <= last)
            found += [(anchor, score, *f) for f in _ranked(scores[fits], ids[near[fits]], k)]
        return found

    return search


def _packed(rows: DataFrame, size: int, width: int) -> tuple[DataFrame, int]:
    """``rows`` (vec_id, label, vector, asked) dealt into blocks of about ``size``,
    each one row of bytes; and the number of blocks."""
    blocks = max(1, -(-rows.count() // size))

    def pack(table: pa.Table) -> pa.Table:
        vectors = np.zeros((len(table), width))  # whole numbers; their products are exact
        for row, v in zip(vectors, table["vector"].to_pylist()):
            row[: len(v)] = v
        return pa.table({
            "block": table["block"][:1], "ids": [table["vec_id"].to_numpy().astype(np.int64).tobytes()],
            "labels": [table["label"].to_numpy().astype(np.int64).tobytes()], "vectors": [vectors.tobytes()],
            "asked": pa.array([table["asked"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
        })

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return stored(dealt.groupBy("block").applyInArrow(pack, PACKED), "vectors"), blocks


def _search(anchors: DataFrame, vectors: DataFrame, blocks: int, width: int, search: Callable) -> DataFrame:
    """Run ``search`` for every anchor against every block of vectors; each pair of
    blocks is a row of its own, so the work spreads evenly."""
    packed, groups = _packed(anchors, ANCHORS, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations = _rotations(width)
        for batch in batches:
            for pair in batch.to_pylist():
                ids, labels, own, own_labels = (np.frombuffer(pair[c], np.int64) for c in ("ids", "labels", "own_ids", "own_labels"))
                rows, own_rows = (np.frombuffer(pair[c]).reshape(-1, width) for c in ("vectors", "own_vectors"))
                codes, found = _Codes(rows, rotations), []
                for anchor, label, vector, asked in zip(own.tolist(), own_labels.tolist(), own_rows, pair["own_asked"]):
                    found += search(anchor, label, vector, asked, ids, labels, rows,
                                    lambda: codes.interval(vector, rotations))
                if found:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], ["anchor_id", "asked", "vec_id", "score"])

    own = packed.select(F.col("block").alias("group"), *[F.col(c).alias(f"own_{c}") for c in ("ids", "labels", "vectors", "asked")])
    own = own.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    spread = vectors.drop("asked").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    pairs = spread.join(own.hint("shuffle_hash"), ["group", "block"])
    return pairs.mapInArrow(run, "anchor_id long, asked long, vec_id long, score long")


def mine(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
) -> DataFrame:
    """Hard negatives of the ``positives`` nearest vectors of every anchor.

    Takes vec_id, embedding and label; other columns are ignored. ``anchors`` says
    which rows are anchors; they are compared with all rows. Rows with a null label, a
    null vector or a null or non-finite component take no part; a shorter vector counts
    as filled up with zeros. Components become whole 256ths, rounded down, and must be
    below 2**22 in size. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score: for each positive the best ``negatives`` rows of
    other labels that score ``least`` to ``most`` percent of it. Equal scores are ranked
    by vec_id. An empty table gives an empty result.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = stored(vectors.filter(F.col("label").isNotNull() & F.forall("embedding", finite)).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
        F.array().cast("array<long>").alias("asked"), anchors.alias("anchor"),
    ), "integers")
    width = 64 * max(1, -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 1) // 64))
    packed, blocks = _packed(rows.drop("anchor"), ROWS, width)
    own = rows.filter("anchor").drop("anchor")

    def top(found: DataFrame, k: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "asked").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    near = stored(top(_search(own, packed, blocks, width, _positives(positives)), positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    asked = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("asked"))
    far = top(_search(own.drop("asked").join(asked, "vec_id"), packed, blocks, width, _negatives(negatives, least, most)), negatives)
    return near.join(far.withColumnRenamed("asked", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
