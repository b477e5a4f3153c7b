"""Near-duplicate documents by MinHash bands and sequential Bayesian checks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.rolling import shingle_hashes, word_hashes
from tidemark.llm.scratch import stored

WIDTH = 5  # words in a shingle
BANDS, ROWS = 22, 5
BATCH = 22  # signature places compared before each decision
BLOCK = 2000  # rows of one band value that are compared in one task
BLOCK_BYTES = 1 << 24  # and their text, about
SLOTS = np.random.default_rng(77).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text."""
    return np.unique(shingle_hashes(word_hashes(text), WIDTH))


def signature(shingles: np.ndarray) -> bytes:
    """One 32-bit minimum per hash function."""
    low = np.full(len(SLOTS), ~np.uint64(0))
    for i in range(0, len(shingles), 4096):  # bounds memory for very long texts
        np.minimum(low, (SLOTS[:, None] * shingles[i : i + 4096]).min(axis=1), out=low)
    return (low >> np.uint64(32)).astype("<u4").tobytes()


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch["text"].to_pylist()]
        yield pa.record_batch({
            "doc_id": batch["doc_id"],
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "shingles": pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
            "signature": pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
        })


def _digest(shingles: np.ndarray) -> bytes:
    """Stands for the whole set when exact copies are grouped."""
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def fewest_matches(threshold: float, miss: float) -> list[int]:
    """For each number of compared batches, the matches below which a pair is
    dropped: under a flat prior the similarity is then ``threshold`` or more
    with a probability below ``miss``."""
    bounds = []
    for n in range(BATCH, len(SLOTS) + 1, BATCH):
        tail, m = 0.0, 0
        while True:  # P(similarity >= t | m of n agree) = P(Binomial(n + 1, t) <= m)
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if tail >= miss:
                break
            m += 1
        bounds.append(m)
    return bounds


def plausible(left: np.ndarray, right: np.ndarray, bounds: list[int]) -> np.ndarray:
    """Rows of two signature matrices that pass every bound; rows that fail one
    are not compared further."""
    alive, agree = np.arange(len(left)), np.zeros(len(left), int)
    for k, bound in enumerate(bounds):
        part = slice(k * BATCH, (k + 1) * BATCH)
        agree = agree + (left[alive, part] == right[alive, part]).sum(axis=1)
        keep = agree >= bound
        alive, agree = alive[keep], agree[keep]
    return alive


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, len(SLOTS))


def _prune(bounds: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.select(["a", "b"]).take(
                    pa.array(plausible(_matrix(batch["left"]), _matrix(batch["right"]), bounds))
                )

    return run


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = lru_cache(64)(shingle_set)
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"].to_pylist(), batch["right"].to_pylist()):
                a, b = sets(left), sets(right)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _narrowed(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows of ``docs`` whose doc_id is in ``wanted``, and about one in sixteen others.

    A bitmap of hashed ids, two bytes per wanted one, goes to every task, so that the
    texts nobody asks for are dropped where they are read and never shuffled.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(16 * wanted.count() + 1)) + 1
    bits = wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    near = docs.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "bucket")
    return near.filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*docs.columns)


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    left = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("left"))
    right = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(_verify(percent), "a long, b long")


def _joining_links(bounds: list[int], percent: int):
    """Within two blocks of one band value: links between different components,
    enough to join all that belong together.

    Every pair that passes ``bounds`` is compared on whole shingle sets, best match
    first, unless links found before already join it. A pair with several band
    values in common is left to the first of them.
    """

    def run(batch: pa.Table) -> pa.Table:
        ids, side, place = (batch[c].to_numpy() for c in ("doc_id", "side", "place"))
        group, sigs = np.unique(batch["component"].to_numpy(), return_inverse=True)[1], _matrix(batch["signature"].combine_chunks())
        sets = [shingle_set(t) for t in batch["text"].to_pylist()]
        names, codes = np.unique(np.concatenate(sets), return_inverse=True)
        sets = np.split(codes, np.cumsum([len(s) for s in sets])[:-1])
        own, untried, links = np.zeros(len(names), bool), np.ones(len(ids), bool), []
        for i in np.flatnonzero(group != np.bincount(group).argmax()):
            untried[i] = False
            other = np.flatnonzero(untried & (group != group[i]) & ((side != side[i]) | (side == 2)))
            other = other[plausible(np.broadcast_to(sigs[i], (len(other), sigs.shape[1])), sigs[other], bounds)]
            same = sigs[other] == sigs[i]
            here = same.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == place[i]
            other, agree = other[here], same[here].sum(axis=1)
            own[sets[i]] = True
            for j in other[np.argsort(-agree, kind="stable")]:
                if group[j] != group[i]:
                    shared = np.count_nonzero(own[sets[j]])
                    if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                        links.append((ids[i], ids[j]))
                        group[group == group[j]] = group[i]
            own[sets[i]] = False
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return run


def _blocks(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Split each band value with several components into blocks of bounded size
    and pair the blocks, so that no task holds a whole hot value. ``side`` is 2 in
    a block on its own. ``docs`` has doc_id, signature, text and its size."""
    sizes = rows.join(docs.select("doc_id", "size"), "doc_id").groupBy("band").agg(
        F.min("component").alias("x"), F.max("component").alias("y"),
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_BYTES)).cast("int").alias("parts"),
    )
    rows = rows.join(sizes.filter("x <> y").select("band", "parts"), "band").join(docs, "doc_id")
    rows = rows.withColumn("own", F.pmod(F.hash("doc_id"), "parts"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return rows.select(
        "band", "place", "doc_id", "component", "signature", "text",
        F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
        F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"),
    )


def near_duplicates(docs: DataFrame, percent: int = 85, miss: float = 1e-4) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` / 100, directly or through others.

    Returns one row per row of ``docs`` (``doc_id`` unique, ``text``; other
    columns are ignored): doc_id, n_shingles, component_id (smallest doc_id of
    the group), kept (whether it is that document). A null, empty or blank text
    has no shingles and is a group of its own; a text of fewer than five words
    is one shingle. An empty table gives an empty result.

    Steps: MinHash signatures; one representative per shingle set, so exact
    copies never meet again; each band value links its documents to its smallest
    one, which avoids pairs within a group; pairs are compared batch by batch of
    their signatures and dropped once the posterior chance of a link is below
    ``miss``; the rest is verified on whole texts. Documents that share a band
    value and are still in different groups are then compared directly, all pairs
    that may link, so a chain of edits stays whole. Each task of that step holds
    the texts it compares and returns only links that join groups, so a large
    group of texts that are alike but not similar enough makes no rows per pair.
    """
    docs = docs.select("doc_id", "text")
    bounds = fewest_matches(percent / 100, miss)
    found = stored(docs.mapInArrow(_features, "doc_id long, n_shingles long, shingles binary, signature binary"), "signatures")
    sets = found.filter("n_shingles > 0").groupBy("shingles").agg(F.min("doc_id").alias("doc_id"))
    unique = stored(found.select("doc_id", "signature").join(sets.select("doc_id"), "doc_id", "left_semi"), "sets")
    bands = unique.select("doc_id", F.posexplode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("signature", 1 + 4 * ROWS * i, 4 * ROWS)) for i in range(BANDS)
    ])).alias("place", "band"))
    first = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    pairs = bands.join(first, "band").filter("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    pairs = stored(pairs, "pairs")
    shared = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    # Not a semi join: Spark would move one ahead of the narrowing and shuffle every text.
    texts = stored(_narrowed(docs, shared).join(shared, "doc_id"), "texts")
    left = unique.select(F.col("doc_id").alias("a"), F.col("signature").alias("left"))
    right = unique.select(F.col("doc_id").alias("b"), F.col("signature").alias("right"))
    likely = pairs.join(left, "a").join(right, "b").mapInArrow(_prune(bounds), "a long, b long")
    links = stored(_confirmed(likely, texts, percent), "links")
    groups = components(links)
    at = bands.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    blocks = _blocks(at, unique.join(texts.withColumn("size", F.octet_length("text")), "doc_id"))
    more = stored(blocks.groupBy("band", "first", "second").applyInArrow(_joining_links(bounds, percent), "a long, b long"), "links")
    if not more.isEmpty():
        groups = components(links.union(more))
    sets = sets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    return found.drop("signature").join(sets, "shingles", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )
