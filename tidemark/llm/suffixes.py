"""Exact repeats of long byte strings, found by suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.anchors import PLACE, anchors
from tidemark.llm.rolling import BYTE_VALUES, prefix_sums, slice_hashes
from tidemark.llm.scratch import stored

LENGTH = 100  # bytes that must repeat
GRAM = 24  # bytes of an anchor
SHARD_ROWS = 30_000  # stretches of about 135 bytes in one suffix array


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``data`` in order of their first ``depth`` bytes or more.

    Refinement by doubling: suffixes are sorted by eight bytes, then those still
    tied by the rank of the suffix behind their sorted prefix. Groups that are
    sorted are left alone.
    """
    n = len(data)
    key = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        key = (key[:-width] << np.uint64(8 * width)) | key[width:]
    key = key[:n]
    order = np.argsort(key)
    new = np.append(True, key[order[1:]] != key[order[:-1]]) if n else np.zeros(0, bool)
    rank = np.zeros(n + 1, np.int64)  # the last place stands for the end of the text
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    sorted_to = 8
    while sorted_to < depth:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        own = order[tied]
        group, behind = rank[own], rank[np.minimum(own + sorted_to, n)]
        both = (group << 32) | behind
        by = np.argsort(both)
        own, both = own[by], both[by]
        order[tied] = own
        new[tied[1:]] |= both[1:] != both[:-1]
        new[tied[0]] = True
        rank[own] = np.maximum.accumulate(np.where(new, np.arange(n), 0))[tied] + 1
        sorted_to *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each suffix in ``order``, which may leave some out, shares with the
    one before it.

    As in Kasai's method, the prefix shrinks by one from a place in the text to
    the next while both suffixes move on together, so bytes are compared only
    where they don't, and behind a byte in which they differ.
    """
    n = len(data)
    before = np.full(n, -9)  # of the first suffix; no place follows it
    before[order[1:]] = order[:-1]
    same = data == data.take(before, mode="clip")
    starts = np.flatnonzero((before < 0) | (np.diff(before, prepend=-9) != 1) | np.append(True, ~same[:-1])[:n])
    length, text = np.zeros(len(starts), int), np.concatenate([data.astype(np.int16), np.full(64, -1, np.int16)])
    live = np.flatnonzero(before[starts] >= 0)
    while len(live):
        a, b = starts[live] + length[live], before[starts[live]] + length[live]
        step = np.arange(32)
        differ = text[np.minimum(a[:, None] + step, n + 31)] != text[np.minimum(b[:, None] + step, n + 31)]
        differ |= (np.maximum(a, b)[:, None] + step) >= n
        length[live] += np.where(differ.any(axis=1), differ.argmax(axis=1), 32)
        live = live[~differ.any(axis=1)]
    run = np.repeat(np.arange(len(starts)), np.diff(starts, append=n))
    return np.maximum(length[run] - (np.arange(n) - starts[run]), 0)[order]


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of each text whose strings of ``LENGTH`` bytes share an anchor."""
    for batch in batches:
        ids, sizes, columns = [], [], [[], [], [], []]
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
            if len(data) < LENGTH:
                continue
            sums, at = prefix_sums(BYTE_VALUES[data]), np.arange(len(data) - GRAM + 1)
            grams = slice_hashes(sums, at, at + GRAM)
            low, high, place = anchors(grams, LENGTH - GRAM + 1)
            context = slice_hashes(sums, low, high + LENGTH) + (place - low).astype(np.uint64)
            ids.append(doc)
            sizes.append(len(low))
            for column, values in zip(columns, (low, high + LENGTH - low, grams[place].view(np.int64), context.view(np.int64))):
                column.append(values)
        start, size, gram, context = (np.concatenate([np.zeros(0, np.int64), *c]) for c in columns)
        yield pa.record_batch({
            "doc_id": pa.array(np.repeat(np.array(ids, np.int64), sizes)), "start": pa.array(start.astype(np.int32)),
            "size": pa.array(size.astype(np.int32)), "gram": pa.array(gram), "context": pa.array(context),
        })


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the wanted stretches out of the texts."""
    for batch in batches:
        for doc, text, wanted in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["wanted"].to_pylist()):
            data = text.encode("utf-8", "surrogatepass")
            yield pa.record_batch({
                "doc_id": pa.array([doc] * len(wanted), pa.int64()), "start": pa.array([w["start"] for w in wanted], pa.int32()),
                "gram": pa.array([w["gram"] for w in wanted], pa.int64()),
                "data": pa.array([data[w["start"] : w["start"] + w["size"]] for w in wanted], pa.binary()),
            })


def _narrower(width: int):
    """Cut each stretch where the distance from a string's start to the anchor
    passes a multiple of ``width``. All strings of a piece hold the same bytes
    around the anchor, more than before the cut; these become its new anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["data"].to_pylist()
            size = np.array([len(t) for t in texts], int)
            begin = np.cumsum(size) - size
            sums = prefix_sums(BYTE_VALUES[np.frombuffer(b"".join(texts), np.uint8)])
            at = begin[:, None] + np.arange(LENGTH - GRAM + 1)
            anchor = (slice_hashes(sums, at, at + GRAM) & ~PLACE).argmin(axis=1)
            least = np.maximum(anchor - (size - LENGTH), 0)
            node = np.concatenate([least // width, least // width + 1])
            row = np.tile(np.arange(len(texts)), 2)
            row, node = row[node <= anchor[row] // width], node[node <= anchor[row] // width]
            near = np.maximum(node * width, least[row])
            far = np.minimum(node * width + width - 1, anchor[row])
            low, high = anchor[row] - far, anchor[row] - near + LENGTH
            place = begin[row] + anchor[row]
            widest = np.minimum(node * width + width - 1, LENGTH - GRAM)
            gram = slice_hashes(sums, place - node * width, place - widest + LENGTH) + node.astype(np.uint64)
            context = slice_hashes(sums, begin[row] + low, begin[row] + high) + far.astype(np.uint64)
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(row)), "start": pa.array((batch["start"].to_numpy()[row] + low).astype(np.int32)),
                "gram": pa.array(gram.view(np.int64)), "context": pa.array(context.view(np.int64)),
                "data": pa.array([texts[r][a:b] for r, a, b in zip(row, low, high)], pa.binary()),
            })

    return run


def _spread(rows: DataFrame, counts: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Narrow anchors with too many stretches for one shard until none is left.

    ``rows`` has doc_id, start, gram and data, ``counts`` the differing stretches
    ``n`` per gram. Returns the stretches, each anchor's fit for one shard, and the
    spans of pieces that repeat whole. In the last round each piece is one string, so
    equal anchors mean equal pieces, of which one stays.
    """
    ready, same, width = [], [], 64
    while True:
        ready.append(rows.join(counts.filter(F.col("n") <= SHARD_ROWS), "gram", "left_semi").select("doc_id", "start", "gram", "data"))
        crowded = counts.filter(F.col("n") > SHARD_ROWS)
        if crowded.isEmpty():
            return reduce(DataFrame.union, ready), same
        pieces = rows.join(crowded, "gram", "left_semi").select("doc_id", "start", "data").mapInArrow(
            _narrower(width), "doc_id long, start int, gram long, context long, data binary"
        )
        pieces = stored(pieces, "pieces")
        first = stored(pieces.groupBy("gram", "context").agg(F.min(F.struct("doc_id", "start")).alias("first")), "stretches")
        counts = stored(first.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1"), "counts")
        is_first = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("start") == F.col("first.start"))
        joined = pieces.join(first, ["gram", "context"])
        same.append(joined.filter(~is_first).select("doc_id", "start", (F.col("start") + F.octet_length("data")).alias("end")))
        rows, width = joined.filter(is_first), width // 2


def _later(new: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows that aren't the first of their group by ``at``; ``new`` marks where a group begins."""
    starts = np.flatnonzero(new)
    sizes = np.diff(starts, append=len(at))
    is_first = at == np.repeat(np.minimum.reduceat(at, starts), sizes) if len(at) else new
    # Rows of one document and place may repeat: one of them is the first.
    firsts, group = np.flatnonzero(is_first), np.repeat(np.arange(len(starts)), sizes)
    is_first[firsts[1:][group[firsts[1:]] == group[firsts[:-1]]]] = False
    return np.flatnonzero(~is_first)


def _runs(doc: np.ndarray, place: np.ndarray) -> dict[str, np.ndarray]:
    """Strings starting at neighbouring places of a document, as one span."""
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1))) if len(doc) else order
    last = np.append(first[1:], len(doc)) - 1 if len(doc) else order
    return {"doc_id": doc[first], "start": place[first].astype(np.int32), "end": (place[last] + LENGTH).astype(np.int32)}


def _repeats(rows: pa.Table) -> pa.Table:
    """Repeats among the stretches of one shard."""
    texts = rows["data"].to_pylist()
    data, size = np.frombuffer(b"".join(texts), np.uint8), np.array([len(d) for d in texts])
    # Only strings that lie within one stretch count.
    strings = np.maximum(size - LENGTH + 1, 0)
    row = np.repeat(np.arange(len(size)), strings)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    row_at = np.full(len(data), -1)
    row_at[(np.cumsum(size) - size)[row] + inside] = np.arange(len(row))
    order = suffix_array(data, LENGTH)
    found = row_at[order]
    order, found = order[found >= 0], found[found >= 0]
    new = common_prefixes(data, order) < LENGTH
    new[:1] = True
    docs, doc = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)
    at = (doc << 32 | rows["start"].to_numpy())[row[found]] + inside[found]
    later = at[_later(new, at)]
    return pa.table(_runs(docs[later >> 32], later & 0xFFFFFFFF))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, spans, kept = [], [], []
        for text, found in zip(batch["text"].to_pylist(), batch["found"].to_pylist()):
            data, runs, rest, at = (text or "").encode("utf-8", "surrogatepass"), [], [], 0
            for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                if runs and start <= runs[-1]["end"]:
                    runs[-1]["end"] = max(end, runs[-1]["end"])
                else:
                    runs.append({"start": start, "end": end})
            for run in runs:
                rest.append(data[at : run["start"]])
                at = run["end"]
            sizes.append(len(data))
            spans.append(runs)
            kept.append(b"".join([*rest, data[at:]]))
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": pa.array(sizes, pa.int64()), "removed": pa.array(spans, span), "kept": pa.array(kept, pa.binary())})


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a string of 100 bytes which also starts
    earlier: in a document of smaller doc_id, or further ahead in the same one.

    Takes doc_id (unique) and text; other columns are ignored. Returns a row per
    document: doc_id, n_bytes (UTF-8), removed (spans of bytes, in order, as far
    apart as can be) and kept (the remaining bytes, which may begin or end
    within a character). Null texts count as empty; texts of fewer than 100
    bytes are kept whole.

    All strings that share an anchor (see ``anchors``) form a stretch. Anchors
    that occur once are dropped by a count. Stretches that are equal as a whole
    are settled by an aggregate; only differing ones around a common anchor go
    into suffix arrays, dealt into shards by anchor. An anchor with too many
    stretches for one shard is narrowed first: its stretches are cut into pieces
    that are told apart by more bytes around the anchor. Equal strings always meet
    in one shard, so shards need no merge.
    """
    marks = docs.select("doc_id", "text").mapInArrow(_marks, "doc_id long, start int, size int, gram long, context long")
    # Counted in place: the texts are hashed once.
    marks = marks.withColumn("n", F.count("*").over(Window.partitionBy("gram"))).filter("n > 1").drop("n")
    marks = stored(marks, "anchors")
    first = marks.groupBy("gram", "context").agg(F.min(F.struct("doc_id", "start", "size")).alias("first"))
    first = stored(first, "stretches")
    same = marks.join(first, ["gram", "context"]).filter(
        (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start"))
    ).select("doc_id", "start", (F.col("start") + F.col("size")).alias("end"))
    counts = stored(first.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1"), "counts")
    shards = int((counts.agg(F.sum("n")).first()[0] or 0) // SHARD_ROWS) * 2 + 1
    wanted = first.join(counts, "gram", "left_semi").select("gram", "first.*")
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "start", "size")).alias("wanted"))
    cut = docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(_stretches, "doc_id long, start int, gram long, data binary")
    ready, equal = _spread(stored(cut, "cut"), counts)
    found = ready.groupBy(F.pmod(F.xxhash64("gram"), F.lit(shards)).alias("shard")).applyInArrow(_repeats, "doc_id long, start int, end int")
    spans = reduce(DataFrame.union, [same, found, *equal])
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"
    )
