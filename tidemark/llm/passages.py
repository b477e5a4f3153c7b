"""Near-duplicate passages by compact windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.anchors import anchors
from tidemark.llm.rolling import mix, shingle_hashes, word_hashes
from tidemark.llm.scratch import stored

WIDTH = 5  # words in a shingle
WORDS = 50  # words of the shortest passage
SPAN = WORDS - WIDTH + 1  # its shingles
REACH = SPAN + 24  # shingles on either side of a common window that a short passage around it may take in
PART = 64  # places compared before those are left out that are joined by now
BLOCK = 20_000  # places of one signature that are compared in one task
HASHES = np.random.default_rng(91).integers(1, 1 << 63, 2, dtype=np.uint64)  # two hash functions


def fewest_shared(percent: int) -> int:
    """Shingles that two passages of the shortest length and ``percent`` similarity share."""
    return -(-2 * percent * SPAN // (100 + percent))


def common_run(percent: int) -> int:
    """Shingles in a row that two similar passages share at least.

    A difference inside a passage costs each side four shingles or more, so with m
    differences at least 8 m percent / (100 - percent) are shared, in m + 1 runs.
    """
    least = fewest_shared(percent)
    return min(-(-max(least, -(-8 * m * percent // max(1, 100 - percent))) // (m + 1)) for m in range(SPAN))


def reach(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, the nearest place on either side that holds a smaller one
    (the left one may be equal): the ends of its subtree in the Cartesian tree."""
    left, right, stack = [-1] * len(values), [len(values)] * len(values), []
    for i, value in enumerate(values.tolist()):
        while stack and stack[-1][0] > value:
            right[stack.pop()[1]] = i
        left[i] = stack[-1][1] if stack else -1
        stack.append((value, i))
    return np.array(left, int), np.array(right, int)


def compact_windows(hashes: np.ndarray, middle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, end) of the widest stretch around each anchor in which it is the
    smallest hash: all parts of the stretch that hold the anchor share that minimum.

    The next smaller hash on either side of an anchor is an anchor too, so the
    tree is built over anchors.
    """
    left, right = reach(hashes[middle] >> np.uint64(20))
    return np.append(middle, -1)[left] + 1, np.append(middle, len(hashes))[right]


def joint_windows(x: np.ndarray, y: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """(first, place in x, place in y, end) of the stretches that hold ``span``
    hashes or more and have one minimum under each of two hash functions: the
    overlaps of their compact windows, one per pair of minima."""
    (low_x, _, mark_x), (low_y, _, mark_y) = anchors(x, span), anchors(y, span)
    starts = np.union1d(low_x, low_y)
    at_x = mark_x[np.searchsorted(low_x, starts, "right") - 1]
    at_y = mark_y[np.searchsorted(low_y, starts, "right") - 1]
    new = (np.diff(at_x, prepend=-1) != 0) | (np.diff(at_y, prepend=-1) != 0)
    at_x, at_y = at_x[new], at_y[new]
    first, end = np.zeros(len(at_x), np.int64), np.full(len(at_x), len(x))
    for hashes, at in ((x, at_x), (y, at_y)):
        middle, which = np.unique(at, return_inverse=True)
        low, high = compact_windows(hashes, middle)
        first, end = np.maximum(first, low[which]), np.minimum(end, high[which])
    return first, at_x, at_y, end


def _windows(span: int):
    """Joint windows of every text. The texts of a batch form one sequence, in
    which a zero, smaller than any hash, ends the windows between two texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                shingles = shingle_hashes(word_hashes(text), WIDTH)
                if len(shingles) >= SPAN:
                    ids.append(doc)
                    parts += [shingles, np.zeros(1, np.uint64)]
            if not ids:
                continue
            shingles = np.concatenate(parts[:-1])
            ends = np.cumsum([len(p) + 1 for p in parts[::2]]) - 1  # places of the zeros
            starts = np.append(0, ends[:-1] + 1)
            x, y = (mix(shingles ^ seed) for seed in HASHES)
            x[ends[:-1]] = y[ends[:-1]] = 0
            first, middle, other, end = joint_windows(x, y, span)
            text = np.searchsorted(ends, middle)
            inside = middle != ends[text]
            first, middle, other, end, text = (column[inside] for column in (first, middle, other, end, text))
            values = mix(x[middle] + mix(y[other]))
            yield pa.record_batch({
                "doc_id": pa.array(np.array(ids, np.int64)[text]), "value": pa.array(values.view(np.int64)),
                "middle": pa.array((middle - starts[text]).astype(np.int32)),
                "before": pa.array((middle - first).astype(np.int32)), "after": pa.array((end - middle).astype(np.int32)),
            })

    return run


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles of each wanted part of a text."""
    last, shingles = None, np.zeros(0, np.uint64)
    for batch in batches:
        parts = []
        for text, start, end in zip(batch["text"].to_pylist(), batch["start"].to_pylist(), batch["end"].to_pylist()):
            if text != last:
                last, shingles = text, shingle_hashes(word_hashes(text), WIDTH)
            parts.append(shingles[start:end].tobytes())
        yield batch.select(["a", "b", "start"]).append_column("shingles", pa.array(parts, pa.binary()))


def _runs(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches whose places follow each other."""
    known = place >= 0
    goes_on = known[1:] & (place[1:] == place[:-1] + 1) & known[:-1]
    start = known & ~np.append(False, goes_on)
    return np.flatnonzero(start), np.flatnonzero(known & ~np.append(goes_on, False)) + 1


def numbered(hashes: np.ndarray) -> np.ndarray:
    """Another hash for the second and each later occurrence of a hash."""
    order, here = np.argsort(hashes, kind="stable"), np.arange(len(hashes))
    new = np.append(True, np.diff(hashes[order]) != 0)
    out = hashes.copy()
    out[order] += (here - np.maximum.accumulate(np.where(new, here, 0))).astype(np.uint64) * HASHES[0]
    return out


def places_in(b: np.ndarray, a: np.ndarray) -> np.ndarray:
    """The place in ``b`` of each hash of ``a``, or -1; the second occurrence leads to the second."""
    x, y = numbered(a), numbered(b)
    order = np.argsort(y)
    at = np.minimum(np.searchsorted(y[order], x), len(y) - 1)
    return np.where(y[order][at] == x, order[at], -1)


def aligned(a: np.ndarray, b: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places in ``b``, with the starts and ends of their runs. Where a long common
    run is nearby, the place in line with it counts; chance repeats elsewhere don't."""
    start, end = _runs(place)
    long = end - start >= 2 * WIDTH
    if long.all() or not long.any():
        return place, start, end
    start, end = start[long], end[long]
    drift, here = place[start] - start, np.arange(len(a))
    earlier = np.maximum(np.searchsorted(start, here, "right") - 1, 0)
    later = np.minimum(earlier + 1, len(start) - 1)
    loose = (here < start[earlier]) | (here >= end[earlier])
    near = ~loose
    for run in (earlier, later):
        there = here + drift[run]
        fits = loose & (b[np.clip(there, 0, len(b) - 1)] == a) & (there >= 0) & (there < len(b))
        place = np.where(fits, there, place)
        loose = loose & ~fits
        near |= np.abs(place - there) <= SPAN
    place = np.where(near, place, -1)
    return place, *_runs(place)


def similar_parts(a: np.ndarray, b: np.ndarray, percent: int, place: np.ndarray | None = None) -> Iterator[tuple[int, int, int, int, float]]:
    """(start, end, start in b, end in b, similarity) of the parts of ``a`` that
    are similar to a part of ``b``: the fewest that cover all such parts, so two may
    overlap. Ends that differ are trimmed, but a part shorter than a passage counts
    as filled up with other text. ``place`` may give what ``places_in`` finds."""
    if min(len(a), len(b)) < SPAN:
        return
    place, start, end = aligned(a, b, places_in(b, a) if place is None else place)
    total = np.concatenate([[0], np.cumsum(place >= 0)])
    # Two runs with a difference between them: what a window over it still shares.
    dense = total[SPAN:] - total[:-SPAN] >= min(fewest_shared(percent), int(25 / (0.5 + (100 - percent) / percent)))
    if not dense.any():
        return
    dense = np.concatenate([[0], np.cumsum(dense)])
    last = len(dense) - 1
    close = dense[np.minimum(end + SPAN, last)] > dense[np.clip(start - 2 * SPAN, 0, last)]
    start, end = start[close], end[close]
    low, high = place[start], place[end - 1] + 1
    shared, last, covered, best = np.cumsum(end - start), len(start) - 1, -1, None
    for i in range(last + 2):
        if best and (i > covered + 1 or i > last):
            yield best[1:]
            covered, best = best[0], None
        if i > last or covered == last:
            return
        common = shared[i:] - shared[i] + end[i] - start[i]
        width = np.maximum.accumulate(high[i:]) - np.minimum.accumulate(low[i:])
        union = np.maximum(end[i:] - start[i], SPAN) + np.maximum(width, SPAN) - common
        further = np.flatnonzero(100 * common >= percent * union) + i
        for j in further[further > (best[0] if best else covered)][::-1]:
            first, until = int(low[i : j + 1].min()), int(high[i : j + 1].max())
            x, y = np.unique(a[start[i] : end[j]]), np.unique(b[first:until])
            both = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * both >= percent * (len(x) + len(y) - both):
                best = j, int(start[i]), int(end[j]), first, until, both / (len(x) + len(y) - both)
                break


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles around each wanted place of a text."""
    for batch in batches:
        for doc, text, places in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "places"))):
            shingles = shingle_hashes(word_hashes(text), WIDTH)
            yield pa.record_batch({
                "value": pa.array([p["value"] for p in places], pa.int64()), "doc_id": pa.array([doc] * len(places), pa.int64()),
                "middle": pa.array([p["middle"] for p in places], pa.int32()), "joined": pa.array([p["joined"] for p in places], pa.bool_()),
                "near": pa.array([shingles[max(0, p["middle"] - REACH) : p["middle"] + REACH].tobytes() for p in places], pa.binary()),
            })


def dense_enough(shared: np.ndarray, percent: int) -> np.ndarray:
    """Rows in which some stretch of a passage's length or more holds as many shared
    shingles as the one of two similar passages that differs less."""
    excess = (100 + percent) * np.cumsum(np.pad(shared, ((0, 0), (1, 0))), axis=1) - 2 * percent * np.arange(shared.shape[1] + 1)
    return (excess[:, SPAN:] - np.minimum.accumulate(excess[:, :-SPAN], axis=1)).max(axis=1) >= 0


def joining_pairs(docs: np.ndarray, middle: np.ndarray, joined: np.ndarray, near: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of places with similar passages around them, enough to join all that
    belong together. Those ``joined`` already are one group from the start.

    Similar passages share ``fewest_shared`` shingles. So they also share one that is
    not among a place's most frequent ones, that many less one; only places found by
    such a shingle are compared, and a line that very many texts hold costs nothing.
    Of places that share the same stretches with another, one is compared for all.
    """
    need, n = fewest_shared(percent), len(docs)
    sizes = np.array([len(x) for x in near])
    if not sizes.any():
        return []
    owner, codes = np.repeat(np.arange(n), sizes), np.unique(np.concatenate(near), return_inverse=True)[1]
    column = np.arange(len(codes)) + np.repeat(REACH - np.minimum(middle, REACH) - np.cumsum(sizes) + sizes, sizes)
    order = np.lexsort((codes, owner))  # a shingle's second occurrence counts as another one
    codes = codes[order]
    new = np.append(True, (np.diff(codes) != 0) | (np.diff(owner) != 0))
    again = np.arange(len(codes)) - np.maximum.accumulate(np.where(new, np.arange(len(codes)), 0))
    codes, often = np.unique(codes * (again.max() + 1) + again, return_inverse=True, return_counts=True)[1:]
    ends = np.cumsum(often)
    holders = owner[np.argsort(codes, kind="stable")]
    table = np.full((n, 2 * REACH), len(often), np.int32)  # shingles by their distance from the place
    table[owner, column[order]] = codes
    at = np.full(len(often) + 1, -1)
    names = mix(np.arange(1, len(often) + 2, dtype=np.uint64))
    weights = mix(np.arange(2 * REACH, dtype=np.uint64) + names[-1]) | np.uint64(1)
    group = np.where(joined, 0, np.arange(1, n + 1))
    spot, links = np.full(len(often) + 1, 2 * REACH), []
    for i in np.flatnonzero(~joined):
        mine = table[i][table[i] < len(often)]
        rare = mine[np.argsort(often[mine], kind="stable")][: max(0, len(mine) - need + 1)]
        rare = rare[often[rare] > 1]
        if not len(rare):
            continue
        other = np.unique(np.concatenate([holders[ends[c] - often[c] : ends[c]] for c in rare]))
        other = other[(group[other] != group[i]) & (docs[other] != docs[i]) & (joined[other] | (other < i))]
        spot[table[i]], spot[-1] = np.arange(2 * REACH), 2 * REACH
        shared = spot[table[other]] < 2 * REACH
        both, tried, skip = shared.sum(axis=1), {}, max(0, REACH - middle[i])
        left = np.argsort(-both, kind="stable")[: np.count_nonzero(both >= need)]
        while len(left := left[group[other[left]] != group[i]]):
            now, left = left[:PART], left[PART:]
            back = np.zeros((len(now), 2 * REACH + 1), bool)  # the same shingles by their distance from place i
            back[np.arange(len(now))[:, None], spot[table[other[now]]]] = True
            now = now[dense_enough(shared[now], percent) | dense_enough(back[:, :-1], percent)]
            alike = (names[table[other[now]]] * weights * shared[now]).sum(axis=1)
            for j, pattern in zip(other[now].tolist(), alike.tolist()):
                if group[j] != group[i]:
                    if pattern not in tried:
                        at[table[j]] = np.arange(2 * REACH) - max(0, REACH - middle[j])
                        at[-1] = -1
                        place = at[table[i, skip : skip + len(near[i])]]
                        tried[pattern] = any(True for _ in similar_parts(near[i], near[j], percent, place))
                        at[table[j]] = -1
                    if tried[pattern]:
                        links.append((int(i), j))
                        group[group == group[j]] = group[i]
        spot[table[i]] = 2 * REACH
    return links


def _join_apart(percent: int):
    """Links between the places of each signature; rows come sorted by signature."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        docs, middle = rows["doc_id"].to_numpy(), rows["middle"].to_numpy()
        near = [np.frombuffer(x, np.uint64) for x in rows["near"].to_pylist()]
        pairs = joining_pairs(docs, middle, rows["joined"].to_numpy(), near, percent)
        a, b = np.array(pairs, int).reshape(-1, 2).T
        a, b = np.where(docs[a] > docs[b], a, b), np.where(docs[a] > docs[b], b, a)
        return pa.record_batch({"a": docs[a], "b": docs[b], "x": middle[a], "y": middle[b]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key = [], None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch[c].to_numpy() for c in ("value", "first", "second")])
            cuts = np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                if held and key != tuple(keys[:, start]):
                    yield links(pa.Table.from_batches(held))
                    held = []
                key = tuple(keys[:, start])
                held.append(batch.slice(start, end - start))
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                x, y = np.frombuffer(r["x"], np.uint64), np.frombuffer(r["y"], np.uint64)
                for s, e, low, high, share in similar_parts(x, y, percent) if len(y) else ():
                    rows.append((r["a"], r["x_start"] + s, r["x_start"] + e + WIDTH - 1, r["b"], r["y_start"] + low, r["y_start"] + high + WIDTH - 1, share))
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
            names = ["doc_id", "start", "end", "first_doc_id", "first_start", "first_end", "similarity"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 7, types)], names)

    return run


def _compared(links: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Similar parts of linked documents (a, b), within the given stretches."""
    sides = [
        links.select("a", "b", F.col(side).alias("doc_id"), F.greatest(F.lit(0), F.col(f"{name}_start") - REACH).alias("start"), (F.col(f"{name}_end") + REACH).alias("end"))
        .join(docs, "doc_id").select("a", "b", "text", "start", "end")
        .mapInArrow(_regions, "a long, b long, start int, shingles binary")
        .select("a", "b", F.col("start").alias(f"{name}_start"), F.col("shingles").alias(name))
        for side, name in (("a", "x"), ("b", "y"))
    ]
    return sides[0].join(sides[1], ["a", "b"]).mapInArrow(
        _verify(percent), "doc_id long, start int, end int, first_doc_id long, first_start int, first_end int, similarity double"
    )


def _apart(found: DataFrame, first: DataFrame, passages: DataFrame) -> DataFrame:
    """Places of every signature that some document shares with the first one
    without a similar passage there; ``joined`` tells the others."""
    known = passages.groupBy("doc_id", "first_doc_id").agg(F.collect_list(F.struct("start", "end")).alias("known"))
    places = found.join(first, "value").select("value", "doc_id", "middle", F.col("f.doc_id").alias("first_doc_id"))
    places = places.join(known, ["doc_id", "first_doc_id"], "left").select("value", "doc_id", "middle", (
        (F.col("doc_id") == F.col("first_doc_id"))
        | F.coalesce(F.exists("known", lambda k: F.col("middle").between(k["start"], k["end"] - WIDTH)), F.lit(False))
    ).alias("joined"))
    places = stored(places, "places")
    apart = places.groupBy("value").agg(F.count("*").alias("n"), F.min("joined").alias("all")).filter("n > 2 and not all")
    # Places of one text that lie close together have the same surroundings.
    places = places.join(apart.select("value", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")), "value")
    places = places.groupBy("value", "parts", "doc_id", F.floor(F.col("middle") / (REACH - SPAN))).agg(F.min(F.struct("joined", "middle")).alias("p"))
    return places.select("value", "parts", "doc_id", "p.middle", "p.joined")


def _further_links(places: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Compare the places of each signature with each other, in blocks of bounded size."""
    parts = places.select("value", "parts").distinct()
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("value", "middle", "joined")).alias("places"))
    near = wanted.join(docs, "doc_id").mapInArrow(_surroundings, "value long, doc_id long, middle int, joined boolean, near binary")
    near = near.join(parts, "value").withColumn("own", F.pmod(F.hash("doc_id"), "parts"))
    other = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("own")))
    near = near.withColumn("other", F.explode(other))
    near = near.select("value", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "doc_id", "middle", "joined", "near")
    near = near.repartition("value", "first", "second").sortWithinPartitions("value", "first", "second")
    return near.mapInArrow(_join_apart(percent), "a long, b long, x int, y int").groupBy("a", "b").agg(
        F.min("x").alias("x_start"), F.max("x").alias("x_end"), F.min("y").alias("y_start"), F.max("y").alias("y_end"))


def repeated_passages(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Find passages of 50 words or more that nearly repeat in another document.

    Takes doc_id (unique) and text; other columns are ignored. Returns a row per
    passage and earlier document: doc_id, start and end (words), first_doc_id,
    first_start, first_end and similarity, the Jaccard similarity of the
    passages' five-word shingles, at least ``percent`` / 100. Null texts and
    texts of fewer than 50 words have no passages.

    A text falls into compact windows, within which a hash function has one
    minimum. Where windows of two functions overlap, both minima together are a
    signature. The overlaps are as short as the run of words that any two similar
    passages share (``common_run``), so these always have a signature in common.

    Each document is first compared with the first one that has its signature, over
    the stretch that their common windows cover. Where that one has no similar
    passage, the document is compared with all others of the signature. So documents
    that share a passage are joined by rows, directly or through others, but copies
    do not give all pairs.
    """
    docs = docs.select("doc_id", "text")
    found = docs.mapInArrow(_windows(common_run(percent)), "doc_id long, value long, middle int, before int, after int")
    same = Window.partitionBy("value")  # compared in place: the texts are hashed once
    found = found.withColumn("x", F.min("doc_id").over(same)).withColumn("y", F.max("doc_id").over(same))
    found = stored(found.filter("x <> y").drop("x", "y"), "windows")
    first = found.groupBy("value").agg(F.min(F.struct("doc_id", "middle", "before", "after")).alias("f"))
    before, after = F.least("before", "f.before"), F.least("after", "f.after")
    links = found.join(first, "value").filter("doc_id <> f.doc_id").groupBy(F.col("doc_id").alias("a"), F.col("f.doc_id").alias("b")).agg(
        F.min(F.col("middle") - before).alias("x_start"), F.max(F.col("middle") + after).alias("x_end"),
        F.min(F.col("f.middle") - before).alias("y_start"), F.max(F.col("f.middle") + after).alias("y_end"),
    )
    passages = stored(_compared(stored(links, "links"), docs, percent), "passages")
    links = stored(_further_links(_apart(found, first, passages), docs, percent), "links")
    more, known = _compared(links, docs, percent).alias("m"), passages.alias("k")
    return passages.union(more.join(known, F.expr(
        "m.doc_id = k.doc_id and m.first_doc_id = k.first_doc_id and m.start < k.end and k.start < m.end"), "left_anti"))
