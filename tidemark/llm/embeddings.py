"""Near-duplicate embeddings: a small-world graph per shard, every shard queried."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.hnsw import CHUNK, Graph
from tidemark.llm.scratch import stored

SHARD_ROWS = 8192
FIRST_BEAM = 32
AUDITED = 256  # queries of each search whose links are also counted exactly
RECALL = 0.99
SHARD = "label int, size int, part int, ids binary, copies binary, vectors binary, layers array<binary>"


def _shard(rows: pa.Table) -> pa.Table:
    """Build the graph of one shard and pack it into a row."""
    vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), ">f8").reshape(rows.num_rows, -1).astype(float)
    graph = Graph(_unit(vectors))
    pack = lambda column: [rows[column].to_numpy().astype("<i8").tobytes()]
    return pa.table({
        **{c: rows[c].slice(0, 1) for c in ("label", "size", "part")}, "ids": pack("vec_id"), "copies": pack("copies"),
        "vectors": [vectors.tobytes()], "layers": [[layer.tobytes() for layer in graph.layers]],
    }, schema=pa.schema([
        ("label", pa.int32()), ("size", pa.int32()), ("part", pa.int32()), ("ids", pa.binary()), ("copies", pa.binary()),
        ("vectors", pa.binary()), ("layers", pa.list_(pa.binary())),
    ]))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares neither vanish nor overflow
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _exact(queries: np.ndarray, nodes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(queries @ nodes.T >= least)


def links_between(graph: Graph, nodes: np.ndarray, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, node) of the pairs with a cosine of at least ``least``, in parts.

    The beam doubles until the audited queries find ``RECALL`` of their links. A
    query whose beam is full of links may have more than it holds, and is
    compared with all nodes of the shard; so are all once the beam is as wide.
    """
    audit = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    true, beam = len(_exact(queries[audit], nodes, least)[0]), FIRST_BEAM
    while beam < len(nodes) and sum(len(q) for q, _ in _found(graph, nodes, queries, audit, beam, least)) < RECALL * true:
        beam *= 2
    yield from _found(graph, nodes, queries, np.arange(len(queries)), beam, least)


def _found(graph: Graph, nodes: np.ndarray, queries: np.ndarray, rows: np.ndarray, beam: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    while len(rows):
        full = []
        for i in range(0, len(rows), CHUNK):
            own = rows[i : i + CHUNK]
            if beam >= len(nodes):
                q, n = _exact(queries[own], nodes, least)
                yield own[q], n
                continue
            near, score = graph.search(queries[own].astype(np.float32), beam)
            wider = (score >= least).all(axis=1)
            full.append(own[wider])
            q, c = np.nonzero((score >= least - 1e-4) & (near >= 0) & ~wider[:, None])
            n = near[q, c]
            linked = np.einsum("ij,ij->i", queries[own[q]], nodes[n]) >= least
            yield own[q[linked]], n[linked]
        rows, beam = np.concatenate([*full, np.zeros(0, int)]), len(nodes)


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Group numbers after uniting the groups of each pair (a, b)."""
    while True:
        x, y = group[a], group[b]
        if (x == y).all():
            return group
        low = np.minimum(x, y)
        np.minimum.at(group, x, low)
        np.minimum.at(group, y, low)
        while (group[group] != group).any():
            group = group[group]


def _compare(least: float):
    """Search the vectors of one shard in the graph of another (or its own)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, copies, vectors = _unpack(row["left"])
                layers = [np.frombuffer(x, np.int32).reshape(-1, 32) for x in row["left"]["layers"]]
                graph, alone = Graph(vectors, layers), row["left"]["part"] == row["right"]["part"]
                more_ids, more_copies, queries = _unpack(row["right"]) if not alone else (ids[:0], copies[:0], vectors)
                shift = 0 if alone else len(ids)
                ids, copies = np.concatenate([ids, more_ids]), np.concatenate([copies, more_copies])
                group, count = np.arange(len(ids)), np.zeros(len(ids))
                for q, n in links_between(graph, vectors, queries, least):
                    q = q + shift
                    q, n = q[q != n], n[q != n]
                    count += np.bincount(q, copies[n], len(ids))
                    if not alone:
                        count += np.bincount(n, copies[q], len(ids))
                    group = join_groups(group, q, n)
                root = np.full(len(ids), np.iinfo(np.int64).max)
                np.minimum.at(root, group, ids)
                some = count > 0
                yield pa.record_batch({
                    "vec_id": pa.array(ids[some]), "links": pa.array(count[some].astype(np.int64)), "root": pa.array(root[group][some]),
                })

    return run


def _unpack(shard: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, copies = np.frombuffer(shard["ids"], "<i8"), np.frombuffer(shard["copies"], "<i8")
    return ids, copies, _unit(np.frombuffer(shard["vectors"], float).reshape(len(ids), -1))


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is at least
    ``least``.

    Takes vec_id (unique), embedding (array of numbers) and label; other columns
    are ignored. Returns a row per vector: vec_id, n_links (vectors linked
    directly), component_id (smallest vec_id reachable, itself included) and
    kept (whether it is that vector). A vector that is null, empty or zero, or
    holds a null or non-finite number, and one without a label, has no links;
    vectors of different lengths are never linked.

    Equal vectors are counted once. The vectors of a label are dealt into shards
    of bounded size; each pair of shards is one task, which reports counts and a
    spanning link per vector, not all pairs. Links found are exact; the share
    of links found is audited against exact comparison in every task.
    """
    numbers = F.col("embedding").cast("array<double>")
    plain = ~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = embeddings.select("vec_id", "label", F.when(plain & F.col("label").isNotNull(), numbers).alias("numbers"))
    # Eight bytes per number, most significant first; adding 0.0 makes -0.0 equal to 0.0.
    rows = stored(rows.mapInArrow(_packed, "vec_id long, label int, size int, vector binary"), "vectors")
    usable = rows.filter("vector is not null")
    same = stored(usable.groupBy("label", "size", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct")
    parts = stored(same.groupBy("label", "size").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("parts")), "parts")
    dealt = same.join(parts, ["label", "size"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    shards = stored(dealt.groupBy("label", "size", "part").applyInArrow(_shard, SHARD), "graphs")
    pairs = parts.withColumn("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pairs = pairs.withColumn("b", F.explode(F.sequence("a", F.col("parts") - 1))).drop("parts")
    packed = F.struct(*shards.columns)
    left = shards.select("label", "size", F.col("part").alias("a"), packed.alias("left"))
    right = shards.select("label", "size", F.col("part").alias("b"), packed.alias("right"))
    work = pairs.join(left, ["label", "size", "a"]).join(right, ["label", "size", "b"]).select("left", "right")
    found = stored(work.mapInArrow(_compare(least), "vec_id long, links long, root long"), "links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    first = same.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "label", "size", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    return rows.join(first, ["label", "size", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["numbers"].to_pylist()
        yield pa.record_batch({
            "vec_id": batch["vec_id"], "label": batch["label"],
            "size": pa.array([x and len(x) for x in lists], pa.int32()),
            "vector": pa.array([x and (np.array(x) + 0.0).astype(">f8").tobytes() for x in lists], pa.binary()),
        })
