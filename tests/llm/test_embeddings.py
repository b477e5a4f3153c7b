"""Links between embeddings against comparing all pairs."""

import numpy as np

from tidemark.llm import embeddings
from tidemark.llm.hnsw import Graph


def usable(v, label):
    return label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)


def brute(rows, least=0.93):
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, label in rows if usable(v, label)}
    label_of = {i: (label, len(v or ())) for i, v, label in rows}
    links = {i: [j for j in unit if j != i and i in unit and label_of[i] == label_of[j] and unit[i] @ unit[j] >= least] for i in label_of}
    out = {}
    for i in sorted(links):
        if i not in out:
            todo = [i]
            while todo:
                j = todo.pop()
                if j not in out:
                    out[j] = i
                    todo += links[j]
    return {i: (len(links[i]), out[i], out[i] == i) for i in links}


def found(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


def test_sample_embeddings(spark, sample_dir):
    df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    assert found(embeddings.near_duplicate_vectors(df)) == brute([(r.vec_id, r.embedding, r.label) for r in df.collect()])


def test_several_shards_and_odd_rows(frame, monkeypatch):
    monkeypatch.setattr(embeddings, "SHARD_ROWS", 90)
    rng = np.random.default_rng(5)
    middle = rng.normal(size=(40, 12))
    rows = [(int(i), [float(x) for x in middle[rng.integers(40)] + rng.normal(size=12) * 0.2], int(rng.integers(2))) for i in rng.permutation(700)]
    rows += [(1000 + i, rows[0][1], rows[0][2]) for i in range(30)]
    rows += [(2000, None, 1), (2001, [], 1), (2002, [0.0] * 12, 1), (2003, [1.0, None], 1), (2004, [float("nan")] * 12, 1),
             (2005, [float("inf")] * 12, 1), (2006, rows[0][1], None), (2007, [1.0, 2.0], 1), (2008, [2.0, 4.0], 1)]
    df = frame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, part int")
    assert found(embeddings.near_duplicate_vectors(df)) == brute(rows)
    assert embeddings.near_duplicate_vectors(df.limit(0)).count() == 0


def test_graph_recall():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(6000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = vectors[:200] + rng.normal(size=(200, 32)) * 0.05
    near, _ = Graph(vectors).search(queries.astype(np.float32), 64)
    true = np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(near[:, :10], true)]) >= 9
