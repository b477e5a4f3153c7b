"""Near-duplicate groups against a comparison of all pairs."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa

from tidemark.llm import minhash

# Texts made up for the test.
WORDS = [f"w{i}" for i in range(4000)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(docs, percent=85):
    sets, parent = {d: shingles(t) for d, t in docs}, {d: d for d, _ in docs}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {d: (len(s), root(d), root(d) == d) for d, s in sets.items()}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_groups_equal_all_pairs(frame):
    rng = random.Random(1)
    base = [rng.choices(WORDS, k=rng.choice([60, 200, 900])) for _ in range(12)]
    texts = [None, "", " \n\t", "one", "ONE", "one two three four", "One  two\nthree four", "one two three four five"]
    for words in base:
        for _ in range(14):  # a chain of edits: late versions differ from early ones
            words = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 90))):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words).upper() if rng.random() < 0.3 else "  ".join(words))
    ids = rng.sample(range(10_000), len(texts))
    docs = list(zip(ids, texts))
    df = frame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, shingles string, component int")
    assert found(minhash.near_duplicates(df)) == brute(docs)


def test_link_behind_many_better_signature_matches():
    """The only two similar texts agree in fewer signature places with each other
    than either does with 300 more."""
    words = WORDS[:200]
    texts = [words, *([*words[:100], *(f"{i}x{k}" for k in range(100))] for i in range(300)), [*words[:199], "last"]]
    signatures = np.tile(np.arange(len(minhash.SLOTS), dtype="<u4"), (len(texts), 1))
    signatures[1:, -6:] = 5000
    signatures[-1, -12:] = 5000
    n = len(texts)
    block = pa.table({
        "doc_id": np.arange(n), "component": np.arange(n), "side": np.full(n, 2), "place": np.zeros(n, int),
        "signature": pa.array([s.tobytes() for s in signatures], pa.binary()), "text": [" ".join(t) for t in texts],
    })
    links = minhash._joining_links(minhash.fewest_matches(0.85, 1e-4), 85)(block).to_pylist()
    assert [{link["a"], link["b"]} for link in links] == [{0, n - 1}]


def test_sample_documents(spark, sample_dir):
    df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert found(minhash.near_duplicates(df)) == brute([(r.doc_id, r.text) for r in df.collect()])


def test_few_unwanted_texts_are_moved(spark):
    docs = spark.range(-20_000, 20_000).selectExpr("id AS doc_id", "'text' AS text")
    wanted = docs.select("doc_id").filter("doc_id % 9 = 0")
    got = {r.doc_id for r in minhash._narrowed(docs, wanted).collect()}
    want = {r.doc_id for r in wanted.collect()}
    assert want <= got and len(got - want) < 0.08 * 40_000
    assert minhash._narrowed(docs, wanted.limit(0)).count() == 0


def test_empty_table(frame):
    assert minhash.near_duplicates(frame([], "doc_id long, text string")).count() == 0


def test_bounds_keep_similar_pairs():
    bounds = minhash.fewest_matches(0.85, 1e-6)
    rng = np.random.default_rng(3)
    left = rng.integers(0, 1 << 32, (20_000, len(minhash.SLOTS)), dtype=np.uint32)
    right = np.where(rng.random(left.shape) < 0.85, left, left + 1)
    assert len(minhash.plausible(left, right, bounds)) >= 19_995
    right = np.where(rng.random(left.shape) < 0.3, left, left + 1)
    assert len(minhash.plausible(left, right, bounds)) < 20
