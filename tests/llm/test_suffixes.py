"""Repeated byte strings against a plain search."""

import random

import numpy as np
import pytest

from tidemark.llm import suffixes


def brute(docs, length=100):
    seen, out = set(), {}
    for d, text in sorted(docs, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\x01" * length
            seen.add(data[i : i + length])
        runs = bytes(gone).split(b"\x00")
        out[d] = (len(data), sum(map(bool, runs)), bytes(b for b, g in zip(data, gone) if not g))
    return out


def found(df):
    return {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in df.collect()}


def test_sample_documents(spark, sample_dir):
    df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert found(suffixes.without_repeats(df)) == brute([(r.doc_id, r.text) for r in df.collect()])


def odd_documents():
    rng = random.Random(7)
    # Invented text of few letters, with shared passages, repeats and periods.
    text = lambda n: "".join(rng.choices("abcé \n", k=n))
    shared = [text(n) for n in (99, 100, 101, 130, 400)]
    docs = [(i, "".join(rng.choice([text(rng.randint(0, 80)), rng.choice(shared), rng.choice(shared)[7:]]) for _ in range(6))) for i in range(150)]
    return docs + [(900, None), (901, ""), (902, "ab" * 400), (903, "a" * 1000), (904, "a" * 99), (905, shared[4] * 3), (-5, shared[1])]


def test_odd_texts(frame):
    docs = odd_documents()
    df = frame([(d, t, 1) for d, t in docs], "doc_id long, text string, start int")
    assert found(suffixes.without_repeats(df)) == brute(docs)
    assert suffixes.without_repeats(df.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [1, 9])
def test_crowded_anchors_are_narrowed(frame, monkeypatch, rows):
    monkeypatch.setattr(suffixes, "SHARD_ROWS", rows)
    docs = odd_documents()
    assert found(suffixes.without_repeats(frame(docs, "doc_id long, text string"))) == brute(docs)


def test_suffix_array_and_prefixes():
    rng = np.random.default_rng(3)
    for size in (0, 1, 5, 300):
        data = rng.integers(97, 99, size).astype(np.uint8)
        text = data.tobytes()
        order = suffixes.suffix_array(data, 1000)
        assert order.tolist() == sorted(range(size), key=lambda i: text[i:])
        shared = suffixes.common_prefixes(data, order)
        for k in range(1, size):
            a, b = text[order[k - 1] :], text[order[k] :]
            assert shared[k] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_later_rows():
    """All but the first place of each group, however often that one occurs."""
    new = np.array([True, False, False, True, True, False, False])
    assert suffixes._later(new, np.array([5, 3, 4, 9, 2, 2, 7])).tolist() == [0, 2, 5, 6]
    assert suffixes._later(new[:0], np.zeros(0, int)).tolist() == []


def test_texts_are_hashed_once(spark, frame, monkeypatch):
    """Texts are hashed once, however many steps use their anchors."""
    seen, marks = spark.sparkContext.accumulator(0), suffixes._marks

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield from marks(iter([batch]))

    monkeypatch.setattr(suffixes, "_marks", counted)
    docs = odd_documents()
    assert found(suffixes.without_repeats(frame(docs, "doc_id long, text string"))) == brute(docs)
    assert seen.value == len(docs)


def test_prefixes_of_some_suffixes():
    """Both suffixes move on behind a byte in which they differ."""
    data = np.frombuffer(b"abcdxefghi--abcdyefghi", np.uint8)
    order = np.array([0, 12, 1, 13, 2, 14, 3, 15, 4, 16, 5, 17])
    assert suffixes.common_prefixes(data, order)[1::2].tolist() == [4, 3, 2, 1, 0, 5]
