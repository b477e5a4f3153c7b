"""Near-duplicate passages: planted ones are found, others are not."""

import random

import numpy as np

from tidemark.llm import passages


def brute_windows(x, y, span):
    """Every pair of minima of a window, with the widest stretch that keeps both."""
    out = set()
    for i in range(len(x) - span + 1):
        places, low, high = [], 0, len(x)
        for values in (x, y):
            at = min(range(i, i + span), key=lambda k: values[k])
            first = end = at
            while first and values[first - 1] > values[at]:
                first -= 1
            while end < len(values) and values[end] >= values[at]:
                end += 1
            places.append(at)
            low, high = max(low, first), min(high, end)
        out.add((low, *places, high))
    return out


def test_joint_windows():
    rng = np.random.default_rng(2)
    for n in (3, 10, 200):
        x, y = (rng.permutation(n).astype(np.uint64) << np.uint64(30) for _ in range(2))
        got = list(zip(*(column.tolist() for column in passages.joint_windows(x, y, 10))))
        assert len(got) == len(set(got)) and set(got) == brute_windows(x.tolist(), y.tolist(), 10)


def test_passages_of_lines_known_from_elsewhere(frame):
    """Each line of a passage also stands in earlier documents, which don't hold
    the passage; its second copy must lead to its first."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]  # invented text
    docs, want = [], []

    def add(*parts):
        body = [rng.choices(words, k=60), *parts, rng.choices(words, k=60)]
        docs.append((len(docs), " ".join(w for part in body for w in part)))
        return len(docs) - 1

    passages_of = [[rng.choices(words, k=size) for _ in range(lines)] for lines, size in [(2, 30), (4, 13)] for _ in range(150)]
    for passage in passages_of:
        for line in passage:
            add(line)
    for passage in passages_of:
        first = add(*passage)
        want.append((add(*passage), first))
    rows = passages.repeated_passages(frame(docs, "doc_id long, text string")).collect()
    linked = {(r.doc_id, r.first_doc_id) for r in rows}
    for kind in (want[:150], want[150:]):
        assert len(linked & set(kind)) >= 0.95 * len(kind)


def test_planted_passages(frame):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]  # invented text
    shared = [rng.choices(words, k=k) for k in (50, 52, 60, 90, 300)]
    short = rng.choices(words, k=30)
    docs, want = [], {}
    for d in range(200):
        body = rng.choices(words, k=rng.randint(60, 300))
        if d % 2:
            which = rng.randrange(len(shared))
            passage = list(shared[which])
            if d % 4 == 1 and len(passage) > 80:
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randint(0, len(body))
            body[at:at] = passage
            want.setdefault(which, []).append(d)
        else:
            body += short
        docs.append((d, " ".join(body), 0))
    docs += [(500, None, 0), (501, "", 0), (502, "one two", 0)]
    df = frame(docs, "doc_id long, text string, value int")
    rows = passages.repeated_passages(df).collect()
    linked = {(r.doc_id, r.first_doc_id) for r in rows}
    assert {(d, ds[0]) for ds in want.values() for d in ds[1:]} <= linked
    of = {d: k for k, ds in want.items() for d in ds}
    assert all(of.get(a, -1) == of.get(b, -2) for a, b in linked)
    text = {d: (t or "").split() for d, t, _ in docs}
    for r in rows:
        assert r.similarity >= 0.8 and r.end - r.start >= 40
        assert text[r.doc_id][r.start] == text[r.first_doc_id][r.first_start]
    assert passages.repeated_passages(df.limit(0)).count() == 0


def test_no_similar_passage_is_missed(frame):
    """Passages with a changed word, whose halves stand in many earlier documents,
    and chains in which only neighbours are similar: all are joined by rows."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(5000)]  # invented text
    docs, groups = [], []

    def add(*parts):
        body = [rng.choices(words, k=60), *parts, rng.choices(words, k=60)]
        docs.append((len(docs), " ".join(w for part in body for w in part)))
        return len(docs) - 1

    for _ in range(60):
        passage = rng.choices(words, k=60)
        for _ in range(3):
            add(passage[:32]), add(passage[28:])
        groups.append([add(passage), add([*passage[:30], "changed", *passage[31:]])])
    for _ in range(20):
        passage, chain = rng.choices(words, k=100), []
        for at in (20, 40, 60, 80):
            chain.append(add(passage))
            passage = [*passage[:at], "changed", *passage[at + 1 :]]
        groups.append(chain)
    rows = passages.repeated_passages(frame(docs, "doc_id long, text string")).collect()
    root = {d: d for d, _ in docs}
    for a, b in sorted((r.doc_id, r.first_doc_id) for r in rows):
        old, new = root[a], root[b]
        root = {d: new if r == old else r for d, r in root.items()}
    assert all(len({root[d] for d in group}) == 1 for group in groups)
    assert len(set(root.values())) == len(docs) - sum(len(group) - 1 for group in groups)


def test_similar_parts_at_the_threshold():
    rng = np.random.default_rng(6)
    for run, gap, other_gap, similar in [(36, 9, 9, True), (33, 4, 12, True), (33, 4, 13, False), (20, 5, 5, False), (21, 5, 5, True)]:
        left, right, *rest = (rng.integers(1, 1 << 62, n).astype(np.uint64) for n in (run, run, 50, 50, gap, other_gap, 50, 50))
        a = np.concatenate([rest[0], left, rest[2], right, rest[4]])
        b = np.concatenate([rest[1], left, rest[3], right, rest[5]])
        found = [part[:4] for part in passages.similar_parts(a, b, 80)]
        assert found == [(50, 50 + 2 * run + gap, 50, 50 + 2 * run + other_gap)] * similar


def test_similar_parts_may_overlap():
    """A changed stretch on either side of a common one: each half is similar, the whole is not."""
    rng = np.random.default_rng(7)
    a = rng.integers(1, 1 << 62, 120).astype(np.uint64)
    b = a.copy()
    for at in (30, 80):
        b[at : at + 8] = rng.integers(1, 1 << 62, 8)
    b[:5] = b[-5:] = 0
    parts = [part[:2] for part in passages.similar_parts(a, b, 80)]
    assert parts == [(5, 80), (38, 115)]


def test_texts_are_hashed_once(spark, frame, monkeypatch):
    """The windows of a text are computed once, for counting and for use."""
    seen, windows = spark.sparkContext.accumulator(0), passages._windows

    def counted(span):
        def run(batches):
            for batch in batches:
                seen.add(len(batch))
                yield from windows(span)(iter([batch]))

        return run

    monkeypatch.setattr(passages, "_windows", counted)
    rng = random.Random(9)
    shared = [f"w{i}" for i in range(60)]  # invented text
    docs = [(d, " ".join(shared + [f"v{rng.randrange(5000)}" for _ in range(60)])) for d in range(4)]
    rows = passages.repeated_passages(frame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows} == {1, 2, 3} and seen.value == len(docs)
