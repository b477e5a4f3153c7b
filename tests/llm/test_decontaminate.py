"""Benchmark passages against a plain search and planted edits."""

import random
import re

from tidemark.llm.decontaminate import Q, PassageIndex, alignment, contaminated, folded

SCHEMA = "doc_id long, text string, item_id string"


def flat(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "").lower()


def test_sample_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    items = spark.read.parquet(f"{sample_dir}/benchmark.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    passages = {r.item_id: r.text for r in items.collect()}
    rows = contaminated(docs, items).collect()
    exact = {(d, i) for d, t in texts.items() for i, p in passages.items() if flat(p).strip() in flat(t)}
    assert exact and exact <= {(r.doc_id, r.item_id) for r in rows}
    for r in rows:
        if r.edits == 0:
            assert flat(texts[r.doc_id][r.start : r.end]) == flat(passages[r.item_id]).strip()


def test_planted_edits(frame):
    rng = random.Random(6)
    # Invented text: words of random letters, passages planted with random edits.
    text = lambda n: " ".join("".join(rng.choices("abcdefghé", k=rng.randint(2, 8))) for _ in range(n))
    items = [(i, text(rng.randint(12, 60))) for i in range(20)]
    upper = lambda t: re.sub("[a-z]", lambda m: m[0].upper(), t)
    docs, want = [], set()
    for d in range(120):
        i, p = rng.choice(items)
        out = list(p)
        for _ in range(rng.randint(0, len(p.encode()) // 12)):
            at = rng.randrange(len(out))
            out[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "q"])
        docs.append((d, text(40) + " " + upper("".join(out)).replace(" ", "\n ") + " " + text(40), "x"))
        if alignment(folded(p)[0], folded(upper("".join(out)))[0])[0] <= PassageIndex([(i, p)]).edits[0]:
            want.add((d, i))
    docs += [(500, None, None), (501, "", None), (502, text(30_000), None), (503, "short", None)]
    bench = frame([*items, (90, None), (91, "tiny"), (None, text(20)), items[0]], "item_id long, text string")
    got = [(r.doc_id, r.item_id) for r in contaminated(frame(docs, SCHEMA), bench).collect()]
    assert set(got) == want and len(got) == len(want) > 90


def test_empty_tables(frame):
    none, one = frame([], "item_id long, text string"), frame([(1, "some text to search", "x")], SCHEMA)
    assert contaminated(one, none).count() == 0
    assert contaminated(one.limit(0), one.selectExpr("1L as item_id", "text")).count() == 0
    assert Q == 8
