"""The manifest against a plain tree, on small made-up tables."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle

# Made-up tampering: every fifth row, by a checksum, lost its capital letters.
CHANGED = "if(crc32(string(doc_id)) % 5 = 0, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), text)"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    fields = [doc_id, source, lang, n_chars, text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])


def fold(nodes):
    """The top of a tree over ``nodes``, and each node's siblings on the way."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 16 * 16
            siblings[i] += [[nodes[first:place], nodes[place + 1:first + 16]]]
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], siblings


def plain(rows):
    order = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[3] == s), key=lambda r: r[0]) for s in order}
    tops = {s: fold([leaf(*r) for r in trees[s]]) for s in order}
    root, above = fold([tops[s][0] for s in order])
    out = {}
    for s, upper in zip(order, above):
        for r, lower in zip(trees[s], tops[s][1]):
            found = r
            if zlib.crc32(str(r[0]).encode()) % 5 == 0 and r[1] is not None:
                found = (r[0], "".join(c.lower() if "A" <= c <= "Z" else c for c in r[1]), *r[2:])
            at, proof = leaf(*found), ""
            for left, right in lower + upper:
                at, proof = digest(*left, at, *right), proof + "".join(left + right)
            out[r[0]] = (leaf(*r), tops[s][0], root, digest(proof), at, at == root)
    return out


def table(sources, seed=1):
    """Made-up rows; ``sources`` maps a source to its number of rows."""
    rng, rows = random.Random(seed), []
    for source, n in sources.items():
        for _ in range(n):
            text = rng.choice([None, "", "É Abc", "lower only", f"Row {len(rows)}"])
            rows.append((len(rows) * 7 + 3, text, rng.choice([None, "en"]), source, rng.choice([None, 12])))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("sources", [
    {"a": 1}, {"a": 16}, {"a": 17}, {None: 1, "a": 2}, {"a": 300, None: 40, "": 1, "é": 16, "Z": 33},
    {f"s{i}": 1 + i % 3 for i in range(40)},
], ids=["one row", "one run", "two runs", "two sources", "deep", "many sources"])
def test_equals_plain_tree(spark, sources):
    rows = table(sources)
    docs = spark.createDataFrame(rows, COLUMNS).withColumn("leaf", F.lit("clash")).repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in merkle.verify(docs, F.expr(CHANGED)).collect()}
    assert got == plain(rows)


def test_nodes_met_by_many_runs(spark, monkeypatch):
    monkeypatch.setattr(merkle, "SHARED", 2)
    rows = table({"a": 700, "b": 5}, seed=2)
    got = {r.doc_id: tuple(r)[1:] for r in merkle.verify(spark.createDataFrame(rows, COLUMNS), F.expr(CHANGED)).collect()}
    assert got == plain(rows)


def test_empty_table(spark):
    assert merkle.verify(spark.createDataFrame([], COLUMNS), F.col("text")).collect() == []
