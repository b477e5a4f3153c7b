"""Shard loads, groups and slots."""

import zlib
from collections import defaultdict

from tidemark.llm.sharding import balanced_shards, longest_first


def check(docs, rows, slack):
    texts, loads, slots, at = dict(docs), defaultdict(int), defaultdict(list), defaultdict(set)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        at[data].add(r.shard)
    assert all(len(s) == 1 for s in at.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(loads) <= set(range(8)) and max(loads.values()) - min(loads[i] for i in range(8)) <= slack


def test_sample_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    pairs = [(r.doc_id, r.text) for r in docs.collect()]
    check(pairs, balanced_shards(docs).collect(), 0.02 * sum(len(t or "") for _, t in pairs) / 8)


def test_hot_text_nulls_and_empty_table(frame):
    pairs = [(i, "same text") for i in range(40)] + [(100, None), (101, ""), (102, "é")]
    df = frame([(i, t, 0) for i, t in pairs], "doc_id long, text string, shard int")
    check(pairs, balanced_shards(df).collect(), 400)
    assert balanced_shards(df.limit(0)).count() == 0


def test_largest_first_by_load():
    assert longest_first([("a", 5), ("b", 4), ("c", 3), ("d", 3)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}
