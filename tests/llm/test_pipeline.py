"""The stages in order, and what each of them drops or changes."""

import re

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    columns, seen = docs.columns, [docs.count()]
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sample_dir).cache()
        assert docs.columns == columns
        seen.append(docs.count())
    assert seen[0] == seen[1] > seen[2] > seen[3] == seen[4]
    assert not [r for r in docs.collect() if re.search("AKIA[A-Z0-9]{16}|[0-9a-f]{24}", r.text) or r.n_chars != len(r.text)]
    tokens = pipeline.STAGES[-1][1](spark, docs, sample_dir)
    assert tokens.count() == seen[4] and tokens.filter("n_tokens = 0").isEmpty()


def test_odd_rows(frame, sample_dir, spark):
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (3, "?! 12", "en", "s", 5), (4, "some plain text", None, None, None)]
    rows += [(5, "some plain text", "en", "s", 15), (6, "other words stand here", "en", "s", 22)]
    docs = frame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, sample_dir)
    assert sorted(r.doc_id for r in docs.collect()) == [4, 6]
