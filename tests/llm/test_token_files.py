import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.llm import range_coder, token_files


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def words(path):
    with open(path, encoding="utf-8") as f:
        return token_files.Words(f.read())


@given(st.lists(st.integers(0, 65534), max_size=5000) | st.lists(st.sampled_from([0, 1, 65534]), max_size=5000))
@settings(max_examples=25, deadline=None)
def test_coder_round_trip(ids):
    blocks = range_coder.encode(np.array(ids, np.int64))
    assert range_coder.decode(blocks, len(ids)).tolist() == ids


def test_coder_learns():
    rng = random.Random(4)
    phrases = [[rng.randrange(49_000) for _ in range(8)] for _ in range(30)]
    ids = np.array([i for _ in range(3000) for i in rng.choice(phrases)])
    assert sum(map(len, range_coder.encode(ids))) < 0.6 * len(ids)  # 16 bits each before


def test_coder_knows_common_ids():
    """Ids in random order, of which 50 occur: 5.6 bits each are needed."""
    ids = np.random.default_rng(5).choice(np.random.default_rng(6).integers(0, 49_000, 50), 40_000)
    assert 8 * sum(map(len, range_coder.encode(ids))) < 6.5 * len(ids)


PARTS = ["<|endoftext|>", "don't", "I'LL", "a\x1cb", " ", " ", "é", " ́x", "ΣΑΣ", "İx", "ﬁ", "Ⅷ9²", "日本", "##", "'s'", "\x00", "𝔘", "×÷", "퟿"]


@given(st.lists(st.text(max_size=8) | st.sampled_from(PARTS), max_size=12))
@settings(max_examples=300, deadline=None)
def test_words_match_library(words, library, parts):
    for text in (" ".join(parts), "".join(parts)):
        assert np.frombuffer(words.encode([text])[0], "<u2").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("run", [token_files.RUN, 40])
def test_files_keep_all_ids(spark, frame, scratch, path, library, monkeypatch, run):
    monkeypatch.setattr(token_files, "RUN", run)
    rows = [(i * 3, t, "en") for i, t in enumerate([None, "", "Plain words.", "x" * 5000, "same", "same", "é ñ 12"] * 9)]
    docs = frame(rows, "doc_id long, text string, part string")
    token_files.write(docs, path, f"{scratch}/ids")
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read(spark, f"{scratch}/ids").collect()}
    start = 0
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert got.pop(doc_id) == (start, ids)
        start += len(ids)
    assert not got


def test_damage_is_found(spark, frame, scratch, path):
    token_files.write(frame([(1, "some words")], "doc_id long, text string"), path, f"{scratch}/ids")
    files = spark.read.parquet(f"{scratch}/ids").withColumn("checks", F.transform("checks", lambda c: c + 1))
    files.write.parquet(f"{scratch}/damaged")
    with pytest.raises(Exception, match="damaged block"):
        token_files.read(spark, f"{scratch}/damaged").collect()


def test_empty_table(spark, scratch, path):
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), path, f"{scratch}/ids")
    assert token_files.read(spark, f"{scratch}/ids").collect() == []
