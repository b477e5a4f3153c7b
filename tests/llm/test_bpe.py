"""Token ids against the tokenizers library, and exact round trips."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def check(spark_rows, texts, library):
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in spark_rows}
    for i, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False)), repr(text)[:80]


def test_odd_texts(frame, library):
    rng = random.Random(2)
    # Texts made up for the test: white space, marks, digits, emoji, added tokens and very long words.
    texts = [None, "", " ", "\n\n  x \u0085y\x1c\x1d z", "it's we'll DON'T I'm", "naïve Straße 東京 🙂👩‍👩‍👧", "a<|endoftext|>b <|endoftext|>",
             "<|endoftext|>", "12345 6,789.00!!", "a" * 5000, "the" * 900, "=" * 300, "é" * 700]
    texts += ["".join(rng.choices("ab ctheing\n\t'.,1é", k=rng.randint(1, 200))) for _ in range(300)]
    rows = list(enumerate(texts))
    df = frame([(i, t, b"x") for i, t in rows], "doc_id long, text string, ids binary")
    check(bpe.decode(bpe.encode(df, PATH), PATH).collect(), rows, library)


def test_sample_documents(spark, sample_dir, library):
    df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    check(bpe.decode(bpe.encode(df, PATH), PATH).collect(), [(r.doc_id, r.text) for r in df.collect()], library)


def test_empty_table(frame):
    assert bpe.encode(frame([], "doc_id long, text string"), PATH).count() == 0
