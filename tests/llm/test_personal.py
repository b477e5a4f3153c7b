"""Personal data against plain patterns. All personal data here is made up."""

import random
import re

import numpy as np
import pytest

from tidemark.llm import personal
from tidemark.llm.boosting import BoostedTrees


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9)
    return total % 10 == 0


def digits(m):
    return re.sub(r"[^0-9]", "", m[0])


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def base(text):
    found = [(m.start(), i, k, m.end()) for i, (k, (p, ok)) in enumerate(FORMATS.items()) for m in re.finditer(p, text or "") if ok(m)]
    return ",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(found))


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return personal.fit(spark.read.parquet(f"{sample_dir}/documents.parquet"))


def test_sample_documents(spark, sample_dir, model):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = personal.find(docs, model).collect()
    assert len(rows) == len(texts) and sum(r.n_email + r.n_phone for r in rows) > 20
    for r in rows:
        assert r.base == base(texts[r.doc_id])
        assert set(r.base.split(",")) <= set(r.spans.split(","))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [r.base.count(k) for k in FORMATS]


def test_random_strings(model):
    rng = random.Random(8)
    pieces = ["a", "@", "b.c", ".", "-", " ", "+1", "4111 1111 1111 1111", "255", "256", "10.0.0.1", "(", ")", "7", "00", "é", "x%", "@d.e"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert personal.listed(personal.fixed_formats(text)) == base(text), text


def test_written_out_addresses_are_proposed():
    for address in ("jane(at)example.org", "jane [at] example.org", "jane at example dot org", "jane(at)example(dot)org"):
        assert personal.proposals(f"mail {address}, please") == [(5, 0, 5 + len(address))]


def test_long_and_null_texts(frame, model):
    texts = [None, "", "a" * 200_000 + "@", "1" * 100_000, "mail a@b.cd and +1 (555) 010-2345 now"]
    df = frame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in personal.find(df, model).collect()}
    assert [got[i].base for i in range(4)] == [""] * 4 and got[0].redacted is None and got[1].redacted == ""
    assert got[4].redacted == "mail [email] and [phone] now"
    nothing = personal.fit(df.limit(0))
    assert nothing.spans(texts[4])[1] == nothing.spans(texts[4])[0] and personal.find(df.limit(0), model).count() == 0


def test_trees_learn_a_rule():
    rng = np.random.default_rng(9)
    x = rng.integers(0, 10, (3000, 5)).astype(float)
    y = ((x[:, 0] > 4) != (x[:, 3] > 6)).astype(float)
    trees = BoostedTrees().fit(x[:2000], y[:2000])
    assert ((trees.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97


def test_every_document_is_learnt_from(spark, monkeypatch):
    seen, fit = [], BoostedTrees.fit
    monkeypatch.setattr(BoostedTrees, "fit", lambda self, x, y, count: seen.append(count.sum()) or fit(self, x, y, count))
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat('mail a', id % 10, '@b.cd') AS text")
    personal.fit(docs)
    held = docs.filter("pmod(xxhash64(doc_id), 4) = 3").count()
    assert seen == [2 * (30_000 - held)]  # each address as it stands and rewritten
