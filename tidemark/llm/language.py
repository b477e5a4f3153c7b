"""Language identification by error-correcting output codes."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rolling import FOLD
from tidemark.llm.scratch import in_share

BUCKETS = 4096  # hashed byte trigrams
SAMPLE_ROWS = 3000  # labelled rows that the classifiers are fitted on, about
CLOSE = 0.75  # a score below this is marked as ambiguous
LETTER = regex.compile(r"\p{L}")


def trigram_shares(text: str) -> np.ndarray:
    """Root of each hashed byte trigram's share of a whole text."""
    data = FOLD[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)].astype(np.uint32)
    if len(data) < 3:
        data = np.concatenate([data, np.full(3 - len(data), 32, np.uint32)])
    packed = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    found = np.bincount((packed * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(found / len(packed)).astype(np.float32)


def codewords(classes: int) -> np.ndarray:
    """A row of +1 and -1 per class. Up to seven classes get every split of the
    classes into two sides; more get random splits, the best spread of 50 draws."""
    if classes <= 7:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=classes - 1) if -1 in rest]
        return np.array(splits, np.float32).reshape(-1, classes).T
    rng, bits = np.random.default_rng(5), 10 * int(np.ceil(np.log2(classes)))
    draws = [rng.choice(np.array([-1, 1], np.float32), (classes, bits)) for _ in range(50)]
    return max(draws, key=lambda c: -np.max(c @ c.T - 2 * bits * np.eye(classes)))


@dataclass
class LanguageModel:
    """Binary classifiers, one per bit of the codewords."""

    names: list[str]
    codes: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score of one text; ``und`` and 0 without letters."""
        if not text or not self.names or not LETTER.search(text):
            return "und", 0.0
        if len(self.names) == 1:
            return self.names[0], 1.0
        margins = trigram_shares(text) @ self.weights + self.offset
        loss = np.logaddexp(0, -self.codes * margins) @ self.trust
        odds = np.exp(loss.min() - loss)
        return self.names[int(loss.argmin())], float(odds.max() / odds.sum())


def fit(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on about ``rows`` rows of ``labelled`` (doc_id, text, lang), as many of each
    language where there are enough, so that a rare one is learned, too. Rows with a
    null text or language are left out."""
    known = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [trigram_shares(t).tobytes() for t in batch["text"].to_pylist()]
            yield pa.record_batch({"lang": batch["lang"], "shares": pa.array(values, pa.binary())})

    counts = known.groupBy("lang").count().collect()  # a row per language
    wanted = {r.lang: rows / len(counts) / r["count"] for r in counts}
    chosen = F.lit(False)
    for lang, share in wanted.items():
        chosen = chosen | (F.col("lang") == lang) & (in_share(F.col("doc_id"), share) if share < 1 else F.lit(True))
    found = known.filter(chosen).mapInArrow(shares, "lang string, shares binary").collect()
    names = sorted({r.lang for r in found})
    codes = codewords(len(names)) if names else np.zeros((0, 0), np.float32)
    x = np.frombuffer(b"".join(bytes(r.shares) for r in found), np.float32).reshape(-1, BUCKETS)
    target = codes[[names.index(r.lang) for r in found]] if names else np.zeros((0, 0), np.float32)
    weights, offset = _logistic(x, target)
    right = ((x @ weights + offset) * target > 0).mean(axis=0) if len(x) else np.zeros(0)
    return LanguageModel(names, codes, weights, offset, np.maximum(right - 0.5, 0.01) * 2)


def _logistic(x: np.ndarray, target: np.ndarray, rounds: int = 200, penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions for all bits at once, by accelerated gradient steps."""
    weights = ahead = np.zeros((BUCKETS + 1, target.shape[1]), np.float32)
    if not x.size or not target.size:
        return weights[:-1], weights[-1]
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    for k in range(rounds):  # rows have norm sqrt(2), so the gradient's slope is at most 1/2
        pull = target / (1 + np.exp(np.clip(target * (x @ ahead), -30, 30)))
        after = ahead + 2 * (x.T @ pull / len(x) - penalty * ahead)
        weights, ahead = after, after + k / (k + 3) * (after - weights)
    return weights[:-1], weights[-1]


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous to (doc_id, text).

    Whole texts are read. A null text or one without letters gives ``und`` with
    score 0, as does a model without languages. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said = [model.predict(t) for t in batch["text"].to_pylist()]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array([s[0] for s in said], pa.string()),
                "score": pa.array([s[1] for s in said], pa.float64()),
                "ambiguous": pa.array([s[1] < CLOSE for s in said], pa.bool_()),
            })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text has a language, with all their columns; a
    null ``lang`` is replaced by the prediction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said = pa.array([model.predict(t)[0] for t in batch["text"].to_pylist()], pa.string())
            lang = pc.coalesce(batch["lang"].cast(pa.string()), said)
            filled = batch.set_column(batch.schema.get_field_index("lang"), "lang", lang)
            yield filled.filter(pc.not_equal(said, "und"))

    return docs.mapInArrow(run, docs.schema)
