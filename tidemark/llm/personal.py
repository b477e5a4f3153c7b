"""Personal data in text: fixed formats, and spans chosen by boosted trees."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place in KINDS, end

IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DIGIT = re.compile("[0-9]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

# Wider formats that may also be personal data: written-out address signs, and
# groups of digits with up to two separators between them.
AT = re.compile(r"@|\x20?(?:\(at\)|\[at\])\x20?|\x20at\x20(?=[A-Za-z0-9-]+\x20dot\x20)")
SIGNS = ("@", "(at)", "[at]", "\x20dot\x20")  # every match of AT comes with one of these
LOOSE_DOMAIN = re.compile(r"[A-Za-z0-9-]+((?:\.|\x20?(?:\(dot\)|\[dot\])\x20?|\x20dot\x20)[A-Za-z0-9-]+)+")
NUMBER = re.compile(r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}")

# Words that announce personal data, by kind.
CUES = (
    re.compile(r"\b(e-?mail|mail|contact|write)\W*(\w+\W+)?$", re.I),
    re.compile(r"\b(ip|host|server|address|login)\W*(\w+\W+)?$", re.I),
    re.compile(r"\b(card|visa|credit|account|pay)\W*(\w+\W+)?$", re.I),
    re.compile(r"\b(phone|tel|call|mobile|fax|cell|dial)\W*(\w+\W+)?$", re.I),
)
LONGEST = 255  # longer spans and higher counts look alike to the trees
PRECISION = 0.98  # share of right spans that a threshold must reach on held-out ones


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum that card numbers carry."""
    twice = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def _addresses(text: str, signs: re.Pattern, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Addresses around each sign. Looking back from the sign keeps the time in
    proportion to the text, however long a run of letters is."""
    free = 0
    for sign in signs.finditer(text):
        start = sign.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < sign.start() and (end := domain.match(text, sign.end())):
            yield start, end.end()
            free = end.end()


def _small(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255


def fixed_formats(text: str) -> list[Span]:
    """Every address, IP number, card and phone number in its usual format."""
    found = [(s, 0, e) for s, e in _addresses(text, re.compile("@"), DOMAIN)] if "@" in text else []
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(map(_small, m[0].split(".")))]
        for m in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def proposals(text: str) -> list[Span]:
    """Spans that may be personal data; the same digits may be proposed twice."""
    found = [(s, 0, e) for s, e in _addresses(text, AT, LOOSE_DOMAIN)] if any(sign in text for sign in SIGNS) else []
    for m in NUMBER.finditer(text) if DIGIT.search(text) else ():
        digits = re.sub("[^0-9]", "", m[0])
        if m[0].count(".") == 3 and len(re.findall("[0-9]+", m[0])) == 4:
            found.append((m.start(), 1, m.end()))
        if 12 <= len(digits) <= 19:
            found.append((m.start(), 2, m.end()))
        if 9 <= len(digits) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def describe(kind: int, words: str, before: str, after: str) -> list[float]:
    """Features of a span: its kind, its format and what stands around it."""
    digits, groups = re.sub("[^0-9]", "", words), [len(g) for g in re.findall("[0-9]+", words)] or [0]
    parts = re.findall("[0-9]+", words)
    sizes = [len(words), len(digits), len(groups), max(groups), min(groups), words.count("."), words.count("-"), words.count(" ")]
    return [
        *(float(kind == k) for k in range(len(KINDS))), *(min(n, LONGEST) for n in sizes), words.startswith("+"), "(" in words,
        bool(digits) and passes_luhn(digits), all(map(_small, parts)), "@" in words or " at " in words or "at)" in words or "at]" in words,
        CUES[kind].search(before) is not None, before[-1:].isalnum(), after[:1].isalnum(),
    ]


def rewritten(kind: int, words: str) -> str:
    """The same data as people also write it."""
    if kind == 0:
        return words.replace("@", " at ").replace(".", " dot ")
    if kind == 2:
        digits = re.sub("[^0-9]", "", words)
        return ". ".join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return re.sub(r"^\+[0-9]{1,3}[\x20-]?", "", words) if kind == 3 else words


@dataclass
class PersonalDataModel:
    """Trees that judge proposals, and the score from which each kind counts."""

    trees: BoostedTrees
    least: list[float]

    def spans(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """Spans of fixed format, and all spans with those the trees add."""
        text = text or ""
        base = fixed_formats(text)
        new = [s for s in proposals(text) if not any(b[0] < s[2] and s[0] < b[2] for b in base)]
        if new:
            score = self.trees.predict(np.array([describe(k, text[s:e], text[max(0, s - 30) : s], text[e : e + 1]) for s, k, e in new], float))
            new = [s for s, value in zip(new, score) if value >= self.least[s[1]]]
        return base, sorted(base + new)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features and label of every proposal: 1 where it holds a span of fixed
    format, once as it stands and once rewritten after a word that announces it."""
    for batch in batches:
        rows, labels, held = [], [], []
        for text, out in zip(batch["text"].to_pylist(), batch["held"].to_pylist()):
            base = fixed_formats(text)
            for start, kind, end in base:
                before, after = text[max(0, start - 30) : start], text[end : end + 1]
                cue = ("e-mail ", "ip ", "card ", "phone ")[kind]
                rows += [describe(kind, text[start:end], before, after), describe(kind, rewritten(kind, text[start:end]), before + cue, after)]
                labels += [1, 1]
            for start, kind, end in proposals(text):
                if not any(s < end and start < e for s, _, e in base):
                    rows.append(describe(kind, text[start:end], text[max(0, start - 30) : start], text[end : end + 1]))
                    labels.append(0)
            held += [out] * (len(labels) - len(held))
        values = [np.array(r, np.float32).tobytes() for r in rows]
        yield pa.record_batch({"held": pa.array(held, pa.bool_()), "label": pa.array(labels, pa.int32()), "features": pa.array(values, pa.binary())})


def fit(docs: DataFrame) -> PersonalDataModel:
    """Fit on the proposals in all documents, labelled by the fixed formats:
    numbers that fail a format's own checks are the counterexamples.

    Spark counts the examples that look alike, so only one row for each
    description reaches the trees. Every fourth document, by a hash of its
    doc_id, is held out; a kind's threshold is the lowest score from which
    ``PRECISION`` of the held-out examples are right. Without such a score the
    trees add nothing of that kind.
    """
    texts = docs.filter("text is not null").select("text", (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 3).alias("held"))
    alike = texts.mapInArrow(_examples, "held boolean, label int, features binary").groupBy("held", "label", "features").count()
    found = sorted((r["held"], r["label"], bytes(r["features"]), r["count"]) for r in alike.collect())
    width = len(describe(0, "", "", ""))
    x = np.frombuffer(b"".join(r[2] for r in found), np.float32).reshape(-1, width).astype(float)
    held, y, count = (np.array([r[i] for r in found], kind) for i, kind in ((0, bool), (1, float), (3, float)))
    trees = BoostedTrees().fit(x[~held], y[~held], count[~held])
    x, y, count, least = x[held], y[held], count[held], []
    score = trees.predict(x)
    for kind in range(len(KINDS)):
        own = x[:, kind] == 1
        right = lambda t: np.average(y[own & (score >= t)], weights=count[own & (score >= t)])
        least.append(float(min((t for t in np.unique(score[own]) if t > 0.5 and right(t) >= PRECISION), default=2.0)))
    return PersonalDataModel(trees, least)


def listed(spans: list[Span]) -> str:
    """Spans as text: kind:start:end, joined by commas."""
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Find personal data in (doc_id, text); other columns are ignored.

    Returns doc_id, a count per kind and ``base`` for the fixed formats, and
    ``spans`` for everything found, both as ``kind:start:end`` in code points;
    ``redacted`` is the text with each span replaced by its kind in brackets.
    A null text has no spans and stays null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = [model.spans(t) for t in texts]
            counts = {f"n_{k}": pa.array([sum(s[1] == i for s in base) for base, _ in found], pa.int64()) for i, k in enumerate(KINDS)}
            yield pa.record_batch({
                "doc_id": batch["doc_id"], **counts,
                "base": pa.array([listed(base) for base, _ in found], pa.string()),
                "spans": pa.array([listed(spans) for _, spans in found], pa.string()),
                "redacted": pa.array([redact(t, spans) for t, (_, spans) in zip(texts, found)], pa.string()),
            })

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {counts}, base string, spans string, redacted string")


def redact(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with the spans replaced; overlapping ones become one mark."""
    out, free = [], 0
    for start, kind, end in spans:
        if start >= free:
            out += [text[free:start], f"[{KINDS[kind]}]"]
        free = max(free, end)
    return "".join([*out, text[free:]]) if out else text
