"""Secrets in text: fixed formats, and random strings by Markov models.

Only DataFrame functions are used, so nothing leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Kind, pattern and the least length of its last group. A match whose group is
# shorter is dropped, and the search goes on behind it.
KINDS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
RANDOM = r"([A-Za-z0-9+/_=-]{20,})"
EDGE = 1.0  # log-likelihood ratio per character pair from which a string is random
FIRST, LAST = 43, 122  # "+" to "z": the characters of a candidate
WIDE = LAST - FIRST + 1
SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _marked(text: Column, pattern: str) -> Column:
    """``text`` cut before every match; each piece but the first is the match,
    its last group and the text behind it, with U+0002 between."""
    return F.split(F.regexp_replace(text, pattern, "\x01$0\x02$1\x02"), "\x01")


def _spans(pieces: Column, kind: str, rank: int, least: int) -> Column:
    """Positions of the matches in ``pieces``, in code points."""

    def step(done: Column, piece: Column) -> Column:
        part = F.split(piece, "\x02")
        end = done["at"] + F.char_length(part[0])
        span = F.struct(done["at"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        out = F.when(F.char_length(part[1]) >= least, F.array_append(done["out"], span)).otherwise(done["out"])
        return F.struct((end + F.char_length(part[2])).alias("at"), out.alias("out"))

    start = F.struct(F.char_length(pieces[0]).alias("at"), F.array().cast(SPAN).alias("out"))
    found = F.aggregate(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), start, step, lambda done: done["out"])
    return F.when(F.size(pieces) > 1, found).otherwise(F.array().cast(SPAN))


def _clean(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` as ``row``, and the text to search: null read as
    empty and the two marks replaced."""
    text = F.coalesce("text", F.lit(""))
    marks = F.contains(text, F.lit("\x01")) | F.contains(text, F.lit("\x02"))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.when(marks, F.translate(text, "\x01\x02", "\x03\x03")).otherwise(text).alias("text"))


def _fixed(docs: DataFrame) -> DataFrame:
    """Add ``base``, the spans of the fixed formats. Cheap tests for characters
    that a format needs spare most texts its pattern."""
    text = F.col("text")
    needs = {"assign": F.contains(text, F.lit("=")) | F.contains(text, F.lit(":")), "access": F.contains(text, F.lit("AKIA")), "hex": F.lit(True)}
    cut = docs.select("*", *[F.when(needs[k], _marked(text, p)).otherwise(F.array(text)).alias(k) for k, p, _ in KINDS])
    found = [_spans(F.col(k), k, rank, least) for rank, (k, _, least) in enumerate(KINDS)]
    return cut.select("row", "text", F.array_sort(F.concat(*found)).alias("base"))


def _pairs(word: Column) -> Column:
    """Index of each pair of neighbouring characters in the score table."""
    code = lambda i: F.ascii(F.substring(word, i, F.lit(1))) - FIRST
    return F.transform(F.sequence(F.lit(1), F.char_length(word) - 1), lambda i: code(i) * WIDE + code(i + 1))


def train(docs: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair: random against ordinary.

    Random strings are the secrets of fixed format in all documents and encoded
    digests of their ids; ordinary ones are all other words of eight or more
    plain characters.
    """
    texts = _fixed(_clean(docs.select("doc_id", "text"), ["doc_id"]))
    secrets = F.transform("base", lambda s: F.substring("text", s["start"] + 1, s["end"] - s["start"]))
    digest = F.sha2(F.concat(F.lit("random"), F.coalesce(F.col("row.doc_id").cast("string"), F.lit(""))), 256)
    coded = F.array(digest, F.substring(F.base64(F.unhex(digest)), 1, 40), F.upper(F.translate(digest, "0123456789", "GHKLMNPQRS")))
    words = F.filter(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]{8,}"), F.lit(0)), lambda w: ~F.exists(secrets, lambda s: F.contains(s, w) | F.contains(w, s)))
    label = lambda strings, random: F.transform(strings, lambda w: F.struct(F.lit(random).alias("random"), w.alias("word")))
    values = F.transform(secrets, lambda s: F.regexp_extract(s, r"([A-Za-z0-9+/_=-]*)$", 1))
    labelled = texts.select(F.explode(F.concat(label(values, True), label(coded, True), label(words, False))).alias("s"))
    labelled = labelled.select("s.random", "s.word").filter("length(word) >= 6")
    counts = labelled.select("random", F.explode(_pairs(F.col("word"))).alias("pair")).groupBy("random", "pair").count()
    seen = {True: [1.0] * WIDE**2, False: [1.0] * WIDE**2}
    for row in counts.collect():  # at most two rows for each of 6,400 pairs
        seen[row["random"]][row["pair"]] += row["count"]
    return [a - b for a, b in zip(_rates(seen[True]), _rates(seen[False]))]


def _rates(table: list[float]) -> list[float]:
    """Log-probability of the second character of each pair, given the first."""
    out = []
    for i in range(0, len(table), WIDE):
        total = sum(table[i : i + WIDE])
        out += [math.log(n / total) for n in table[i : i + WIDE]]
    return out


def _scanned(docs: DataFrame, ratios: list[float], keep: list[str]) -> DataFrame:
    """``row`` with ``base`` and ``spans``; see ``scan``."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    rows = _fixed(_clean(docs, keep)).withColumn("cut", _marked(F.col("text"), RANDOM))
    rows = rows.select("row", "text", "base", _spans(F.col("cut"), "random", len(KINDS), 20).alias("long"))

    def random(span: Column) -> Column:
        pairs = _pairs(F.substring("text", span["start"] + 1, span["end"] - span["start"]))
        total = F.aggregate(pairs, F.lit(0.0), lambda sum_, p: sum_ + F.get(table, p))
        known = F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return ~known & (total >= EDGE * F.size(pairs))

    return rows.select("row", "base", F.array_sort(F.concat("base", F.filter("long", random))).alias("spans"))


def scan(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Find secrets in (doc_id, text); other columns are ignored.

    Returns doc_id, base and spans: arrays of (start, rank, kind, end) in code
    points, ordered by start. ``base`` has the fixed formats; ``spans`` also has
    every other string of 20 or more characters (kind ``random``) whose mean
    log-likelihood ratio per character pair is at least ``EDGE``. Null and
    empty texts have none.
    """
    return _scanned(docs, ratios, ["doc_id"]).select("row.doc_id", "base", "spans")


def redact(docs: DataFrame, ratios: list[float], mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and
    columns stay, in their order. Overlapping secrets become one mask."""
    text = F.col("row.text")

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        more = F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mask))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), more.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text)))
    masked = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, rest)).otherwise(text)
    found = _scanned(docs, ratios, docs.columns)
    return found.select(*[masked.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
