"""Token ids of a corpus in compressed files, in ascending order of doc_id.

The files hold one row per run of documents, of about ``RUN`` ids: the documents with
their numbers of ids, and the ids of all of them as coded blocks
(``range_coder``), each with a checksum. A row names the part of the order that its
task held and the ids before it in there. Parquet carries the rows, so that any store
that Spark writes to can hold them and a lost executor leaves no half-written file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import range_coder

RUN = 4_000_000  # ids after which a row is closed
END = 2  # id that ends a document
KEPT = 900_000  # words whose ids a worker remembers
LONGEST = 64  # characters of a remembered word
CHUNK = 1000  # pieces that the library gets as one text
FILE = "part int, before long, doc_ids array<long>, counts array<long>, blocks array<binary>, checks array<long>"

# Words of Latin letters, digits and marks, whose pieces are known without the library.
PLAIN = regex.compile(r"[\x21-\x7eÀ-įı-ɏ]+")
PLAIN_TEXT = regex.compile(r"[\t-\r\x20-\x7eÀ-įı-ɏ]*")
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
CONTROLS = "\x1c\x1d\x1e\x1f"  # white space to Python alone
WORD = regex.compile(r"[^\p{White_Space}]+")


class Words:
    """Ids of texts by a ``tokenizers`` file that lower-cases, splits at white space and
    marks the last id of each piece, remembered by word. Texts repeat their words, so
    the library sees few of them."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The same model for pieces that are normalised and split already.
        self.direct = Tokenizer(self.tokenizer.model)
        self.direct.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.is_last = np.zeros(1 << 16, bool)
        self.is_last[[i for t, i in self.direct.get_vocab().items() if t.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = {}

    def _split(self, text: str) -> list[str]:
        """The words of a text, in lower case where that is safe."""
        if any(c in text for c in CONTROLS):
            return WORD.findall(text)
        if text.isascii() or PLAIN_TEXT.fullmatch(text):
            lower = text.lower()
            if not any(t in lower for t in self.added):
                return lower.split()
        return text.split()

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new words; pieces of plain words are remembered too."""
        known, text = self.words, " ".join(new)
        added = {w for w in new if any(t in w for t in self.added)} if any(t in text for t in self.added) else ()
        plain = [w for w in new if len(w) <= LONGEST and w not in added and (w.isascii() and w.isprintable() or PLAIN.fullmatch(w))]
        parts = {w: PIECE.findall(w.lower()) for w in plain if not (w.isalpha() and w.islower())}
        pieces = list(set(plain).difference(parts).union(*parts.values()).difference(known))
        for i in range(0, len(pieces), CHUNK):
            some = pieces[i : i + CHUNK]
            ids = np.array(self.direct.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u2")
            ends = (2 * np.flatnonzero(self.is_last[ids]) + 2).tolist()
            ids = ids.tobytes()
            known.update(zip(some, [ids[a:b] for a, b in zip([0, *ends], ends)], strict=True))
        for word, own in parts.items():
            known[word] = b"".join([known[p] for p in own])
        rare = list(new.difference(plain))
        found = self.tokenizer.encode_batch_fast(rare, add_special_tokens=False)
        known.update(zip(rare, [np.array(e.ids, "<u2").tobytes() for e in found]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, in two bytes each."""
        split = [self._split(t) for t in texts]
        if len(self.words) > KEPT:  # common words were among the first
            self.words = dict(islice(self.words.items(), KEPT // 2))
        known = self.words
        new = set().union(*split).difference(known)
        self._learn(new)
        out = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONGEST:
                del known[word]
        return out


_READY: dict[str, Words] = {}  # one per worker process, for all its tasks


def _row(part: int, before: int, docs: list[int], ids: list[bytes]) -> pa.RecordBatch:
    blocks = range_coder.encode(np.frombuffer(b"".join(ids), "<u2"))
    values = [part, before, docs, [len(i) // 2 for i in ids], blocks, [zlib.crc32(b) for b in blocks]]
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.int64())]
    names = ["part", "before", "doc_ids", "counts", "blocks", "checks"]
    return pa.record_batch({n: pa.array([v], t) for n, v, t in zip(names, values, types)})


def write(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Write the ids of every document of ``docs`` (doc_id, text; others ignored)
    into ``folder``, which must not exist.

    ``tokenizer`` is the path of a ``tokenizers`` file as ``Words`` takes it, with fewer
    than 65,535 ids; it is read here, not by the executors. Every document
    ends with the id 2; a null or empty text has no other. Rows of one doc_id follow
    each other in the order of their texts. An empty table gives empty files.
    """
    with open(tokenizer, encoding="utf-8") as f:
        said = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END], "<u2").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if said.value not in _READY:
            _READY[said.value] = Words(said.value)
        words = _READY[said.value]
        part, before, held, names, ids = 0, 0, 0, [], []
        for batch in batches:
            if not len(batch):
                continue
            part = batch["part"][0].as_py()
            for doc_id, found in zip(batch["doc_id"].to_pylist(), words.encode([t or "" for t in batch["text"].to_pylist()])):
                names.append(doc_id)
                ids.append(found + end)
                held += len(found) // 2 + 1
                if held >= RUN:
                    yield _row(part, before, names, ids)
                    before, held, names, ids = before + held, 0, [], []
        if names:
            yield _row(part, before, names, ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(run, FILE).write.parquet(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) for every document in ``folder``: its ids, in four bytes
    each, and the number of ids of all documents before it. A block that doesn't
    match its checksum is an error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if [zlib.crc32(b) for b in row["blocks"]] != row["checks"]:
                    raise ValueError(f"damaged block in part {row['part']}, behind {row['before']} ids")
                ends = np.cumsum(row["counts"])
                starts = ends - row["counts"]
                ids = range_coder.decode(row["blocks"], int(ends[-1])).astype("<u4").tobytes()
                yield pa.record_batch({
                    "part": pa.array(np.full(len(ends), row["part"], np.int32)), "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "before": pa.array(row["before"] + starts),
                    "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                })

    rows = spark.read.schema(FILE).parquet(folder)
    held = F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum(held).alias("n"))  # a row per task that wrote
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    found = rows.mapInArrow(run, "part int, doc_id long, before long, ids binary")
    return found.join(F.broadcast(parts), "part").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "ids")
