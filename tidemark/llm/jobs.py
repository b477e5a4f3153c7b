"""The operators applied to a folder of tables.

``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id,
embedding, label) and ``benchmark`` (item_id, text) are Parquet tables in
``sf_dir``. Every job reads its tables whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontaminate, embeddings, language, minhash, passages, personal, secrets, sharding, suffixes, token_files
from tidemark.llm.scratch import read_table
from tidemark.session import fresh_dir


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table; batches for Python are kept small, as one text may
    be very long."""
    small_batches(spark)
    return read_table(spark, sf_dir, "documents")


def small_batches(spark: SparkSession) -> None:
    """Bound the rows and bytes that a Python worker holds at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return minhash.near_duplicates(documents(spark, sf_dir))


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and decoded text.
    The vocabulary is ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.decode(bpe.encode(documents(spark, sf_dir), path), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document. A third of the documents, chosen by
    a checksum of doc_id, is held out of the fit, to measure accuracy on."""
    docs = documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language.identify(docs, language.fit(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return sharding.balanced_shards(documents(spark, sf_dir))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts and positions of the fixed formats, and
    the positions of all secrets found."""
    docs = read_table(spark, sf_dir, "documents")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.scan(docs, secrets.train(docs)).select(
        "doc_id", *[count(kind) for kind, _, _ in secrets.KINDS],
        F.sha2(secrets.listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every occurrence of a benchmark passage in the documents."""
    return decontaminate.contaminated(documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and positions of the fixed
    formats, and the positions of all personal data found."""
    docs = documents(spark, sf_dir)
    return personal.find(docs, personal.fit(docs)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans"
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.93 or more."""
    small_batches(spark)
    return embeddings.near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that also start
    earlier are removed."""
    return suffixes.without_repeats(documents(spark, sf_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that nearly repeat an earlier document's."""
    return passages.repeated_passages(documents(spark, sf_dir))


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of all documents, written to compressed files and read back: each
    document's place, length and checksum. The vocabulary is ``word_bpe_49k.json`` in
    the folder that TOKENIZER_DIR names."""
    folder = fresh_dir(spark, "token-ids")
    token_files.write(documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    return token_files.read(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
