"""Held-out accuracy and defined results for odd texts."""

from tidemark.llm import jobs, language


def test_held_out_accuracy(spark, sample_dir):
    said = {r.doc_id: r for r in jobs.document_languages(spark, sample_dir).collect()}
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "lang").collect()
    held = [r for r in docs if said[r.doc_id].held_out and r.lang]
    assert len(said) == len(docs) and len(held) > 200
    assert sum(said[r.doc_id].lang_pred == r.lang for r in held) >= 0.98 * len(held)


def test_odd_texts(frame):
    # Made-up texts in two made-up languages.
    rows = [(i, "oka moru teki " * 5, "xx", 1.0) for i in range(20)] + [(50 + i, "brint schlag zwurf " * 5, "yy", 1.0) for i in range(20)]
    df = frame([*rows, (90, "zzz", None, 0.0)], "doc_id long, text string, lang string, score double")
    model = language.fit(df)
    odd = frame([(1, None), (2, ""), (3, "123 !?"), (4, "moru"), (5, "schlag " * 40_000)], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(odd, model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["und", "und", "und", "xx", "yy"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[1].ambiguous
    nothing = language.fit(df.filter("lang is null"))
    assert {r.lang_pred for r in language.identify(odd, nothing).collect()} == {"und"}
    assert language.identify(odd.limit(0), model).count() == 0


def test_codewords_differ():
    for classes in (2, 4, 7, 20):
        codes = language.codewords(classes)
        apart = (codes[:, None] != codes[None]).sum(axis=2)
        assert min(apart[i, j] for i in range(classes) for j in range(i)) >= codes.shape[1] / 4


def test_number_signs_are_no_letters(frame):
    rows = [(i, "oka moru", "xx") for i in range(3)] + [(9, "brint schlag", "yy")]
    model = language.fit(frame(rows, "doc_id long, text string, lang string"))
    assert [model.predict(t)[0] for t in ("½", "²", "Ⅷ", "٣")] == ["und"] * 4


def test_rare_language_is_learned(frame):
    """One row in a thousand, made up, and a sample of a fortieth."""
    rows = [(i, f"oka moru teki {i % 7}", "xx") for i in range(3997)] + [(5000 + i, "brint schlag zwurf", "yy") for i in range(3)]
    model = language.fit(frame(rows, "doc_id long, text string, lang string"), rows=100)
    assert model.names == ["xx", "yy"] and model.predict("schlag brint zwurf")[0] == "yy"


def test_small_shares_of_large_tables(spark):
    """A share as of 3,000 in 10 billion rows still selects its part."""
    from pyspark.sql import functions as F

    from tidemark.llm.scratch import in_share

    found = spark.range(40_000_000).filter(in_share(F.col("id"), 3000 / 10**10)).count()
    assert 1 <= found <= 40
