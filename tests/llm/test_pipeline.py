"""The corpus pipeline on whole tables and on odd rows. Credentials are made up for the test."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, sf001).cache()
        assert after.columns == docs.columns, name
        assert after.count() > 0.5 * before.count() and after.join(docs, "doc_id", "left_anti").count() == 0
        if name == "language":
            lost = docs.join(after, "doc_id", "left_anti")
            assert lost.where("text rlike '[a-z]{3}' AND length(text) > 200").count() <= 0.005 * docs.count()
        before = after
    mix = corpus_pipeline.mixed_sources(spark, before, sf001)
    assert mix.columns == [*docs.columns, "taken"] and mix.where("taken <= 0").count() == 0
    assert before.where(F.col("text").rlike("AKIA[A-Z0-9]{12}")).count() == 0


def test_odd_rows(spark, sf0001):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text, "en", "a"), (1, text, "en", "a"), (2, text + " more", "en", "a"), (None, "the end of it", None, None),
            (3, None, "en", None), (4, "", None, "b"), (5, "the password=abcdefgh12 is", "en", "b"), (6, "the end is near", "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns(
        {c: F.lit("x") for c in ("row", "score", "key", "size", "taken", "benchmark_items", "known_secrets")})
    before = docs
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf0001).count() == 0
        before = stage(spark, before, sf0001)
        assert set(docs.columns) == set(before.columns)
    got = {r.doc_id: r.text for r in before.collect()}
    assert set(got) <= {1, 5, 6, None} and got[None] == "the end of it"
    assert "abcdefgh12" not in " ".join(got.values())
