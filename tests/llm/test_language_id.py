"""Language identification by held-out accuracy, and on odd rows."""

import os

from pyspark.sql import functions as F

from clinmorph.llm import language_id


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    got = language_id.corpus_languages(spark, sf001)
    assert got.count() == docs.count()
    right = got.where("held_out").join(docs, "doc_id").where("lang IS NOT NULL AND lang_pred <> 'und'")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien très", "fr"), (3, None, "en"), (4, "", "fr"),
            (5, "12 34 !?", None), (6, "der Hund", None), (6, "der Hund", None), (None, "le chien " * 90_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    got = language_id.predict(docs, *language_id.fit(docs), [F.col("doc_id")]).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r.lang_pred for r in got}
    assert [by_id[i] for i in (1, 2, 3, 4, 5, None)] == ["en", "fr", "und", "und", "und", "fr"]
    nothing = language_id.fit(docs.where("lang = 'xx'"))
    assert {r.lang_pred for r in language_id.predict(docs, *nothing, [F.col("doc_id")]).collect()} == {"und"}
    assert language_id.predict(docs.limit(0), *nothing, [F.col("doc_id")]).count() == 0
