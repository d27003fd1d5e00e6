"""Prepares raw documents for language-model training, stage by stage.

Each stage is a function of the documents that the stage before it kept, the
session and the folder of source tables. Its result is written and read back,
so a stage never repeats the work of earlier ones, also after a lost executor.
All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmorph.llm import decontamination, language_id, mixture, near_duplicates, secret_scan
from clinmorph.sources.raw import table_path
from clinmorph.sources.sinks import materialize_table, new_work_dir

#: Texts whose best language scores lower are in none of the known languages.
LEAST_LANGUAGE_SCORE = 0.1


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps documents written in a language that the labelled ones teach.

    NULL and empty texts, texts without letters, and texts that resemble no
    language are dropped. If no document is labelled, nothing can be judged
    and all are kept.
    """
    languages, weights = language_id.fit(docs)
    if not languages:
        return docs
    rows = language_id.predict(docs.select(F.struct("*").alias("row"), "text"), languages, weights, [F.col("row")])
    return rows.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps, of every group of near duplicates, the document with the smallest id.

    Repeated rows of one id are one document. Rows without an id cannot be
    named by a group and are kept.
    """
    groups = near_duplicates.group_near_duplicates(docs)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__kept")).distinct()
    kept = docs.join(first, docs["doc_id"] == first["__kept"], "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    found = decontamination.match_benchmark(docs.select(F.struct("*").alias("row"), "text"),
                                            spark.read.parquet(table_path(source_dir, "benchmark")))
    return found.where(F.size("benchmark_items") == 0).select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps every document and blanks the secrets in it; ``n_chars`` follows the text."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents of the training mix, with ``taken``: how many of their words it takes, repeats included.

    Documents that the mix does not reach are left out. A row without an id
    cannot be looked up in the mix and is taken once.
    """
    plan = mixture.mix_sources(docs).where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("__id")).agg(
        F.max("taken").alias("__taken"))
    words = F.coalesce(F.regexp_count("text", F.lit(mixture.WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text").join(plan, F.col("doc_id") == F.col("__id"), "left")
    taken = F.when(F.col("doc_id").isNull(), words).otherwise(F.col("__taken"))
    return rows.where(taken > 0).select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "taken"], taken.alias("taken"))


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("mixture", mixed_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the training mix."""
    docs, work = spark.read.parquet(table_path(source_dir, "documents")), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize_table(stage(spark, docs, source_dir), f"{work}/{number}")
    return docs
