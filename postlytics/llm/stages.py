"""Stages of the corpus pipeline: ``stage(spark, documents, data_dir) -> DataFrame``.

All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.language import detect_language, learn_languages
from postlytics.llm.lines import drop_repeated_lines
from postlytics.llm.quality import accepted, certify_cutoffs, text_counts
from postlytics.llm.queries import place_documents
from postlytics.llm.similar import link_similar
from postlytics.session import checkpoint_root
from postlytics.sources.tables import read_table


def known_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is clear; those without a letter go too."""
    found = detect_language(F.col("text"), learn_languages(documents))
    return documents.withColumn("_found", found).where(~F.col("_found.rejected")).drop("_found")


def good_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, with cutoffs certified on the labelled ones."""
    checkpoint_root(spark)
    good = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").alias("_good"))
    # explode keeps the counts from being worked out again for every condition on them
    counted = documents.select("*", F.explode(F.array(text_counts(F.col("text")))).alias("_counts"))
    labelled = counted.select("doc_id", "_counts").join(good.where("_good = 1"), F.col("doc_id") == F.col("_id"))
    cutoffs = certify_cutoffs(labelled, F.lit(True), "_counts")
    return counted.where(accepted(F.col("_counts"), cutoffs)).drop("_counts")


def new_lines(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that documents with smaller ids hold; documents left without a word go."""
    checkpoint_root(spark)
    kept = drop_repeated_lines(documents).where(F.col("text").rlike(r"[^ \t-\r]"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def one_of_each(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies; those without an id all stay."""
    checkpoint_root(spark)
    keep = link_similar(documents).where("doc_id = component_id").select("doc_id").distinct()
    named = documents.join(keep, "doc_id", "left_semi").select(documents.columns)
    return named.unionByName(documents.where("doc_id IS NULL"))


def packed(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens; a row for the place of each piece."""
    checkpoint_root(spark)
    return place_documents(documents)
