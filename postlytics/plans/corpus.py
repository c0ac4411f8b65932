"""Corpus jobs over search hits: cleaning steps and the training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.text import add_markers, clean_corpus_text, strip_non_ascii as strip
from postlytics.operators import corpus
from postlytics.session import scratch_path
from postlytics.sources.csv_files import read_csv, write_csv
from postlytics.sources.tables import read_table


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_hits")


def filter_min_tokens(spark: SparkSession, data_dir: str, more_than: int = 15) -> DataFrame:
    """Search hits whose text has more than ``more_than`` white-space tokens."""
    hits = _hits(spark, data_dir).select("id_str", "text", "tag", "round_no", "fetched_at")
    return corpus.filter_min_tokens(hits, more_than)


def strip_non_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-hit texts with every non-ASCII character deleted."""
    return _hits(spark, data_dir).select("id_str", "tag", "round_no", strip(F.col("text")).alias("text"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-hit texts with newlines, then URLs, then mentions deleted."""
    return _hits(spark, data_dir).select("id_str", clean_corpus_text(F.col("text")).alias("text"))


def add_text_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-hit texts wrapped in <SOT> and <EOT>."""
    return _hits(spark, data_dir).select("id_str", add_markers(F.col("text")).alias("text"))


def dedup_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned and marked texts."""
    return corpus.dedup_text(corpus.cleaned_and_marked(_hits(spark, data_dir).select("text")))


def shuffle_corpus(spark: SparkSession, data_dir: str, seed: str = "42") -> DataFrame:
    """Distinct cleaned texts in a seeded order independent of partitioning."""
    return corpus.shuffle_corpus(dedup_text(spark, data_dir), seed)


def write_corpus_csv(corpus_df: DataFrame, path: str) -> None:
    """The corpus as headerless one-column CSV of text."""
    write_csv(corpus_df.select("text"), path, header=False, mode="overwrite")


def training_corpus(spark: SparkSession, data_dir: str, more_than: int = 15,
                    seed: str = "42") -> DataFrame:
    """Prepare the training corpus, write it as CSV and return what reads back."""
    prepared = corpus.prepare_corpus(_hits(spark, data_dir), more_than, seed)
    path = scratch_path(spark, "training-corpus")
    write_corpus_csv(prepared, path)
    back = read_csv(spark, path, "text STRING")
    return corpus.shuffle_corpus(back, seed)


def write_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus written as CSV and read back (text only)."""
    return training_corpus(spark, data_dir).select("text")
