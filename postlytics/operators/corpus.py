"""Training-corpus preparation from collected post texts.

Clean (newlines, URLs, mentions), wrap in markers, keep long texts, remove
exact duplicates and give the rest a seeded order that depends only on the
text, so the corpus is the same on any partitioning and for repeated input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import (
    add_markers, clean_corpus_text, seeded_hex, whitespace_token_count,
)


def cleaned_and_marked(texts: DataFrame, text_col: str = "text") -> DataFrame:
    return texts.withColumn(text_col, add_markers(clean_corpus_text(F.col(text_col))))


def with_token_count(df: DataFrame, text_col: str = "text") -> DataFrame:
    return df.withColumn("n_tokens", whitespace_token_count(F.col(text_col)))


def filter_min_tokens(df: DataFrame, more_than: int = 15, text_col: str = "text") -> DataFrame:
    """Rows whose text has more than ``more_than`` white-space separated tokens."""
    return with_token_count(df, text_col).filter(F.col("n_tokens") > more_than)


def dedup_text(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct texts (exact, case-sensitive); a partial/final aggregate."""
    return texts.select(text_col).distinct()


def shuffle_corpus(texts: DataFrame, seed: str = "42", text_col: str = "text") -> DataFrame:
    """Seeded order by md5(seed + ':' + text), then text; the key is kept."""
    keyed = texts.select(seeded_hex(seed, F.col(text_col)).alias("sort_key"), F.col(text_col))
    return keyed.orderBy("sort_key", text_col)


def prepare_corpus(texts: DataFrame, more_than: int = 15, seed: str = "42",
                   text_col: str = "text") -> DataFrame:
    """Clean, mark, keep long texts, deduplicate and order, as one plan."""
    marked = cleaned_and_marked(texts.select(text_col), text_col)
    long_enough = marked.filter(whitespace_token_count(F.col(text_col)) > more_than)
    return shuffle_corpus(dedup_text(long_enough, text_col), seed, text_col)
