"""Table access shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from postlytics.operators.enrich import enrich_posts, enriched_messages
from postlytics.operators.lexicon import load_lexicon
from postlytics.operators.parse import first_arrival
from postlytics.sources.tables import read_table


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def lexicon(spark: SparkSession, data_dir: str) -> Column:
    return load_lexicon(read_table(spark, data_dir, "lexicon"))


def posts(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Posts of the message table (first accepted message per id), given columns."""
    return first_arrival(enriched_messages(messages(spark, data_dir), None, columns), "id", columns)


def enriched(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Enriched posts of the message table, given columns."""
    return enrich_posts(messages(spark, data_dir), lexicon(spark, data_dir), columns)
