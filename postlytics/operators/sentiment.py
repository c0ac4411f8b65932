"""Sentence sentiment over DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions.sentiment import sentence_label, sentences


def sentence_sentiment(posts: DataFrame, lexicon: Column, id_col: str = "id",
                       text_col: str = "text") -> DataFrame:
    """One row per sentence: id, pos (0-based), sentence and its label."""
    rows = posts.select(F.col(id_col).alias("id"),
                        F.posexplode(sentences(F.col(text_col))).alias("pos", "sentence"))
    return rows.select("id", F.col("pos").cast("int").alias("pos"), "sentence",
                       sentence_label(F.col("sentence"), lexicon).alias("label"))
