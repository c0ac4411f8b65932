"""Access to a word-weight lexicon for sentiment scoring."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _words(lexicon: DataFrame) -> DataFrame:
    """Each word once; a null weight counts as 0, and of a repeated word the largest weight holds."""
    return (lexicon.where(F.col("word").isNotNull()).groupBy(F.col("word").cast("string").alias("word"))
            .agg(F.max(F.coalesce(F.col("weight").cast("int"), F.lit(0))).alias("weight")))


def word_weights(lexicon: DataFrame) -> dict[str, int]:
    """Weight by word.

    A lexicon grows with a language's vocabulary, not with the posts, so it fits on the driver.
    """
    return {r["word"]: r["weight"] for r in _words(lexicon).collect()}


def load_lexicon(lexicon: DataFrame) -> Column:
    """The lexicon as a literal array of small maps, in which a word stands at its hash.

    A probe looks at one map of about one word, so it costs the same for ten words or a hundred thousand.
    """
    rows = _words(lexicon).select("word", "weight", F.hash("word").alias("hash")).collect()
    buckets: list[dict[str, int]] = [{} for _ in range(max(1, len(rows)))]
    for row in rows:
        buckets[row["hash"] % len(buckets)][row["word"]] = row["weight"]
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")
