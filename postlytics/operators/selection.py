"""Row selection over posts: language, retweets, sampling, replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import hash_fraction_keep


def filter_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts whose supplied language equals ``lang`` exactly (no detection)."""
    return posts.filter(F.col("lang") == F.lit(lang))


def drop_retweets_by_prefix(posts: DataFrame) -> DataFrame:
    """Drop texts starting with 'RT' or ' RT' (case-sensitive; 'RTX' too)."""
    text = F.col("text")
    return posts.filter(~(text.startswith("RT") | text.startswith(" RT")))


def drop_retweets_by_status(posts: DataFrame) -> DataFrame:
    """Drop posts that carry a retweeted original."""
    return posts.filter(~F.col("is_retweet"))


def sample_by_hash(df: DataFrame, key: str, fraction: float, seed: str) -> DataFrame:
    """Reproducible sample: keep rows whose seeded hash of ``key`` is below the fraction."""
    return df.filter(hash_fraction_keep(seed, F.col(key), fraction))


def direct_replies(posts: DataFrame, roots: DataFrame, lang: str = "en") -> DataFrame:
    """Posts in ``lang`` that answer one of the root ids (column ``term``)."""
    root_ids = roots.select(F.col("term").alias("reply_to_id"))
    return filter_language(posts, lang).join(root_ids, "reply_to_id", "left_semi")
