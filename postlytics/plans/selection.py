"""Selection jobs: language, retweets, tracked terms, hashtags, samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.times import utc_text
from postlytics.functions.text import json_string_literal, strip_non_ascii
from postlytics.operators import selection
from postlytics.operators.terms import token_matches, watch_list
from postlytics.plans.common import posts
from postlytics.sources.tables import read_table


def _watch(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return watch_list(read_table(spark, data_dir, "watch_terms"), kind)


def filter_language(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    """Posts whose supplied language field equals ``lang``."""
    return selection.filter_language(posts(spark, data_dir, ["id", "lang", "text"]), lang)


def drop_retweets_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose text does not start with 'RT' or ' RT'."""
    return selection.drop_retweets_by_prefix(posts(spark, data_dir, ["id", "text"]))


def drop_retweets_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts without a retweeted original."""
    return selection.drop_retweets_by_status(
        posts(spark, data_dir, ["id", "text", "is_retweet"])).select("id", "text")


def track_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts containing a tracked hashtag, mention or word, with the sorted matches."""
    base = posts(spark, data_dir, ["id", "text"])
    hits = token_matches(base, _watch(spark, data_dir, "track"))
    matched = hits.groupBy("id").agg(F.sort_array(F.collect_set("term")).alias("matched"))
    return base.join(matched, "id").select("id", "text", "matched")


def search_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """English originals per watched hashtag, non-ASCII removed from the text."""
    base = posts(spark, data_dir, ["id", "text", "lang", "is_retweet"])
    originals = selection.drop_retweets_by_status(selection.filter_language(base, "en"))
    hits = token_matches(originals, _watch(spark, data_dir, "tag"))
    return (hits.join(originals.select("id", "text"), "id")
            .select(F.col("term").alias("tag"), "id", strip_non_ascii(F.col("text")).alias("text")))


def replies_to(spark: SparkSession, data_dir: str) -> DataFrame:
    """English direct replies to the watched root posts."""
    base = posts(spark, data_dir, ["id", "reply_to_id", "text", "lang"])
    return selection.direct_replies(base, _watch(spark, data_dir, "root")).select("id", "reply_to_id", "text")


def sample_posts(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                 seed: str = "42") -> DataFrame:
    """A reproducible sample of post ids by seeded md5 of the id."""
    return selection.sample_by_hash(posts(spark, data_dir, ["id"]), "id", fraction, seed)


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double quotes turned into single quotes in text and source."""
    base = posts(spark, data_dir, ["id", "text", "source"])
    return base.select("id", F.translate("text", '"', "'").alias("text"),
                       F.translate("source", '"', "'").alias("source"))


def activity_lines(english_posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """'yyyy-MM-dd HH:mm:ss,screen_name,"json text"' for each post (UTC time), beside its id and the columns to ``keep``."""
    text = json_string_literal(F.translate("text", '"', "'"))
    line = F.concat(utc_text("msg_ts"), F.lit(","),
                    F.coalesce(F.col("screen_name"), F.lit("")), F.lit(","), text)
    return english_posts.select("id", line.alias("line"), *keep)


def format_activity_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """One activity-log line per English post."""
    base = posts(spark, data_dir, ["id", "msg_ts", "screen_name", "text", "lang"])
    return activity_lines(selection.filter_language(base, "en"))
