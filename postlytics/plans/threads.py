"""Thread jobs: replies to watched roots, captured threads, chunks and roots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import selection, threads
from postlytics.operators.parse import SEQ_COLUMNS
from postlytics.operators.terms import watch_list
from postlytics.plans.common import posts
from postlytics.session import checkpoint_root
from postlytics.sources.tables import read_table

THREAD_COLUMNS = ["id", "reply_to_id", "text", "lang", "screen_name", *SEQ_COLUMNS]


def _roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return watch_list(read_table(spark, data_dir, "watch_terms"), "root")


def _captured(spark: SparkSession, data_dir: str) -> DataFrame:
    """English replies to roots that mention the root's author."""
    base = posts(spark, data_dir, THREAD_COLUMNS)
    roots = _roots(spark, data_dir)
    replies = selection.direct_replies(base, roots)
    return threads.mentioning_replies(replies, threads.root_authors(base, roots))


def capture_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """English replies to watched roots that mention the root's author."""
    return _captured(spark, data_dir).select("root_id", "root_author", "id", "text")


def chunk_replies(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Replies to each root numbered in arrival order and grouped in chunks of ``n``."""
    base = posts(spark, data_dir, THREAD_COLUMNS)
    replies = selection.direct_replies(base, _roots(spark, data_dir))
    return threads.chunk_replies(replies, n).select("reply_to_id", "id", "rn", "chunk")


def thread_capture_chunks(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Captured replies with their arrival number and chunk per root."""
    return threads.chunk_replies(_captured(spark, data_dir), n)


def thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top post of every post's conversation, following reply links, with depth."""
    checkpoint_root(spark)
    base = posts(spark, data_dir, ["id", "reply_to_id"])
    present = base.select(F.col("id").alias("reply_to_id"))
    with_parent = base.join(present.withColumn("found", F.lit(True)), "reply_to_id", "left")
    edges = with_parent.select("id", F.when(F.col("found"), F.col("reply_to_id")).alias("parent"))
    return threads.resolve_roots(edges)
