"""Export jobs: CSV, text and JSON files written from the tables and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.numbers import lenient_bigint
from postlytics.operators.parse import accepted, decode
from postlytics.plans.common import posts
from postlytics.plans.selection import search_hashtags
from postlytics.plans.threads import chunk_replies as numbered_replies, thread_capture_chunks
from postlytics.session import scratch_path
from postlytics.sources import json_files, text_files
from postlytics.sources.csv_files import read_post_csv, write_post_csv as write_csv_rows
from postlytics.sources.tables import read_table

TOKEN_SEPARATORS = "[ ,\n]"


def tokens_of_lines(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Tokens of every line: split at each newline, space or comma; empty dropped."""
    parts = texts.select(F.explode(F.split(F.col(text_col), TOKEN_SEPARATORS, -1)).alias("token"))
    return parts.filter(F.col("token") != "")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token of the post texts (case-sensitive)."""
    return tokens_of_lines(posts(spark, data_dir, ["id", "text"])).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct tokens of the word count."""
    return word_count(spark, data_dir).agg(F.count(F.lit(1)).alias("n_tokens"))


def write_counts_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts written as '(token,count)' lines and read back."""
    path = scratch_path(spark, "word-counts")
    text_files.write_text(text_files.counts_lines(word_count(spark, data_dir)), path)
    return text_files.read_text_lines(spark, path).select(F.col("value").alias("line"))


def write_post_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search hits written as id,text CSV both ways; the appended rounds read back.

    Rounds are appended without a header (one folder per round, so appending
    a round again doubles it), and the whole set is also written with a
    header in overwrite mode.
    """
    hits = read_table(spark, data_dir, "search_hits").select(
        F.col("id_str").alias("id"), "text", "round_no")
    rounds = scratch_path(spark, "search-rounds")
    (hits.write.mode("append").partitionBy("round_no")
     .options(quote='"', escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
              quoteAll="true", header="false").csv(rounds))
    with_header = scratch_path(spark, "search-export")
    write_csv_rows(hits, with_header, header=True, mode="overwrite")
    return read_post_csv(spark, rounds, header=False).select("id", "text")


def hashtag_search_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag search results appended as headerless id,text CSV and read back."""
    path = scratch_path(spark, "hashtag-export")
    write_csv_rows(search_hashtags(spark, data_dir), path, header=False, mode="append")
    return read_post_csv(spark, path, header=False)


def _write_chunks(chunks: DataFrame, path: str, root_col: str) -> None:
    json_files.write_json_arrays(chunks.select(F.col(root_col).alias("reply_to_id"), "chunk", "rn", "raw"),
                                 path, ["reply_to_id", "chunk"], "rn", "raw")


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    elements = json_files.read_json_arrays(spark, path)
    return elements.select(
        json_files.folder_value(F.col("file_path"), "reply_to_id").alias("reply_to_id"),
        json_files.folder_value(F.col("file_path"), "chunk").cast("bigint").alias("chunk"),
        F.col("pos").cast("int").alias("position"),
        F.get_json_object("element", "$.id_str").alias("id"))


def write_reply_chunks(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Each chunk of replies to a root written as one JSON array file, read back."""
    base = posts(spark, data_dir, ["id", "raw"])
    chunks = numbered_replies(spark, data_dir, n).join(base, "id")
    path = scratch_path(spark, "reply-chunks")
    _write_chunks(chunks, path, "reply_to_id")
    return _read_chunks(spark, path)


def _write_roots(spark: SparkSession, data_dir: str, path: str) -> None:
    from postlytics.plans.threads import _roots
    base = posts(spark, data_dir, ["id", "raw"])
    roots = base.join(_roots(spark, data_dir).select(F.col("term").alias("id")), "id", "left_semi")
    json_files.write_json_objects(roots, path, "id", "raw")


def write_root_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watched root post saved as one JSON object file, read back."""
    path = scratch_path(spark, "root-posts")
    _write_roots(spark, data_dir, path)
    files = json_files.read_json_objects(spark, path)
    return files.select(json_files.folder_value(F.col("file_path"), "id").alias("id"),
                        F.col("value").alias("raw"))


def thread_capture(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The thread collector: root posts and chunks of captured replies on disk.

    Returns one row per (root, chunk) read back from the chunk files, with the
    reply ids in arrival order.
    """
    root = scratch_path(spark, "threads")
    _write_roots(spark, data_dir, f"{root}/roots")
    chunks = thread_capture_chunks(spark, data_dir, n).select("root_id", "chunk", "rn", "id").join(posts(spark, data_dir, ["id", "raw"]), "id")
    _write_chunks(chunks, f"{root}/replies", "root_id")
    back = _read_chunks(spark, f"{root}/replies")
    grouped = back.groupBy(F.col("reply_to_id").alias("root_id"), "chunk").agg(
        F.count(F.lit(1)).cast("int").alias("n_replies"),
        F.sort_array(F.collect_list(F.struct("position", "id"))).alias("_ids"))
    return grouped.select("root_id", "chunk", "n_replies", F.transform("_ids", lambda x: x["id"]).alias("ids"))


def read_json_archive(spark: SparkSession, path: str) -> DataFrame:
    """Typed post rows from files that each hold a JSON array of posts."""
    elements = json_files.read_json_arrays(spark, path)
    decoded = decode(elements, "element").filter(accepted())
    return decoded.select(F.col("pos").cast("int").alias("pos"), F.col("p.id_str").alias("id"),
                          F.col("p.text").alias("text"), F.col("p.user.id_str").alias("user_id"),
                          lenient_bigint(F.col("p.user.followers_count")).alias("followers_count"))
