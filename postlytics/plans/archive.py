"""History-archive jobs over fetched timelines, the fetch log and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import archive
from postlytics.operators.parse import first_arrival
from postlytics.operators.selection import drop_retweets_by_prefix
from postlytics.operators.terms import watch_list
from postlytics.session import scratch_path
from postlytics.sources.csv_files import read_post_csv, write_post_csv
from postlytics.sources.tables import read_table


def _timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.timeline_rows(read_table(spark, data_dir, "timeline_posts"))


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline posts of users already in the archive, each post once."""
    known = read_table(spark, data_dir, "archive_users").select(F.col("user_id").alias("requested_uid"))
    rows = _timeline(spark, data_dir).join(known, "requested_uid", "left_semi")
    return first_arrival(rows, "id", ["id", "user_id", "fetch_id", "fetched_at"], archive.FETCH_ORDER)


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timeline post once, with its user replaced by a users reference."""
    return archive.normalize_posts(_timeline(spark, data_dir))


def insert_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the fetched timelines not yet archived, first profile seen."""
    return archive.new_users(_timeline(spark, data_dir), read_table(spark, data_dir, "archive_users"))


def insert_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline posts not yet archived, first copy winning."""
    return archive.new_posts(_timeline(spark, data_dir), read_table(spark, data_dir, "archive_posts"))


def record_failed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed fetches appended to a failed-users table, read back."""
    path = scratch_path(spark, "failed-users")
    archive.failed_fetches(read_table(spark, data_dir, "fetch_log")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def fetch_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts and distinct users per fetch status code."""
    log = read_table(spark, data_dir, "fetch_log")
    return log.groupBy("status_code").agg(F.count(F.lit(1)).alias("n_attempts"),
                                          F.countDistinct("uid").alias("n_users"))


def archive_history(spark: SparkSession, data_dir: str, archive_dir: str | None = None,
                    load_id: str = "history") -> DataFrame:
    """Merge fetched timelines into the archive and return the post archive.

    The given archive tables stay read-only; new users, posts and failed
    fetches go to ``archive_dir`` (a fresh folder by default).
    """
    target = archive_dir or scratch_path(spark, "archive")
    stored_users = read_table(spark, data_dir, "archive_users")
    stored_posts = read_table(spark, data_dir, "archive_posts")
    archive.load_into_archive(_timeline(spark, data_dir), read_table(spark, data_dir, "fetch_log"),
                              target, load_id, stored_users, stored_posts)
    return archive.archived_posts(spark, target, stored_posts)


def timeline_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that watched accounts wrote, from all fetched timelines, as id,text CSV read back.

    An account matches the author's current screen name, whatever name or user was asked for.
    """
    accounts = watch_list(read_table(spark, data_dir, "watch_terms"), "account").select(
        F.lower("term").alias("account")).distinct()
    fetched = [read_table(spark, data_dir, name).select(*archive.FETCH_ORDER, "payload") for name in ("account_timelines", "timeline_posts")]
    rows = archive.timeline_rows(fetched[0].unionByName(fetched[1]).withColumn("requested_uid", F.lit(None).cast("bigint")))
    picked = drop_retweets_by_prefix(rows.withColumn("account", F.lower("screen_name")).join(accounts, "account", "left_semi"))
    export = first_arrival(picked, "id", ["id", "text"], archive.FETCH_ORDER)
    path = scratch_path(spark, "timeline-export")
    write_post_csv(export, path, header=True, mode="overwrite")
    return read_post_csv(spark, path, header=True)


def union_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """All search-hit rows, then all accepted timeline rows, as (id, text)."""
    hits = read_table(spark, data_dir, "search_hits").select(F.col("id_str").alias("id"), "text")
    timeline = _timeline(spark, data_dir).select("id", "text")
    return hits.unionByName(timeline)
