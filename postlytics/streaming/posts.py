"""Streaming jobs over the raw post stream.

Every micro-batch is enriched with the same narrow operators as the batch
jobs, reduced to one row per post id within the batch, and written under
``<out>/<table>/batch_id=N``.  Results that the whole stream defines (first
arrival of a post across batches, counts over all posts) are then read from
those tables, so they are the same however the stream was cut into batches
and across a stop and restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlytics.functions.times import utc_hour
from postlytics.functions.text import ASCII_SPACE_CLASS
from postlytics.operators import reports
from postlytics.operators.enrich import enrich_posts
from postlytics.operators.lexicon import load_lexicon
from postlytics.operators.parse import (
    MESSAGE_KEY, SEQ_COLUMNS, accepted_messages, first_arrival, quarantine,
)
from postlytics.plans.selection import activity_lines
from postlytics.session import scratch_path
from postlytics.sources.csv_files import write_csv
from postlytics.sources.fs import exists, write_once
from postlytics.sources.messages import Channel, stream_messages
from postlytics.sources.messages import publish_messages as forward
from postlytics.sources.tables import read_table
from postlytics.streaming.arrivals import post_arrivals, read_changes, rejected
from postlytics.streaming.runner import run_foreach_batch

REPORT_POST_COLUMNS = ["id", *SEQ_COLUMNS, "user_id", "reply_to_id", "retweet_count", "favorite_count",
                       "popularity", "virality", "sentiment", "location"]


def window_start(ts, seconds: int = 10):
    """``ts`` floored to a multiple of ``seconds`` (UTC epoch based)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("bigint") * F.lit(step))


def _batch_folder(out: str, table: str, batch_id: int) -> str:
    return f"{out}/{table}/batch_id={batch_id}"


def _stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None, source: Channel | None = None) -> DataFrame:
    """The messages of ``source``, or of the folder ``data_dir``."""
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    return stream_messages(spark, source or Channel(data_dir, options=options))


def _all_batches(spark: SparkSession, out: str, table: str, schema: str | None = None) -> DataFrame:
    path = f"{out}/{table}"
    if exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def per_batch_reports(posts: DataFrame) -> dict[str, DataFrame]:
    """The reports published for every micro-batch."""
    return {
        "retweet_counts": posts.select("id", "retweet_count"),
        "reply_edges": posts.filter(F.col("reply_to_id").isNotNull()).select("id", "reply_to_id"),
        "post_scores": posts.select("id", "virality", "popularity"),
        "sentiment_by_location": reports.sentiment_by_location(posts),
        "most_popular": reports.top_post(posts, "popularity"),
        "most_retweeted": reports.top_post(posts, "retweet_count"),
        "most_favorited": reports.top_post(posts, "favorite_count"),
        "sentiment_histogram": reports.sentiment_histogram(posts),
    }


def live_region_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        trigger: dict | None = None,
                        max_files_per_trigger: int | None = None, source: Channel | None = None) -> DataFrame | StreamingQuery:
    """The live report job.

    Per micro-batch: enrich, keep each post's first message in the batch,
    publish the eight reports under ``reports/<name>/batch_id=N``, the region
    report as CSV ``count,average,location`` for the board, and the rejected
    messages under ``quarantine``.  Once everything available is read, returns
    ``region_windows``.  With a trigger that keeps running, returns the query, to
    wait on or to stop; ``region_windows`` reads the results so far.
    """
    out = out_dir or scratch_path(spark, "live-reports")
    lexicon = load_lexicon(read_table(spark, data_dir, "lexicon"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        posts = enrich_posts(batch, lexicon, REPORT_POST_COLUMNS).persist()
        write_once(posts, _batch_folder(out, "posts", batch_id))
        for name, report in per_batch_reports(posts).items():
            write_once(report, _batch_folder(out, f"reports/{name}", batch_id))
        region = reports.sentiment_by_location(posts).select(
            F.col("n_posts").alias("count"), F.col("avg_sentiment").alias("average"), "location")
        region_csv = _batch_folder(out, "reports/region", batch_id)
        if not exists(spark, f"{region_csv}/_SUCCESS"):
            write_csv(region.coalesce(1), region_csv, header=True, mode="overwrite")
        write_once(quarantine(batch), _batch_folder(out, "quarantine", batch_id))
        posts.unpersist()
        batch.unpersist()

    query = run_foreach_batch(_stream(spark, data_dir, max_files_per_trigger, source), handle, f"{out}/_checkpoint", trigger)
    return query if query.isActive else region_windows(spark, out)


def region_windows(spark: SparkSession, out: str) -> DataFrame:
    """Sentiment per region per 10-second window of message time, over all batches in ``out``."""
    posts = first_arrival(_all_batches(spark, out, "posts"), "id", ["id", "msg_ts", "location", "sentiment"])
    by_window = reports.sentiment_by_location(posts.withColumn("window_start", window_start(F.col("msg_ts"))),
                                              by=["window_start"])
    return by_window.select("window_start", "location", "n_posts", "avg_sentiment")


def _post_table_job(spark: SparkSession, data_dir: str, columns: list[str], purpose: str,
                    out_dir: str | None, trigger: dict | None, max_files_per_trigger: int | None,
                    source: Channel | None, with_lexicon: bool = False) -> DataFrame:
    """Stream posts (first message per id within each batch) into a table and
    return the posts of the whole stream (first message per id overall)."""
    out = out_dir or scratch_path(spark, purpose)
    lexicon = load_lexicon(read_table(spark, data_dir, "lexicon")) if with_lexicon else None
    cols = ["id", *SEQ_COLUMNS, *[c for c in columns if c not in ("id", *SEQ_COLUMNS)]]

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_once(enrich_posts(batch, lexicon, cols), _batch_folder(out, "posts", batch_id))

    run_foreach_batch(_stream(spark, data_dir, max_files_per_trigger, source), handle, f"{out}/_checkpoint", trigger)
    return first_arrival(_all_batches(spark, out, "posts"), "id", cols)


def stream_user_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None, source: Channel | None = None) -> DataFrame:
    """Posts per screen name per 10-second window of message time; none dropped as late."""
    posts = _post_table_job(spark, data_dir, ["screen_name"], "user-counts", out_dir, trigger,
                            max_files_per_trigger, source)
    return (posts.groupBy(window_start(F.col("msg_ts")).alias("window_start"), "screen_name")
            .agg(F.count(F.lit(1)).alias("n_posts")))


def hourly_region_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None, source: Channel | None = None) -> DataFrame:
    """Posts and mean sentiment per region per hour of posting time.

    A post that arrives days late still counts in the hour it was written:
    the hour comes from ``created_at``, and the per-hour result is computed
    over every batch written so far.
    """
    posts = _post_table_job(spark, data_dir, ["created_at", "location", "sentiment"], "hourly-regions",
                            out_dir, trigger, max_files_per_trigger, source, with_lexicon=True)
    timed = posts.filter(F.col("created_at").isNotNull()).withColumn("hour", utc_hour("created_at"))
    return reports.sentiment_by_location(timed, by=["hour"]).select("hour", "location", "n_posts", "avg_sentiment")


def stream_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None, source: Channel | None = None) -> DataFrame:
    """Occurrences of each white-space separated word of the post texts."""
    posts = _post_table_job(spark, data_dir, ["text"], "word-count", out_dir, trigger, max_files_per_trigger, source)
    words = posts.select(F.explode(F.split("text", f"{ASCII_SPACE_CLASS}+", -1)).alias("token"))
    return words.filter(F.col("token") != "").groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def stream_message_count(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None, source: Channel | None = None) -> DataFrame:
    """Distinct messages and distinct posts received, before any filter."""
    out = out_dir or scratch_path(spark, "message-count")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.select(*MESSAGE_KEY).distinct(), _batch_folder(out, "messages", batch_id))
        write_once(accepted_messages(batch).select("id").distinct(), _batch_folder(out, "post_ids", batch_id))

    run_foreach_batch(_stream(spark, data_dir, max_files_per_trigger, source), handle, f"{out}/_checkpoint", trigger)
    n_messages = _all_batches(spark, out, "messages", "topic STRING, part_no INT, msg_offset BIGINT") \
        .select(*MESSAGE_KEY).distinct().agg(F.count(F.lit(1)).alias("n_messages"))
    n_posts = _all_batches(spark, out, "post_ids", "id STRING").select("id").distinct() \
        .agg(F.count(F.lit(1)).alias("n_posts"))
    return n_messages.join(n_posts)


def stream_activity_log(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None, source: Channel | None = None) -> DataFrame | StreamingQuery:
    """Append one activity-log line per English post as it arrives.

    Should an earlier message of a logged post turn up later, the line it gives is appended too, and counts when the log
    is read back.  Returns ``read_activity_log``, or the running query under a trigger that keeps running.
    """
    out = out_dir or scratch_path(spark, "activity-log")
    fields = ["screen_name", "text", "lang"]

    def handle(changes: DataFrame, batch_id: int) -> None:
        posts = read_changes(changes, "post", "screen_name string, text string, lang string").where("sign = 1").withColumnRenamed("key", "id")
        lines = activity_lines(posts, [*SEQ_COLUMNS, "lang"])
        write_once(lines, _batch_folder(out, "ledger", batch_id))
        english = spark.read.parquet(_batch_folder(out, "ledger", batch_id)).where("lang = 'en'")
        write_once(english.select(F.col("line").alias("value")), _batch_folder(out, "log", batch_id), "text")

    changes = post_arrivals(_stream(spark, data_dir, max_files_per_trigger, source), None, fields, fields, replaced=False)
    query = run_foreach_batch(changes, handle, f"{out}/_checkpoint", trigger, output_mode="update")
    return query if query.isActive else read_activity_log(spark, out)


def read_activity_log(spark: SparkSession, out: str) -> DataFrame:
    """``id`` and ``line`` of every English post logged in ``out``, as its first message gives it."""
    ledger = _all_batches(spark, out, "ledger", "id STRING, line STRING, msg_ts TIMESTAMP, part_no INT, msg_offset BIGINT, lang STRING")
    return first_arrival(ledger, "id", ["id", "line", "lang"]).where("lang = 'en'").select("id", "line")


def publish_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None, source: Channel | None = None) -> DataFrame:
    """Forward every distinct raw message, unkeyed, to an output folder; read back."""
    out = out_dir or scratch_path(spark, "published")
    query = forward(_stream(spark, data_dir, max_files_per_trigger, source), Channel(f"{out}/topic"), f"{out}/_checkpoint", trigger)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/topic").select("source_part_no", "source_offset", "value", "key")


def stream_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: dict | None = None,
                   max_files_per_trigger: int | None = None, source: Channel | None = None) -> DataFrame | StreamingQuery:
    """Grow the post and user archive from the live stream, unique across batches.

    Each batch writes new users, then new posts, then its rejected messages.  A record is written again if an earlier
    message of it turns up later; readers take the first by message order, so the archive does not depend on how the
    stream was cut.  Returns the post archive, stored rows unchanged, or the running query under a trigger that keeps running.
    """
    out = out_dir or scratch_path(spark, "stream-archive")
    stored = read_table(spark, data_dir, "archive_posts")

    def handle(changes: DataFrame, batch_id: int) -> None:
        changes.persist()
        for kind, fields in _RECORDS.items():
            write_once(read_changes(changes, kind, fields).where("sign = 1").drop("sign"), _batch_folder(out, f"{kind}s", batch_id))
        write_once(rejected(changes), _batch_folder(out, "quarantine", batch_id))
        changes.unpersist()

    changes = post_arrivals(_stream(spark, data_dir, max_files_per_trigger, source), None, ["user_id"], ["user_id"], users=["screen_name", "followers_count"], replaced=False)
    query = run_foreach_batch(changes, handle, f"{out}/_checkpoint", trigger, output_mode="update")
    return query if query.isActive else archived_posts(spark, out, stored)


#: What the archive keeps of each kind of record; users are written before the posts that refer to them.
_RECORDS = {"user": "screen_name string, followers_count bigint", "post": "user_id string"}


def _records(spark: SparkSession, out: str, kind: str, stored: DataFrame) -> DataFrame:
    """The first version of each record that ``stored`` (``id_str``) lacks."""
    fields = _RECORDS[kind]
    versions = _all_batches(spark, out, f"{kind}s", f"key string, msg_ts timestamp, part_no int, msg_offset bigint, {fields}")
    new = versions.join(stored.select(F.col("id_str").alias("key")), "key", "left_anti")
    return first_arrival(new, "key", ["key", *[f.split()[0] for f in fields.split(", ")]])


def archived_posts(spark: SparkSession, out: str, stored: DataFrame) -> DataFrame:
    """``post_id``, ``user_id`` and ``origin`` of the posts in ``stored`` and of those streamed into ``out``."""
    new = _records(spark, out, "post", stored).select(F.col("key").try_cast("bigint").alias("post_id"), F.col("user_id").try_cast("bigint"), F.lit("new").alias("origin"))
    return stored.select("post_id", "user_id", F.lit("stored").alias("origin")).unionByName(new)


def new_archive_users(spark: SparkSession, out: str, stored: DataFrame) -> DataFrame:
    """Users streamed into ``out`` that ``stored`` lacks, with the first profile seen of each."""
    return _records(spark, out, "user", stored).select(F.col("key").try_cast("bigint").alias("user_id"), "screen_name", "followers_count")
