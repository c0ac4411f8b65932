"""Streams equal batch jobs however the input is cut, and restarts repeat nothing."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlytics.plans import archive, posts as post_jobs, threads
from postlytics.streaming import posts as streams
from postlytics.streaming.posts import window_start
from tests.compare import assert_same

SIDE_TABLES = ["lexicon", "watch_terms", "archive_users", "archive_posts"]


@pytest.fixture(scope="module")
def split_dir(sf001):
    """The sf0.01 messages cut into three files, with the side tables beside them."""
    folder = tempfile.mkdtemp(prefix="postlytics-split-")
    table = pq.read_table(f"{sf001}/messages.parquet")
    n = table.num_rows
    for i, (a, b) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
        pq.write_table(table.slice(a, b - a), f"{folder}/messages-{i}.parquet")
    for t in SIDE_TABLES:
        pq.write_table(pq.read_table(f"{sf001}/{t}.parquet"), f"{folder}/{t}.parquet")
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_user_counts_stream_equals_batch_and_restart(spark, sf001, split_dir):
    out = tempfile.mkdtemp(prefix="postlytics-stream-")
    first = rows(streams.stream_user_counts(spark, split_dir, out_dir=out, max_files_per_trigger=1))
    again = rows(streams.stream_user_counts(spark, split_dir, out_dir=out, max_files_per_trigger=1))
    base = post_jobs.posts(spark, sf001, ["id", "msg_ts", "screen_name"])
    expected = (base.groupBy(window_start(F.col("msg_ts")).alias("window_start"), "screen_name")
                .agg(F.count("*").alias("n_posts")))
    assert_same(first, rows(expected))
    assert_same(again, first)


def test_live_reports_equal_batch(spark, sf001, split_dir):
    got = streams.live_region_reports(spark, split_dir, max_files_per_trigger=1)
    enriched = post_jobs.enriched(spark, sf001, ["id", "msg_ts", "location", "sentiment"])
    expected = (enriched.groupBy(window_start(F.col("msg_ts")).alias("window_start"), "location")
                .agg(F.count("*").alias("n_posts"), F.avg("sentiment").alias("avg_sentiment")))
    assert_same(rows(got), rows(expected))


def test_message_count_stream(spark, sf001, split_dir):
    got = streams.stream_message_count(spark, split_dir, max_files_per_trigger=2).first()
    msgs = spark.read.parquet(f"{sf001}/messages.parquet")
    assert got.n_messages == msgs.select("topic", "part_no", "msg_offset").distinct().count()
    assert got.n_posts == post_jobs.parse_posts(spark, sf001).count()


def test_publish_once_per_message(spark, sf001, split_dir):
    out = tempfile.mkdtemp(prefix="postlytics-publish-")
    first = streams.publish_messages(spark, split_dir, out_dir=out, max_files_per_trigger=1)
    n = first.count()
    again = streams.publish_messages(spark, split_dir, out_dir=out, max_files_per_trigger=1)
    msgs = spark.read.parquet(f"{sf001}/messages.parquet")
    assert n == again.count() == msgs.select("topic", "part_no", "msg_offset").distinct().count()
    assert first.filter(F.col("key").isNotNull()).count() == 0


def test_archive_rerun_changes_nothing(spark, sf001):
    target = tempfile.mkdtemp(prefix="postlytics-archive-")
    once = rows(archive.archive_history(spark, sf001, archive_dir=target))
    twice = rows(archive.archive_history(spark, sf001, archive_dir=target))
    assert_same(once, twice)
    later = rows(archive.archive_history(spark, sf001, archive_dir=target, load_id="second"))
    assert_same(later, once)
    ids = [r[0] for r in once]
    assert len(ids) == len(set(ids))


def test_stream_archive_unique(spark, split_dir):
    got = streams.stream_archive(spark, split_dir, max_files_per_trigger=1)
    assert got.count() == got.select("post_id").distinct().count()


def test_thread_root_depth_law(spark, sf001):
    roots = threads.thread_roots(spark, sf001)
    parents = post_jobs.posts(spark, sf001, ["id", "reply_to_id"])
    joined = (roots.join(parents, "id").alias("c")
              .join(roots.alias("p"), F.col("c.reply_to_id") == F.col("p.id")))
    bad = joined.filter(F.col("c.depth") != F.col("p.depth") + 1).count()
    assert bad == 0
    assert roots.count() == parents.count()


def test_live_reports_keep_running(spark, split_dir, tmp_path):
    query = streams.live_region_reports(spark, split_dir, str(tmp_path), trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert query.isActive and streams.region_windows(spark, str(tmp_path)).count() > 0
    finally:
        query.stop()
