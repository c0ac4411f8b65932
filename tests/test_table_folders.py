"""Streaming jobs read a message table that Spark wrote as a folder of part files."""

from __future__ import annotations

import pytest

from postlytics.streaming import posts as streams
from tests.helpers import messages, post


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two made-up posts in two part files."""
    path = tmp_path_factory.mktemp("tables")
    made = messages(spark, [post("1", "good day", "7", "Massachusetts"), post("2", "bad day", "8")])
    made.repartitionByRange(2, "msg_offset").write.parquet(f"{path}/messages.parquet")
    assert len(list((path / "messages.parquet").glob("part-*.parquet"))) == 2
    spark.createDataFrame([("good", 1), ("bad", -1)], "word string, weight int").write.parquet(f"{path}/lexicon.parquet")
    spark.createDataFrame([(4, "4", 9)], "post_id bigint, id_str string, user_id bigint").write.parquet(f"{path}/archive_posts.parquet")
    return str(path)


def rows(table, *columns):
    return sorted(tuple(r) for r in table.select(*columns).collect())


def test_hourly_region_sentiment(spark, folder):
    assert rows(streams.hourly_region_sentiment(spark, folder), "location", "n_posts", "avg_sentiment") == [("MA", 1, 1.0), ("USA", 1, -1.0)]


def test_live_region_reports(spark, folder):
    assert rows(streams.live_region_reports(spark, folder), "location", "n_posts", "avg_sentiment") == [("MA", 1, 1.0), ("USA", 1, -1.0)]


def test_publish_messages(spark, folder):
    assert rows(streams.publish_messages(spark, folder), "source_offset") == [(0,), (1,)]


def test_stream_activity_log(spark, folder):
    assert rows(streams.stream_activity_log(spark, folder), "id") == [("1",), ("2",)]


def test_stream_archive(spark, folder):
    assert rows(streams.stream_archive(spark, folder), "post_id", "origin") == [(1, "new"), (2, "new"), (4, "stored")]


def test_stream_message_count(spark, folder):
    assert rows(streams.stream_message_count(spark, folder), "n_messages", "n_posts") == [(2, 2)]


def test_stream_user_counts(spark, folder):
    assert rows(streams.stream_user_counts(spark, folder), "screen_name", "n_posts") == [("user7", 1), ("user8", 1)]


def test_stream_word_count(spark, folder):
    assert rows(streams.stream_word_count(spark, folder), "token", "n") == [("bad", 1), ("day", 2), ("good", 1)]
