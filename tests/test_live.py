"""Streams give the same result in one batch and in several, when an earlier message of a post arrives last."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from postlytics.plans import selection
from postlytics.streaming import posts as streams
from tests.helpers import MESSAGE_DDL, T0, post


def rows(table):
    return sorted((tuple(r) for r in table.collect()), key=str)


@pytest.fixture
def cut(spark, tmp_path):
    """Made-up messages, those sent first in the last file, as one folder and as four."""
    said = [(30, post("1", "bad bad", "7", "Massachusetts", lang="en")), (31, post("2", "good day", "8")), (29, "{'id_str': 'cut"), (29, "{'id_str': 'cut"),
            (20, post("3", "so good", "7", lang="es")), (21, post("1", "fine", "7", "Massachusetts", lang="es")), (10, post("4", "good", "9")), (5, post("2", "bad day", "8", followers=1)),
            (1, post("1", "good good", "7", "Ontario", lang="en")), (40, post("5", "late", "9")), (2, post("3", "hm", "9", lang="en"))]
    made = [("posts", 0, at, T0 + dt.timedelta(minutes=5 * at), None, payload) for at, payload in said]
    lexicon = spark.createDataFrame([("good", 1), ("bad", -1)], "word string, weight int")
    stored = spark.createDataFrame([(4, "4", 9)], "post_id bigint, id_str string, user_id bigint")
    for name, parts in (("one", [made]), ("four", [made[:3], made[3:6], made[6:8], made[8:]])):
        folder = tmp_path / name
        for i, part in enumerate(parts):
            spark.createDataFrame(part, MESSAGE_DDL).coalesce(1).write.parquet(f"{folder}/made-{i}")
            (file,) = (folder / f"made-{i}").glob("*.parquet")
            target = folder / ("messages.parquet" if len(parts) == 1 else f"messages-{i}.parquet")
            os.link(file, target)
            os.utime(target, (i, i))  # read in this order
        lexicon.write.parquet(f"{folder}/lexicon.parquet")
        stored.write.parquet(f"{folder}/archive_posts.parquet")
    return tmp_path


def test_log_and_archive_do_not_depend_on_batches(spark, cut):
    logs = [rows(streams.stream_activity_log(spark, f"{cut}/{name}", max_files_per_trigger=1)) for name in ("one", "four")]
    assert logs[0] == logs[1] == rows(selection.format_activity_line(spark, f"{cut}/one"))
    assert [r[0] for r in logs[0]] == ["1", "2", "3", "4", "5"]
    for name in ("one", "four"):
        out = f"{cut}/archive-{name}"
        assert rows(streams.stream_archive(spark, f"{cut}/{name}", out, max_files_per_trigger=1)) == [
            (1, 7, "new"), (2, 8, "new"), (3, 9, "new"), (4, 9, "stored"), (5, 9, "new")]
        stored = spark.createDataFrame([("9",)], "id_str string")
        assert rows(streams.new_archive_users(spark, out, stored)) == [(7, "user7", 100), (8, "user8", 1)]


def test_known_posts_are_not_logged_or_archived_again(spark, tmp_path):
    made = [("posts", 0, 1, T0, None, post("1", "made up"))]  # delivered once more in a later batch
    for i in range(2):
        spark.createDataFrame(made, MESSAGE_DDL).write.parquet(f"{tmp_path}/messages-{i}.parquet")
        spark.createDataFrame([(4, "4", 9)], "post_id bigint, id_str string, user_id bigint").write.mode("overwrite").parquet(f"{tmp_path}/archive_posts.parquet")
        streams.stream_activity_log(spark, str(tmp_path), f"{tmp_path}/log")
        streams.stream_archive(spark, str(tmp_path), f"{tmp_path}/archive")
    assert spark.read.text(f"{tmp_path}/log/log").count() == 1
    assert spark.read.parquet(f"{tmp_path}/archive/posts").count() == spark.read.parquet(f"{tmp_path}/archive/users").count() == 1
