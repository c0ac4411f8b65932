"""Builders for small made-up message tables used by the rule tests."""

from __future__ import annotations

import datetime as dt
import json

MESSAGE_DDL = "topic STRING, part_no INT, msg_offset BIGINT, msg_ts TIMESTAMP, msg_key STRING, payload STRING"
T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def post(pid: str, text: str = "hello", user: str = "7", location=None, followers=100, **extra) -> str:
    """A made-up post payload."""
    doc = {"id_str": pid, "text": text, "lang": "en", "created_at": "Sun Mar 01 00:00:00 +0000 2026",
           "user": {"id_str": user, "screen_name": f"user{user}", "location": location,
                    "followers_count": followers, "friends_count": 1},
           "retweet_count": 0, "favorite_count": 0}
    doc.update(extra)
    return json.dumps(doc)


def messages(spark, payloads, start_offset: int = 0, seconds_apart: int = 1):
    rows = [("posts", 0, start_offset + i, T0 + dt.timedelta(seconds=i * seconds_apart), None, p)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_DDL)
