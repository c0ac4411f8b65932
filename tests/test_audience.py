"""Jobs about people and collected posts, on made-up rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest

from postlytics.operators.network import influence, spread_labels
from postlytics.plans import audience
from tests.helpers import T0, messages, post


def rows(table):
    return sorted((tuple(r) for r in table.collect()), key=str)


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up posts about a made-up product."""
    original = lambda pid, user, **more: json.loads(post(pid, "good @maker", user, **more))
    payloads = [
        post("1", "bad screen #phone", "7", "Ohio", 10, source='<a href="x">App & <b'), post("2", "bad screen @maker", "7", None, 30, source="none"),
        post("3", "good screen #Phone", "8", None, 5, source='<a>App & <', in_reply_to_status_id_str="1", in_reply_to_user_id_str="7"),
        post("4", "good screen", "9", None, 5), post("5", "good #phone", "maker", None, 5),
        post("6", "RT", "9", retweeted_status=original("50", "8", retweet_count=4)), post("60", "RT", "10", retweeted_status=original("51", "8")),
        post("61", "good", "11", in_reply_to_user_id_str="9"),
        json.dumps({"delete": {"status": {"id_str": "50"}}}), json.dumps({"delete": {"status": {"id_str": "3"}}}), json.dumps({"delete": {"status": {"id_str": 4}}}),
        json.dumps({"id_str": "x", "delete": {"status": {"id_str": "1"}}})]
    messages(spark, payloads).write.parquet(f"{tmp_path}/messages.parquet")
    save = lambda name, data, ddl: spark.createDataFrame(data, ddl).write.parquet(f"{tmp_path}/{name}.parquet")
    save("lexicon", [("good", 1), ("bad", -1)], "word string, weight int")
    save("watch_terms", [("track", " #PHONE"), ("track", "@usermaker"), ("track", "@maker"), ("root", "1"), ("root", " 1 ")], "kind string, term string")
    early = dict(created_at="Sat Feb 28 00:00:00 +0000 2026")
    late = dict(created_at="Mon Mar 02 00:00:00 +0000 2026", retweet_count=9)
    save("archive_posts", [("90", 7, post("90", "good good", "0", **late), T0), ("3", 8, post("3", "old", "8", **early), T0 - dt.timedelta(days=1)), ("91", 5, "{}", T0)],
         "id_str string, user_id bigint, payload string, stored_at timestamp")
    save("archive_users", [(5,), (7,), (6,)], "user_id bigint")
    save("fetch_log", [(1, 5, 500, T0), (2, 5, 404, T0), (3, 7, 200, T0), (4, 99, 404, T0)], "fetch_id bigint, uid bigint, status_code int, fetched_at timestamp")
    fetch = "fetched_at timestamp, payload string"
    save("timeline_posts", [(T0 + dt.timedelta(days=1), post("50", "newer", "8", retweet_count="7", favorite_count=None))], fetch)
    save("account_timelines", [(T0 + dt.timedelta(days=1), post("50", "neweR", "8", retweet_count=6))], fetch)
    return str(tmp_path)


def test_sentiment_reports(spark, folder):
    assert rows(audience.followers_weighted_sentiment(spark, folder)) == [("OH", 1, 10, -1.0), ("USA", 7, 345, pytest.approx((-30 + 5 + 5 + 5 + 100) / 345))]
    by_source = {r[0]: r[1:] for r in rows(audience.sentiment_by_source(spark, folder))}
    assert by_source == {"App & ": (2, 0.0), None: (6, pytest.approx(2 / 6))}
    assert rows(audience.reply_volume_daily(spark, folder)) == [("1", dt.date(2026, 3, 1), 1, 1.0)]
    assert rows(audience.launch_sentiment_shift(spark, folder)) == [("7", 2, -1.0, 1, 2.0)]


def test_complaints_and_audience(spark, folder):
    words = {r[0]: r[1:] for r in rows(audience.complaint_words(spark, folder))}
    assert words == {"screen": (2, 1, pytest.approx(2.5 / 3 / (1.5 / 3))), "#phone": (1, 2, pytest.approx(1.5 / 3 / (2.5 / 3))), "@maker": (1, 0, pytest.approx(1.5 / 3 / (0.5 / 3)))}
    assert rows(audience.promotion_audience(spark, folder)) == [("8", "user8", "USA", 5, 1, 1.0)]  # the company's own account is left out


def test_fetch_queue(spark, folder):
    found = {r[0]: r[1:] for r in rows(audience.fetch_queue(spark, folder))}
    assert found == {"5": (2, 404, T0)} | {u: (0, None, None) for u in ("6", "8", "9", "10", "11", "maker")}


def test_regions_spread_over_links(spark, folder):
    assert rows(audience.infer_regions(spark, folder)) == [("10", "OH", 2), ("11", "OH", 3), ("7", "OH", 0), ("8", "OH", 1), ("9", "OH", 2), ("maker", "USA", None)]
    nodes = spark.createDataFrame([("a", "X"), ("b", "Y"), ("c", None), ("d", None)], "node string, label string")
    links = spark.createDataFrame([("a", "c"), ("c", "a"), ("c", "b"), ("d", "c"), ("d", None)], "a string, b string")
    assert rows(spread_labels(nodes, links)) == [("a", "X", 0), ("b", "Y", 0), ("c", "X", 1), ("d", "X", 2)]


def test_influence_is_close_to_the_exact_solution(spark, folder):
    pick = np.random.default_rng(2)
    edges = {(int(a), int(b)) for a, b in pick.integers(0, 60, (150, 2))} | {(i, 61) for i in range(40)} | {(61, 62), (62, 61)}
    table = spark.createDataFrame([*edges, *edges, (5, None)], "source long, target long")
    found = {r["node"]: r for r in influence(table).collect()}
    edges = {e for e in edges if e[0] != e[1]}
    nodes = sorted({x for e in edges for x in e})
    n, at = len(nodes), {x: i for i, x in enumerate(nodes)}
    flow = np.zeros((n, n))
    for a, b in edges:
        flow[at[b], at[a]] = 1
    flow = np.where(flow.sum(0) > 0, flow / np.maximum(flow.sum(0), 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    assert sorted(found) == nodes
    assert max(abs(found[x]["influence"] / exact[at[x]] - 1) for x in nodes) < 5e-4
    assert found[61]["n_in"] == len({a for a, b in edges if b == 61})
    assert influence(table.limit(0)).count() == 0
    assert {r[0]: r[1] for r in rows(audience.influence_rank(spark, folder))} == {"8": 2, "9": 0, "10": 0}
