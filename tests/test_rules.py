"""Rules of single operators on small made-up rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from postlytics.functions.geo import resolve_region
from postlytics.functions.text import clean_corpus_text, add_markers, strip_non_ascii, whitespace_token_count
from postlytics.operators import board, corpus, reports, selection, threads
from postlytics.operators.enrich import enrich_posts
from postlytics.operators.lexicon import load_lexicon
from postlytics.operators.parse import parse_posts, quarantine
from postlytics.operators.ratings import label_consensus
from postlytics.operators.sentiment import sentence_sentiment
from postlytics.plans.io import tokens_of_lines
from tests.helpers import messages, post

TEST_LEXICON = [("love", 2), ("excellent", 2), ("good", 1), ("like", 1), ("bad", -1), ("poor", -1),
                ("hate", -2), ("awful", -2)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return load_lexicon(spark.createDataFrame(TEST_LEXICON, "word STRING, weight INT"))


@pytest.mark.parametrize("location,expected", [
    ("Colorado", "CO"), ("tx", "TX"), ("Denver, CO", "CO"), ("new york", "NY"), ("New York, USA", "USA"),
    ("Washington, DC", "WA"), ("living in Texas", "IN"), ("Toronto, Ontario", "ON"), ("London, UK", "USA"),
    ("", "USA"), ("West Virginia", "WV"), ("Charleston, West Virginia", "VA"), ("Virgin Islands", "VI"),
    (None, "USA"), (" Texas", "TX"), ("Ohio USA", "USA"), ("CALIFORNIA", "CA"), ("Phoenix,,AZ", "AZ"),
])
def test_resolve_region(spark, location, expected):
    df = spark.createDataFrame([(location,)], "loc STRING")
    assert df.select(resolve_region(F.col("loc"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("", 0), ("It arrived.", 0), ("Good phone.", 1), ("Not good.", -1), ("Good screen. Bad battery.", 0),
    ("Love it! Excellent! Poor box.", 2), ("Awful, I hate it. Good box.", -1), ("Bad. Poor. Awful.", -2),
    ("NOT GOOD", -1), ("never love it, no hate", 0), ("never love it. hate", -4 + 2),
])
def test_post_sentiment(spark, lexicon, text, expected):
    msgs = messages(spark, [post("1", text)])
    got = enrich_posts(msgs, lexicon, ["id", "sentiment"]).first()["sentiment"]
    assert got == expected


def test_sentence_rows(spark, lexicon):
    posts = spark.createDataFrame([("1", "Awful, I hate it. Good box.\n \n! ok")], "id STRING, text STRING")
    rows = sentence_sentiment(posts, lexicon).orderBy("pos").collect()
    assert [(r.pos, r.sentence, r.label) for r in rows] == [
        (0, "Awful, I hate it", -2), (1, " Good box", 1), (2, " ok", 0)]


def test_large_lexicon_scores_alike(spark, lexicon):
    words = TEST_LEXICON + [(f"unused{'a' * (i % 7)}{i}", 2) for i in range(10_000)] + [TEST_LEXICON[0]]
    big = load_lexicon(spark.createDataFrame(words, "word STRING, weight INT"))
    texts = ["Love it! Excellent! Poor box.", "Not good.", "", "Awful, I hate it. Good box.", "no bad news"]
    msgs = messages(spark, [post(str(i), t) for i, t in enumerate(texts)])
    a = {r.id: r.sentiment for r in enrich_posts(msgs, lexicon, ["id", "sentiment"]).collect()}
    b = {r.id: r.sentiment for r in enrich_posts(msgs, big, ["id", "sentiment"]).collect()}
    assert a == b


def test_parse_accepts_and_rejects(spark):
    payloads = [
        post("1", followers="250"),                     # quoted count
        post("1", text="resent later"),                 # same id later: first wins
        "{oops", "", None, '{"limit":{"track":1}}',
        json.dumps({"text": "no id", "user": {"id_str": "9"}}),
        json.dumps({"id_str": "5", "user": {"id_str": "9"}}),
        json.dumps({"id_str": "6", "text": "no user"}),
        post("7", retweeted_status=None),
    ]
    msgs = messages(spark, payloads)
    parsed = {r.id: r for r in parse_posts(msgs).collect()}
    assert set(parsed) == {"1", "7"}
    assert parsed["1"].followers_count == 250 and parsed["1"].text == "hello"
    assert parsed["7"].is_retweet is False
    reasons = sorted(r.reason for r in quarantine(msgs).collect())
    assert reasons == sorted(["bad_json", "empty", "empty", "notice", "missing_id", "missing_text",
                              "missing_user"])


def test_engagement_and_ratios(spark, lexicon):
    rt = {"retweet_count": 50, "reply_count": 4, "quote_count": 1, "favorite_count": 100,
          "is_quote_status": False, "possibly_sensitive": True}
    msgs = messages(spark, [
        post("101", "RT @maker: I love it. #Launch", location="Denver, CO", followers=200, retweeted_status=rt),
        post("102", "zero followers", followers=0, retweeted_status={"retweet_count": "5", "favorite_count": 5}),
        post("103", "own counts", retweet_count=9),
    ])
    cols = ["id", "location", "sentiment", "popularity", "virality", "is_sensitive", "retweet_count",
            "reply_count", "own_retweet_count"]
    rows = {r.id: r for r in enrich_posts(msgs, lexicon, cols + ["engagement"]).collect()}
    a = rows["101"]
    assert (a.location, a.sentiment, a.popularity, a.virality, a.is_sensitive) == ("CO", 2, 0.5, 0.25, True)
    assert a.engagement == 0.75
    assert rows["102"].popularity is None and rows["102"].retweet_count == 5
    assert rows["103"].retweet_count == 0 and rows["103"].reply_count is None
    assert rows["103"].own_retweet_count == 9


def test_top_post_ties_and_nulls(spark):
    df = spark.createDataFrame([("a", 1, 0, "CO"), ("b", 9, 0, "TX"), ("c", 9, 1, "TX"), ("d", None, 0, "NY")],
                               "id STRING, retweet_count BIGINT, sentiment INT, location STRING")
    assert reports.top_post(df, "retweet_count").collect()[0].id == "b"
    by = {r.location: r.id for r in reports.top_post(df, "retweet_count", by=["location"]).collect()}
    assert by == {"CO": "a", "TX": "b"}
    assert reports.top_post(df.filter("id = 'd'"), "retweet_count").count() == 0


def test_prefix_retweets(spark):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(["RT @a", " RT a", "RTX on", "rt a", "  RT"])],
                               "id STRING, text STRING")
    assert sorted(r.text for r in selection.drop_retweets_by_prefix(df).collect()) == ["  RT", "rt a"]


@pytest.mark.parametrize("text,cleaned,n", [
    ("one\ntwo", "<SOT>onetwo<EOT>", 1),
    ("see http://x.example/a\nnext word", "<SOT>see  word<EOT>", 2),
    ("@pat hi there http://x.example", "<SOT> hi there <EOT>", 4),
    ("mail a@b.example now", "<SOT>mail a now<EOT>", 3),
    ("#Food stays", "<SOT>#Food stays<EOT>", 2),
])
def test_corpus_cleaning(spark, text, cleaned, n):
    df = spark.createDataFrame([(text,)], "text STRING")
    row = df.select(add_markers(clean_corpus_text(F.col("text"))).alias("t")).select(
        "t", whitespace_token_count(F.col("t")).alias("n")).first()
    assert (row.t, row.n) == (cleaned, n)


def test_strip_non_ascii(spark):
    df = spark.createDataFrame([("café 😡 ok",)], "text STRING")
    assert df.select(strip_non_ascii(F.col("text"))).first()[0] == "caf  ok"


def test_corpus_independent_of_partitioning(spark):
    texts = [("word " * 20 + str(i % 7),) for i in range(60)]
    df = spark.createDataFrame(texts, "text STRING")
    one = [tuple(r) for r in corpus.prepare_corpus(df.coalesce(1)).collect()]
    many = [tuple(r) for r in corpus.prepare_corpus(df.repartition(7)).collect()]
    assert one == many and len(one) == 7


def test_chunks_keep_every_reply(spark):
    rows = [("root", str(i), None, 0, i) for i in range(1, 6)]
    df = spark.createDataFrame(rows, "reply_to_id STRING, id STRING, msg_ts TIMESTAMP, part_no INT, msg_offset BIGINT")
    got = [(r.id, r.chunk) for r in threads.chunk_replies(df, 2).orderBy("rn").collect()]
    assert got == [("1", 0), ("2", 0), ("3", 1), ("4", 1), ("5", 2)]


def test_latest_by_location(spark):
    lines = spark.createDataFrame([(1, 1, "count,average,location"), (1, 2, "5,1.0,CO"), (2, 1, '3,-0.5,"CO"'),
                                   (3, 1, "4,NaN,CO"), (3, 2, "7,n/a"), (3, 3, ""), (3, 4, "2,0.5, TX ")],
                                  "batch_id BIGINT, line_no INT, line STRING")
    rows = board.summary_rows(lines)
    assert rows.count() == 4
    latest = {r.location: (r.avg_sentiment, r.batch_id) for r in board.latest_by_location(rows).collect()}
    assert latest == {"CO": (-0.5, 2), " TX ": (0.5, 3)}


def test_word_tokens(spark):
    df = spark.createDataFrame([("a, b a",), ("x\ny",)], "text STRING")
    counts = {r.token: r.n for r in tokens_of_lines(df).groupBy("token").agg(F.count("*").alias("n")).collect()}
    assert counts == {"a": 2, "b": 1, "x": 1, "y": 1}


def test_label_consensus(spark):
    rated = spark.createDataFrame([(1, 1, "Positive "), (1, 2, "negative"), (2, 1, "very negative"),
                                   (2, 2, "VERY NEGATIVE"), (2, 3, "neutral"), (3, 1, None), (3, 2, "meh")],
                                  "post_id BIGINT, rater_id INT, label STRING")
    got = {r.post_id: (r.score, r.n_ratings) for r in label_consensus(rated).collect()}
    assert got == {1: (-1, 2), 2: (-2, 3)}


def test_sample_of_superset_contains_sample_of_subset(spark):
    df = spark.createDataFrame([(str(i),) for i in range(3000)], "id STRING")
    big = {r.id for r in selection.sample_by_hash(df, "id", 0.05, "42").collect()}
    small = {r.id for r in selection.sample_by_hash(df.filter("id < '2'"), "id", 0.05, "42").collect()}
    assert small <= big and 60 < len(big) < 250
