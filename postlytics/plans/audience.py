"""Jobs about people: who is influential, where they are, how they feel and what they complain about."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.sentiment import post_score
from postlytics.functions.text import tokens
from postlytics.functions.times import utc_day
from postlytics.operators import network, selection
from postlytics.operators.parse import SEQ_COLUMNS, decode_posts, first_arrival, parse_created_at
from postlytics.operators.terms import mentions_any, watch_list
from postlytics.plans.common import enriched, lexicon, messages, posts
from postlytics.session import checkpoint_root
from postlytics.sources.tables import read_table

#: When the product was launched.
LAUNCH = datetime(2026, 3, 1, 9, tzinfo=timezone.utc)


def _mean(column: str = "sentiment") -> Column:
    return F.avg(column).cast("double").alias("avg_sentiment")


def _about_product(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Enriched posts that mention a tracked term; ``columns`` include the text."""
    return mentions_any(enriched(spark, data_dir, columns), watch_list(read_table(spark, data_dir, "watch_terms"), "track"))


def company_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased names of the company's own accounts: tracked terms that start with '@'."""
    terms = watch_list(read_table(spark, data_dir, "watch_terms"), "track")
    return terms.where("term LIKE '@%'").select(F.expr("substring(term, 2)").alias("account")).distinct()


def _related(spark: SparkSession, data_dir: str, others: dict[str, Column]) -> DataFrame:
    """For each post, its author and the accounts it refers to."""
    decoded = decode_posts(messages(spark, data_dir), ["retweeted_status.user.id_str", "in_reply_to_user_id_str", "user.location"])
    rows = decoded.select(F.col("p.id_str").alias("id"), F.col("p.user.id_str").alias("user_id"), *SEQ_COLUMNS, *[c.alias(n) for n, c in others.items()])
    return first_arrival(rows, "id", ["id", "user_id", *others])


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How influential each account is in the retweet network; a retweet by an influential account counts for more."""
    checkpoint_root(spark)
    edges = _related(spark, data_dir, {"original": F.col("p.retweeted_status.user.id_str")}).where("original <> ''")
    ranks = network.influence(edges.select(F.col("user_id").alias("source"), F.col("original").alias("target")))
    return ranks.select(F.col("node").alias("user_id"), F.col("n_in").alias("n_retweeters"), "influence")


def infer_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region of every account; those without a recognisable one take that of the accounts they retweet or talk to."""
    checkpoint_root(spark)
    located = posts(spark, data_dir, ["id", "user_id", "location", *SEQ_COLUMNS])
    known = F.when(F.col("location") != "USA", F.struct(*SEQ_COLUMNS))
    accounts = located.groupBy("user_id").agg(F.max_by(F.when(F.col("location") != "USA", F.col("location")), known).alias("label"))
    related = _related(spark, data_dir, {"original": F.col("p.retweeted_status.user.id_str"), "asked": F.col("p.in_reply_to_user_id_str")})
    links = related.select(F.col("user_id").alias("a"), F.explode(F.array("original", "asked")).alias("b"))
    found = network.spread_labels(accounts.withColumnRenamed("user_id", "node"), links)
    return found.select(F.col("node").alias("user_id"), F.coalesce("label", F.lit("USA")).alias("location"), "round")


def promotion_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who speak well of the product, with their region and reach as of their latest post about it."""
    about = _about_product(spark, data_dir, ["id", *SEQ_COLUMNS, "text", "user_id", "screen_name", "location", "followers_count", "sentiment"])
    own = about.join(company_accounts(spark, data_dir), F.lower("screen_name") == F.col("account"), "left")
    latest = F.max_by(F.struct("screen_name", "location", "followers_count"), F.struct(*SEQ_COLUMNS)).alias("latest")
    people = own.groupBy("user_id").agg(latest, F.count("*").alias("n_posts"), _mean(), F.count("account").alias("_own"))
    return people.where("_own = 0 AND avg_sentiment > 0").select("user_id", "latest.*", "n_posts", "avg_sentiment")


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often each word stands in negative than in positive posts about the product."""
    about = _about_product(spark, data_dir, ["id", "text", "sentiment"]).where("sentiment <> 0")
    negative, positive = F.count_if(F.col("sentiment") < 0), F.count_if(F.col("sentiment") > 0)
    words = about.select("sentiment", F.explode(F.array_distinct(tokens(F.col("text")))).alias("word"))
    words = words.join(read_table(spark, data_dir, "lexicon").select("word"), "word", "left_anti")
    counts = words.groupBy("word").agg(negative.alias("n_negative"), positive.alias("n_positive"))
    every = about.agg(negative, positive).first()
    share = lambda n, total: (F.col(n) + 0.5) / (total + 1)
    return counts.select("word", "n_negative", "n_positive", (share("n_negative", every[0]) / share("n_positive", every[1])).alias("ratio"))


def launch_sentiment_shift(spark: SparkSession, data_dir: str, launch: datetime = LAUNCH) -> DataFrame:
    """Each author's mean sentiment before and after ``launch``, from archived and streamed posts."""
    columns = ["id", "user_id", "created_at", "text"]
    streamed = posts(spark, data_dir, columns)
    archived = read_table(spark, data_dir, "archive_posts").withColumn("v", F.try_parse_json("payload"))
    text = F.try_variant_get("v", "$.text", "variant")
    archived = archived.where(F.schema_of_variant(text) == "STRING").select(
        F.col("id_str").alias("id"), F.col("user_id").cast("string").alias("user_id"),
        parse_created_at(F.try_variant_get("v", "$.created_at", "string")).alias("created_at"), F.try_variant_get("v", "$.text", "string").alias("text"))
    every = streamed.unionByName(archived.join(streamed.select("id"), "id", "left_anti")).where("created_at IS NOT NULL")
    scored = every.select("user_id", post_score(F.col("text"), lexicon(spark, data_dir)).alias("s"), (F.col("created_at") < F.lit(launch)).alias("early"))
    sides = [x for name, side in (("before", F.col("early")), ("after", ~F.col("early")))
             for x in (F.count_if(side).alias(f"n_{name}"), F.avg(F.when(side, F.col("s"))).alias(f"avg_{name}"))]
    return scored.groupBy("user_id").agg(*sides).where("n_before > 0 AND n_after > 0")


def reply_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """English replies to each watched root per day, with their mean sentiment."""
    base = enriched(spark, data_dir, ["id", "msg_ts", "reply_to_id", "lang", "sentiment"])
    replies = selection.direct_replies(base, watch_list(read_table(spark, data_dir, "watch_terms"), "root"))
    return replies.groupBy(F.col("reply_to_id").alias("root_id"), utc_day("msg_ts").alias("day")).agg(F.count("*").alias("n_replies"), _mean())


def followers_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment per region, each post weighted by its author's followers."""
    followers = F.coalesce("followers_count", F.lit(0))
    total = F.sum(followers)
    return enriched(spark, data_dir, ["id", "location", "followers_count", "sentiment"]).groupBy("location").agg(
        F.count("*").alias("n_posts"), total.alias("total_followers"),
        (F.sum(F.col("sentiment") * followers) / F.nullif(total, F.lit(0))).cast("double").alias("weighted_sentiment"))


def sentiment_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and mean sentiment per posting client, named by the link text of ``source``."""
    link = F.regexp_extract_all("source", F.lit(r"(?s)^[^>]*>([^<]*)<"), 1)
    return enriched(spark, data_dir, ["id", "source", "sentiment"]).groupBy(F.get(link, F.lit(0)).alias("client")).agg(F.count("*").alias("n_posts"), _mean())


def fetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known users whose timeline was never fetched successfully, with their last outcome."""
    authors = posts(spark, data_dir, ["id", "user_id"]).select("user_id")
    known = authors.unionByName(read_table(spark, data_dir, "archive_users").select(F.col("user_id").cast("string").alias("user_id"))).distinct()
    attempts = read_table(spark, data_dir, "fetch_log").groupBy(F.col("uid").cast("string").alias("user_id")).agg(
        F.count("*").alias("n"), F.max_by(F.struct("status_code", "fetched_at"), F.struct("fetched_at", "fetch_id")).alias("last"),
        F.count_if(F.col("status_code") == 200).alias("done"))
    return known.join(attempts, "user_id", "left").where(F.coalesce("done", F.lit(0)) == 0).select(
        "user_id", F.coalesce("n", F.lit(0)).alias("n_attempts"), F.col("last.status_code").alias("last_status"), F.col("last.fetched_at").alias("last_attempt_at"))
