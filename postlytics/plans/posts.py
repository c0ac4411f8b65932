"""Jobs over the post stream table: parsing, enrichment and the per-post reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import reports
from postlytics.operators.enrich import ENRICHED_COLUMNS
from postlytics.operators.lexicon import word_weights
from postlytics.operators.parse import PARSED_COLUMNS, parse_posts as parse, quarantine
from postlytics.operators.model_scoring import LexiconSentenceModel, score_with_model as score_posts
from postlytics.operators.sentiment import sentence_sentiment as label_sentences
from postlytics.plans.common import enriched, lexicon, messages, posts
from postlytics.sources.tables import read_table


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per accepted post, author fields flattened, first arrival wins."""
    return parse(messages(spark, data_dir), PARSED_COLUMNS)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot become posts, with the first reason that applies."""
    return quarantine(messages(spark, data_dir))


def retweet_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retweeted original's counts and flags for each post, defaults otherwise."""
    return posts(spark, data_dir, ["id", "retweet_count", "favorite_count", "reply_count",
                                   "quote_count", "is_quote", "is_sensitive"])


def resolve_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post author's free-text location resolved to a region code."""
    return posts(spark, data_dir, ["id", "user_location", "location"])


def sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sentence of every post with its lexicon label."""
    return label_sentences(posts(spark, data_dir, ["id", "text"]), lexicon(spark, data_dir))


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's sentiment: sentence labels summed and clamped to [-2, 2]."""
    return enriched(spark, data_dir, ["id", "sentiment"])


def popularity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original's favorites over the poster's followers."""
    return posts(spark, data_dir, ["id", "popularity"])


def virality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original's retweets over the poster's followers."""
    return posts(spark, data_dir, ["id", "virality"])


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the favorites ratio and the retweets ratio."""
    return posts(spark, data_dir, ["id", "engagement"])


def enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full enriched post table, one row per post."""
    return enriched(spark, data_dir, ENRICHED_COLUMNS)


def sentiment_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and mean sentiment per resolved region (the flagship report)."""
    return reports.sentiment_by_location(enriched(spark, data_dir, ["id", "location", "sentiment"]))


def most_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post with the highest popularity."""
    return reports.top_post(enriched(spark, data_dir, ["id", "popularity", "sentiment", "location"]),
                            "popularity")


def most_retweeted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post whose original has the most retweets."""
    return reports.top_post(enriched(spark, data_dir, ["id", "retweet_count", "sentiment", "location"]),
                            "retweet_count")


def most_favorited(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post whose original has the most favorites."""
    return reports.top_post(enriched(spark, data_dir, ["id", "favorite_count", "sentiment", "location"]),
                            "favorite_count")


def most_popular_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each region, the post with the highest popularity."""
    top = reports.top_post(enriched(spark, data_dir, ["id", "popularity", "sentiment", "location"]),
                           "popularity", by=["location"], detail=("id", "sentiment"))
    return top.select("location", "popularity", "id", "sentiment")


def sentiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per sentiment score."""
    return reports.sentiment_histogram(enriched(spark, data_dir, ["id", "sentiment"]))


def posts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per author screen name."""
    return reports.posts_per_user(posts(spark, data_dir, ["id", "screen_name"]))


def negative_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of posts with negative sentiment."""
    return reports.negative_count(enriched(spark, data_dir, ["id", "sentiment"]))


def sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and mean sentiment per supplied language code."""
    return reports.sentiment_by(enriched(spark, data_dir, ["id", "lang", "sentiment"]), "lang")


def retweet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with its original's retweet count."""
    return posts(spark, data_dir, ["id", "retweet_count"])


def reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply posts with the id of the post they answer."""
    return posts(spark, data_dir, ["id", "reply_to_id"]).filter(F.col("reply_to_id").isNotNull())


def post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Virality and popularity of every post."""
    return posts(spark, data_dir, ["id", "virality", "popularity"])


def post_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment beside the post's own counts and the author's followers."""
    return enriched(spark, data_dir, ["id", "sentiment", "own_favorite_count", "own_retweet_count",
                                      "followers_count"])


def report_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first rows of the region report by posts descending, then region."""
    return reports.preview(sentiment_by_location(spark, data_dir),
                           [F.col("n_posts").desc(), F.col("location").asc()], n)


def score_with_model(spark: SparkSession, data_dir: str, load_model=None) -> DataFrame:
    """Post sentiment from a pretrained sentence model loaded once per task.

    Without a model, the lexicon table is packed into a word-weight model.
    """
    if load_model is None:
        weights = word_weights(read_table(spark, data_dir, "lexicon"))

        def load_model():
            return LexiconSentenceModel(weights)
    return score_posts(posts(spark, data_dir, ["id", "text"]), load_model)
