"""Per-post reports: counts and averages per group, and top-1 posts.

Every report takes optional extra grouping columns ``by`` so one function
serves a whole table, one micro-batch (``by=["batch_id"]``) or a time window.
All are partial/final aggregates, so a hot group (one region holding a third
of all posts) is combined on the map side before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sentiment_by(posts: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Posts and mean sentiment per ``key`` value (null is its own group)."""
    return posts.groupBy(*by, key).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg(F.col("sentiment").cast("double")).alias("avg_sentiment"))


def sentiment_by_location(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The flagship report: posts and mean sentiment per resolved region."""
    return sentiment_by(posts, "location", by).select(*by, "location", "n_posts", "avg_sentiment")


def top_post(posts: DataFrame, metric: str, by: Sequence[str] = (),
             detail: Sequence[str] = ("id", "sentiment", "location")) -> DataFrame:
    """The post with the largest ``metric``; ties go to the smallest id (string).

    Posts with a null metric are ignored, and no row is produced when none is
    left.  Without groups this is a top-1 (``TakeOrderedAndProject``: each task
    keeps one candidate); with groups it is a ``min_by`` aggregate.
    """
    scored = posts.filter(F.col(metric).isNotNull())
    cols = [metric, *detail]
    if not by:
        return scored.orderBy(F.col(metric).desc(), F.col("id").asc()).limit(1).select(*cols)
    best = F.min_by(F.struct(*[F.col(c) for c in cols]),
                    F.struct((-F.col(metric)).alias("m"), F.col("id")))
    return scored.groupBy(*by).agg(best.alias("_top")).select(
        *by, *[F.col(f"_top.{c}").alias(c) for c in cols])


def sentiment_histogram(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Posts per sentiment score (posts, not distinct users)."""
    return posts.groupBy(*by, "sentiment").agg(F.count(F.lit(1)).alias("n_posts"))


def posts_per_user(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Posts per screen name, exactly as sent."""
    return posts.groupBy(*by, "screen_name").agg(F.count(F.lit(1)).alias("n_posts"))


def negative_count(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Posts whose sentiment is below zero (0 when none)."""
    agg = F.count_if(F.col("sentiment") < 0).cast("bigint").alias("n_negative")
    if by:
        return posts.groupBy(*by).agg(agg)
    return posts.agg(F.coalesce(agg, F.lit(0).cast("bigint")).alias("n_negative"))


def preview(report: DataFrame, order: Sequence, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a report in a fixed order (console view)."""
    return report.orderBy(*order).limit(n)
