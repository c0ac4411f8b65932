"""Hand sentiment ratings: consensus per post and agreement with the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.sentiment import label_score


def label_consensus(rated: DataFrame) -> DataFrame:
    """The score most ratings of a post give; ties to the score nearest 0, then lower.

    Two small aggregates: votes per (post, score), then the winner per post.
    """
    scored = rated.select("post_id", label_score(F.col("label")).alias("score")).filter(
        F.col("score").isNotNull())
    votes = scored.groupBy("post_id", "score").agg(F.count(F.lit(1)).alias("votes"))
    best = F.min_by(F.col("score"), F.struct(-F.col("votes"), F.abs(F.col("score")), F.col("score")))
    return votes.groupBy("post_id").agg(best.cast("int").alias("score"),
                                        F.sum("votes").cast("bigint").alias("n_ratings"))


def agreement(scored_posts: DataFrame, consensus: DataFrame) -> DataFrame:
    """How often the post sentiment equals the consensus, and the mean error."""
    joined = scored_posts.join(consensus.select(F.col("post_id").cast("string").alias("id"), "score"), "id")
    n = F.count(F.lit(1))
    agree = F.count_if(F.col("sentiment") == F.col("score"))
    return joined.agg(n.alias("n_posts"), agree.cast("bigint").alias("n_agree"),
                      F.when(n > 0, agree / n).cast("double").alias("agreement"),
                      F.avg(F.abs(F.col("sentiment") - F.col("score")).cast("double")).alias("mae"))
