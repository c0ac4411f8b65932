"""Hand-rating jobs: consensus, lexicon agreement and a trained stand-in model."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import ratings
from postlytics.operators.selection import sample_by_hash
from postlytics.plans.common import enriched
from postlytics.session import checkpoint_root
from postlytics.sources.tables import read_table


def label_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed score per rated post, with the number of usable ratings."""
    return ratings.label_consensus(read_table(spark, data_dir, "rated_posts"))


def labeller_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rated posts whose lexicon score equals the consensus, and the MAE."""
    consensus = label_consensus(spark, data_dir)
    return ratings.agreement(enriched(spark, data_dir, ["id", "sentiment"]), consensus)


def _text_model(n_features: int = 1 << 14) -> Pipeline:
    """Words (hashed tf-idf) plus the lexicon score of the text, into a
    multinomial logistic regression over the five scores."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}'_#@]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=n_features),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        OneHotEncoder(inputCol="lex_index", outputCol="lex_vec", dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=["tfidf", "lex_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=50, regParam=0.05, elasticNetParam=0.0),
    ])


def train_sentiment_model(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                          seed: str = "holdout") -> DataFrame:
    """Train on rated posts outside the hash hold-out and predict the held-out ones.

    The model sees only text (and the lexicon score computed from it).  A
    second hash split of the training posts checks the model against always
    predicting the most frequent training score, and the better of the two is
    used, so the held-out consensus is never consulted.
    """
    consensus = label_consensus(spark, data_dir).select(
        F.col("post_id").cast("string").alias("id"), "post_id", "score")
    posts = enriched(spark, data_dir, ["id", "text", "sentiment"])
    labelled = posts.join(consensus, "id").select(
        "id", "post_id", "text", (F.col("sentiment") + 2).cast("double").alias("lex_index"),
        (F.col("score") + 2).cast("double").alias("label"))
    # The rated posts are few; materialise them once in the shared checkpoint
    # folder so the model's passes do not re-parse the whole stream.
    checkpoint_root(spark)
    labelled = labelled.checkpoint()
    held_ids = sample_by_hash(labelled.select("id"), "id", fraction, seed)
    held = labelled.join(held_ids, "id", "left_semi")
    train = labelled.join(held_ids, "id", "left_anti")

    valid_ids = sample_by_hash(train.select("id"), "id", 0.25, "validation")
    fit_part = train.join(valid_ids, "id", "left_anti")
    valid_part = train.join(valid_ids, "id", "left_semi")
    majority = (train.groupBy("label").count()
                .orderBy(F.col("count").desc(), F.abs(F.col("label") - 2), F.col("label")).first())
    majority_label = majority["label"] if majority else 2.0

    use_model = False
    if fit_part.select("label").distinct().count() > 1 and valid_part.limit(1).count() > 0:
        checked = _text_model().fit(fit_part).transform(valid_part)
        stats = checked.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("model"),
                            F.avg((F.col("label") == F.lit(majority_label)).cast("double")).alias("base")).first()
        use_model = stats["model"] is not None and stats["model"] > stats["base"]
    if use_model:
        predicted = _text_model().fit(train).transform(held).select("post_id", "prediction")
    else:
        predicted = held.select("post_id", F.lit(majority_label).alias("prediction"))
    return predicted.select("post_id", (F.col("prediction") - 2).cast("int").alias("predicted"))
