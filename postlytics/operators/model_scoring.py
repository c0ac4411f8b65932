"""Scoring sentences with a caller-supplied pretrained model.

The model is loaded once per task by an iterator Pandas UDF (Arrow batches
in, label arrays out) and applied to whole arrays of sentences; the labels
feed the same sum-and-clamp as the lexicon scorer.  This is the one Python
step of the library, used only when a model cannot be expressed in Spark SQL.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.functions.sentiment import LABEL_MAX, LABEL_MIN, NEGATORS, WORD_PATTERN, clamp, sentences

SentenceModel = Callable[[list[str]], list[int]]


def model_labels(load_model: Callable[[], SentenceModel]):
    """An iterator Pandas UDF mapping arrays of sentences to arrays of labels."""

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for batch in batches:
            texts = [list(x) if x is not None else [] for x in batch]
            labels = iter(model([s for t in texts for s in t]))  # one call for the whole batch
            yield pd.Series([[int(next(labels)) for _ in t] for t in texts])

    return label


def score_with_model(posts: DataFrame, load_model: Callable[[], SentenceModel],
                     id_col: str = "id", text_col: str = "text") -> DataFrame:
    """(id, sentiment) with sentence labels from the model, summed and clamped."""
    labels = model_labels(load_model)(sentences(F.col(text_col)))
    total = F.aggregate(labels, F.lit(0), lambda acc, x: acc + x)
    return posts.select(F.col(id_col).alias("id"), clamp(total).alias("sentiment"))


class LexiconSentenceModel:
    """A word-weight model with negation, usable where no pretrained model exists."""

    def __init__(self, weights: dict[str, int]):
        self.weights = weights
        self.word = re.compile(WORD_PATTERN)

    def __call__(self, batch: list[str]) -> list[int]:
        out = []
        for sentence in batch:
            words = self.word.findall(sentence.lower())
            total = 0
            for i, w in enumerate(words):
                weight = self.weights.get(w, 0)
                total += -weight if i > 0 and words[i - 1] in NEGATORS else weight
            out.append(max(LABEL_MIN, min(LABEL_MAX, total)))
        return out
