"""Toxicity by multiple-instance learning.

Only whole documents carry labels, but what makes a document toxic is a sentence.
Each sentence gets a probability from a linear model over its words, and a document is
toxic unless all its sentences are clean: ``p = 1 - (1 - leak) * product(1 - p_sentence)``
(noisy-or; the small leak stands for labels that no sentence explains).
The weights are fitted to document labels through that formula, so the trained model
also points at the sentences to blame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.arrays import chunks, mix, span_hashes, text_buffer

#: Labelled documents of each class from which the model is fitted, and the longest text among them.
TRAIN_DOCS = 3_000
TRAIN_CHARS = 20_000
#: Words get a weight if their G statistic against the label is higher (about one chance in a million).
MIN_ASSOCIATION = 25.0
_STEPS, _RATE, _DECAY = 200, 0.3, 1e-4

_ENDS = np.frombuffer(b".!?\n", np.uint8)
_WORD = np.zeros(256, bool)
_WORD[[*range(ord("a"), ord("z") + 1), *range(ord("0"), ord("9") + 1), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class SentenceModel:
    """Word weights (by sorted word hash), the bias of a sentence, and the leak of a document."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float = 0.0


def _instances(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the sentence of each word, and where each sentence starts and to which text it belongs.

    Every text has one sentence at least.
    """
    data = _LOWER[data]
    first = np.zeros(len(data) + 1, bool)
    first[1:] = np.isin(data, _ENDS)
    first[offsets] = True
    sentences = np.flatnonzero(first[:-1])
    edge = np.diff(np.concatenate([[False], _WORD[data], [False]]).astype(np.int8))
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    both = inner[_WORD[data[inner]] & _WORD[data[inner - 1]]] if len(inner) else inner
    starts = np.union1d(np.flatnonzero(edge == 1), both)
    ends = np.union1d(np.flatnonzero(edge == -1), both)
    text = np.searchsorted(offsets, sentences, side="right") - 1
    return span_hashes(data, starts, ends), np.searchsorted(sentences, starts, side="right") - 1, sentences, text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _noisy_or(sentence: np.ndarray, text: np.ndarray, n: int, leak: float) -> np.ndarray:
    clean = np.bincount(text, np.log1p(-np.minimum(sentence, 1 - 1e-12)), minlength=n)
    return -np.expm1(clean + np.log1p(-leak))


def _association(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """G statistic of words that mark toxic texts, from the numbers of sentences of each class that hold them."""
    both = toxic + clean
    g = 2 * (toxic * np.log(np.maximum(toxic, 1) / (both * share)) + clean * np.log(np.maximum(clean, 1) / (both * (1 - share))))
    return np.where(toxic > both * share, g, 0)


def fit(texts: list[str], labels: list[int], min_association: float = MIN_ASSOCIATION) -> SentenceModel:
    """Fit word weights to document labels by gradient steps through the noisy-or."""
    data, offsets = text_buffer(pa.array(texts, pa.string()))
    parts, sentences = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    for a, b in chunks(np.diff(offsets)):
        words, place, starts, own = _instances(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        parts.append((words, place + sentences, own + a))
        sentences += len(starts)
    hashes, sentence, text = (np.concatenate(x) for x in zip(*parts))
    y = np.asarray(labels, float)
    # near copies must not count their words again and again, so support is counted over distinct sentences
    words, place = np.unique(hashes, return_inverse=True)
    content = np.zeros(len(text), np.uint64)
    np.add.at(content, sentence, mix(hashes))
    _, first = np.unique(content, return_index=True)
    distinct = np.zeros(len(text), bool)
    distinct[first] = True
    used = distinct[sentence]
    pairs = np.unique(place[used] * len(text) + sentence[used])
    word, toxic = pairs // max(len(text), 1), y[text[pairs % max(len(text), 1)]] == 1
    share = min(max(y[text[distinct]].mean(), 0.001), 0.999) if len(text) else 0.5
    seen = [np.bincount(word[toxic == x], minlength=len(words)) for x in (True, False)]
    words = words[_association(*seen, share) >= min_association]
    at = np.searchsorted(words, hashes)
    known = at < len(words)
    known[known] = words[at[known]] == hashes[known]
    at, sentence = at[known], sentence[known]
    n, per_text = len(y), max(len(text) / max(len(y), 1), 1)
    weights, bias, leak = np.zeros(len(words)), float(-np.log(20 * per_text)), -4.0
    scale, bias_scale, leak_scale = np.full(len(words), 1e-6), 1e-6, 1e-6
    for turn in range(_STEPS if 0 < y.sum() < n else 0):
        rate = _RATE * (1 - turn / _STEPS)
        p = _sigmoid(np.bincount(sentence, weights[at], minlength=len(text)) + bias)
        other = _sigmoid(np.array(leak))
        whole = np.clip(_noisy_or(p, text, n, other), 1e-9, 1 - 1e-9)
        # d loss / d sentence score: p for clean texts, p * (1 - 1 / p_text) for toxic ones
        blame = np.where(y == 1, 1 - 1 / whole, 1.0) / n
        slope = p * blame[text]
        step = np.bincount(at, slope[sentence], minlength=len(words)) + _DECAY * weights / max(len(words), 1)
        scale += 0.1 * (step ** 2 - scale)
        weights -= rate * step / (np.sqrt(scale) + 1e-9)
        bias_scale += 0.1 * (slope.sum() ** 2 - bias_scale)
        bias -= rate * slope.sum() / (np.sqrt(bias_scale) + 1e-9)
        leak_scale += 0.1 * ((other * blame.sum()) ** 2 - leak_scale)
        leak -= rate * other * blame.sum() / (np.sqrt(leak_scale) + 1e-9)
    return SentenceModel(words, weights, bias, float(_sigmoid(np.array(leak))))


def learn_toxicity(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                   label: str = "toxic", train_docs: int = TRAIN_DOCS) -> SentenceModel:
    """Fit a model on at most ``train_docs`` labelled documents of each class.

    They are those with the smallest hashes of ``key``; null texts, null labels and texts
    longer than ``TRAIN_CHARS`` teach nothing.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_key")).agg(F.max(label).alias("_label"))
    rows = documents.where(F.length(text).between(1, TRAIN_CHARS)).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    found = rows.select("_key").distinct().join(known, "_key")
    zero, one = (found.where(F.col("_label") == value).orderBy(F.xxhash64("_key"), "_key").limit(train_docs) for value in (0, 1))
    # at most two times ``train_docs`` ids, so they can go to every task and the texts need not move
    sample = rows.join(F.broadcast(zero.unionByName(one)), "_key").collect()
    sample = sorted(set(sample), key=lambda r: (r["_key"], r["_text"]))
    return fit([r["_text"] for r in sample], [r["_label"] for r in sample])


def score_toxicity(text: Column, model: SentenceModel) -> Column:
    """``struct<score, worst_start, worst_score>`` of a whole text.

    ``score`` is the noisy-or of its sentences.  ``worst_start`` is the byte at which the sentence with
    the highest score begins, and ``worst_score`` that score.  Null and empty texts score 0 and have no sentence.
    """

    @F.arrow_udf("struct<score: double, worst_start: bigint, worst_score: double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            data, offsets = text_buffer(column)
            parts = [np.zeros((0, 3))]
            for a, b in chunks(np.diff(offsets)):
                parts.append(_score(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], model))
            found = np.concatenate(parts)
            start = pa.array(found[:, 1].astype(np.int64), mask=found[:, 1] < 0)
            worst = pa.array(found[:, 2], mask=found[:, 1] < 0)
            yield pa.StructArray.from_arrays([pa.array(found[:, 0]), start, worst], names=["score", "worst_start", "worst_score"])

    return score(text)


def _score(data: np.ndarray, offsets: np.ndarray, model: SentenceModel) -> np.ndarray:
    n = len(offsets) - 1
    out = np.tile([0.0, -1.0, 0.0], (n, 1))
    if not len(data):
        return out
    hashes, sentence, starts, text = _instances(data, offsets)
    at = np.searchsorted(model.words, hashes)
    known = at < len(model.words)
    known[known] = model.words[at[known]] == hashes[known]
    p = _sigmoid(np.bincount(sentence[known], model.weights[at[known]], minlength=len(starts)) + model.bias)
    out[:, 0] = np.where(np.diff(offsets) > 0, _noisy_or(p, text, n, model.leak), 0)
    order = np.lexsort((-starts, p, text))
    last = order[np.flatnonzero(np.append(np.diff(text[order]) != 0, True))]
    out[text[last], 1] = starts[last] - offsets[text[last]]
    out[text[last], 2] = p[last]
    return out
