"""Importance resampling: draw the documents that look most like a target collection.

Every run of one to three words is hashed into a fixed number of buckets.  A bucket's gain compares how
often it occurs in the target and in the whole corpus; a document's weight is the sum of the gains over
its runs.  Gumbel noise that depends only on the document's id turns the highest scores into a random draw
without replacement, in proportion to the weights.

The draw never sorts the corpus: a distributed quickselect finds the lowest score that still wins, and
only the winners are ranked.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.numbering import number_sorted

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
#: Pivots of one round; each round leaves about a twentieth of the candidates.
PIVOTS = 40
#: Words of a text that are held at once.
BLOCK_WORDS = 100_000

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def run_buckets(text: str | None, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """Block by block, the number of words and the buckets of all runs of one to three words that end in it.

    Words are runs of digits, letters A-Z in either case, and anything beyond ASCII.
    """
    found = _WORD.finditer((text or "").encode().translate(_LOWER))
    one: list[int] = []  # checksums of the last word and of the last two, carried into the next block
    two: list[int] = []
    while words := [m.group() for m in islice(found, BLOCK_WORDS)]:
        joined = [b" " + w for w in words]  # a checksum goes on from that of the words before
        ones = [*map(crc32, words)]
        twos = [*map(crc32, joined[1 - len(one):], one + ones)]
        threes = [*map(crc32, joined[2 - len(one) - len(two):], two + twos)]
        one, two = ones[-1:], twos[-1:]
        yield len(words), np.array(ones + twos + threes, np.int64) % buckets


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket; tasks send one array each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                for _, found in run_buckets(value.as_py(), buckets):
                    total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    rows = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(buckets, np.int64)
    for row in rows:
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in ``target`` and in ``corpus``, rounded down."""
    n, every, wanted = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (every + n) / ((s + 1) * (wanted + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """``struct<n_words, n_features, weight>`` of a whole text; null texts and texts without words weigh 0."""

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def total(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            sums = np.zeros((len(column), 3), np.int64)
            for row, value in zip(sums, column):
                for words, found in run_buckets(value.as_py(), len(gains)):
                    row += (words, len(found), gains[found].sum())
            yield pa.StructArray.from_arrays([pa.array(x) for x in sums.T], names=["n_words", "n_features", "weight"])

    return total(text)


def gumbel_noise(key: Column, seed: int = 42) -> Column:
    """Thousandths of a Gumbel-distributed number that depends only on ``seed`` and ``key``, rounded down."""
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((hashed + 0.5) / 4294967296.0)))


def rank_highest(rows: DataFrame, k: int, score: str = "score", key: str = "doc_id", pivots: int = PIVOTS) -> DataFrame:
    """Add ``rank``, from 1, to the ``k`` rows with the highest ``score``, ties to the smaller ``key``; it is null for all others.

    Each round draws random pivots among the candidates and counts, exactly and in one pass, the rows before,
    at and between them; only the part that holds the k-th row stays.  ``rows`` should be stored, since each
    round reads them.  Null keys come last.  Of rows equal in both columns, any may win.
    """
    place = F.struct((-F.col(score)).alias("s"), F.coalesce(F.col(key), F.lit((1 << 63) - 1)).alias("k"))
    rows = rows.withColumn("_place", place)
    left, needed, last = rows, k, None
    while needed > 0 and last is None:
        drawn = left.select("_place.*").orderBy(F.rand()).limit(pivots).distinct().collect()
        if not drawn:  # fewer rows than asked for
            break
        marks = [F.struct(F.lit(s).cast("long").alias("s"), F.lit(i).cast("long").alias("k")) for s, i in sorted(map(tuple, drawn))]
        # part 2i lies before pivot i, part 2i + 1 holds the rows equal to it
        before, upto = (F.size(F.filter(F.array(*marks), test)) for test in (lambda m: m < F.col("_place"), lambda m: m <= F.col("_place")))
        counts = dict(left.groupBy(before + upto).count().collect())
        at = 0
        while at < 2 * len(marks) and needed > counts.get(at, 0):
            needed -= counts.get(at, 0)
            at += 1
        if at % 2:
            last = marks[at // 2]
            break
        if at:
            left = left.where(F.col("_place") > marks[at // 2 - 1])
        if at < 2 * len(marks):
            left = left.where(F.col("_place") < marks[at // 2])
    wins = F.lit(k > 0) if last is None else F.col("_place") <= last
    winners = number_sorted(rows.where(wins), ["_place"], "rank").withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return winners.unionByName(rows.where(~wins).withColumn("rank", F.lit(None).cast("long"))).drop("_place")


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score every document against ``target`` and draw ``percent`` of a hundred of those with enough words.

    Returns ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (null if not drawn) for every row.
    Null and empty texts weigh 0; a row without a key gets no noise.  With an empty ``target``, only the corpus decides.
    """
    gains = bucket_gains(bucket_counts(documents, text), bucket_counts(target, text))
    weighed = documents.select(F.col(key).alias("_key"), weigh(F.col(text), gains).alias("_w")).select("_key", "_w.*")
    scored = weighed.withColumn("score", F.col("weight") + F.coalesce(gumbel_noise(F.col("_key"), seed), F.lit(0))).checkpoint()
    able = F.col("n_words") >= MIN_WORDS
    drawn = rank_highest(scored.where(able), percent * scored.where(able).count() // 100, key="_key")
    return drawn.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long"))).withColumnRenamed("_key", key)
