"""Importance resampling against a plain version, on made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from postlytics.llm import resampling
from postlytics.llm.resampling import rank_highest, resample, run_buckets

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    """Words and buckets of a text, one run after another."""
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_draw_equals_a_plain_version(spark):
    pick = random.Random(5)
    words = ["Alpha", "beta", "ÉTÉ", "x1", "naïve", "don't", "数", "end."]
    texts = [None, "", " \n", "one", *[" ".join(pick.choices(words, k=n)) for n in range(5, 125)]] + ["same text " * 15] * 8
    target = ["Alpha beta x1", None, "beta x1 end", ""]
    # a column whose name the operator uses itself must not disturb it
    documents = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, rank string").repartition(5)
    found = {r["doc_id"]: r for r in resample(documents, spark.createDataFrame([(t,) for t in target], "text string")).collect()}

    corpus, wanted = (Counter(b for t in group for b in runs(t)[1]) for group in (texts, target))
    every, most = sum(corpus.values()), sum(wanted.values())
    scores = {}
    for i, text in enumerate(texts):
        buckets = runs(text)[1]
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (every + 10_000) / ((corpus[b] + 1) * (most + 10_000)))) for b in buckets)
        noise = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2 ** 32)))
        assert (found[i]["n_features"], found[i]["weight"], found[i]["score"]) == (len(buckets), weight, scores[i])
    able = sorted((i for i, t in enumerate(texts) if runs(t)[0] >= 20), key=lambda i: (-scores[i], i))
    drawn = able[:5 * len(able) // 100]
    assert len(drawn) > 3
    assert {i: r["rank"] for i, r in found.items() if r["rank"]} == {i: n + 1 for n, i in enumerate(drawn)}
    assert resample(documents.limit(0), documents.limit(0)).count() == 0


def test_long_texts_are_read_in_blocks_without_losing_a_run(monkeypatch):
    text = "a b c d e f g h i"
    whole = sorted(runs(text)[1])
    for size in (1, 2, 4, 100):
        monkeypatch.setattr(resampling, "BLOCK_WORDS", size)
        blocks = list(run_buckets(text))
        assert sum(n for n, _ in blocks) == 9 and sorted(b for _, found in blocks for b in found.tolist()) == whole


def test_ranking_takes_several_rounds_and_breaks_ties_by_key(spark):
    # made-up scores 0 to 6, many of them equal, and one row without a key, which comes after its equals
    rows = [(i, i % 7) for i in range(3_000)] + [(None, 6)]
    table = spark.createDataFrame(rows, "doc_id long, score long").checkpoint()
    expected = [i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0]))]
    for k in (0, 1, 700, 9_999):
        ranked = {r["rank"]: r["doc_id"] for r in rank_highest(table, k, pivots=3).collect() if r["rank"]}
        assert [ranked[n + 1] for n in range(len(ranked))] == expected[:k]
