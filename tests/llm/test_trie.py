"""The conversation trie against a plain version, on made-up conversations with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from postlytics.llm.trie import BlockMinima, conversation_trie


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for n in range(len(turns) + 1):
            members[tuple(turns[:n])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                  leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_equals_a_plain_version(spark):
    pick = random.Random(3)
    said = [("user", "hello there"), ("bot", "hi"), ("user", ""), ("", "a b\tc d")]
    conversations = {i: pick.choices(said, k=pick.randrange(7)) for i in range(300)}
    conversations |= {900 + i: [said[0]] * 5 for i in range(40)} | {5_000: [("user", f"turn {i}") for i in range(200)]}
    # turns numbered with gaps and a null first; empty roles and texts arrive as null; a row without a conversation is left out
    rows = [(c, None if n == 0 else 3 * n, role or None, text or None, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "hi", "x")], "conv_id long, turn long, role string, text string, depth string").repartition(7)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for shard in (4, 10_000):  # small shards have long common spines
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", shard)
            found = [tuple(r) for r in conversation_trie(turns, ids).collect()]
            assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)
    assert conversation_trie(turns.limit(0)).count() == 0


def test_block_minima_answer_range_questions():
    values = np.random.default_rng(1).integers(0, 9, 77)
    start, minima = np.arange(60), BlockMinima(np.append(values, -1))
    assert minima.least(start, start + 9).tolist() == [values[i:i + 9].min() for i in start]
    expected = [next(j for j in range(i + 1, 78) if j == 77 or values[j] < values[i]) for i in start]
    assert minima.next_below(start, values[start]).tolist() == expected
