"""Removal of repeated passages against a plain version, on made-up texts with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from postlytics.llm import passages
from postlytics.llm.passages import RunIndex, drop_repeated_passages


def plain_removal(texts, size=50):
    """``texts`` are (document, bytes) in any order."""
    first = {}
    for doc, text in texts:
        for i in range(len(text) - size + 1):
            first[text[i:i + size]] = min(first.get(text[i:i + size], doc), doc)
    for doc, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if first[text[i:i + size]] < doc:
                gone[i:i + size] = b"\1" * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield doc, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)


def made_up_texts():
    pick = random.Random(11)
    word = lambda: "".join(pick.choices("abcdeé", k=pick.randrange(1, 8)))
    passage = [" ".join(word() for _ in range(n)) for n in (9, 12, 30, 80)]
    texts = [None, "", "short", "x" * 49, "x" * 50, "x" * 51, "x" * 400, " " * 200 + "x" * 60, passage[3], passage[3], passage[3][40:-70]]
    for _ in range(120):  # common phrases and passages between words of their own
        texts.append(" ".join(pick.choice(passage) if pick.random() < 0.2 else word() for _ in range(pick.randrange(60))))
    return texts


def test_removal_equals_a_plain_version(spark):
    texts = made_up_texts()
    rows = [(i, t, "n") for i, t in enumerate(texts)] + [(None, texts[20], "n"), (None, texts[21], "n"), (8, texts[8], "n"), (25, texts[40], "n")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(6)
    last = 1 << 62
    expected = sorted((last if d is None else d, *x) for (d, _, _), (_, *x) in
                      zip(rows, plain_removal([(last if d is None else d, (t or "").encode()) for d, t, _ in rows])))
    found = drop_repeated_passages(documents).collect()
    assert sorted((last if r[0] is None else r[0], *r[1:4], bytes(r[4])) for r in found) == expected
    assert drop_repeated_passages(documents.limit(0)).count() == 0


def test_crowded_seeds_are_dealt_anew(spark, monkeypatch):
    monkeypatch.setattr(passages, "SEED_PIECES", 5)
    texts = made_up_texts()
    found = drop_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in found) == sorted(plain_removal([(i, (t or "").encode()) for i, t in enumerate(texts)]))


def uncertain_pieces(*texts):
    """Pieces that only the index can settle, each text coming from a task of its own."""
    find = passages._find_pieces(50)
    made = [pa.RecordBatch.from_arrays([pa.array([i]), pa.array([t]), pa.array([0])], names=["doc", "text", "shift"]) for i, t in enumerate(texts)]
    rows = pa.Table.from_batches([x for batch in made for x in find(iter([batch]))]).sort_by([("seed", "ascending"), ("string", "ascending"), ("doc", "ascending")])
    return sum(x.num_rows - x["string"].null_count for x in passages._sort_out(iter(rows.combine_chunks().to_batches())))


def test_short_common_phrases_do_not_reach_the_index():
    pick = random.Random(5)
    noise = lambda: "".join(pick.choices("abcdefgh", k=100))
    phrase = noise()[:20]
    assert uncertain_pieces(*(noise() + phrase + noise() for _ in range(50))) == 0


def test_index_names_the_first_document_of_every_context():
    strings, docs = [b"banana", b"bandana", b"an", b"banana"], np.array([7, 3, 5, 9])
    index = RunIndex(np.frombuffer(b"".join(strings), np.uint8), np.array([len(s) for s in strings]), docs, 3)
    for length, (string, first) in enumerate(index.stream()):
        for i, doc in zip(string.tolist(), first.tolist()):
            context = strings[i][len(strings[i]) - length:][:3]
            if len(context) == 3:
                assert doc == min(d for s, d in zip(strings, docs) if context in s)
    assert len(index.start) < sum(map(len, strings)) + len(strings)
