"""Corpus operators against plain Python versions, on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlytics.llm.copies import find_copies
from postlytics.llm.language import detect_language, learn_languages
from postlytics.llm.lines import LineRuns, drop_repeated_lines
from postlytics.llm.packing import pack, plan_patterns
from postlytics.llm.quality import accepted, certify_cutoffs, lower_tail, text_counts
from postlytics.llm.queries import cut_pieces
from postlytics.llm.sharding import assign_shards
from postlytics.llm.similar import _band, _candidates, _rarest, _roughly, _shingles, link_similar
from postlytics.llm.stages import one_of_each
from postlytics.llm.tokens import decode_ids, default_tokenizer, encode_text
from postlytics.llm.toxicity import SentenceModel, learn_toxicity, score_toxicity
from postlytics.llm.warc import http_payload, read_archive, write_archive

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = [f"w{i}" for i in range(400)]
# made-up texts: copies, near copies, case and white space, special tokens, empty and null ones
BASE = " ".join(WORDS[:100])
TEXTS = [BASE, BASE.upper(), BASE + " tail", " ".join(WORDS[50:150]), " ".join(WORDS[200:]), "one two", "ONE two", "", None, " \n\t ",
         "shared line of text\nown a", "  Shared LINE of text \nown b\nshared line of text", "don't we'll 's　　x  <|endoftext|> é!", "a b c a b c a b c",
         "short\nshort", "x" * 9000, " ".join(WORDS * 12)]


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def docs(spark):
    # columns whose names operators use themselves must not disturb them
    rows = [(i, t, "n", 1, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, shard int, key long").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_tokens_equal_the_tokenizer_and_decode_back(docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for row in docs.select("text", encode_text("text").alias("ids")).withColumn("back", decode_ids("ids")).collect():
        expected = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert bytes(row["ids"]) == b"".join(i.to_bytes(4, "little") for i in expected)
        assert row["back"] == (row["text"] or "")


def test_copies(docs, empty):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[lower(t or "")].append(i)
    for row in find_copies(docs).collect():
        text = lower(TEXTS[row["doc_id"]] or "")
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(groups[text]), len(groups[text]), row["doc_id"] == max(groups[text]))
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert find_copies(empty).count() == 0


def test_repeated_lines_go_and_runs_are_merged(docs, empty):
    owner = {}
    key = lambda x: lower(x.strip(" \t\n\x0b\x0c\r"))
    for i, t in enumerate(TEXTS):
        for line in (t or "").split("\n"):
            owner.setdefault(key(line), i)
    for row in drop_repeated_lines(docs).collect():
        lines = (TEXTS[row["doc_id"]] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == row["doc_id"]]
        assert (row["text"], row["n_lines"], row["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert drop_repeated_lines(empty).count() == 0
    spark, runs = docs.sparkSession, LineRuns(docs.sparkSession, fanout=1)
    for i in range(3):
        runs.add(spark.createDataFrame([(bytearray([i]), i)], "key binary, owner long"))
    assert runs.read().count() == 3 and len(runs.levels) > 1


def test_counts_and_certified_cutoffs(docs, spark):
    for row in docs.select("doc_id", text_counts(F.col("text")).alias("c")).collect():
        text = TEXTS[row["doc_id"]] or ""
        words = WORD.findall(text)
        seen = Counter(zip(words, words[1:], words[2:]))
        inside = {k + j for k in range(len(words) - 2) if seen[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        c = row["c"]
        assert (c["n_words"], c["word_chars"], c["n_repeat_words"]) == (len(words), sum(map(len, words)), len(inside))
        assert (c["n_symbols"], c["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
    tail = spark.range(1).select(lower_tail(F.lit(10), F.lit(1).cast("long"), 0.3).alias("p")).first()["p"]
    assert abs(tail - (0.7 ** 10 + 10 * 0.3 * 0.7 ** 9)) < 1e-12
    good = spark.range(20_000).select(text_counts(F.lit(BASE)).alias("counts"))
    cutoffs = certify_cutoffs(good, F.lit(True))
    junk = spark.createDataFrame([(BASE,), (BASE.replace(" ", " %%%%% "),)], "text string").select(text_counts(F.col("text")).alias("c"))
    assert [r[0] for r in junk.select(accepted(F.col("c"), cutoffs)).collect()] == [True, False]
    assert certify_cutoffs(good.limit(50), F.lit(True)) == {}  # too few to prove anything


def test_a_few_hundred_good_documents_certify_cutoffs_for_every_length(spark):
    # made-up texts: prose of 100 and of 1,200 words, and the same with symbols between the words
    short, long = BASE, " ".join(f"v{i}" for i in range(1_200))
    texts = [short] * 260 + [long] * 20
    good = spark.createDataFrame([(t,) for t in texts], "text string").select(text_counts(F.col("text")).alias("counts"))
    cutoffs = certify_cutoffs(good, F.lit(True))
    judged = spark.createDataFrame([(short,), (short.replace(" ", " % "),), (long,), (long.replace(" ", " % "),)], "text string")
    assert [r[0] for r in judged.select(accepted(text_counts(F.col("text")), cutoffs)).collect()] == [True, False, True, False]


def test_similar_documents(docs, empty):
    sets = []
    for t in TEXTS:
        words = WORD.findall(lower(t or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(TEXTS)))
    for _ in root:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_similar(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert link_similar(empty).count() == 0


def test_pairs_to_check_grow_in_proportion_to_a_group_of_near_copies(spark):
    none = spark.createDataFrame([], "node bigint, root bigint")
    for many in (200, 800):
        rows = []
        for i in range(many):  # each copy has two words of its own
            words = WORDS[:120]
            words[i * 7 % 120], words[i * 11 % 120] = f"a{i}", f"b{i}"
            rows.append((i, " ".join(words)))
        sets = _shingles(spark.createDataFrame(rows, "_key long, _text string"), 1).withColumn("band", _band(F.col("n"))).checkpoint()
        assert many / 2 < _candidates(_rarest(sets), sets, none, every=False).count() < 4 * many


def test_a_set_stands_once_in_a_group_and_alone_in_none(spark):
    # made-up texts: 40 near copies, and 40 that share nothing
    rows = [(i, " ".join([*WORDS[:120], f"a{i}"])) for i in range(40)] + [(i, " ".join(f"{w}x{i}" for w in WORDS[:120])) for i in range(40, 80)]
    sets = _shingles(spark.createDataFrame(rows, "_key long, _text string"), 1).withColumn("band", _band(F.col("n"))).checkpoint()
    near = {r["id"] for r in sets.where("_key < 40").collect()}
    groups = [(r["leader"], r["band"], r["id"]) for r in _rarest(sets).collect()]
    assert {x[2] for x in groups} == near
    assert len(groups) == len(set(groups)) and all((leader, band, leader) in groups for leader, band, _ in groups)


def test_documents_without_an_id_outlast_the_search_for_near_copies(spark, tmp_path):
    rows = [(1, BASE), (2, BASE), (None, "one two"), (None, " ".join(WORDS[200:]))]
    left = one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert sorted(map(tuple, left), key=str) == sorted([rows[0], *rows[2:]], key=str)


def test_packing_fills_sequences_without_gaps(docs):
    patterns = plan_patterns({1500: 3, 548: 2, 1024: 5, 10: 7, 2048: 1})
    assert all(sum(p) <= 2048 for p, _ in patterns)
    assert Counter({n: sum(t * p.count(n) for p, t in patterns) for n in (10, 548, 1024, 1500, 2048)}) == {1500: 3, 548: 2, 1024: 5, 10: 7, 2048: 1}
    rows = pack(cut_pieces(docs)).collect()
    sequences = defaultdict(list)
    for r in rows:
        assert r["length"] == 2048 or r["piece"] == 0
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert {r["doc_id"] for r in rows} == set(range(len(TEXTS)))


def test_dominance_reaches_lengths_below_one_that_has_no_proven_partner():
    # nothing is proved for 1500, which has room for two of several pieces; 1200 and 848 fill a sequence
    assert ((1200, 848), 3) in plan_patterns({1500: 1, 1200: 3, 848: 3, 300: 1, 200: 2, 100: 1})


def test_shards_are_even_and_keep_linked_rows_together(spark):
    # 40 pairs, one hub that is larger than a shard, rows without a hub, and repeated rows
    rows = [(i, i // 2) for i in range(80)] + [(i, 1000) for i in range(100, 180)] + [(i, None) for i in range(200, 300)] + [(200, None)] * 3
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, hub long"), 4).collect()
    sizes = Counter(r["shard"] for r in found)
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(n))
    pairs = defaultdict(set)
    for r in found:
        if r["hub"] is not None and r["hub"] < 1000:
            pairs[r["hub"]].add(r["shard"])
    assert sum(len(s) == 1 for s in pairs.values()) >= 36
    assert assign_shards(spark.createDataFrame([], "doc_id long, hub long"), 4).count() == 0


def test_archives_round_trip_in_segments(spark, tmp_path):
    long = "é漢\r\n\r\nWARC/1.1 x" * 9000
    pages = spark.createDataFrame([(1, "http://a/\r\n", "<p>"), (2, None, long), (3, "u", "<p>"), (4, "u", None), (5, "u", "")],
                                  "page_id long, url string, html string")
    write_archive(pages, f"{tmp_path}/warc")
    found = {r["record_id"]: r for r in read_archive(spark, f"{tmp_path}/warc").collect()}
    assert len(found) == 5 and bytes(found["urn:page:2"]["payload"]).decode() == long
    assert bytes(found["urn:page:1"]["payload"]) == b"<p>" and bytes(found["urn:page:4"]["payload"]) == b""
    assert {k: r["refers_to"] for k, r in found.items() if r["record_type"] == "revisit"} == {"urn:page:3": "urn:page:1", "urn:page:5": "urn:page:4"}
    assert http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nabc\r\n0\r\n\r\n") is None  # made-up broken framing


def _tables(spark, folder):
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return documents.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0), labels


def test_language_and_toxicity_on_held_out_documents(spark):
    documents, labels = _tables(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")
    learnt, held = documents.where("not held_out"), documents.where("held_out")
    languages = held.select("lang", detect_language(F.col("text"), learn_languages(learnt))["lang"].alias("found")).where("lang is not null")
    assert languages.where("lang = found").count() > 0.95 * languages.count()
    scored = held.join(labels, "doc_id").select("toxic", (score_toxicity(F.col("text"), learn_toxicity(learnt, labels))["score"] >= 0.5).cast("int").alias("found"))
    assert scored.where("toxic = found").count() > 0.93 * scored.count()
    model = SentenceModel(np.zeros(0, np.uint64), np.zeros(0), -3.0, 0.1)
    mixed = spark.createDataFrame([(None,), ("",), ("a word",)], "text string").coalesce(1)
    assert [r[0] > 0 for r in mixed.select(score_toxicity(F.col("text"), model)["score"]).collect()] == [False, False, True]
    odd = spark.createDataFrame([(None,), ("",), ("123 !",)], "text string")
    assert {r[0] for r in odd.select(detect_language(F.col("text"), (("en", b"the"),))["lang"]).collect()} == {"und"}


def test_checksum_of_ids_covers_the_end_marker(spark):
    row = cut_pieces(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()
    assert (row["length"], zlib.crc32(bytes(row["ids"]))) == (1, zlib.crc32(bytes(4)))


def test_a_language_of_short_texts_only_is_learnt(spark):
    # made-up languages; one has no text of more than 100 characters
    rows = [(i, "long", " ".join(WORDS[i:i + 60])) for i in range(40)] + [(100 + i, "short", f"zu za zo {i % 7} ze zi") for i in range(40)]
    learnt = learn_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert [name for name, _ in learnt] == ["long", "short"]
    found = spark.createDataFrame([("zu za zo 3 ze zi zu za zo 5 ze zi zu za zo 6 ze zi",), (" ".join(WORDS[5:50]),)], "text string").select(detect_language(F.col("text"), learnt)["lang"])
    assert [r[0] for r in found.collect()] == ["short", "long"]


def test_texts_without_near_copies_are_ruled_out_before_they_are_moved(spark):
    rows = spark.range(2_000).selectExpr("id AS _key", "'text' AS _text").union(spark.sql("SELECT NULL, 'text'"))
    wanted = rows.where("_key % 40 = 0").select("_key")
    left = [r["_key"] for r in _roughly(rows, wanted).collect()]
    assert set(range(0, 2_000, 40)) <= set(left) and len(left) < 60
    assert _roughly(rows, wanted.limit(0)).count() == 0
