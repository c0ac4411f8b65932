"""Files written by the export jobs read back exactly."""

from __future__ import annotations

import tempfile
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from postlytics.operators import corpus
from postlytics.plans import corpus as corpus_jobs, io
from postlytics.session import checkpoint_root
from postlytics.sources.csv_files import read_post_csv, write_post_csv
from postlytics.sources.tables import read_table
from tests.compare import assert_same


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_csv_round_trip_awkward_text(spark):
    # Made-up texts with quotes, commas, newlines, edge spaces and non-ASCII.
    texts = [("1", ' "quoted", with comma '), ("2", "line one\nline two\r\nend"), ("3", ""),
             ("4", "café 😡 \\ backslash"), ("5", "  ")]
    df = spark.createDataFrame(texts, "id STRING, text STRING")
    for header, mode in ((False, "append"), (True, "overwrite")):
        path = tempfile.mkdtemp(prefix="csv-") + "/out"
        write_post_csv(df, path, header=header, mode=mode)
        assert_same(rows(read_post_csv(spark, path, header=header)), texts)


def test_write_post_csv_job(spark, sf001):
    hits = read_table(spark, sf001, "search_hits").select("id_str", "text")
    assert_same(rows(io.write_post_csv(spark, sf001)), rows(hits))


def test_counts_text_lines(spark, sf001):
    counts = io.word_count(spark, sf001)
    expected = counts.select(F.concat(F.lit("("), "token", F.lit(","), F.col("n").cast("string"), F.lit(")")))
    assert_same(rows(io.write_counts_text(spark, sf001)), rows(expected))


def test_reply_chunks_read_back(spark, sf001):
    back = io.write_reply_chunks(spark, sf001, n=100)
    chunks = io.numbered_replies(spark, sf001, 100).select(
        "reply_to_id", "chunk", (F.col("rn") - 1 - F.col("chunk") * 100).cast("int").alias("position"), "id")
    assert_same(rows(back), rows(chunks))


def test_training_corpus_file_equals_rows(spark, sf001):
    prepared = corpus.prepare_corpus(read_table(spark, sf001, "search_hits"))
    assert rows(corpus_jobs.training_corpus(spark, sf001)) == rows(prepared)


def test_a_cluster_needs_a_shared_scratch_folder():
    cluster = Mock()
    cluster.conf.get.return_value = cluster.sparkContext.getCheckpointDir.return_value = None
    cluster.sparkContext.master = "spark://host:7077"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(cluster)
