"""Prepare a training corpus: language, quality, repeated lines, near copies, packing.

Each stage takes the documents that the one before kept and decides on all of them.
``run`` chains the stages over the ``documents`` table of a folder, with a written table between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.llm import stages
from postlytics.session import scratch_path
from postlytics.sources.tables import read_table

STAGES = [
    ("language", stages.known_languages),
    ("quality", stages.good_quality),
    ("lines", stages.new_lines),
    ("near copies", stages.one_of_each),
    ("packing", stages.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    documents = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, documents, sf_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
