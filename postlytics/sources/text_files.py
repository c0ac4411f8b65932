"""Plain text files: one row per line, and '(token,count)' count files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``), line terminators removed."""
    return spark.read.option("lineSep", "\n").text(path)


def counts_lines(counts: DataFrame, token_col: str = "token", count_col: str = "n") -> DataFrame:
    """'(token,count)' lines."""
    return counts.select(F.format_string("(%s,%d)", F.col(token_col), F.col(count_col)).alias("value"))


def write_text(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    lines.select(F.col("value")).write.mode(mode).text(path)
