"""Region-board jobs over stored report lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import board
from postlytics.operators.terms import watch_list
from postlytics.sources.tables import read_table


def summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed data rows of the stored report lines (one table row per line)."""
    lines = read_table(spark, data_dir, "summary_lines").dropDuplicates(["file_path", "line_no"])
    return board.summary_rows(lines.select(board.batch_id_of(F.col("file_path")).alias("batch_id"),
                                           "line_no", "line"))


def watch_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows of the watched regions (exact, case-sensitive match)."""
    regions = watch_list(read_table(spark, data_dir, "watch_terms"), "region")
    return board.watch_locations(summary_rows(spark, data_dir), regions)


def latest_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reported sentiment and count per region."""
    return board.latest_by_location(summary_rows(spark, data_dir))


def recent_rows(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The newest ``n`` report rows."""
    return board.recent_rows(summary_rows(spark, data_dir), n)
