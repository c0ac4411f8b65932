"""The region board: typed rows of the per-batch region report CSV files.

A report line is ``count,average,location`` by position, with optional
quotes.  Headers, blank and short lines are skipped; counts and averages that
do not parse become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.numbers import lenient_bigint

# Wide enough that a line with a few extra fields still parses.
_LINE_SCHEMA = ", ".join(f"f{i} STRING" for i in range(8))
_LINE_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                 "escape": '"', "mode": "PERMISSIVE"}

SUMMARY_COLUMNS = ["batch_id", "line_no", "n_posts", "avg_sentiment", "location"]


def batch_id_of(path) -> F.Column:
    """The integer N of a 'batch_id=N' folder in a file path."""
    return F.regexp_extract(path, r"batch_id=(-?[0-9]+)", 1).try_cast("bigint")


def summary_rows(lines: DataFrame, *keep: str) -> DataFrame:
    """Typed data rows from (batch_id, line_no, line), with the columns ``keep`` of ``lines``."""
    parsed = lines.withColumn("_f", F.from_csv(F.col("line"), _LINE_SCHEMA, _LINE_OPTIONS))
    location = F.col("_f.f2")
    avg = F.col("_f.f1").try_cast("double")
    finite = F.when(~F.isnan(avg) & (F.abs(avg) != F.lit(float("inf"))), avg)
    kept = parsed.filter(location.isNotNull() & (location != "") & (location != "location"))
    return kept.select("batch_id", F.col("line_no").cast("int").alias("line_no"),
                       lenient_bigint(F.col("_f.f0")).alias("n_posts"),
                       finite.alias("avg_sentiment"), location.alias("location"), *keep)


def watch_locations(rows: DataFrame, regions: DataFrame, *keep: str) -> DataFrame:
    """Rows whose location equals a watched code exactly (column ``term``), with their columns ``keep``."""
    codes = regions.select(F.col("term").alias("location")).distinct()
    return rows.join(codes, "location", "left_semi").select(*SUMMARY_COLUMNS, *keep)


def latest_by_location(rows: DataFrame) -> DataFrame:
    """Latest usable row per location: largest batch_id, then largest line_no."""
    usable = rows.filter(F.col("n_posts").isNotNull() & F.col("avg_sentiment").isNotNull())
    last = F.max_by(F.struct("avg_sentiment", "n_posts", "batch_id"), F.struct("batch_id", "line_no"))
    return usable.groupBy("location").agg(last.alias("_l")).select(
        "location", "_l.avg_sentiment", "_l.n_posts", "_l.batch_id")


def recent_rows(rows: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` rows: batch_id descending, location, then line_no."""
    return rows.orderBy(F.col("batch_id").desc(), F.col("location"), F.col("line_no")).limit(n)
