"""Parquet tables of a data folder: one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Read a table as a file stream.

    The table may be one file or a folder of part files, as Spark writes it.
    The path is a pattern, so new files or folders dropped next to it (for
    example ``messages-2.parquet``) join the stream.
    """
    pattern = f"{data_dir.rstrip('/')}/{name}*.parquet"
    schema = spark.read.parquet(pattern).schema
    return spark.readStream.schema(schema).options(**(options or {})).parquet(pattern)
