"""CSV exports that round-trip: quotes doubled, white space kept, multi-line text.

Spark's CSV writer trims white space and escapes quotes with a backslash by
default; both are switched off here so any text, including newlines, commas,
quotes and edge spaces, reads back byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "append") -> None:
    """Write rows as CSV (``append`` adds files, ``overwrite`` replaces them)."""
    (df.write.mode(mode).options(**CSV_OPTIONS).option("header", str(header).lower())
     .option("quoteAll", "true").csv(path))


# By default the reader turns an empty quoted field into null; only a field
# holding this character (never written by the writer) reads as null.
READ_NULL_VALUE = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = False) -> DataFrame:
    """Read CSV files whose quoted fields may span lines; "" stays an empty string."""
    return (spark.read.options(**CSV_OPTIONS).option("header", str(header).lower())
            .option("multiLine", "true").option("nullValue", READ_NULL_VALUE).option("emptyValue", "")
            .schema(schema).csv(path))


def write_post_csv(df: DataFrame, path: str, header: bool, mode: str) -> None:
    """Write id,text rows: overwritten with a header for timelines, appended
    without one for search rounds."""
    write_csv(df.select("id", "text"), path, header=header, mode=mode)


def read_post_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read id,text CSV files (headerless by default)."""
    return read_csv(spark, path, "id STRING, text STRING", header=header)
