"""JSON files: arrays of posts, one object per file, and their read-back.

A file holding one JSON array cannot be split, so these readers scale with
the number of files (each file is one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, pos, element) for every element of every array file.

    Elements may be objects or JSON strings holding an object; both come back
    as the object's JSON text.  A file that is not an array gives no rows.
    """
    files = spark.read.option("wholetext", "true").text(path)
    return files.select(F.col("_metadata.file_path").alias("file_path"),
                        F.posexplode(F.from_json("value", "array<string>")).alias("pos", "element"))


def read_json_objects(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, value): the whole content of each file."""
    files = spark.read.option("wholetext", "true").text(path)
    return files.select(F.col("_metadata.file_path").alias("file_path"), "value")


def folder_value(path_col, name: str):
    """The value of a ``name=value`` folder in a file path."""
    return F.regexp_extract(path_col, f"{name}=([^/]+)", 1)


def write_json_arrays(groups: DataFrame, path: str, partition_cols: list[str],
                      order_col: str, doc_col: str) -> None:
    """One file per group: a JSON array of the group's documents in order.

    ``groups`` holds one row per document; a group must be small (a chunk of
    a fixed number of documents) because its array is built in one task.
    """
    arrays = groups.groupBy(*partition_cols).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(doc_col).alias("d"))))
        .alias("docs"))
    text = F.concat(F.lit("["), F.array_join(F.transform("docs", lambda x: x["d"]), ","), F.lit("]"))
    (arrays.select(*partition_cols, text.alias("value"))
     .repartition(*partition_cols).write.mode("overwrite").partitionBy(*partition_cols).text(path))


def write_json_objects(docs: DataFrame, path: str, key_col: str, doc_col: str) -> None:
    """One file per key holding its document as one JSON object."""
    (docs.select(key_col, F.col(doc_col).alias("value")).repartition(key_col)
     .write.mode("overwrite").partitionBy(key_col).text(path))
