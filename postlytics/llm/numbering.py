"""Gapless numbers and running totals that no single task has to produce alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each key's rows are numbered in so many parts; 1,024 keep a key of ten billion rows at ten million a part.
PARTS = 1_024


def running_total(rows: DataFrame, keys: list[str], value: Column, spread: list[str], name: str = "total",
                  parts: int = PARTS) -> DataFrame:
    """Add the running total of ``value`` within ``keys``, each row included.

    Rows are ordered by a hash of ``spread`` and then by ``spread`` itself.  The hash deals each
    key's rows into parts: parts are totalled first, and only the totals are summed across parts.
    """
    part = F.pmod(F.xxhash64(*spread), F.lit(parts))
    rows = rows.withColumns({"_part": part, "_value": value.cast("long")})
    sums = rows.groupBy(*keys, "_part").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    if not keys:
        before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    within = Window.partitionBy(*keys, "_part").orderBy(*spread).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_within", F.sum("_value").over(within))
    sums = sums.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_part").alias("_p"), "_before")
    same = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return (rows.join(sums, same).withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_part", "_value", "_within", "_before", "_p", *[f"_k{i}" for i in range(len(keys))]))


def number_rows(rows: DataFrame, keys: list[str], spread: list[str], name: str = "number", parts: int = PARTS) -> DataFrame:
    """Number the rows within ``keys`` from 0 without gaps."""
    return running_total(rows, keys, F.lit(1), spread, name, parts).withColumn(name, F.col(name) - 1)


def number_sorted(rows: DataFrame, order: list[str], name: str = "number") -> DataFrame:
    """Number all rows from 1 in the order of ``order``: sorted in ranges, and only the sizes of the ranges are summed in one place."""
    placed = rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)  # the id holds the partition above 33 bits of row number
    sizes = placed.groupBy(part.alias("_part")).count()
    before = F.sum("count").over(Window.orderBy("_part")) - F.col("count")
    sizes = sizes.select("_part", before.alias("_before"))
    return (placed.join(F.broadcast(sizes), part == F.col("_part"))  # one row per partition
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).drop("_at", "_part", "_before"))
