"""Running counts and totals along an order, for keys that no single task should have to sort alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def accumulate(rows: DataFrame, keys: list[str], order: list[Column], part: Column,
               totals: dict[str, tuple[Callable[[Column], Column], Column]]) -> DataFrame:
    """Add running ``totals`` within ``keys`` along ``order``, each row included.

    ``part`` cuts a key's rows into stretches, such as hours or thousands of positions; it must never fall
    along ``order``.  Each stretch is sorted on its own, and only one row per stretch is
    summed across them.  A total is ``name: (F.sum or F.bit_xor, column)`` over non-null longs.  Null keys form a group.
    """
    own = [f"_k{i}" for i in range(len(keys))]
    rows = rows.withColumns({"_part": part} | {f"_v{i}": column for i, (_, column) in enumerate(totals.values())})
    tallies = [(name, f"_v{i}", f"_b{i}", tally) for i, (name, (tally, _)) in enumerate(totals.items())]
    sums = rows.groupBy(*[F.col(k).alias(o) for k, o in zip(keys, own)], F.col("_part").alias("_p")).agg(
        *[tally(v).alias(b) for _, v, b, tally in tallies])
    earlier = Window.partitionBy(*own).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumns({b: F.coalesce(tally(b).over(earlier), F.lit(0)) for _, _, b, tally in tallies})
    inside = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({v: tally(v).over(inside) for _, v, _, tally in tallies})
    same = F.col("_part").eqNullSafe(F.col("_p"))
    for k, o in zip(keys, own):
        same &= F.col(k).eqNullSafe(F.col(o))
    joined = {name: F.col(b) + F.col(v) if tally is F.sum else F.col(b).bitwiseXOR(F.col(v)) for name, v, b, tally in tallies}
    return rows.join(sums, same).withColumns(joined).drop("_part", "_p", *own, *[c for _, v, b, _ in tallies for c in (v, b)])


def number_in_order(rows: DataFrame, keys: list[str], order: list[Column], part: Column, name: str = "number") -> DataFrame:
    """Number the rows within ``keys`` from 1 along ``order``; see ``accumulate`` for ``part``."""
    return accumulate(rows, keys, order, part, {name: (F.sum, F.lit(1).cast("long"))})
