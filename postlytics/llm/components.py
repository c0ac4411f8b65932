"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links for which a task is worth its while.
TASK_LINKS = 5_000


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that links reach) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest neighbour.  Chains shrink by half each time, so the rounds
    grow with the logarithm of the longest one.  The number of tasks follows that of the links, since
    each round leaves files behind for every task.
    """
    edges = _ordered(links).checkpoint()
    tasks = 1 + edges.count() // TASK_LINKS
    edges, before = edges.coalesce(tasks), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = _ordered(large.coalesce(tasks)).coalesce(tasks)
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        small = edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = _ordered(small.unionByName(least.select("a", F.col("root").alias("b"))).coalesce(tasks)).coalesce(tasks).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
