"""Iterative measures on the network of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The share of influence that follows the edges; the rest is spread evenly.
DAMPING = 0.85
#: Rounds end when no account's influence changes by more than this share of it.  What later rounds could still add is
#: about six times as much, well below a thousandth.
TOLERANCE = 2e-5


def influence(edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE, max_rounds: int = 200) -> DataFrame:
    """``node``, ``n_in`` (edges into it) and ``influence`` of every end of ``edges`` (``source``, ``target``).

    A node passes its influence on in equal parts along its edges; one that no edge leaves passes it on to all.
    Repeated edges count once, and those from a node to itself or with a null end not at all.  Influence sums to 1.
    """
    edges = edges.where("source <> target").distinct().checkpoint()
    ends = edges.select(F.col("source").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        edges.select(F.col("target").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")))
    nodes = ends.groupBy("node").agg(F.sum("o").alias("n_out"), F.sum("i").alias("n_in")).checkpoint()
    n = nodes.count()
    if not n:
        return nodes.select("node", "n_in", F.lit(0.0).alias("influence"))
    ranks, stuck = nodes.withColumn("influence", F.lit(1.0 / n)), nodes.where("n_out = 0").count() / n
    for _ in range(max_rounds):
        parts = ranks.where("n_out > 0").select(F.col("node").alias("source"), (F.col("influence") / F.col("n_out")).alias("part"))
        received = edges.join(parts, "source").groupBy(F.col("target").alias("node")).agg(F.sum("part").alias("received"))
        renewed = F.lit((1 - damping + damping * stuck) / n) + damping * F.coalesce("received", F.lit(0.0))
        ranks = (ranks.withColumnRenamed("influence", "before").join(received, "node", "left")
                 .select("node", "n_out", "n_in", "before", renewed.alias("influence")).checkpoint())
        stuck, change = ranks.agg(F.coalesce(F.sum(F.when(F.col("n_out") == 0, F.col("influence"))), F.lit(0.0)),
                                  F.max(F.abs(F.col("influence") / F.col("before") - 1))).first()
        ranks = ranks.drop("before")
        if change <= tolerance:
            break
    return ranks.select("node", "n_in", "influence")


def spread_labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Give nodes without a ``label`` the most frequent one among their neighbours, round by round.

    ``nodes`` has ``node`` and ``label``, ``links`` ``a`` and ``b`` in any direction and number.  A label once set stays;
    ties go to the smaller label.  Returns ``node``, ``label`` and the ``round`` that set it: 0 for its own, null for never.
    """
    pairs = links.where("a <> b").select("a", "b")
    pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    state = nodes.select("node", "label", F.when(F.col("label").isNotNull(), 0).alias("round")).checkpoint()
    number, grown = 0, state.where("round = 0")
    while not grown.isEmpty():
        number += 1
        # a node without a label has no labelled neighbours from earlier rounds, or it would have got one then
        votes = pairs.join(grown.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node"), "label").count()
        chosen = votes.groupBy("node").agg(F.min_by("label", F.struct(-F.col("count"), F.col("label"))).alias("found"))
        state = state.join(chosen, "node", "left").select(
            "node", F.coalesce("label", "found").alias("label"),
            F.coalesce("round", F.when(F.col("found").isNotNull(), number)).alias("round")).checkpoint()
        grown = state.where(F.col("round") == number)
    return state
