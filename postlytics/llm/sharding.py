"""Balanced label propagation: shards of equal size that keep linked documents together.

Documents are linked through shared hubs, such as an equal text.  Linked documents start
spread evenly; in each round, every hub pulls its documents towards the shard that holds most of them.  A
move happens only as a swap with an equally large block coming back, or into free
room, so no shard ever exceeds its quota.  Documents without links fill the shards up at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.numbering import number_rows, running_total

ROUNDS = 4
#: A hub larger than this part of a shard is split into pieces that move on their own.
PIECE = 0.25


def assign_shards(nodes: DataFrame, shards: int, key: str = "doc_id", hub: str = "hub", rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``, row counts at most one apart) and ``slot`` (gapless from 0 in each shard).

    ``hub`` names what a row shares with the rows it is linked to; null links to nothing.  A hub
    too large for one shard is spread over as few as its pieces need.  Repeated rows are
    rows of their own.
    """
    sizes = nodes.where(F.col(hub).isNotNull()).groupBy(F.col(hub).alias("_hub")).agg(F.count("*").alias("_size")).where(F.col("_size") > 1)
    nodes = nodes.join(sizes, F.col(hub) == F.col("_hub"), "left")
    total, linked = nodes.agg(F.count("*"), F.count("_hub")).first()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    pieces = F.ceil(F.col("_size") / max(1.0, PIECE * total / shards))
    spread = F.struct(F.col("_hub"), F.pmod(F.hash(F.lit(7), F.col(key)), pieces))
    free = number_rows(nodes.where(F.col("_hub").isNull()).drop("_hub", "_size"), [], [key], "_number")
    home = number_rows(nodes.where(F.col("_hub").isNotNull()), [], [key], "_number")
    home = home.withColumns({"_piece": F.xxhash64(spread), "_home": F.pmod("_number", F.lit(shards)).cast("int")}).checkpoint()
    blocks = home.groupBy("_piece", "_home").agg(F.count("*").alias("_n")).withColumn("_shard", F.col("_home")).checkpoint()
    for _ in range(rounds if linked else 0):
        blocks, moved = _propagate(blocks, quota)
        if not moved:
            break
    filled = {r["_shard"]: r["n"] for r in blocks.groupBy("_shard").agg(F.sum("_n").alias("n")).collect()}  # a row per shard
    end, place = 0, F.lit(shards - 1)
    steps = []
    for s in range(shards):
        end += quota[s] - filled.get(s, 0)
        steps.append((end, s))
    for end, s in reversed(steps):
        place = F.when(F.col("_number") < end, s).otherwise(place)
    keep = [c for c in nodes.columns if c not in ("_hub", "_size")]
    found = home.join(blocks.select("_piece", "_home", "_shard"), ["_piece", "_home"]).select(*keep, F.col("_shard").alias("shard"))
    rows = found.unionByName(free.select(*keep, place.cast("int").alias("shard")))
    return number_rows(rows, ["shard"], [key], "slot")


def _propagate(blocks: DataFrame, quota: list[int]) -> tuple[DataFrame, int]:
    """One round: ``blocks`` of linked rows (piece, home, size, shard) with new shards, and how many blocks moved."""
    held = blocks.groupBy("_piece", "_shard").agg(F.sum("_n").alias("n"))
    goal = held.groupBy("_piece").agg(F.max_by("_shard", F.struct("n", F.xxhash64("_piece", "_shard"))).alias("_goal"))
    wish = blocks.join(goal, "_piece")
    pull = number_rows(wish.where(F.col("_shard") != F.col("_goal")), ["_shard", "_goal", "_n"], ["_piece", "_home"], "_rank").checkpoint()
    back = pull.groupBy(F.col("_goal").alias("_shard"), F.col("_shard").alias("_goal"), "_n").agg(F.count("*").alias("_back"))
    pull = pull.join(back, ["_shard", "_goal", "_n"], "left").withColumn("_swap", F.col("_rank") < F.coalesce("_back", F.lit(0)))
    used = {r["_shard"]: r["n"] for r in blocks.groupBy("_shard").agg(F.sum("_n").alias("n")).collect()}  # a row per shard
    room = F.element_at(F.array(*[F.lit(q - used.get(s, 0)) for s, q in enumerate(quota)]), F.col("_goal") + 1)
    rest = running_total(pull.where(~F.col("_swap")), ["_goal"], F.col("_n"), ["_piece", "_home"], "_total")
    moves = (pull.where("_swap").select("_piece", "_home", "_goal")
             .unionByName(rest.where(F.col("_total") <= room).select("_piece", "_home", "_goal")))
    after = (blocks.join(moves, ["_piece", "_home"], "left")
             .select("_piece", "_home", "_n", F.coalesce("_goal", "_shard").alias("_shard"), F.col("_goal").isNotNull().alias("_moved")).checkpoint())
    return after.drop("_moved"), after.where("_moved").count()
