"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

Conversations that begin with the same turns share nodes.  A node is known by a hash of all turns up to it.
From where a conversation runs alone, its nodes follow from running totals.  Everything above is
encoded as balanced parentheses:

1. The distinct shared paths are sorted in ranges, so that each shard holds a stretch of the trie in depth-first order.
2. A shard writes its part as parentheses.  The minima of their excess over blocks find where each subtree
   closes; leaf pairs and costs within it are differences of cumulative arrays.
3. Neighbouring shards both hold the nodes on the path they have in common.  These spines are merged by adding up their
   figures and taking back what was counted twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.operators.numbering import accumulate, number_in_order

#: Turns of one conversation that a task sorts together.
STRETCH = 10_000
#: Ids of a node that are joined into one string before they are hashed.
IDS_JOINED = 10_000

_FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = ["_k1", "_k2", "_p1", "_p2", "depth", "conv_id", *_FIGURES]
_PATH = "array<struct<k1: long, k2: long, cost: long>>"
_EMPTY = hashlib.sha256().hexdigest()


class BlockMinima:
    """Minima of blocks of 1, 2, 4, ... neighbouring values, for questions about ranges."""

    def __init__(self, values: np.ndarray):
        self._size = 1 << max(len(values) - 1, 0).bit_length()
        top = np.iinfo(np.int64).max
        self._tree = np.full(2 * self._size, top)
        self._tree[self._size:self._size + len(values)] = values
        for level in range(self._size.bit_length() - 2, -1, -1):
            below = self._tree[2 << level:4 << level]
            self._tree[1 << level:2 << level] = np.minimum(below[::2], below[1::2])

    def next_below(self, start: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """The first place after ``start`` with a value below ``limit``; there has to be one."""
        at, todo = start + self._size, np.ones(len(start), bool)
        while todo.any():  # go right over ever larger blocks
            at[todo] += 1
            at[todo] //= at[todo] & -at[todo]
            todo &= self._tree[at] >= limit
        while (inner := at < self._size).any():
            left = 2 * at[inner]
            at[inner] = np.where(self._tree[left] < limit[inner], left, left + 1)
        return at - self._size

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The smallest value from ``start`` up to, not including, ``end``."""
        low, high, found = start + self._size, end + self._size, np.full(len(start), np.iinfo(np.int64).max)
        while (low < high).any():
            one, two = (low < high) & (low & 1 == 1), (low < high) & (high & 1 == 1)
            found[one] = np.minimum(found[one], self._tree[low[one]])
            found[two] = np.minimum(found[two], self._tree[high[two] - 1])
            low, high = (low + one) >> 1, (high - two) >> 1
        return found


class ShardTrie:
    """The trie of some sorted, distinct paths as balanced parentheses; node 0 is the root, the others follow depth first.

    ``lengths`` are those of the paths, ``keys`` (two numbers each) and ``costs`` (summed from the root) their nodes end to end.
    """

    def __init__(self, lengths: np.ndarray, keys: np.ndarray, costs: np.ndarray):
        starts = np.cumsum(lengths) - lengths
        path = np.repeat(np.arange(len(lengths)), lengths)
        depth = np.arange(len(keys)) - starts[path]
        before = starts[path - 1] + depth  # the same depth on the path before
        held = (path > 0) & (depth < lengths[path - 1])
        held[held] = (keys[before[held]] == keys[held]).all(1)
        common = np.bincount(path[held], minlength=len(lengths))
        self.entry = np.flatnonzero(~held)  # where each node but the root first occurs
        self.depth = np.append(0, depth[self.entry] + 1)
        self.ends = np.cumsum(lengths - common)  # the node at which each path ends
        closing = np.append(0, lengths[:-1]) - common
        turns = np.stack([closing, lengths - common], 1).ravel()
        bits = np.concatenate([[1], np.repeat(np.tile([-1, 1], len(lengths)), turns), np.full(lengths[-1] + 1, -1)])
        self.excess = np.cumsum(bits)
        self.open = np.flatnonzero(bits > 0)
        self.close = BlockMinima(self.excess).next_below(self.open, self.excess[self.open])
        self.after = np.arange(len(self.open)) + (self.close - self.open + 1) // 2  # the first node behind each subtree
        self._pairs = np.cumsum((bits > 0) & (np.append(bits[1:], 0) < 0))
        own = np.append(0, costs[self.entry])
        deeper = self.depth > 1
        own[deeper] = costs[self.entry[deeper[1:]]] - costs[self.entry[deeper[1:]] - 1]
        self.cost = own

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(values))
        return total[self.after] - total[:-1]

    def leaves(self) -> np.ndarray:
        return self._pairs[self.close] - self._pairs[self.open] + (self.close == self.open + 1)

    def children(self) -> np.ndarray:
        """A child closes wherever the excess inside a node is back at the node's own."""
        width = len(self.excess)
        places = np.sort(self.excess * width + np.arange(width))
        level = self.excess[self.open] * width
        return np.searchsorted(places, level + self.close) - np.searchsorted(places, level + self.open, side="right")


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each shard that several paths share, and the shard's first and last path."""
    for batch in batches:
        paths, rep, copies, alone = (batch.column(i) for i in range(4))
        lengths = pc.list_value_length(paths).to_numpy()
        k1, k2, costs = (x.to_numpy() for x in paths.flatten().flatten())
        keys = np.stack([k1, k2], 1)
        trie = ShardTrie(lengths, keys, costs)
        n, members, least = len(trie.open), np.zeros(len(trie.open), np.int64), np.full(len(trie.open), np.iinfo(np.int64).max)
        members[trie.ends], least[trie.ends] = copies.to_numpy(), rep.to_numpy()
        members = trie.subtree_sums(members)
        saved = trie.subtree_sums((members - 1) * trie.cost)
        shared = np.ones(n, bool)
        shared[trie.ends[alone.to_numpy(zero_copy_only=False)]] = False
        own = np.concatenate([[[0, 0]], keys[trie.entry]])
        above = np.where((trie.depth > 1)[:, None], np.concatenate([[[0, 0]], keys[trie.entry - 1]]), 0)
        found = [own[:, 0], own[:, 1], above[:, 0], above[:, 1], trie.depth, BlockMinima(least).least(np.arange(n), trie.after),
                 members, trie.children(), trie.leaves(), saved]
        nodes = [pa.array(x[shared], pa.int64()) for x in found]
        yield pa.RecordBatch.from_arrays([*nodes, *[pa.nulls(int(shared.sum()), paths.type)] * 2], names=[*_NODE, "first", "last"])
        yield pa.RecordBatch.from_arrays([*[pa.nulls(1, pa.int64())] * 10, paths.slice(0, 1), paths.slice(len(paths) - 1)], names=[*_NODE, "first", "last"])


def _spines(shards: DataFrame) -> DataFrame:
    """What neighbouring shards count twice on the path that the last path of one and the first of the next share."""
    before = shards.withColumn("before", F.lag("last").over(Window.orderBy("first"))).where("before IS NOT NULL")  # a row per shard
    same = F.zip_with("before", "first", lambda a, b: F.coalesce((a["k1"] == b["k1"]) & (a["k2"] == b["k2"]), F.lit(False)))
    common = F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, F.size("first")).cast("int")
    root = F.array(F.struct(F.lit(0).cast("long").alias("k1"), F.lit(0).cast("long").alias("k2"), F.lit(0).cast("long").alias("cost")))
    spine = before.withColumn("n", common).select("n", (F.size("before") == F.col("n")).alias("inner"), F.concat(root, F.slice("first", 1, F.col("n"))).alias("path"))
    costs = spine.select("n", "inner", F.element_at("path", -1)["cost"].alias("whole"), F.posexplode("path").alias("at", "node"), "path")
    above = F.when(F.col("at") > 0, F.get("path", F.col("at") - 1)["cost"]).otherwise(0)
    return costs.select(F.col("node.k1").alias("_k1"), F.col("node.k2").alias("_k2"), (-(F.col("at") < F.col("n")).cast("long")).alias("n_children"),
                        (-F.col("inner").cast("long")).alias("n_leaves"), (F.col("whole") - above).alias("saved_tokens"))


def _digests(ends: DataFrame) -> DataFrame:
    """For each end node: its smallest conversation, their number, and the SHA-256 of their ids, ascending and joined by commas.

    Ids are joined into strings in sorted ranges first, so that a node where very many conversations end is spread over tasks.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], list[int]]]:
        for batch in batches:
            k1, k2, ids = (batch.column(i).to_numpy() for i in range(3))
            cuts = np.flatnonzero((np.diff(k1) != 0) | (np.diff(k2) != 0)) + 1
            for a, b in zip(np.append(0, cuts).tolist(), np.append(cuts, len(ids)).tolist()):
                for at in range(a, b, IDS_JOINED):
                    yield (int(k1[a]), int(k2[a])), ids[at:min(b, at + IDS_JOINED)].tolist()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*node, ids[0], len(ids), ",".join(map(str, ids))) for node, ids in runs([batch])]
            yield pa.RecordBatch.from_pylist([dict(zip(("_k1", "_k2", "rep", "n", "ids"), r)) for r in rows])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, []
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if (row["_k1"], row["_k2"]) != node:
                    done += [(*node, state[0], state[1], state[2].hexdigest())] if node else []
                    node, state = (row["_k1"], row["_k2"]), [row["rep"], 0, hashlib.sha256()]
                state[2].update((("," if state[1] else "") + row["ids"]).encode())
                state[1] += row["n"]
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(("_k1", "_k2", "rep", "n", "ends_sha256"), r)) for r in done])
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(("_k1", "_k2", "rep", "n", "ends_sha256"), (*node, state[0], state[1], state[2].hexdigest())))])

    order = ["_k1", "_k2", "conv_id"]
    joined = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "_k1 long, _k2 long, rep long, n long, ids string")
    return joined.repartition("_k1", "_k2").sortWithinPartitions("_k1", "_k2", "rep").mapInArrow(digest, "_k1 long, _k2 long, rep long, n long, ends_sha256 string")


def conversation_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first, and among equals by a hash of role and text; null counts as empty.
    ``members`` may name more conversations (``conv_id``), which have no turns; rows without ``conv_id`` are left out.
    A node is named by its smallest conversation and its ``depth``; the root, of depth 0, is the empty opening.
    ``saved_tokens`` counts the words that need not be stored again below and including the node.
    """
    text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").alias("_turn"), F.regexp_count(text[1], F.lit(r"[^ \t-\r]+")).cast("long").alias("_words"),
        *[F.xxhash64(F.lit(seed), *text).alias(f"_t{seed}") for seed in (1, 2)])
    rows = number_in_order(rows, ["conv_id"], [F.asc_nulls_first("_turn"), F.col("_t1")], F.floor(F.col("_turn") / STRETCH), "depth")
    rows = rows.withColumns({f"_g{i}": F.xxhash64("depth", f"_t{i}") for i in (1, 2)})
    rows = accumulate(rows, ["conv_id"], [F.col("depth")], F.floor(F.col("depth") / STRETCH),
                      {"_k1": (F.bit_xor, F.col("_g1")), "_k2": (F.bit_xor, F.col("_g2")), "_cost": (F.sum, F.col("_words"))})
    rows = rows.select("conv_id", "depth", "_words", "_cost", "_k1", "_k2", F.col("_k1").bitwiseXOR(F.col("_g1")).alias("_p1"),
                       F.col("_k2").bitwiseXOR(F.col("_g2")).alias("_p2")).checkpoint()

    every = (turns if members is None else members).select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
    last = rows.groupBy("conv_id").agg(F.max("depth").alias("_length"), F.max_by(F.struct("_k1", "_k2", "_cost"), "depth").alias("_end"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    ends = every.join(last, "conv_id", "left").select("conv_id", zero(F.col("_length")).alias("_length"), zero(F.col("_end._k1")).alias("_k1"),
                                                      zero(F.col("_end._k2")).alias("_k2"), zero(F.col("_end._cost")).alias("_total")).checkpoint()
    digests = _digests(ends).checkpoint()

    # of equal conversations, the smallest stands for all; it runs alone from where no other path passes
    paths = digests.select("rep", "n").join(ends.select(F.col("conv_id").alias("rep"), "_length", "_total"), "rep")
    own = rows.withColumnRenamed("conv_id", "rep").join(paths, "rep")
    alone = (own.groupBy("_k1", "_k2").agg(F.count("*").alias("_paths"), F.min("rep").alias("rep"), F.min("depth").alias("depth"))
             .where("_paths = 1").groupBy("rep").agg(F.min("depth").alias("_alone")))
    own = own.join(alone, "rep", "left")
    cost = F.when(F.col("depth") == F.col("_alone"), F.col("_total")).otherwise(F.col("_cost"))
    step = F.struct("depth", F.struct(F.col("_k1").alias("k1"), F.col("_k2").alias("k2"), cost.alias("cost")).alias("node"))
    shared = own.where("_alone IS NULL OR depth <= _alone").groupBy("rep").agg(
        F.transform(F.sort_array(F.collect_list(step)), lambda x: x["node"]).alias("path"), F.max(F.col("_alone").isNotNull()).alias("_alone"))
    shared = paths.select("rep", "n").join(shared, "rep", "left").select(
        F.coalesce("path", F.array().cast(_PATH)).alias("path"), "rep", "n", F.coalesce("_alone", F.lit(False)).alias("_alone"))
    shards = shared.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(
        _encode, ", ".join(f"{c} long" for c in _NODE) + f", first {_PATH}, last {_PATH}").checkpoint()
    whole = shards.where("first IS NULL").select(_NODE).unionByName(_spines(shards.where("first IS NOT NULL")), allowMissingColumns=True)
    whole = whole.groupBy("_k1", "_k2").agg(*[F.max(c).alias(c) for c in ("_p1", "_p2", "depth")], F.min("conv_id").alias("conv_id"),
                                            *[F.sum(c).alias(c) for c in _FIGURES])
    tails = own.where("depth >= _alone").select(
        "_k1", "_k2", "_p1", "_p2", "depth", F.col("rep").alias("conv_id"), F.col("n").alias("n_convs"), (F.col("depth") < F.col("_length")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), ((F.col("n") - 1) * (F.col("_total") - F.col("_cost") + F.col("_words"))).alias("saved_tokens"))
    nodes = whole.unionByName(tails).checkpoint()
    above = nodes.select(F.col("_k1").alias("_p1"), F.col("_k2").alias("_p2"), F.col("conv_id").alias("_above"))
    return (nodes.join(above, ["_p1", "_p2"], "left").join(digests.select("_k1", "_k2", "ends_sha256"), ["_k1", "_k2"], "left")
            .select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("_above")).alias("parent_conv_id"), *_FIGURES,
                    F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256")))
