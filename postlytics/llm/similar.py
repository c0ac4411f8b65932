"""Similar documents: an exact Jaccard join over word shingles with signature trees.

Two documents link when their sets of 5-word shingles have a Jaccard similarity of at least
0.8.  The join narrows the work down in steps, none of which can lose a link:

1. Documents with equal sets are one node.
2. A node can only link if at least 80 % of its shingles stand in other nodes too.  Counting
   this over a fixed part of all shingles rules out most documents before any comparison.
3. Linked nodes share one of their first shingles, taken from the rarest to the most common (prefix filtering), so
   each of these is a bucket where nodes meet.  Buckets with the same smallest node form one group, in which a node
   stands once, so a pair that shares many shingles is not looked at many times.  Groups are formed once and are far fewer
   rows than the buckets.
4. In a group, nodes are the leaves of a signature tree.  Inner nodes hold the OR of the bitmaps
   below and the range of sizes; two subtrees are compared further only if their bitmaps
   leave room for enough overlap.
5. The pairs left are checked on the shingles themselves.

Only components are asked for, so a group first proposes just enough pairs to connect its nodes.  Some turn out not to
link, so this is done twice; a last pass proposes every pair that is still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.llm.arrays import chunks, frugal, mix, ranges, span_hashes, text_buffer
from postlytics.llm.components import components

SHINGLE_WORDS = 5
#: Part of all shingles that is counted to rule documents out.
COUNTED = 0.3
#: Shingles are counted by the first bits of their hashes, to tell common ones; every task gets these 65,536 counts.
CELL_BITS = 16
#: Bits of the table that tells which texts may be wanted; every task gets these 4 MB.
WANTED_BITS = 1 << 25
#: Nodes of a group that one task compares, and bytes of their bitmaps; larger groups are split into blocks.
BLOCK, BLOCK_BYTES = 4_096, 1 << 24
#: Siblings under one inner node of a signature tree.
FANOUT = 8

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MUL = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, end to end, and how many each text has.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text with fewer words has one shingle.
    """
    n = len(offsets) - 1
    data = _LOWER[data]
    word = ~_SPACE[data]
    starts, ends = word.copy(), np.append(word, False)
    starts[1:] &= ~word[:-1]
    inner = offsets[:-1][np.diff(offsets) > 0]
    starts[inner] = word[inner]
    stops = ends[:-1] & ~ends[1:]
    stops[offsets[1:][np.diff(offsets) > 0] - 1] |= word[offsets[1:][np.diff(offsets) > 0] - 1]
    starts, stops = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    hashes = span_hashes(data, starts, stops)
    text = np.searchsorted(offsets, starts, side="right") - 1
    count = np.bincount(text, minlength=n)
    first = np.cumsum(count) - count
    size = np.minimum(count, words)
    made = np.where(count > 0, count - size + 1, 0)
    at, own = ranges(first, made), np.repeat(np.arange(n), made)
    found = size[own].astype(np.uint64)
    for k in range(words):
        more = k < size[own]
        found[more] = mix(found[more] * _MUL + hashes[at[more] + k])
    ends = np.cumsum(made)
    for a, b in zip((ends - made).tolist(), ends.tolist()):
        found[a:b].sort()
    keep = np.ones(len(found), bool)
    keep[1:] = (found[1:] != found[:-1]) | (own[1:] != own[:-1])
    return found[keep], np.bincount(own[keep], minlength=n)


def _shingles(rows: DataFrame, share: float) -> DataFrame:
    """``_key``, ``n``, ``id``, ``hashes`` and ``bits`` of the shingles of each row (``_key``, ``_text``).

    ``n`` is their number, ``id`` a hash of the set (null if empty), ``hashes`` the lowest ``share`` of all hashes,
    and ``bits`` the bitmap of the set if ``share`` is 1.  Results leave a task in small batches, since they are
    larger than the texts.
    """
    limit = np.uint64(min(int(share * 2.0 ** 64), (1 << 64) - 1))

    @frugal
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for a, b in chunks(np.diff(offsets)):
                found, n = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                text = np.repeat(np.arange(b - a), n)
                ids = np.zeros(b - a, np.uint64)
                np.add.at(ids, text, mix(found ^ _MUL))
                low = found <= limit if share else np.zeros(len(found), bool)
                at = np.concatenate([[0], np.cumsum(np.bincount(text[low], minlength=b - a))]).astype(np.int32)
                bits = _bitmaps(found, n) if share == 1 else [None] * (b - a)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(n, pa.int64()), pa.array(mix(ids).view(np.int64), mask=n == 0),
                     pa.ListArray.from_arrays(pa.array(at), pa.array(found[low].view(np.int64))), pa.array(bits, pa.binary())],
                    names=["_key", "n", "id", "hashes", "bits"])

    kind = T.StructType([rows.schema["_key"]]).add("n", "long").add("id", "long").add("hashes", T.ArrayType(T.LongType())).add("bits", "binary")
    return rows.select("_key", "_text").mapInArrow(find, kind)


def _roughly(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` whose ``_key`` is in ``wanted``, and a few others.

    A table of bits is small enough for every task, so the other texts need not cross the network to be ruled out.
    """
    bit = F.pmod(F.xxhash64("_key"), F.lit(WANTED_BITS))
    part, place = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    bits = np.zeros((WANTED_BITS // 32_768 + 1, 4_096), np.uint8)  # parts are numbered from 1
    for at, found in wanted.select(part.alias("part"), place.alias("place")).groupBy("part").agg(F.bitmap_construct_agg("place")).collect():
        bits[at] = np.frombuffer(found, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bits)

    @frugal
    def marked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for parts, places in batches:
            at = places.to_numpy()
            yield pa.array(shared.value[parts.to_numpy(), at >> 3] >> (at & 7) & 1 == 1)

    return rows.where(F.arrow_udf(marked, "boolean")(part, place))


def _bitmaps(hashes: np.ndarray, n: np.ndarray) -> list[bytes]:
    """A bitmap of each set, of 2,048 bits times two to the power of its band.

    Few bits are set, so it is compressed: every group of a set gets a copy of it over the network.
    """
    out, ends, squeeze = [], np.cumsum(n), zstandard.ZstdCompressor(level=3, write_checksum=False).compress
    for end, size, band in zip(ends.tolist(), n.tolist(), np.maximum(np.frexp(n)[1] - 7, 0).tolist()):
        bits = np.zeros(2048 << band, np.uint8)
        bits[(hashes[end - size:end] & np.uint64((2048 << band) - 1)).astype(np.int64)] = 1
        out.append(squeeze(np.packbits(bits).tobytes()))
    return out


def _needed(n: Column) -> Column:
    """The fewest shingles that a set of ``n`` shares with any set it links to."""
    return F.ceil(F.lit(80) * n / 100)


def _band(n: Column) -> Column:
    """Size class: band ``b`` holds sets of ``64 * 2**b`` shingles and more; band 0 also the smaller ones."""
    return F.greatest(F.length(F.bin(n)) - 7, F.lit(0))


class SignatureTree:
    """Bitmaps of the sets of one group, and above them the OR, the size range and the components of each group of siblings."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, roots: np.ndarray):
        slack = sizes - np.bitwise_count(bits).sum(1, dtype=np.int64)  # shingles that share a bit with another
        self.levels = [(bits, sizes, sizes, slack, roots, roots)]
        while len(self.levels[-1][0]) > 1:
            at = np.arange(0, len(self.levels[-1][0]), FANOUT)
            joins = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.minimum, np.maximum)
            self.levels.append(tuple(join.reduceat(x, at) for join, x in zip(joins, self.levels[-1])))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether any set below ``a`` can link to any set below ``b`` in another component."""
        bits, low, high, slack, first, last = self.levels[level]
        fits = (5 * high[a] >= 4 * low[b]) & (5 * high[b] >= 4 * low[a]) & ((first[a] != last[b]) | (last[a] != first[b]))
        for part in np.split(np.flatnonzero(fits), range(16_384, int(fits.sum()), 16_384)):
            x, y = a[part], b[part]
            most = np.bitwise_count(bits[x] & bits[y]).sum(1, dtype=np.int64) + np.minimum(slack[x], slack[y])
            fits[part] = 9 * most >= 4 * (low[x] + low[y])
        return fits

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of leaves that can link, found by walking the tree against itself, a few nodes at a time."""
        zero, step = np.zeros(1, np.int64), np.arange(FANOUT)
        todo, found = [(len(self.levels) - 1, zero, zero)] if len(self.levels) > 1 else [], [(zero[:0], zero[:0])]
        while todo:
            level, a, b = todo.pop()
            if len(a) > 1_024:
                todo += [(level, a[1_024:], b[1_024:])]
                a, b = a[:1_024], b[:1_024]
            level, n = level - 1, len(self.levels[level - 1][0])
            a, b = (x.ravel() for x in np.broadcast_arrays((a * FANOUT)[:, None, None] + step[:, None], (b * FANOUT)[:, None, None] + step))
            real = (a < n) & (b < n) & ((a < b) if level == 0 else (a <= b))
            a, b = a[real], b[real]
            fits = self.possible(level, a, b)
            if fits.any():
                (todo if level else found).append((level, a[fits], b[fits]) if level else (a[fits], b[fits]))
        return tuple(np.concatenate([x[i] for x in found]) for i in (0, 1))

    def spanning_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Enough pairs of leaves to join everything that can link, directly or through others."""
        left, chosen = np.arange(len(self.levels[0][0])), []
        while len(left):
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                at = reached.pop()
                fits = self.possible(0, np.full(len(left), at), left)
                chosen.append((np.full(int(fits.sum()), at), left[fits]))
                reached += left[fits].tolist()
                left = left[~fits]
        return tuple(np.concatenate([x[i] for x in chosen] or [np.zeros(0, np.int64)]) for i in (0, 1))


def _propose(ids: np.ndarray, roots: np.ndarray, bits: np.ndarray, sizes: np.ndarray, every: bool) -> list[tuple[int, int]]:
    """Pairs of a group worth checking: every possible one between components, or just enough to join them all."""
    order = np.lexsort((ids, sizes, roots) if every else (ids,))
    tree = SignatureTree(bits[order], sizes[order], roots[order])
    a, b = tree.pairs() if every else tree.spanning_pairs()
    return list(zip(ids[order[a]].tolist(), ids[order[b]].tolist()))


_GROUP = ["leader", "band", "block"]


def _walk(every: bool):
    """Propose pairs group by group; a task's rows come sorted, so that each group's rows stand together."""

    @frugal
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            keys = np.stack([held[c].to_numpy() for c in _GROUP], 1)
            change = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            if len(change):
                yield _pairs(held.slice(0, change[-1]), np.append(0, change), every)
                held = held.slice(change[-1])
        if held is not None and held.num_rows:
            yield _pairs(held, np.array([0, held.num_rows]), every)

    return propose


def _pairs(rows: pa.Table, at: np.ndarray, every: bool) -> pa.RecordBatch:
    ids, roots, sizes = (rows[c].to_numpy() for c in ("id", "root", "n"))
    bands, signatures, found, unpack = rows["band"].to_numpy(), rows["bits"], set(), zstandard.ZstdDecompressor().decompress
    for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - start > 1:
            width = 256 << int(bands[start])
            # a set of the next band has twice the bits; its halves are laid over each other
            bits = np.stack([np.bitwise_or.reduce(np.frombuffer(unpack(s.as_py()), np.uint8).reshape(-1, width), 0) for s in signatures[start:end]])
            part = slice(start, end)
            found.update(_propose(ids[part], roots[part], bits.view(np.uint64), sizes[part], every))
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])


def _rarest(sets: DataFrame) -> DataFrame:
    """Groups (``leader``, ``band``) and the ``id`` of each set in them; sets that link meet in one at least.

    Each of a set's first shingles is a bucket, and it shares one of them with any set it links to.  Any fixed order of all
    shingles would do.  With the most common last, a passage that many texts share seldom becomes a bucket.
    Buckets with the same smallest set, the leader, are one group; those with a single set are none.
    """
    cell = F.shiftrightunsigned("hash", 64 - CELL_BITS).alias("cell")
    crowds = np.zeros(1 << CELL_BITS, np.int64)
    for at, rows in sets.select(F.explode("hashes").alias("hash")).groupBy(cell).count().collect():
        crowds[at] = rows

    @frugal
    def first(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hashes, many in batches:
            found = []
            for own, size in zip(hashes, many.to_pylist()):
                own = own.values.to_numpy()
                found.append(own[np.argsort(crowds[own.view(np.uint64) >> np.uint64(64 - CELL_BITS)], kind="stable")[:size]])
            yield pa.array(found, pa.list_(pa.int64()))

    size = F.col("n") - _needed(F.col("n")) + 1
    near = F.when((F.col("band") > 0) & (_band(_needed(F.col("n"))) < F.col("band")), F.array(F.col("band"), F.col("band") - 1)).otherwise(F.array("band"))
    rows = (sets.select("id", near.alias("bands"), F.arrow_udf(first, "array<bigint>")("hashes", size).alias("buckets"))
            .select("id", "bands", F.explode("buckets").alias("bucket")).select("id", "bucket", F.explode("bands").alias("band")).checkpoint())
    leaders = (rows.groupBy("bucket", "band").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
               .where("leader <> last").select("bucket", "band", "leader"))
    return rows.join(leaders, ["bucket", "band"]).select("leader", "band", "id").distinct()


def _candidates(groups: DataFrame, sets: DataFrame, roots: DataFrame, every: bool) -> DataFrame:
    """Distinct pairs (``a``, ``b``) that the groups propose between nodes of different components."""
    rows = groups.join(roots, groups["id"] == roots["node"], "left").select("leader", "band", "id", F.coalesce("root", "id").alias("root"))
    apart = (rows.groupBy("leader", "band").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low <> high").select("leader", "band", "size"))
    rows = rows.join(apart, ["leader", "band"])
    blocks = F.ceil(F.col("size") / F.least(F.lit(BLOCK), F.lit(BLOCK_BYTES) / (256 * F.pow(F.lit(2), F.col("band"))))).cast("int")
    own = F.pmod(F.hash("id"), blocks)
    # blocks meet in pairs: block i takes part in the comparisons i * blocks + j and j * blocks + i
    meets = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.least(own, j) * blocks + F.greatest(own, j))
    rows = rows.withColumn("block", F.explode(meets)).join(sets.select("id", "n", "bits"), "id")
    return (rows.select(*_GROUP, "id", "root", "n", "bits").repartition(*_GROUP).sortWithinPartitions(*_GROUP)
            .mapInArrow(_walk(every), "a bigint, b bigint").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _check(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("_left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("hashes").alias("_right")), "b")
            .select("a", "b", (F.size("_left") + F.size("_right")).alias("_all"), F.size(F.array_intersect("_left", "_right")).alias("_both")))
    return both.where(100 * F.col("_both") >= 80 * (F.col("_all") - F.col("_both"))).select("a", "b")


def link_similar(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row: ``key``, ``n_shingles`` and ``component_id``, the smallest ``key`` that links reach.

    Null texts and texts without words have no shingles and link to nothing.  Shingles and sets are told apart
    by 64-bit hashes.
    """
    rows = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    nodes = _shingles(rows, 0).select("_key", "n", "id").checkpoint()
    seen = _shingles(rows, COUNTED).select("id", F.explode("hashes").alias("hash"))
    alone = (seen.groupBy("hash").agg(F.min("id").alias("id"), F.max("id").alias("other")).where("id = other")
             .groupBy("id").agg(F.count("*").alias("alone")))
    able = (nodes.where("n > 0").groupBy("id").agg(F.min("n").alias("n"), F.min("_key").alias("_key"))
            .join(alone, "id", "left").where(F.coalesce("alone", F.lit(0)) <= F.col("n") - _needed(F.col("n"))).select("_key").distinct().checkpoint())
    sets = (_shingles(_roughly(rows, able).join(able, "_key", "left_semi"), 1).drop("_key")
            .where("n > 0").withColumn("band", _band(F.col("n"))).dropDuplicates(["id"]).checkpoint())

    groups = _rarest(sets).checkpoint()
    roots = documents.sparkSession.createDataFrame([], "node bigint, root bigint")
    for every in (False, False, True):
        found = _check(_candidates(groups, sets, roots, every), sets)
        roots = components(found.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    member = nodes.join(roots, F.col("id") == F.col("node"), "left").select("_key", "n", F.coalesce("root", "id").alias("_set"))
    least = member.where("n > 0").groupBy(F.col("_set").alias("_own")).agg(F.min("_key").alias("_least"), F.count("*").alias("_size")).where("_size > 1")
    least = least.checkpoint()  # a join with a stored table can deal a large component out to many tasks
    return member.join(least, F.col("_set") == F.col("_own"), "left").select(
        F.col("_key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("_least", "_key").alias("component_id"))
