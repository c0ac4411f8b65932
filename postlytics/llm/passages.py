"""Remove passages that earlier documents already hold, byte by byte.

A passage is any string of a fixed length, 50 bytes by default.  Comparing all of them needs no quadratic work:

1. Neighbouring passages that share the same smallest 16-byte seed form a piece.  Equal passages
   have equal seeds, so all copies of a passage meet under one seed.
2. A piece whose whole string an earlier document holds is a copy throughout; most copies end here.
3. Pieces that share their seed with other strings may match in part, if the 16 bytes before or after the seed are
   the same too: a common passage reaches that far on one side at least.  Shards of whole seeds are indexed by a
   run-compressed Burrows-Wheeler transform, with the smallest document sampled at the end of each run.
   Every piece is streamed backwards through the index, which tells for each of its passages the first document that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.arrays import chunks, mix, ranges, span_hashes, text_buffer
from postlytics.session import scratch_path

PASSAGE_BYTES = 50
SEED_BYTES = 16
#: Bytes of text that are cut into pieces at once, and pieces that a task compares among themselves before it sends them on.
CHUNK_BYTES, HELD_PIECES = 1_000_000, 500_000
#: Bytes of pieces in one index.
SHARD_BYTES = 1_000_000
#: Pieces under one seed; beyond it they are dealt anew by other seeds.
SEED_PIECES = 10_000

_SALT = np.uint64(0x9E3779B97F4A7C15)
#: Seeds are compared by the first 40 bits of their hashes; the other 24 tell where they stand.
_STANDS = (1 << 24) - 1


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of every ``width`` neighbouring hashes stands, the first of equal ones."""
    found = []
    for at in range(0, len(hashes) - width + 1, _STANDS + 2 - width):
        least = hashes[at:at + _STANDS + 1] & ~np.uint64(_STANDS)
        least |= np.arange(len(least), dtype=np.uint64)
        step = 1
        while step < width:
            more = min(step, width - step)
            least = np.minimum(least[:-more], least[more:])
            step += more
        found.append((least & np.uint64(_STANDS)).astype(np.int64) + at)
    return np.concatenate(found)


def _surroundings(hashes: np.ndarray, first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """16 bits each for the bytes before and after the seed of a piece, given where its first and last passage have it.

    0 fits everything: pieces that hold their seed several times, and passages too short to reach as far as that.
    """
    if size < 3 * SEED_BYTES - 1:
        return np.zeros(len(first), np.int32)
    before, after = (hashes[np.clip(first + x, 0, len(hashes) - 1)] & np.uint64(0xFFFF) for x in (-SEED_BYTES, SEED_BYTES))
    return np.where(first == last, before << np.uint64(16) | after, np.uint64(0)).astype(np.uint32).view(np.int32)


def cut_pieces(data: np.ndarray, offsets: np.ndarray, order: int = 0, size: int = PASSAGE_BYTES) -> tuple[np.ndarray, ...]:
    """Seed, start, number of passages and surroundings of the seed of each piece; another ``order`` prefers other seeds.

    A piece never holds more passages than a passage has seeds.
    """
    width = size - SEED_BYTES + 1
    fits = np.diff(offsets) >= size
    if not fits.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
    at = np.arange(len(data) - SEED_BYTES + 1)
    hashes = span_hashes(data, at, at + SEED_BYTES)
    if order:
        hashes = mix(hashes + np.uint64(order) * _SALT)
    least = _smallest(hashes, width)
    change = np.zeros(len(least) + 1, np.int64)
    np.add.at(change, offsets[:-1][fits], 1)
    np.add.at(change, offsets[1:][fits] - size + 1, -1)
    inside = np.cumsum(change[:-1]) > 0
    other = np.append(True, least[1:] != least[:-1])
    moved = np.flatnonzero(other)[1:]
    other[moved] = hashes[least[moved]] != hashes[least[moved - 1]]
    other[offsets[:-1][fits]] = True
    start = np.flatnonzero(inside & other)
    stop = np.flatnonzero(inside & np.append(other[1:] | ~inside[1:], True))
    seed, start, count = _split(hashes[least[start]], start, stop - start + 1, width)
    return seed, start, count, _surroundings(hashes, least[start], least[start + count - 1], size)


def _split(key: np.ndarray, start: np.ndarray, n: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut stretches ``start .. start + n - 1`` into parts of at most ``most``."""
    parts = -(-n // most)
    before = ranges(np.zeros(len(parts), np.int64), parts) * most
    return np.repeat(key, parts), np.repeat(start, parts) + before, np.minimum(np.repeat(n, parts) - before, most)


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _SHORT).astype(np.int64)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before in any column; the first always does."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], 0)
    return new


#: Pieces cross the network by the million, so their columns are kept short: hashes of 48 bits, and one number for start and length.
_PIECE = "seed long, string long, doc long, place long"
_FOUND = f"{_PIECE}, near int"
_SHORT = np.uint64(16)
_MOST = 63


def _place(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``start`` and the number of passages, up to 63, in one number."""
    return start * 64 + n


def _rows(seed: np.ndarray, string: np.ndarray, doc: np.ndarray, place: np.ndarray, *near: np.ndarray, known: bool = False) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(seed), pa.nulls(len(seed), pa.int64()) if known else pa.array(string), *map(pa.array, (doc, place, *near))],
                                      names=["seed", "string", "doc", "place", "near"][:4 + len(near)])


def _find_pieces(size: int):
    """Pieces of all texts.  Those that a smaller document of the same task holds are known copies; they have no ``string``."""

    def settle(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        rows = [np.concatenate(x) for x in zip(*held)]
        order = np.lexsort((rows[2], rows[1], rows[0]))
        rows = [x[order] for x in rows]
        new = _changes(*rows[:2])
        copy = rows[2] > rows[2][np.flatnonzero(new)][np.cumsum(new) - 1]
        yield _rows(*[x[~copy] for x in rows])
        if copy.any():
            doc, place = rows[2][copy], rows[3][copy]
            order = np.lexsort((place, doc))
            doc, place = doc[order], place[order]
            start, n = place >> 6, place & _MOST
            first = np.flatnonzero(_changes(doc, start - np.append(0, np.cumsum(n)[:-1])))  # neighbours become one
            doc, start, n = _split(doc[first], start[first], np.add.reduceat(n, first), _MOST)
            yield _rows(_short(mix(doc.astype(np.uint64))), doc, doc, _place(start, n), np.zeros(len(doc), np.int32), known=True)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            docs, shifts = (batch.column(i).to_numpy() for i in (0, 2))
            data, offsets = text_buffer(batch.column(1))
            for a, b in chunks(np.diff(offsets), CHUNK_BYTES):
                part, own = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                seed, start, n, near = cut_pieces(part, own, 0, size)
                text = np.searchsorted(own, start, side="right") - 1
                string = span_hashes(part, start, start + n + size - 1)
                held.append((_short(seed), _short(string), docs[a + text], _place(start - own[text] + shifts[a + text], n), near))
                total += len(seed)
                if total > HELD_PIECES:
                    yield from settle(held)
                    held, total = [], 0
        if total:
            yield from settle(held)

    return find


def _alike(seeds: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Which strings have the bytes before or after their seed in common with another string under the same seed."""
    found = np.isin(seeds, seeds[near == 0])
    for side in (near >> 16 & 0xFFFF, near & 0xFFFF):
        key = seeds << 16 | side
        order = np.argsort(key)
        same = np.diff(key[order]) == 0
        found[order] |= np.append(same, False) | np.append(False, same)
    return found


def _sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Known copies (no ``string``), and pieces that may match others in part.

    Rows come sorted by seed, string and document, so the first of equal strings belongs to the smallest document.
    It waits for the next string, since it matters only if its seed has others.
    """
    wait: list[np.ndarray] | None = None
    crowded = False  # whether the waiting piece's seed had another string before
    for batch in batches:
        known = batch.column(1).is_null().to_numpy(zero_copy_only=False)
        if known.any():
            yield batch.filter(pa.array(known)).select(range(4))
            batch = batch.filter(pa.array(~known))
        if not batch.num_rows:
            continue
        rows = [c.to_numpy() for c in batch.columns]
        if wait:
            rows = [np.concatenate(x) for x in zip(wait, rows)]
        new = _changes(*rows[:2])
        first = np.flatnonzero(new)
        owner = rows[2][first][np.cumsum(new) - 1]
        copy = rows[2] > owner
        seeds = rows[0][first]
        same = seeds[1:] == seeds[:-1]
        several = np.append(crowded, same) | np.append(same, False)
        # only seeds whose strings are all here can be judged
        part = (seeds == seeds[-1]) | (crowded & (seeds == seeds[0]))
        judged = np.flatnonzero(several & ~part)
        several[judged] = _alike(seeds[judged], rows[4][first[judged]])
        again = ~new & ~copy & (several | part)[np.cumsum(new) - 1]  # the same string once more in the same document
        again[first[:-1]] = several[:-1]
        yield _rows(*[x[again] for x in rows[:4]])
        yield _rows(*[x[copy] for x in rows[:4]], known=True)
        wait, crowded = [x[first[-1:]] for x in rows], bool(same[-1]) if len(same) else crowded
    if wait and crowded:
        yield _rows(*wait[:4])


def _ranked(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``key``, equal ones as they come, and the rank of each, the same for equal ones."""
    bits = len(key).bit_length()
    if int(key.max(initial=0)).bit_length() + bits < 64:  # sorting numbers beats sorting places
        both = np.sort(key << bits | np.arange(len(key)))
        order, key = both & ((1 << bits) - 1), both >> bits
    else:
        order = np.argsort(key, kind="stable")
        key = key[order]
    rank = np.empty(len(key), np.int64)
    rank[order] = np.cumsum(_changes(key)) - 1
    return order, rank


class RunIndex:
    """A run-compressed Burrows-Wheeler transform of strings, each belonging to a document.

    Runs of equal letters are cut where the next ``size`` bytes of the sorted suffixes change; the end of each run
    keeps the smallest document that occurs in it.
    """

    def __init__(self, data: np.ndarray, lengths: np.ndarray, docs: np.ndarray, size: int = PASSAGE_BYTES):
        ends = np.cumsum(lengths + 1) - 1  # an end mark, smaller than any byte, follows each string
        text = np.zeros(len(data) + len(lengths), np.int64)
        text[ranges(ends - lengths, lengths)] = data.astype(np.int64) + 1
        own = np.repeat(np.arange(len(lengths)), lengths + 1)
        last, at = ends[own], np.arange(len(text))
        # ranks by the first few bytes, then by twice as many, and so on; equal strings stay in their order
        used = np.bincount(text, minlength=1) > 0
        letters, base = (np.cumsum(used) - 1)[text], int(used.sum())
        known = min(size, max(1, 42 // base.bit_length()))
        key, exact = letters, None
        for i in range(1, known):
            key = key * base + letters[np.minimum(at + i, last)]
        order, rank = _ranked(key)
        while known <= lengths.max(initial=0):
            if 2 * known > size and exact is None:
                exact = (rank, rank[np.minimum(at + size - known, last)])
            order, rank = _ranked(rank * len(text) + rank[np.minimum(at + known, last)])
            known *= 2
        if exact is None:
            exact = (rank, rank)
        letters = np.where(order > 0, text[order - 1], 0)
        context = _changes(exact[0][order], exact[1][order])
        self.start = np.flatnonzero(_changes(letters) | context)
        self.letter = letters[self.start]
        size_of = np.diff(np.append(self.start, len(text)))
        by_letter = np.argsort(self.letter.astype(np.uint16), kind="stable")
        self.target = np.empty(len(self.start), np.int64)  # where the suffixes that begin with a run's letters stand
        self.target[by_letter] = np.cumsum(size_of[by_letter]) - size_of[by_letter]
        least = np.minimum.reduceat(docs[own][order], self.start)
        groups = context[self.start]
        self.first_doc = np.minimum.reduceat(least, np.flatnonzero(groups))[np.cumsum(groups) - 1]
        self.strings = len(lengths)

    def stream(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Walk all strings backwards, a byte at a time: which strings still go on, and the first document that has what now follows."""
        string = place = np.arange(self.strings)
        while len(string):
            run = np.searchsorted(self.start, place, side="right") - 1
            yield string, self.first_doc[run]
            more = self.letter[run] > 0
            string, run, place = string[more], run[more], place[more]
            place = self.target[run] + place - self.start[run]
            near = np.argsort(place)  # neighbours are looked up faster one after another
            string, place = string[near], place[near]


def _match_pieces(size: int):
    """Passages of the pieces that a smaller document holds; rows come sorted by seed."""

    def match(rows: pa.Table) -> pa.RecordBatch:
        docs, place = (rows[c].to_numpy() for c in ("doc", "place"))
        start, n = place >> 6, place & _MOST
        data, offsets = text_buffer(rows["bytes"].combine_chunks())
        found = [np.zeros((0, 2), np.int64)]
        for step, (string, first) in enumerate(RunIndex(data, np.diff(offsets), docs, size).stream()):
            if step >= size:
                copy = string[first < docs[string]]
                found.append(np.stack([copy, start[copy] + n[copy] + size - 1 - step], 1))
        string, at = np.concatenate(found).T
        order = np.lexsort((at, string))
        string, at = string[order], at[order]
        new = np.flatnonzero(_changes(string, at - np.arange(len(at)))) if len(at) else np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(docs[string[new]]), pa.array(at[new]), pa.array(np.diff(np.append(new, len(at))))], names=["doc", "start", "n"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            at = 0
            sizes = np.cumsum(pc.binary_length(batch["bytes"]).to_numpy())
            seeds = batch["seed"].to_numpy()
            cuts = np.append(np.flatnonzero(np.diff(seeds)) + 1, len(seeds))
            if held and held[-1]["seed"][-1].as_py() != seeds[0] and total >= SHARD_BYTES:
                yield match(pa.Table.from_batches(held))
                held, total = [], 0
            for cut in cuts[:-1].tolist():
                if total + sizes[cut - 1] - (sizes[at - 1] if at else 0) >= SHARD_BYTES:
                    yield match(pa.Table.from_batches([*held, batch.slice(at, cut - at)]))
                    held, total, at = [], 0, cut
            held.append(batch.slice(at))
            total += int(sizes[-1] - (sizes[at - 1] if at else 0))
        if held:
            yield match(pa.Table.from_batches(held))

    return find


def _deal_anew(order: int, size: int):
    """Cut pieces further by other seeds, so that those that only share a common phrase come apart."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old, docs, places = (batch[c].to_numpy() for c in ("seed", "doc", "place"))
            data, offsets = text_buffer(batch["bytes"])
            seed, start, n, _ = cut_pieces(data, offsets, order, size)
            piece, ends = np.searchsorted(offsets, start, side="right") - 1, start + n + size - 1
            seed = mix(seed + mix(old[piece].astype(np.uint64)))
            place = _place(start - offsets[piece] + (places[piece] >> 6), n)
            strings = [data[a:b].tobytes() for a, b in zip(start.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([*_rows(_short(seed), _short(span_hashes(data, start, ends)), docs[piece], place).columns,
                                              pa.array(strings, pa.binary())], names=["seed", "string", "doc", "place", "bytes"])

    return deal


def _crowded(pieces: DataFrame) -> DataFrame:
    """Add whether very many pieces share the seed."""
    seeds = pieces.groupBy("seed").count().where(F.col("count") > SEED_PIECES).select("seed", F.lit(True).alias("crowded")).checkpoint()
    if seeds.isEmpty():
        return pieces.withColumn("crowded", F.lit(False))
    return pieces.join(seeds, "seed", "left").fillna(False, ["crowded"])


def _stretches(pieces: DataFrame) -> DataFrame:
    return pieces.selectExpr("doc", "shiftright(place, 6) AS start", f"place & {_MOST}L AS n")


def _part_copies(pieces: DataFrame, size: int) -> DataFrame:
    """Passages of ``pieces`` (with their ``bytes``) that a smaller document holds, as ``doc`` and the stretch ``start``, ``n``."""
    columns = ["seed", "doc", "place", "bytes"]
    ready, left, found = pieces.where("NOT crowded").select(columns), pieces.where("crowded"), []
    for order in range(1, 6):
        if left.isEmpty():
            break
        dealt = left.mapInArrow(_deal_anew(order, size), f"{_PIECE}, bytes binary").checkpoint()
        dealt = dealt.join(dealt.groupBy("seed", "string").agg(F.min("doc").alias("owner")), ["seed", "string"])
        found.append(_stretches(dealt.where("doc > owner")))
        left = _crowded(dealt.where("doc = owner").select(columns)).checkpoint()
        ready, left = ready.unionByName(left.where("NOT crowded").select(columns)), left.where("crowded")
    ready = ready.unionByName(left.select(columns))
    matched = ready.repartition("seed").sortWithinPartitions("seed").mapInArrow(_match_pieces(size), "doc long, start long, n long")
    for more in found:
        matched = matched.unionByName(more)
    return matched


def _remove(size: int):
    """Drop the bytes of all passages found, each given by its start and how many follow on one another."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch["_data"])
            spans, shifts = batch["_spans"], batch["_shift"].to_numpy()
            own = np.repeat(np.arange(len(spans)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
            start, n = (x.to_numpy() for x in spans.flatten().flatten())
            start, length = start - shifts[own], np.diff(offsets)[own]
            fits = (start >= 0) & (start < length)
            start, end = (start + offsets[own])[fits], np.minimum(start + n + size - 1, length)[fits] + offsets[own][fits]
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, end, -1)
            gone = np.cumsum(change[:-1]) > 0
            begins = gone & ~np.append(False, gone[:-1])
            begins[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
            total = lambda x: np.diff(np.append(0, np.cumsum(x))[offsets])
            kept = np.append(0, np.cumsum(total(~gone)))
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(spans), [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays([batch["_key"], *[pa.array(x, pa.int64()) for x in (np.diff(offsets), total(gone), total(begins))], texts.cast(pa.binary())],
                                             names=["_key", "n_bytes", "n_removed", "n_spans", "kept"])

    return remove


def _shifts(rows: DataFrame) -> DataFrame:
    """Add ``_shift``, which lays the different texts of a repeated document behind one another; nearly always 0."""
    twice = rows.groupBy("doc").count().where("count > 1").select("doc").checkpoint()
    if twice.isEmpty():
        return rows.withColumn("_shift", F.lit(0).cast("long"))
    text = F.md5("_data")
    texts = rows.join(twice, "doc", "left_semi").groupBy("doc", text.alias("_md5")).agg(F.max(F.length("_data")).cast("long").alias("_length"))
    before = Window.partitionBy("doc").orderBy("_md5").rowsBetween(Window.unboundedPreceding, -1)
    texts = texts.select(F.col("doc").alias("_doc"), "_md5", F.coalesce(F.sum("_length").over(before), F.lit(0)).alias("_shift"))
    return rows.join(texts, (F.col("doc") == F.col("_doc")) & (text == F.col("_md5")), "left").drop("_doc", "_md5").fillna(0, ["_shift"])


def drop_repeated_passages(documents: DataFrame, size: int = PASSAGE_BYTES, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Remove every byte of a text that lies in a string of ``size`` bytes which a document with a smaller ``key`` also holds.

    Returns ``key``, ``n_bytes`` (before), ``n_removed``, ``n_spans`` (removed stretches) and ``kept`` (binary, since cuts may
    fall inside a character).  Null texts count as empty.  Rows of equal ``key`` are one document and remove nothing from
    each other; rows without a key are one document, the last.  Pieces of text are told apart by 64-bit hashes.
    """
    spark, last = documents.sparkSession, F.lit((1 << 63) - 1)
    rows = documents.select(F.col(key).alias("_key"), F.coalesce(F.col(key), last).alias("doc"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_data"))
    rows = _shifts(rows)
    pieces = rows.select("doc", "_data", "_shift").mapInArrow(_find_pieces(size), _FOUND)
    stored = lambda table, path: (table.write.parquet(path), spark.read.parquet(path))[1]
    sorted_out = stored(pieces.repartition("seed").sortWithinPartitions("seed", "string", "doc").mapInArrow(_sort_out, _PIECE)
                        .withColumn("seed", F.when(F.col("string").isNotNull(), F.col("seed"))), scratch_path(spark, "passages"))

    unsure = _crowded(sorted_out.where("string IS NOT NULL").select("seed", "doc", "place"))
    wanted = unsure.groupBy("doc").agg(F.collect_list(F.struct("seed", "place", "crowded")).alias("_pieces"))
    cut = rows.select("doc", "_data", "_shift").join(wanted, "doc").select("doc", "_data", "_shift", F.explode("_pieces").alias("p"))
    own = F.shiftright("p.place", 6) - F.col("_shift")
    cut = cut.where((own >= 0) & (own < F.length("_data"))).select(
        "p.*", "doc", F.substring("_data", (own + 1).cast("int"), (F.col("p.place").bitwiseAND(_MOST) + size - 1).cast("int")).alias("bytes"))
    copies = _part_copies(stored(cut, scratch_path(spark, "passages")), size)
    copies = copies.unionByName(_stretches(sorted_out.where("string IS NULL")))
    spans = copies.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("_spans"))
    removed = rows.join(spans, "doc", "left").select("_key", "_data", "_shift", "_spans").mapInArrow(
        _remove(size), f"_key {documents.schema[key].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")
    return removed.withColumnRenamed("_key", key)
