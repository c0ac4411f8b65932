"""Pack documents into sequences of a fixed length with few gaps.

An instance of bin packing over token counts is fully described by how many pieces there are of
each length, and a sequence of 2,048 tokens allows only 2,048 lengths.  So the search for
patterns works on that small histogram, whatever the size of the corpus: first the
dominance reduction of Martello and Toth goes through all lengths, again and again, and fixes sets of pieces that
are at least as good as any other company for one of them, then best fit places the rest.  Spark counts the
lengths and deals the pieces out to the patterns.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.numbering import number_rows

CAPACITY = 2_048
#: A pattern: lengths that share a sequence, and how many sequences look like this.
Pattern = tuple[tuple[int, ...], int]


def plan_patterns(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """Patterns that use up ``histogram`` (pieces per length) in few sequences."""
    left = {n: c for n, c in histogram.items() if c > 0}
    lengths = sorted(left)
    patterns: list[Pattern] = []

    def take(chosen: list[int], most: int | None = None) -> None:
        times = min(left[n] // chosen.count(n) for n in set(chosen))
        times = max(1, min(times, most or times))
        patterns.append((tuple(chosen), times))
        for n in set(chosen):
            left[n] -= times * chosen.count(n)
            if not left[n]:
                del left[n]
                lengths.remove(n)

    fixed = True
    while fixed:
        fixed = False
        for n in reversed(lengths.copy()):
            while n in left and (chosen := _dominating(left, lengths, n, capacity)):
                take(chosen)
                fixed = True
    # best fit, longest first: fill the gap with the longest piece that fits, again and again
    while lengths:
        chosen, gap, spare = [lengths[-1]], capacity - lengths[-1], dict(left)
        spare[lengths[-1]] -= 1
        while gap >= lengths[0]:
            pair = _exact_pair(spare, lengths, gap)
            if pair:
                chosen += pair
                break
            at = bisect_right(lengths, gap) - 1
            while at >= 0 and not spare[lengths[at]]:
                at -= 1
            if at < 0:
                break
            chosen.append(lengths[at])
            spare[lengths[at]] -= 1
            gap -= lengths[at]
        take(chosen)
    return patterns


def _dominating(left: dict[int, int], lengths: list[int], piece: int, capacity: int) -> list[int] | None:
    """``piece`` with company that no other company beats, if that can be proved.

    With room for no other piece it stays alone; with a piece that fills the sequence exactly, or when
    no two other pieces fit beside it, the longest that fits is at least as good as any other choice.
    """
    gap = capacity - piece
    spare = lambda n: left[n] - (n == piece)
    end = bisect_right(lengths, gap)
    longest = next((n for n in reversed(lengths[max(end - 2, 0):end]) if spare(n)), None)
    if longest is None:
        return [piece]
    shortest = [n for n in lengths[:3] for _ in range(min(spare(n), 2))][:2]
    return [piece, longest] if longest == gap or len(shortest) < 2 or sum(shortest) > gap else None


def _exact_pair(spare: dict[int, int], lengths: list[int], gap: int) -> list[int] | None:
    """One or two pieces that fill ``gap`` exactly, the longest first."""
    if spare.get(gap):
        return [gap]
    for n in reversed(lengths[:bisect_right(lengths, gap)]):
        if 2 * n < gap:
            return None
        if spare[n] and spare.get(gap - n, 0) > (gap == 2 * n):
            return [n, gap - n]
    return None


def _places(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """For pieces ``low`` to ``high`` of each length: the sequence of the first, and the place in it.

    Sequences of one pattern are numbered on end, so a piece's sequence follows from its number.
    """
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for chosen, times in patterns:
        offset = 0
        for n in chosen:
            low = used.get(n, 0)
            used[n] = low + times
            rows.append((n, low, low + times, sequence, offset))
            offset += n
        sequence += times
    return spark.createDataFrame(rows, "_length int, _low long, _high long, _sequence long, offset long")


def pack(pieces: DataFrame, length: str = "length", spread: tuple[str, ...] = ("doc_id", "piece"), capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens; every piece gets a place."""
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # at most ``capacity`` rows
    places = _places(pieces.sparkSession, plan_patterns(counts, capacity))
    # places of one length follow one another; each stretch is found by the last start at or before the piece's number
    starts = places.groupBy("_length").agg(F.sort_array(F.collect_list(F.struct("_low", "_sequence", "offset"))).alias("_places"))
    numbered = number_rows(pieces, [length], list(spread), "_number")
    return _locate(numbered.join(starts, F.col(length) == F.col("_length")))


def _locate(rows: DataFrame) -> DataFrame:
    at = F.element_at(F.filter("_places", lambda p: p["_low"] <= F.col("_number")), -1)
    return (rows.withColumn("_at", at)
            .withColumns({"sequence_id": F.col("_at._sequence") + F.col("_number") - F.col("_at._low"), "offset": F.col("_at.offset")})
            .drop("_at", "_places", "_number", "_length"))
