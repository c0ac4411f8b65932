"""Drop lines that earlier documents already hold.

Hashes of the lines seen so far lie in sorted runs on shared storage, in levels: each
batch of documents is anti-joined with the runs, keeps the lines that are new, and adds them as
a run of its own.  When a level is full, its runs are merged into one run of the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.arrays import frugal
from postlytics.llm.quality import CAPITALS, WHITE_SPACE
from postlytics.session import scratch_path

#: Shorter lines are never dropped.
MIN_CHARS = 10
#: Runs that a level holds before they are merged.
FANOUT = 2


class LineRuns:
    """Levelled sorted runs of ``key`` (line hash) and ``owner`` (the document that keeps the line)."""

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = FANOUT):
        self._spark, self._fanout = spark, fanout
        self._folder = folder or scratch_path(spark, "line-runs")
        self._written = 0
        self.levels: list[list[str]] = [[]]

    def _write(self, rows: DataFrame) -> str:
        path = f"{self._folder}/run-{self._written}"
        self._written += 1
        rows.repartition("key").sortWithinPartitions("key").write.parquet(path)
        return path

    def read(self) -> DataFrame | None:
        """All runs together; no key stands in two of them."""
        paths = [p for level in self.levels for p in level]
        return self._spark.read.parquet(*paths) if paths else None

    def add(self, rows: DataFrame) -> DataFrame:
        """Write a new run, merge full levels, and return the new run's rows."""
        path = self._write(rows)
        self.levels[0].append(path)
        for depth in range(len(self.levels)):
            if len(self.levels[depth]) > self._fanout:
                merged = self._write(self._spark.read.parquet(*self.levels[depth]))
                self.levels[depth] = []
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(merged)
        return self._spark.read.parquet(path)


def _keys(text: Column) -> Column:
    """Hashes of the distinct lines of a text that are long enough, by stripped text in lower case (A-Z)."""
    small = F.transform(F.split(text, "\n"), lambda x: F.translate(F.btrim(x, F.lit(WHITE_SPACE)), CAPITALS, CAPITALS.lower()))
    return F.transform(F.array_distinct(F.filter(small, lambda x: F.length(x) >= MIN_CHARS)), lambda x: F.unhex(F.md5(x)))


@frugal
def _without_lines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, drops in batches:
        found: list[tuple[str | None, int]] = []
        for text, drop in zip(texts, drops):
            if not text.is_valid:
                found.append((None, 0))
                continue
            keys, lines = set(drop.as_py()), text.as_py().split("\n")
            kept = [x for x in lines if hashlib.md5(x.encode().strip(WHITE_SPACE.encode()).lower()).digest() not in keys]
            found.append(("\n".join(kept), len(lines) - len(kept)))
        yield pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.int64())],
                                         names=["text", "n_dropped"])


def drop_seen_lines(batch: DataFrame, runs: LineRuns, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Drop lines that earlier batches hold, or that a document with a smaller ``key`` in this batch holds.

    Returns the rows with the new ``text``, ``n_lines`` (before dropping) and ``n_dropped``; these
    columns replace any of the same name.  Lines are compared without white space at their ends and without regard to the
    case of A-Z.  Within one document, repeated lines stay.  Rows of equal ``key`` count as one document,
    and rows without a key as one that comes last.  A null text becomes one empty line.
    """
    last = F.lit((1 << 63) - 1)
    ids = batch.select(F.coalesce(F.col(key), last).alias("id"), F.explode(_keys(F.col(text))).alias("key"))
    held = ids.checkpoint()
    first = held.groupBy("key").agg(F.min("id").alias("owner"))
    seen = runs.read()
    own = runs.add(first if seen is None else first.join(seen, "key", "left_anti"))
    drop = (held.join(own, (held["key"] == own["key"]) & (held["id"] == own["owner"]), "left_anti")
            .groupBy(F.col("id").alias("_id")).agg(F.collect_set("key").alias("_drop")))
    kept = batch.withColumn(text, F.coalesce(F.col(text), F.lit("")))
    kept = kept.join(drop, F.coalesce(F.col(key), last) == F.col("_id"), "left").drop("_id")
    remove = F.arrow_udf(_without_lines, "struct<text: string, n_dropped: bigint>")
    changed = kept.withColumn("_new", remove(F.when(F.col("_drop").isNotNull(), F.col(text)), F.col("_drop")))
    return changed.withColumns({
        "n_lines": F.size(F.split(text, "\n")).cast("long"), "n_dropped": F.col("_new.n_dropped"),
        text: F.coalesce(F.col("_new.text"), F.col(text))}).drop("_new", "_drop")


def drop_repeated_lines(documents: DataFrame, batches: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Run ``drop_seen_lines`` over a whole table, in batches of ascending ``key``."""
    bounds = sorted(set(documents.approxQuantile(key, [i / batches for i in range(1, batches)], 0.01)))
    runs, done = LineRuns(documents.sparkSession), None
    for low, high in zip([None, *bounds], [*bounds, None]):
        inside = F.lit(True)
        if low is not None:
            inside &= F.coalesce(F.col(key) > low, F.lit(high is None))
        if high is not None:
            inside &= F.col(key) <= high
        part = drop_seen_lines(documents.where(inside), runs, text, key)
        done = part if done is None else done.unionByName(part)
    return done
