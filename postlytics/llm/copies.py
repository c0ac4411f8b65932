"""Exact copies by counting quotient filters and byte verification.

A filter splits each 64-bit fingerprint into a quotient, which names a slot, and a
remainder; a slot keeps its sorted remainders with counts.  Each partition builds its own filter, and slots
merge without loss by adding the counts of equal remainders.  Only texts whose fingerprint
counts more than one are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.quality import CAPITALS

#: Bits of a fingerprint that name its slot.
QUOTIENT_BITS = 12


def _counted(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal remainders together, in order."""
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    first = np.flatnonzero(np.append(True, remainders[1:] != remainders[:-1])[:len(remainders)])
    return remainders[first], np.add.reduceat(counts, first) if len(first) else counts


def build_filters(fingerprints: DataFrame, column: str, quotient_bits: int = QUOTIENT_BITS) -> DataFrame:
    """One counting quotient filter per partition, a row for each slot in use: quotient, remainders, counts."""
    low = np.uint64(64 - quotient_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new = batch.column(0).drop_null().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            seen, counts = _counted(np.concatenate([seen, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
        slots = (seen >> low).astype(np.int64)
        first = np.flatnonzero(np.append(True, slots[1:] != slots[:-1])[:len(slots)])
        ends = np.append(first[1:], len(slots))
        rest = seen & ((np.uint64(1) << low) - np.uint64(1))
        yield pa.RecordBatch.from_pydict({
            "quotient": pa.array(slots[first], pa.int64()),
            "remainders": pa.array([rest[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())})

    return fingerprints.select(column).mapInArrow(build, "quotient bigint, remainders binary, counts binary")


def repeated_fingerprints(filters: DataFrame, quotient_bits: int = QUOTIENT_BITS) -> DataFrame:
    """Merge filters slot by slot and return the fingerprints that count more than one."""
    low = np.uint64(64 - quotient_bits)

    def merge(slot: pd.DataFrame) -> pd.DataFrame:
        rest, counts = _counted(np.frombuffer(b"".join(slot["remainders"]), np.uint64), np.frombuffer(b"".join(slot["counts"]), np.int64))
        whole = rest[counts > 1] | np.uint64(slot["quotient"].iloc[0]) << low
        return pd.DataFrame({"fingerprint": whole.view(np.int64)})

    return filters.groupBy("quotient").applyInPandas(merge, "fingerprint bigint")


def find_copies(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row: the ``keep_id`` of its group of equal texts, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when the same after lower-casing A-Z; null counts as empty.  The row with the
    largest ``key`` stays; of rows that are equal in key too, all say they do.  Returns ``key`` and these columns.
    """
    small = F.translate(F.coalesce(F.col(text), F.lit("")), CAPITALS, CAPITALS.lower())
    rows = documents.select(F.col(key).alias("_key"), small.alias("_text"))
    slim = rows.select("_key", F.xxhash64("_text").alias("_print"), F.sha2("_text", 256).alias("text_sha256")).checkpoint()
    suspects = repeated_fingerprints(build_filters(slim, "_print")).checkpoint()
    # the texts themselves are the grouping key: copies are compared, and combined, before they move
    groups = (rows.withColumn("_print", F.xxhash64("_text")).join(suspects, F.col("_print") == F.col("fingerprint"), "left_semi")
              .groupBy("_text").agg(F.max("_key").alias("keep_id"), F.count("*").alias("group_size"))
              .where(F.col("group_size") > 1).select(F.sha2("_text", 256).alias("_sha"), "keep_id", "group_size"))
    found = slim.join(groups, F.col("text_sha256") == F.col("_sha"), "left")
    keep = F.when(F.col("_sha").isNull(), F.col("_key")).otherwise(F.col("keep_id"))
    return found.select(F.col("_key").alias(key), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        keep.eqNullSafe(F.col("_key")).alias("kept"), "text_sha256")
