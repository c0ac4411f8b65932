"""Running totals in stretches equal those of a plain loop, null keys and ties included."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlytics.operators.numbering import accumulate


def test_totals_run_on_across_stretches(spark):
    rows = [(key, at, at * 7 % 11) for key in ("a", None, "b") for at in range(0, 50, 2)]
    table = spark.createDataFrame(rows, "key string, at long, value long").repartition(5)
    found = accumulate(table, ["key"], [F.col("at")], F.floor(F.col("at") / 10),
                       {"total": (F.sum, F.col("value")), "mixed": (F.bit_xor, F.col("value")), "n": (F.sum, F.lit(1).cast("long"))}).collect()
    assert len(found) == len(rows) and set(found[0].asDict()) == {"key", "at", "value", "total", "mixed", "n"}
    for r in found:
        before = [v for key, at, v in rows if key == r["key"] and at <= r["at"]]
        mixed = 0
        for v in before:
            mixed ^= v
        assert (r["total"], r["mixed"], r["n"]) == (sum(before), mixed, len(before))
