"""Lenient numeric parsing of JSON fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lenient_bigint(col: Column | str) -> Column:
    """An integer sent as a JSON number or as a quoted integer; else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("bigint"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null for a zero or null divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
