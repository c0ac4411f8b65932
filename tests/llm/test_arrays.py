"""Vectorised helpers of the corpus operators."""

from __future__ import annotations

import sys
from pathlib import Path

import numpy as np
import pytest

from postlytics.llm.arrays import frugal


def _resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 / 1e6


@pytest.mark.skipif(sys.platform != "linux", reason="reads the memory of the process from /proc")
def test_free_memory_goes_back_at_the_end_of_a_task():
    kept = []

    def work(batches):
        for size in batches:
            parts = [np.ones(size, np.uint8) for _ in range(3_000)]
            kept.append(np.ones(size, np.uint8))  # stands above the freed memory, which so can't shrink by itself
            yield len(parts)

    before = _resident_mb()
    assert list(frugal(work)([100_000])) == [3_000]
    assert _resident_mb() - before < 100
