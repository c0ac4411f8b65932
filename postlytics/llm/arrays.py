"""Vectorised text helpers for Arrow batches inside Spark tasks.

Texts of a batch are laid end to end in one numpy array, so that words, lines
and shingles of thousands of documents are found and hashed together instead of
one Python object at a time.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

#: Characters handled at once; bounds the memory of a task, except for a longer single text.
CHUNK_CHARS = 500_000

_MUL = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x2545F4914F6CDD1D | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = None
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def frugal(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on the batches of a task; at the end, memory that is free goes back to the system.

    Spark keeps Python workers for later tasks.  Otherwise each of them holds on to what its largest batch took,
    while the tasks of the next job need that memory.
    """

    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None  # only glibc has it
        if trim:
            trim(0)

    return run


def chunks(sizes: np.ndarray, limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that hold about ``limit`` characters together, one text at least."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    at = 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(total, total[at] + limit, side="right")) - 1)
        yield at, end
        at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < n:
        step = np.full(n, base, np.uint64)
        step[0] = 1
        known = _powers[base] = np.multiply.accumulate(step)
    return known[:n]


def _spread(values: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit number for each value; a table lookup for bytes."""
    global _BYTES
    if values.dtype != np.uint8:
        return mix((values.astype(np.uint64) + np.uint64(1)) * _MUL)
    if _BYTES is None:
        _BYTES = _spread(np.arange(256, dtype=np.uint64))
    return _BYTES[values]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span ``values[start:end]``; equal spans get equal hashes."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_spread(values) * _power(_BASE, n), out=total[1:])
    spans = (total[ends] - total[starts]) * _power(_INVERSE, n + 1)[starts]
    return mix(spans + (ends - starts).astype(np.uint64) * _MUL)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column end to end, and where each text starts, plus the end.

    Nulls count as empty.
    """
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start .. start + length - 1``, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
