"""Anchors: places in a sequence that equal passages share, wherever they stand.

Every window of ``window`` units holds at least one anchor, the start of the
run of ``size`` units with the smallest hash in it. The choice depends on the window's
content alone, so equal windows have their anchors at equal places.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from logsieve.llm.common import mix64

#: An odd multiplier and its inverse modulo 2**64, for polynomial hashes of runs.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    return _powers(base, 1 << max(16, n.bit_length()))[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """A hash of each span of 64-bit values; equal spans have equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.add.accumulate(values * powers(STEP, len(values)), out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * powers(BACK, len(sums))[starts])


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` values."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    return span_hashes(values, slice(0, len(values) - size + 1), slice(size, None))


def sliding(choose: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or largest value of every run of ``size`` values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = choose(values[:-step], values[step:])
        width += step
    return values


def anchors(values: np.ndarray, window: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors and the hashes of their runs; none if the sequence is shorter than a window."""
    if len(values) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = run_hashes(values, size)
    least = sliding(np.minimum, hashes, window - size + 1)
    edge = np.zeros(window - size, np.uint64)
    largest = sliding(np.maximum, np.concatenate([edge, least, edge]), window - size + 1)
    at = np.flatnonzero(largest == hashes)
    return at, hashes[at]
