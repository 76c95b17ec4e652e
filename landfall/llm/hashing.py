"""Hashes of many words of a text at once, without a Python step for each."""

from __future__ import annotations

import numpy as np

#: A random number for each byte value and an odd base: a word's hash is a polynomial in them.
_BYTE_CODE = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE, _BASE_INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; the last value must be false."""
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    return edge[::2], edge[1::2]


def hash_runs(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:stop] for each pair, the same wherever the bytes are the same."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _powers(_BASE, len(data)), out=total[1:])
    code = (total[stops] - total[starts]) * _powers(_BASE_INVERSE, len(data))[starts]
    return code ^ (code >> np.uint64(29))
