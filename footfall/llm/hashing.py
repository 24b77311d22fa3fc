"""Fixed-length substring hashing and sliding-window minimums."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15


def substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Return a 64-bit hash of every ``length``-byte substring. ``data`` must be at least ``length`` bytes long.

    Each pass combines two hashes to cover up to twice the span, so the number of passes is logarithmic in ``length``.
    """
    span = 8 if length >= 8 else 1
    hashes = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1).astype(
        np.uint64
    )
    hashes *= np.uint64(_MULTIPLIER)
    hashes ^= hashes >> np.uint64(32)
    while span < length:
        step = min(span, length - span)
        hashes = (
            hashes[:-step] * np.uint64(pow(_MULTIPLIER, span, 1 << 64)) + hashes[step:]
        )
        span += step
    return hashes


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each window of ``window_size`` consecutive values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
