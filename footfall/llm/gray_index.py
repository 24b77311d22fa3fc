"""A hierarchical index of 64-bit codes in Gray order for Hamming-distance joins (Tang et al., 2015)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned

FANOUT = 4
PROBE_BATCH_SIZE = 1 << 16


def gray_rank(code: Column) -> Column:
    """Return a signed sort key for the code's position in the Gray sequence, where neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(-(1 << 63))


class GrayIndex:
    """A tree index over consecutive codes. Each node stores the bits common to its codes that no ancestor stores.

    Every bit appears exactly once on a root-to-leaf path, so a probe's per-node differences sum to its Hamming
    distance, and a subtree is pruned as soon as its common bits exceed the distance limit. Results are correct for
    any input order; Gray order maximises the bits shared by adjacent codes.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = ones = codes.view(np.uint64)
        zeros = ~ones
        self.patterns, self.masks = [ones], [ones | zeros]
        while len(ones) > 1:
            offsets = np.arange(0, len(ones), FANOUT)
            ones = np.bitwise_and.reduceat(ones, offsets)
            zeros = np.bitwise_and.reduceat(zeros, offsets)
            self.masks[-1] &= ~np.repeat(ones | zeros, FANOUT)[: len(self.masks[-1])]
            self.patterns.append(ones)
            self.masks.append(ones | zeros)

    def links(
        self, stops: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of all index pairs ``i < j < stops[i]`` within Hamming distance ``max_distance``."""
        probes = np.flatnonzero(stops > np.arange(len(stops)) + 1)
        stack = [
            (
                len(self.masks) - 1,
                probes,
                np.zeros_like(probes),
                np.zeros(len(probes), np.uint8),
            )
        ]
        while stack:
            level, *frontier = stack.pop()
            if len(frontier[0]) > PROBE_BATCH_SIZE:
                stack.append(
                    (level, *[column[PROBE_BATCH_SIZE:] for column in frontier])
                )
            probe, node, distance = (column[:PROBE_BATCH_SIZE] for column in frontier)

            diff_bits = (self.codes[probe] ^ self.patterns[level][node]) & self.masks[
                level
            ][node]
            distance = distance + np.bitwise_count(diff_bits)
            within_distance = distance <= max_distance
            probe = probe[within_distance]
            node = node[within_distance]
            distance = distance[within_distance]
            if level == 0:
                yield probe, node
            elif len(probe):
                children = node[:, None] * FANOUT + np.arange(FANOUT)
                width = FANOUT ** (level - 1)
                in_range = ((children + 1) * width > probe[:, None] + 1) & (
                    children * width < stops[probe, None]
                )
                parent = in_range.nonzero()[0]
                stack.append(
                    (level - 1, probe[parent], children[in_range], distance[parent])
                )
