"""DC3 suffix array construction with difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np

COMPARISON_BATCH_SIZE = 8192


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. ``symbols`` must be positive int64 values."""
    n = len(symbols)
    if n <= 1:
        return np.arange(n)
    text = np.append(symbols, [0, 0, 0])

    # Sort and rank the triples at the sample positions. A padding triple separates the two halves of the sample.
    sample = np.append(np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3))
    triples = _composite_sort_key(text[sample], text[sample + 1], text[sample + 2])
    order = np.argsort(triples)
    triple_ranks = np.empty(len(sample), np.int64)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)

    # If the ranks are not unique, recurse on the rank sequence to sort the sample suffixes.
    if triple_ranks[order[-1]] < len(sample):
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    sample = sample[sample < n]
    rank = np.zeros(n + 2, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Merge in the non-sample suffixes. After one or two symbols, both sides of any comparison are in the sample.
    mod1_keys = _composite_sort_key(text[:n], rank[1 : n + 1])
    mod2_keys = _composite_sort_key(text[:n], text[1 : n + 1], rank[2:])
    non_sample = 3 * np.argsort(mod1_keys[::3])
    is_mod1 = sample % 3 == 1
    insert_indices = np.searchsorted(mod1_keys[sample[is_mod1]], mod1_keys[non_sample])
    insert_indices += np.searchsorted(
        mod2_keys[sample[~is_mod1]], mod2_keys[non_sample]
    )
    return np.insert(sample, insert_indices, non_sample)


def find_repeated_prefixes(
    data: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of ``eligible`` positions whose next ``length`` bytes also occur at another eligible position.

    Suffixes with a common prefix are adjacent in the suffix array, so only adjacent entries are compared.
    """
    suffix_array = build_suffix_array(data.astype(np.int64) + 1)
    suffix_array = suffix_array[eligible[suffix_array]]
    prefixes = np.lib.stride_tricks.sliding_window_view(data, length)
    is_repeated = np.zeros(len(data), bool)
    for start in range(0, len(suffix_array), COMPARISON_BATCH_SIZE):
        positions = suffix_array[start : start + COMPARISON_BATCH_SIZE + 1]
        batch_prefixes = prefixes[positions]
        matches_next = (batch_prefixes[1:] == batch_prefixes[:-1]).all(axis=1)
        is_repeated[positions[1:][matches_next]] = is_repeated[
            positions[:-1][matches_next]
        ] = True
    return is_repeated


def _composite_sort_key(key: np.ndarray, *secondary_keys: np.ndarray) -> np.ndarray:
    """Combine non-negative columns into one integer sort key per row, preserving lexicographic order."""
    for column in secondary_keys:
        base = int(column.max()) + 1
        if (int(key.max()) + 1) * base >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * base + column
    return key
