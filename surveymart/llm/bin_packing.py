"""Best-fit decreasing bin packing within one partition, and a lower bound on the number of bins required."""

from __future__ import annotations

import numpy as np

# The Fekete-Schepers rounding functions are evaluated for k from 1 up to this value.
_MAX_ROUNDING = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and offset. Equal lengths keep input order."""
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = {}
    # Bit r is set while some bin has exactly r free, so the best fit is the lowest set bit at or above the item length.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def min_bins_lower_bound(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins, given the item sizes in ascending order and the count of each.

    A dual feasible function resizes items so that any set that fit into a bin still fits, which makes the resized total
    a lower bound. This takes the best of the threshold functions of Martello and Toth, both alone and followed by the
    rounding functions of Fekete and Schepers, "New classes of fast lower bounds for bin packing problems" (2001).
    """
    # Items below a threshold are dropped, and items larger than capacity - threshold each count as a full bin.
    thresholds = np.append(0, sizes[sizes <= capacity // 2])
    small_end = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, "right")
    full_bins = counts.sum() - np.append(0, np.cumsum(counts))[large_start]

    def compute_bound(resized: np.ndarray, bin_size: int) -> int:
        prefix_sums = np.append(0, np.cumsum(resized * counts))
        return int(
            (
                full_bins
                - (prefix_sums[small_end] - prefix_sums[large_start]) // bin_size
            ).max()
        )

    def round_sizes(k: int) -> np.ndarray:
        quotient, remainder = np.divmod(sizes * (k + 1), capacity)
        return np.where(remainder == 0, sizes * k, quotient * capacity)

    return max(
        compute_bound(sizes, capacity),
        *(
            compute_bound(round_sizes(k), k * capacity)
            for k in range(1, _MAX_ROUNDING + 1)
        ),
    )
