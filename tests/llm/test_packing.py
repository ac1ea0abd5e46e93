from __future__ import annotations

import math
import zlib
from collections import Counter

import hypothesis
import numpy as np
from hypothesis import strategies as st

from surveymart.llm.bin_packing import best_fit_decreasing, min_bins_lower_bound
from surveymart.llm.queries import packed_pieces


def bin_count_lower_bound(lengths, capacity):
    return min_bins_lower_bound(
        *np.unique(np.array(lengths, np.int64), return_counts=True), capacity
    )


def optimal_bin_count(lengths, capacity, bins=()):
    if not lengths:
        return len(bins)
    first, *rest = lengths
    packings = {
        tuple(sorted((*bins[:i], load + first, *bins[i + 1 :])))
        for i, load in enumerate((*bins, 0))
    }
    return min(
        optimal_bin_count(rest, capacity, packing)
        for packing in packings
        if packing[-1] <= capacity
    )


@hypothesis.settings(max_examples=400, deadline=None, derandomize=True, database=None)
@hypothesis.given(
    st.lists(st.integers(1, 23), max_size=7), st.sampled_from([23, 24, 30])
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        loads = [
            *(Counter(loads) - Counter([best_fit_load])).elements(),
            best_fit_load + length,
        ]
    bin_ids, _ = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(filter(None, np.bincount(bin_ids, lengths))) == sorted(loads)
    assert (
        math.ceil(sum(lengths) / capacity)
        <= bin_count_lower_bound(lengths, capacity)
        <= optimal_bin_count(lengths, capacity)
        <= len(loads)
    )


def test_dual_feasible_functions_give_tighter_bound_than_total_length():
    assert bin_count_lower_bound([34] * 30, 100) == 15
    assert bin_count_lower_bound([70] * 10 + [35] * 10, 100) == 15
