from __future__ import annotations

import random
from itertools import combinations, pairwise

import hypothesis
import pytest
from hypothesis import strategies as st
from surveymart.llm.patience import align, find_common_blocks
from surveymart.llm.queries import deduplicated_lines
from tests.llm.corpora import generate_words

LINES = st.lists(st.integers(0, 6), max_size=14)


def make_line(seed):
    return " ".join(generate_words(seed, 12))


def test_patience_diff_prefers_unique_lines_over_match_count():
    assert align("}}}U", "U}}}") == [(3, 0)]
    assert align("a}b}c", "b}c}a") == [(2, 0), (3, 1), (4, 2)]


@hypothesis.settings(max_examples=500, deadline=None, derandomize=True, database=None)
@hypothesis.given(LINES, LINES)
def test_alignments_are_ordered_and_blocks_cover_every_common_line_once(later, earlier):
    matches = align(later, earlier)
    assert all(later[i] == earlier[j] for i, j in matches)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(matches))
    assert align(later, later) == [(i, i) for i in range(len(later))]
    blocks = list(find_common_blocks(later, [1] * len(later), earlier, 1))
    assert all(
        bytes(later[first : last + 1]) in bytes(earlier) for first, last in blocks
    )
    covered = sorted(i for first, last in blocks for i in range(first, last + 1))
    assert covered == [i for i, value in enumerate(later) if value in earlier]


@hypothesis.settings(max_examples=500, deadline=None, derandomize=True, database=None)
@hypothesis.given(LINES, LINES, st.integers(1, 12))
@hypothesis.example([1, 2], [1, 0, 2, 0, 1, 2], 5)
def test_blocks_exactly_cover_common_runs_meeting_min_size(later, earlier, min_size):
    sizes = [value + 1 for value in later]
    runs = combinations(range(len(later) + 1), 2)
    expected = [
        range(a, b)
        for a, b in runs
        if sum(sizes[a:b]) >= min_size and bytes(later[a:b]) in bytes(earlier)
    ]
    blocks = [
        range(first, last + 1)
        for first, last in find_common_blocks(later, sizes, earlier, min_size)
    ]
    assert set().union(*blocks) == set().union(*expected)
