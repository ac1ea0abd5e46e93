from __future__ import annotations

import math
import random

import hypothesis
import pytest
from hypothesis import strategies as st
from surveymart.llm.queries import benchmark_overlap
from surveymart.llm.sql import BENCHMARK_OVERLAP
from surveymart.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import plain_words, run_corpus_sql


def brute_force_contamination(text, items, window, coverage=1.0):
    """Return the word count, matched word count and matched item IDs by comparing every n-gram at every position."""
    words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = plain_words(item)
        size = min(window, math.ceil(coverage * len(item)))
        ngrams = {
            tuple(item[start : start + size])
            for start in range(len(item) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@hypothesis.settings(max_examples=300, deadline=None, derandomize=True, database=None)
@hypothesis.given(
    st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=25)
)
def test_suffix_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    for end, (_, length) in enumerate(automaton.matches(text.encode()), 1):
        assert length == max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in ["", *items])
        )
    assert len(automaton.length) <= 2 * sum(map(len, items)) + 1
