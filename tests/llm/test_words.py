from __future__ import annotations

from itertools import pairwise

import hypothesis
import pyarrow as pa
from hypothesis import strategies as st
from surveymart.llm.words import split_words
from tests.llm.corpora import plain_words


@hypothesis.settings(deadline=None, derandomize=True, database=None)
@hypothesis.given(st.lists(st.text("aZ9_ \n.É\U0001f600\x00")))
def test_split_words_matches_regex_and_respects_text_boundaries(texts):
    words = split_words(
        pa.array([b"sliced away", *map(str.encode, texts)], pa.large_binary())[1:]
    )
    values = [word.decode() for word in words.values.to_pylist()]
    assert [values[start:end] for start, end in pairwise(words.bounds)] == list(
        map(plain_words, texts)
    )
    for value, text_index, start, size in zip(
        values, words.text, words.starts, words.sizes
    ):
        assert (
            texts[text_index].encode()[start : start + size].lower().decode() == value
        )
