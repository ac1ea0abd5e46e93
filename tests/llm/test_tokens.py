"""Test encoding and token counts against the underlying tokenizer libraries."""

from __future__ import annotations

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from surveymart.llm import token_counts as counting
from surveymart.llm import tokenization
from surveymart.llm.queries import TOKENIZER, token_counts
from surveymart.llm.tokenization import ID_TYPE, Encoder, TokenizerFile, tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *"aZ1'.,!#< \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u0301İΣ中\U0001f600",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenization, "_WORD_CACHE_BYTES", 20_000)
    tokenizer_file = TokenizerFile.read(tokenizer_path(TOKENIZER))
    encoder = Encoder(tokenizer_file)
    tokenizer = tokenizer_file.load()
    assert tokenizer_file.reads_word_by_word

    @hypothesis.settings(
        max_examples=1000, deadline=None, derandomize=True, database=None
    )
    @hypothesis.given(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=20
        ).map("".join)
    )
    def assert_token_ids_match(text):
        ids = np.frombuffer(
            encoder.encode(pa.array([text.encode()], pa.large_binary()))[0], ID_TYPE
        )
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids

    assert_token_ids_match()
