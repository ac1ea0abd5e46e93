from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from surveymart.llm.queries import quality_scores
from surveymart.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpora import generate_words

# Synthetic prose and deliberately corrupted text.
GOOD_TEXTS = [" ".join(generate_words(seed, 40 + 9 * seed)) + "." for seed in range(30)]
BAD_TEXTS = [
    sep.join(generate_words(sep, 30 + 11 * size))
    for size in range(5)
    for sep in ("!! ", "### ", " | ")
]
LABELS = [
    (doc_id, int(doc_id < len(GOOD_TEXTS)))
    for doc_id in range(len(GOOD_TEXTS + BAD_TEXTS))
]


def compute_statistics(texts):
    return compute_text_statistics(
        pa.array([(text or "").encode() for text in texts], pa.large_binary())
    )


def test_text_statistics_match_hand_computed_values():
    values = dict(
        zip(
            STATISTICS,
            compute_statistics(["to", "To to TO be#\n42 longer!", "longer"])[1],
        )
    )
    ratios = {name: np.sin(value) ** 2 for name, value in values.items()}
    assert values["words"] == pytest.approx(np.log(7))
    assert [
        ratios[name] * 73 for name in ("capitals", "digits", "symbols")
    ] == pytest.approx([3, 2, 1])
    assert [ratios[name] * 16 for name in STATISTICS[-4:]] == pytest.approx(
        [5, 2, 2, 1]
    )
