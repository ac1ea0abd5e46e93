"""Language-independent, document-level text statistics, transformed to be approximately normally distributed."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from surveymart.llm.batches import flat_bytes
from surveymart.llm.words import split_words

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "punctuation": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
}
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)

# Ratios are smoothed with this many neutral pseudo-words per text, so very short texts do not become outliers.
_PRIOR_WORDS = 10
_PRIOR_WORD_BYTES = 5

STATISTICS = (
    "words",
    "word_length",
    *_CHARACTER_CLASSES,
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_word_pairs",
)


def compute_text_statistics(texts: pa.LargeBinaryArray) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. All values are finite, even for empty texts.

    Counts and lengths are log-transformed. Ratios use the variance-stabilising arcsine square root transform, so
    their variance does not depend on their mean.
    """
    data, text_offsets = flat_bytes(texts)
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    codes = words.values.dictionary_encode().indices.to_numpy().astype(np.int64)
    bigram_ends = np.flatnonzero(words.text[1:] == words.text[:-1]) + 1
    bigram_codes = (
        pa.array(codes[bigram_ends - 1] << 32 | codes[bigram_ends])
        .dictionary_encode()
        .indices.to_numpy()
    )

    def compute_word_ratio(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts)) / (
            n_words + _PRIOR_WORDS
        )

    prior_bytes = _PRIOR_WORDS * _PRIOR_WORD_BYTES
    mean_word_length = (
        np.bincount(words.text, words.sizes, len(texts)) + prior_bytes
    ) / (n_words + _PRIOR_WORDS)
    ratios = np.column_stack(
        [
            _count_character_classes(data, text_offsets)
            / (np.diff(text_offsets) + prior_bytes)[:, None],
            compute_word_ratio(words.text[words.sizes <= 3]),
            compute_word_ratio(
                words.text[bigram_ends[codes[bigram_ends] == codes[bigram_ends - 1]]]
            ),
            compute_word_ratio(_repeat_text_indices(words.text, codes)),
            compute_word_ratio(
                _repeat_text_indices(words.text[bigram_ends], bigram_codes)
            ),
        ]
    )
    return np.column_stack(
        [np.log1p(n_words), np.log(mean_word_length), np.arcsin(np.sqrt(ratios))]
    )


def _count_character_classes(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    classes = _CLASS_OF_BYTE[data]
    positions = np.flatnonzero(classes)
    n_texts = len(text_offsets) - 1
    n_classes = len(_CHARACTER_CLASSES)
    flat_indices = (
        (np.searchsorted(text_offsets, positions, "right") - 1) * n_classes
        + classes[positions]
        - 1
    )
    return np.bincount(flat_indices, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )


def _repeat_text_indices(text_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
    keys = np.sort(text_indices << 32 | codes)
    return keys[1:][keys[1:] == keys[:-1]] >> 32
