"""Vectorized word splitting for batches of texts.

A word is a maximal run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from surveymart.llm.batches import flat_bytes

# Maps each byte to its lowercase form, or to 0 if it is a word separator.
_BYTE_FOLD_TABLE = np.array(
    [
        bytes([byte]).lower()[0] if byte > 127 or bytes([byte]).isalnum() else 0
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in flat arrays.

    Attributes:
        values: Each word's bytes.
        bounds: Offsets such that the words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.
        text: The index of the text that each word belongs to.
        starts: Each word's byte offset within its text.
        sizes: Each word's length in bytes.
    """

    values: pa.Array
    bounds: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def split_words(texts: pa.LargeBinaryArray) -> Words:
    """Split non-null UTF-8 texts into words."""
    data, text_offsets = flat_bytes(texts)
    folded = _BYTE_FOLD_TABLE.take(data)
    return split_words_by_mask(folded, folded != 0, text_offsets, text_offsets)


def split_words_by_mask(
    data: np.ndarray,
    mask: np.ndarray,
    text_offsets: np.ndarray,
    split_points: np.ndarray,
) -> Words:
    """Extract the byte runs selected by ``mask``, breaking at ``split_points``, which must include ``text_offsets``."""
    starts, ends = find_true_runs(mask, split_points)
    sizes = ends - starts
    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(sizes))),
        pa.py_buffer(data[mask]),
    ]
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    bounds = np.searchsorted(starts, text_offsets)
    text_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return Words(
        values, bounds, text_indices, starts - text_offsets[text_indices], sizes
    )


def find_true_runs(
    mask: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values that do not cross a split point."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[split_points] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )
