"""A Bloom filter over the word windows of a benchmark that is too large for a single automaton.

One pass prefilters the corpus to the passages that may contain a window. The filter has no false negatives, and false
positives do not affect the result because the automata still verify every candidate passage.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveymart.llm.batches import map_texts
from surveymart.llm.shingles import mix64, hash_words
from surveymart.llm.words import Words, find_true_runs, split_words

# With one filter byte per byte of item text, this keeps the false positive rate below one in a million.
_NUM_PROBES = 8


def window_sizes(items: Words, window: int, coverage: float) -> np.ndarray:
    """Return how many consecutive words each item needs for a match: ``window``, or fewer if that meets ``coverage``."""
    return np.minimum(
        window, np.ceil(np.round(coverage * np.diff(items.bounds), 9))
    ).astype(np.int64)


@dataclass(frozen=True)
class WindowBloomFilter:
    """A Bloom filter with its ``bits`` packed into 64-bit cells and the window ``sizes`` it contains."""

    bits: np.ndarray
    sizes: frozenset[int]

    def passages(self, texts: pa.LargeBinaryArray) -> list[list[tuple[int, bytes]]]:
        """Return each text's disjoint candidate passages as (first word index, bytes) pairs.

        Short windows are extended backwards to the largest window size, so that no match is truncated.
        """
        words = split_words(texts)
        is_candidate = np.zeros(len(words.text), bool)
        for _, last_indices, hashes in _windows(words, self.sizes):
            for _ in range(_NUM_PROBES):
                hashes = mix64(hashes)
                is_set = (
                    self.bits[(hashes >> 6) % len(self.bits)] >> (hashes & 63) & 1 == 1
                )
                last_indices = last_indices[is_set]
                hashes = hashes[is_set]
            for lookback in range(max(self.sizes)):
                is_candidate[
                    np.maximum(
                        last_indices - lookback, words.bounds[words.text[last_indices]]
                    )
                ] = True
        candidates: list[list[tuple[int, bytes]]] = [[] for _ in range(len(texts))]
        for start, end in zip(*find_true_runs(is_candidate, words.bounds)):
            text_index = words.text[start]
            passage = texts[text_index].as_buffer()[
                words.starts[start] : words.starts[end - 1] + words.sizes[end - 1]
            ]
            candidates[text_index].append(
                (start - words.bounds[text_index], passage.to_pybytes())
            )
        return candidates


def build_bloom_filter(
    items: DataFrame, window: int, coverage: float, n_bytes: int
) -> WindowBloomFilter:
    """Build a filter of about ``n_bytes`` from every window of each item's ``text``. Only the filter is collected."""
    n_cells = n_bytes // 8 + 1

    def compute_probe_hashes(texts: pa.Array) -> list[tuple[int, np.ndarray]]:
        words = split_words(texts)
        sizes = window_sizes(words, window, coverage)
        hashes = np.zeros((_NUM_PROBES, len(words.text)), np.uint64)
        for size, last_indices, window_hashes in _windows(words, set(sizes.tolist())):
            matches_size = sizes[words.text[last_indices]] == size
            hashes[0, last_indices[matches_size]] = mix64(window_hashes[matches_size])
        for probe in range(1, _NUM_PROBES):
            hashes[probe] = mix64(hashes[probe - 1])
        spans = zip(
            sizes, words.bounds[:-1] + np.maximum(sizes - 1, 0), words.bounds[1:]
        )
        return [
            (size, hashes[:, start:end].ravel().view(np.int64))
            for size, start, end in spans
        ]

    hashed = items.select(
        map_texts(
            "text", compute_probe_hashes, "size bigint, hashes array<bigint>"
        ).alias("item")
    )
    nonzero_cells = (
        hashed.select(F.explode("item.hashes").alias("hash"))
        .groupBy((F.shiftrightunsigned("hash", 6) % n_cells).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(hash & 63))")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(n_cells, np.int64)
    bits[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    sizes = hashed.agg(F.collect_set("item.size")).first()[0]
    return WindowBloomFilter(bits.view(np.uint64), frozenset(sizes))


def _windows(
    words: Words, sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size with the last word index and hash of every window of that size within a single text."""
    word_hashes = hash_words(words)
    prefix_lengths = np.arange(1, len(word_hashes) + 1) - words.bounds[words.text]
    hashes = np.zeros_like(word_hashes)
    for size in range(1, max(sizes, default=0) + 1):
        hashes = mix64(np.roll(hashes, 1) ^ word_hashes)
        if size in sizes:
            last_indices = np.flatnonzero(prefix_lengths >= size)
            yield size, last_indices, hashes[last_indices]
