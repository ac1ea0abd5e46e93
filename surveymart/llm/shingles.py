"""Build shingle (word n-gram) sets from texts and count overlaps within a bounded group of sets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from surveymart.llm.words import Words, split_words

# The membership matrix of a group of sets is built this many columns at a time.
_STRIP_SIZE = 4096


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def hash_words(words: Words) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.values.dictionary_encode()
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )[encoded.indices]


def build_shingle_sets(texts: pa.LargeBinaryArray, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams.

    A text with fewer than ``ngram_size`` words yields a single shingle. A text with no words also yields one, shared
    only by its exact duplicates.
    """
    words = split_words(texts)
    hashes = hash_words(words)
    weights = mix64(np.arange(ngram_size, dtype=np.uint64)) | 1
    shingle_sets = []
    for text, (start, end) in zip(texts, pairwise(words.bounds.tolist())):
        if start == end:
            shingle_sets.append(
                np.array([xxhash.xxh3_64_intdigest(text.as_py())], np.uint64)
            )
        else:
            shingles = np.sort(np.correlate(hashes[start:end], weights[: end - start]))
            shingle_sets.append(
                shingles[np.append(True, shingles[1:] != shingles[:-1])]
            )
    return shingle_sets


def count_pairwise_overlaps(sets: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful."""
    encoded = sets.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    rows = sets.value_parent_indices().to_numpy()
    is_shared = np.bincount(codes) > 1
    rows = rows[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlaps = np.zeros((len(sets), len(sets)))
    for offset in range(0, is_shared.sum(), _STRIP_SIZE):
        in_strip = (columns >= offset) & (columns < offset + _STRIP_SIZE)
        strip = np.zeros(
            (len(sets), min(_STRIP_SIZE, is_shared.sum() - offset)), np.float32
        )
        strip[rows[in_strip], columns[in_strip] - offset] = 1
        overlaps += strip @ strip.T
    return overlaps
