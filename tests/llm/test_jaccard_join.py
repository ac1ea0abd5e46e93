from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from surveymart.llm import chosen_paths
from surveymart.llm.queries import near_duplicate_classes
from tests.llm.corpora import plain_words


def brute_force_clusters(texts, shingle_size=5, threshold=0.8):
    """Return each text's cluster ID and neighbour count using exact pairwise Jaccard similarity."""
    shingle_sets = []
    for text in texts:
        words = plain_words(text) or [None, text or ""]
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(1, len(words) - shingle_size + 1))
            }
        )
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    cluster_ids, degrees = list(range(len(shingle_sets))), []
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(j for shingle in shingles for j in inverted_index[shingle])
        neighbours = [
            j
            for j, n in overlaps.items()
            if n / (len(shingles) + len(shingle_sets[j]) - n) >= threshold
        ]
        merged_ids = {cluster_ids[j] for j in neighbours}
        cluster_ids = [
            min(merged_ids) if cluster_id in merged_ids else cluster_id
            for cluster_id in cluster_ids
        ]
        degrees.append(len(neighbours) - 1)
    return list(zip(cluster_ids, degrees))


def apply_edits(words, seed, n_edits):
    words, rng = list(words), random.Random(seed)
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def test_collision_probability_matches_branching_process():
    assert chosen_paths.collision_probability(0.8, []) == pytest.approx(0)
    assert chosen_paths.collision_probability(1.0, [12]) == pytest.approx(1)
    assert chosen_paths.collision_probability(0.8, [1]) == pytest.approx(
        0.75 * 0.8 + 0.25 * 0.96, abs=1e-3
    )
    assert chosen_paths.collision_probability(
        0.8, [12] * 5
    ) < chosen_paths.collision_probability(0.8, [4] * 5)
