from __future__ import annotations

import numpy as np
import pytest

from surveymart.llm.kd_tree import KdCells, KdTree
from surveymart.llm.projected_index import ProjectedIndex, chi_square_quantile
from surveymart.llm.queries import embedding_neighbours


def validate_and_compute_recall(neighbours_df, vectors, k):
    """Validate ranks and scores, then return mean recall@k, using every 20th vector as a query."""
    vectors = np.array(vectors, np.float64)
    rows = sorted(neighbours_df.collect())
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        neighbours = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            scores[[row.vec_id for row in neighbours]], abs=1e-12
        )
        recalls.append(
            len({row.vec_id for row in neighbours} & set(np.argsort(-scores)[:k])) / k
        )
    return np.mean(recalls)


def test_kd_tree_yields_each_point_once_nearest_first():
    points = np.random.default_rng(0).normal(size=(3000, 3)).round(1)
    batches = list(KdTree(points, leaf_size=8).nearest_first(np.ones(3), batch=5))
    indices, distances = map(np.concatenate, zip(*batches))
    assert sorted(indices) == list(range(3000)) and len(batches[0][0]) <= 5
    assert distances == pytest.approx(np.square(points[indices] - 1).sum(axis=1))
    assert np.concatenate(
        [np.sort(batch_dists) for _, batch_dists in batches]
    ) == pytest.approx(np.sort(distances))


@pytest.mark.parametrize("sampled", [0, 3, 500])
def test_cells_with_points_within_radius_are_not_pruned(sampled):
    points = np.random.default_rng(0).normal(size=(3000, 3)).round(1)
    cells = KdCells(points[:sampled], depth=6)
    for target in points[::100]:
        neighbours = points[np.square(points - target).sum(axis=1) <= 0.305]
        assert set(cells.cell_of(neighbours)) <= set(cells.within(target, 0.305))


def test_chi_square_quantiles_match_reference_values():
    assert [
        chi_square_quantile(0.95, 6),
        chi_square_quantile(0.99, 12),
    ] == pytest.approx([12.592, 26.217], rel=3e-3)


def test_early_termination_skips_most_vectors_for_well_separated_clusters():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(100, 64)), 40, axis=0) + 0.2 * rng.normal(
        size=(4000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ProjectedIndex(
        np.arange(4000), vectors, longest=1.0, projections=12, seed=0
    )
    ids, _ = index.search(0, vectors[0], k=10, confidence=0.97)
    assert (
        len(set(ids) & set(np.argsort(-vectors @ vectors[0])[1:11])) >= 9
        and index.verified < 200
    )
