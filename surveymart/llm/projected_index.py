"""Nearest neighbour search within one block of vectors, using low-dimensional random projections.

The method is from Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional Euclidean Space
with a Tiny Index" (2014). Under a Gaussian projection to m dimensions, a squared distance is multiplied by a chi-square
variable with m degrees of freedom. So once the projected distance of the next candidate exceeds a quantile of that
distribution times the true distance of the k-th best so far, a nearer vector is unlikely to follow.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np

from surveymart.llm.kd_tree import KdTree

# Per-dimension tolerance for rounding error, since the index and the candidate prefilter use single precision.
ROUNDING_TOLERANCE = 2 * float(np.finfo(np.float32).eps)


def project(scaled: np.ndarray, projections: int, seed: int) -> np.ndarray:
    """Apply a Gaussian random projection to vectors with an L2 norm of at most 1.

    The vectors are first augmented with an extra coordinate that puts them on the unit sphere, where maximising the
    inner product with a query is equivalent to minimising the distance to it.
    """
    augmented = np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )
    return (
        augmented @ _gaussian_projection_matrix(scaled.shape[1], projections, seed)
    ).astype(np.float32)


def _gaussian_projection_matrix(dim: int, projections: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dim + 1, projections))


class ProjectedIndex:
    """A kd-tree index over the random projections of one block of vectors.

    ``longest`` is an upper bound on the vector norms. Blocks with the same ``seed`` and ``longest`` share one projected
    space. ``verified`` counts the inner products computed across all searches.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        longest: float,
        projections: int,
        seed: int,
    ) -> None:
        scaled = vectors.astype(np.float64) / longest
        self._ids = ids
        self._vectors = vectors
        self._longest = longest
        self._scaled = scaled.astype(np.float32)
        self._projection = _gaussian_projection_matrix(
            vectors.shape[1], projections, seed
        )[:-1]
        self._tree = KdTree(project(scaled, projections, seed))
        self.verified = 0

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        k: int,
        confidence: float,
        min_score: float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and inner products of the top ``k`` vectors found before the stopping test holds, best first.

        ``min_score`` is the k-th best inner product found elsewhere. It initialises the stopping test, and vectors that
        score below it by more than the rounding tolerance are not returned.
        """
        query = query.astype(np.float64)
        query_norm = np.hypot.reduce(query, initial=0)
        unit_query = (query / query_norm).astype(np.float32)
        query_point = (unit_query @ self._projection).astype(np.float32)
        quantile = chi_square_quantile(confidence, len(query_point))

        def compute_bounds(score: float) -> tuple[float, float]:
            cosine = float(
                score / query_norm / self._longest
            ) - ROUNDING_TOLERANCE * len(query)
            return cosine, quantile * (2 - 2 * cosine)

        ids, scores, (min_cosine, radius_sq) = (
            self._ids[:0],
            np.empty(0),
            compute_bounds(min_score),
        )
        # Start with small batches only when an initial score threshold is still needed.
        for rows, dist_sq in self._tree.nearest_first(
            query_point, batch=8 * k if radius_sq == np.inf else len(self._ids)
        ):
            rows = rows[dist_sq <= radius_sq]
            self.verified += len(rows)
            rows = rows[self._scaled.take(rows, axis=0) @ unit_query >= min_cosine]
            rows = rows[self._ids[rows] != query_id]
            # Unlike a BLAS product, this sums every row in the same order, so equal vectors tie exactly.
            ids = np.append(ids, self._ids[rows])
            scores = np.append(scores, (self._vectors[rows] * query).sum(axis=1))
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(scores) == k:
                min_cosine, radius_sq = compute_bounds(max(min_score, scores[-1]))
            if dist_sq.max() > radius_sq:
                break
        return ids, scores


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the Wilson-Hilferty approximation of a chi-square quantile, which treats the cube root as normal."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * NormalDist(1 - variance, variance**0.5).inv_cdf(probability) ** 3
    )
