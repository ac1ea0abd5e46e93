"""A quality classifier: regularised quadratic discriminant analysis over document statistics.

Each class is a normal distribution whose covariance is shrunk as in Friedman, "Regularized Discriminant Analysis"
(1989). Training is a single aggregation with a fixed-size result, and scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.llm.batches import as_lists, map_texts
from surveymart.llm.text_statistics import STATISTICS, compute_text_statistics
from surveymart.sizing import fits_broadcast
from surveymart.storage.scratch import materialize

# Variance floor for features that are constant in training, so that every covariance has a Cholesky factorisation.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A normal distribution, parameterised by its mean and the lower Cholesky factor of its covariance."""

    mean: np.ndarray
    cholesky: np.ndarray

    @cached_property
    def _whitening(self) -> np.ndarray:
        return np.linalg.inv(self.cholesky)

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to an additive constant that depends only on the dimension."""
        mahalanobis_sq = np.square(
            np.einsum("ij,nj->ni", self._whitening, points - self.mean)
        ).sum(axis=1)
        return -mahalanobis_sq / 2 - np.log(np.diag(self.cholesky)).sum()


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of a good document, and the (bad, good) class distributions if both occurred in training."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given one row of features per document."""
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes:
            bad, good = self.classes
            log_odds += good.log_density(features) - bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


class _Moments(NamedTuple):
    rows: int
    mean: np.ndarray
    scatter: np.ndarray


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the holdout fold, whose labels are excluded from training to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 0


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    pooling: float = 0.3,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on the documents (``doc_id``, ``text``) that ``labels`` marks as 0 (bad) or 1 (good).

    Other label values, null ids and labels without a document are ignored. Duplicate labels count once, conflicting
    labels are dropped, and duplicate documents count once per occurrence. If either class is missing, the model scores
    every text with the smoothed fraction of good labels, which is 0.5 when there are no labels.

    Args:
        pooling: Weight of the pooled covariance when it is blended with each class's covariance, in [0, 1].
        shrinkage: Strength of the subsequent shrinkage towards the diagonal matrix of pooled variances, in (0, 1].
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
        )
    moments = _compute_class_moments(documents, labels, label_col)
    n_bad, n_good = (moments[label].rows if label in moments else 0 for label in (0, 1))
    prior_log_odds = float(np.log((n_good + 1) / (n_bad + 1)))
    if len(moments) < 2:
        return QualityModel(prior_log_odds, None)
    n_total = n_bad + n_good
    pooled_scatter = moments[0].scatter + moments[1].scatter
    shrinkage_target = np.diag(
        np.maximum(np.diag(pooled_scatter) / n_total, _MIN_VARIANCE)
    )

    def fit_gaussian(class_moments: _Moments) -> Gaussian:
        scatter = (1 - pooling) * class_moments.scatter + pooling * pooled_scatter
        covariance = scatter / ((1 - pooling) * class_moments.rows + pooling * n_total)
        return Gaussian(
            class_moments.mean,
            np.linalg.cholesky(
                (1 - shrinkage) * covariance + shrinkage * shrinkage_target
            ),
        )

    return QualityModel(
        prior_log_odds, (fit_gaussian(moments[0]), fit_gaussian(moments[1]))
    )


def _compute_class_moments(
    documents: DataFrame, labels: DataFrame, label_col: str
) -> dict[int, _Moments]:
    valid_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    # Avoid shuffling text: prefilter if the labels can be broadcast, otherwise featurise all documents before the join.
    if fits_broadcast(valid_labels := materialize(valid_labels, "labels")):
        documents = documents.join(valid_labels, "doc_id", "left_semi")
    features = map_texts(
        "text", lambda texts: as_lists(compute_text_statistics(texts)), "array<double>"
    )
    labelled = documents.select("doc_id", features.alias("x")).join(
        valid_labels, "doc_id"
    )
    products = F.array(
        *[F.sum(F.col("value") * F.col("x")[idx]) for idx in range(len(STATISTICS))]
    )
    sums = (
        labelled.select("label", "x", F.posexplode_outer("x").alias("place", "value"))
        .groupBy("label", "place")
        .agg(
            F.count("*").alias("rows"),
            F.sum("value").alias("total"),
            products.alias("products"),
        )
        .collect()
    )
    moments = {}
    for label in {row.label for row in sums}:
        class_sums = sorted(
            (row for row in sums if row.label == label), key=lambda row: row.place
        )
        n_rows = class_sums[0].rows
        mean = np.array([row.total for row in class_sums]) / n_rows
        scatter = np.array([row.products for row in class_sums]) - n_rows * np.outer(
            mean, mean
        )
        moments[int(label)] = _Moments(n_rows, mean, scatter)
    return moments


def score_quality(
    documents: DataFrame, model: QualityModel, score_col: str = "score"
) -> DataFrame:
    """Add ``score_col``, the probability that each row's full ``text`` is good. Null text is scored as empty text."""
    probability = map_texts(
        "text",
        lambda texts: model.probability(compute_text_statistics(texts)),
        "double",
    )
    return documents.withColumn(score_col, probability)
