"""Raking weights that calibrate each survey's respondents to the student roster's demographics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.functions.text import fold, person_key
from surveymart.operators.joins import skew_safe_join
from surveymart.operators.tasks import register_pickle_by_value
from surveymart.schemas import DEMOGRAPHICS

register_pickle_by_value(__name__)

RAKED_ATTRIBUTES = ("gender", "frl", "ell")


def compute_raked_weights(
    respondents: DataFrame,
    students: DataFrame,
    attributes: Sequence[str] = RAKED_ATTRIBUTES,
    iterations: int = 20,
) -> DataFrame:
    """Compute respondent weights by iterative proportional fitting to the roster's marginal distributions.

    Respondents with the same attribute values share a weight, so fitting runs on each survey's contingency table.
    Respondent rows are read only to build the counts and to join the weights back. Respondents with an attribute
    value that does not appear in the roster are excluded.
    """
    unique_respondents = (
        respondents.dropna(subset=["survey_key", "respondent_key"])
        .groupBy("survey_key", person_key("respondent_key").alias("respondent_key"))
        .agg(*[F.min(_normalize_attribute(name)).alias(name) for name in attributes])
    )
    roster_cells = students.groupBy(
        *[_normalize_attribute(DEMOGRAPHICS[name]).alias(name) for name in attributes]
    ).count()
    cells = unique_respondents.groupBy("survey_key", *attributes).count()
    for name in attributes:
        cells = cells.join(
            roster_cells.groupBy(name).agg(F.sum("count").alias(f"{name}_population")),
            name,
        )

    schema = ", ".join(
        [
            "survey_key bigint",
            *[f"{name} string" for name in attributes],
            "weight double",
        ]
    )
    weights = cells.groupBy("survey_key").applyInArrow(
        lambda group: _rake(group, attributes, iterations), schema
    )
    weighted = skew_safe_join(
        unique_respondents,
        weights,
        {name: name for name in ("survey_key", *attributes)},
    )
    return weighted.select("survey_key", "respondent_key", "weight")


def _normalize_attribute(name: str) -> Column:
    return F.coalesce(fold(name), F.lit(""))


def _rake(cells: pa.Table, attributes: Sequence[str], iterations: int) -> pa.Table:
    cell_counts = cells["count"].to_numpy()
    margins = []
    for name in attributes:
        _, first_indices, category_codes = np.unique(
            cells[name].to_numpy(), return_index=True, return_inverse=True
        )
        population = cells[f"{name}_population"].to_numpy()[first_indices]
        margins.append((category_codes, population / population.sum()))

    weights = np.ones(len(cell_counts))
    for _ in range(iterations):
        for category_codes, target_share in margins:
            weighted_counts = np.bincount(category_codes, weights=weights * cell_counts)
            weights *= (target_share * weighted_counts.sum() / weighted_counts)[
                category_codes
            ]
    return cells.select(["survey_key", *attributes]).append_column(
        "weight", pa.array(weights)
    )
