"""Rasch model that puts participants and questions on a common scale and imputes skipped answers.

The log-odds of a favorable answer are the participant's ``trait`` plus the question's ``ease``, each with a standard
normal prior. Given the easiness parameters, each trait is a one-dimensional problem solved within a single task, so
the outer loop only iterates on easiness. Both parameter sets stay in DataFrames; each iteration collects only the few
aggregates that the driver needs for the next update.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.functions.parsing import flag, is_true
from surveymart.functions.text import is_digits
from surveymart.operators.joins import skew_safe_join
from surveymart.operators.tasks import register_pickle_by_value
from surveymart.plans.submissions import (
    project_answer_fields,
    get_latest_answers,
    normalized_participant_id,
)
from surveymart.sizing import get_shuffle_partitions
from surveymart.storage.scratch import materialize, materialize_and_measure

register_pickle_by_value(__name__)

# Number of recent iterations used by Anderson acceleration.
_ANDERSON_HISTORY_SIZE = 6
_CELLS_PER_TASK = 50_000


@dataclass(frozen=True)
class RaschFit:
    """Fitted ``trait`` per participant and ``ease`` per question, each with its answer counts."""

    participants: DataFrame
    questions: DataFrame

    def odds_factors(self) -> DataFrame:
        """Return the odds multiplier of every participant and question in a single DataFrame."""

        def select_odds_factors(
            df: DataFrame, entity_type: str, log_odds_col: str
        ) -> DataFrame:
            return df.select(
                F.lit(entity_type).alias("entity_type"),
                F.col(f"{entity_type}_id").alias("entity_id"),
                "observations",
                "favorable",
                F.exp(log_odds_col).alias("odds_factor"),
            )

        return select_odds_factors(self.participants, "participant", "trait").union(
            select_odds_factors(self.questions, "question", "ease")
        )


def get_current_answers(submissions: DataFrame) -> DataFrame:
    """Return the answers from each submission's latest version, with ``is_favorable`` and ``skipped`` as booleans."""
    fields = project_answer_fields("question_id", "is_favorable", "skipped")
    answers_df = get_latest_answers(
        submissions, ["pulse_window_id", normalized_participant_id()], fields
    )
    flags = flag("is_favorable").alias("is_favorable"), is_true("skipped").alias(
        "skipped"
    )
    return answers_df.select("pulse_window_id", "participant_id", "question_id", *flags)


def fit(
    answers: DataFrame, tolerance: float = 0.005, max_iterations: int = 200
) -> RaschFit:
    """Fit the model to the rated answers, iterating until all log-odds are within about ``tolerance`` of optimal."""
    answer_counts_df = (
        answers.filter(is_digits("question_id"))
        .dropna(subset=["participant_id", "is_favorable"])
        .groupBy("participant_id", "question_id")
        .agg(
            F.count("*").alias("observations"),
            F.count_if("is_favorable").alias("favorable"),
        )
    )
    answer_counts_df, metrics = materialize_and_measure(
        answer_counts_df, "cells", cells=F.count("*")
    )
    # Every iteration reuses this partitioning, so adaptive query execution cannot size it to the data.
    num_partitions = min(
        get_shuffle_partitions(answer_counts_df),
        metrics["cells"] // _CELLS_PER_TASK + 1,
    )
    cells_df = answer_counts_df.repartition(num_partitions, "participant_id").persist()
    try:
        questions_df = _fit_easiness(cells_df, tolerance, max_iterations)
        schema = (
            "participant_id string, observations bigint, favorable bigint, trait double"
        )
        participants_df = materialize(
            _build_response_vectors(cells_df, questions_df).mapInArrow(
                _estimate_traits, schema
            ),
            "traits",
        )
    finally:
        cells_df.unpersist()
    return RaschFit(
        participants_df,
        questions_df.select("question_id", "observations", "favorable", "ease"),
    )


def estimate_nonresponse_shift(answers: DataFrame, model: RaschFit) -> DataFrame:
    """Compare each window's observed favorability with its favorability after imputing skipped answers."""
    skipped_df = answers.filter(F.col("skipped") & F.isnull("is_favorable"))
    imputed_df = with_probability(skipped_df, model).select(
        "pulse_window_id", "probability"
    )
    observed_df = answers.filter(F.isnotnull("is_favorable")).select(
        "pulse_window_id", "is_favorable"
    )
    score = F.col("is_favorable").cast("double")
    return (
        observed_df.unionByName(imputed_df, allowMissingColumns=True)
        .groupBy("pulse_window_id")
        .agg(
            F.count("is_favorable").alias("rated"),
            F.count("probability").alias("imputed"),
            F.avg(score).alias("observed_rate"),
            F.avg("probability").alias("imputed_rate"),
            F.avg(F.coalesce(score, "probability")).alias("adjusted_rate"),
        )
        .withColumn("shift", F.col("adjusted_rate") - F.col("observed_rate"))
    )


def with_probability(answers: DataFrame, model: RaschFit) -> DataFrame:
    """Add the ``probability`` of a favorable answer. Unknown participants default to the prior mean trait of 0.

    Rows for questions with no rated answers, such as open-ended questions, cannot be scored and are dropped.
    """
    with_ease_df = answers.join(
        model.questions.select("question_id", "ease"), "question_id"
    )
    traits_df = model.participants.select("participant_id", "trait")
    with_traits_df = skew_safe_join(
        with_ease_df, traits_df, {"participant_id": "participant_id"}, "left"
    )
    log_odds = F.zeroifnull("trait") + F.col("ease")
    return with_traits_df.withColumn("probability", 1 / (1 + F.exp(-log_odds))).drop(
        "trait", "ease"
    )


def _fit_easiness(cells: DataFrame, tolerance: float, max_iterations: int) -> DataFrame:
    count_aggs = [F.sum(name).alias(name) for name in ("observations", "favorable")]
    smoothed_odds = (F.col("favorable") + 2) / (
        F.col("observations") - F.col("favorable") + 2
    )
    candidate_df = materialize(
        _reset_solver_state(
            cells.groupBy("question_id").agg(*count_aggs), F.log(smoothed_odds)
        ),
        "eases",
    )

    best_state_df = None
    best_sums = None
    damping = 1.0
    for _ in range(max_iterations):
        state_df, sums = _evaluate_objective(cells, candidate_df)
        if sums["error"] is None or sums["error"] < tolerance:
            return state_df
        if best_state_df is None or sums["objective"] >= best_sums["objective"]:
            best_state_df = state_df
            best_sums = sums
            damping = 1.0
            candidate_df = _apply_anderson_acceleration(state_df, sums)
        else:
            candidate_df = _reset_solver_state(
                best_state_df, F.col("ease") + damping * _compute_newton_step(best_sums)
            )
            damping /= 2
    raise RuntimeError(
        f"the fit is still {sums['error']:.3f} from its optimum after {max_iterations} passes"
    )


def _reset_solver_state(questions: DataFrame, ease: Column) -> DataFrame:
    empty_history = F.array().cast("array<double>")
    return questions.withColumns(
        {"ease": ease, "targets": empty_history, "residuals": empty_history}
    )


def _evaluate_objective(
    cells: DataFrame, candidate: DataFrame
) -> tuple[DataFrame, dict[str, Any]]:
    """Compute the objective and its per-question derivatives in one pass over the answers, with all traits optimized.

    ``curvature`` is the negative second derivative for a single ease, and ``stiffness`` is the equivalent when all
    eases shift together and the traits are re-optimized. ``gradient / stiffness`` bounds the distance to the optimum.
    """
    ease = F.col("ease")
    prior_terms = {
        "gradient": -ease,
        "curvature": 1,
        "stiffness": 1,
        "objective": -ease * ease / 2,
    }
    term_cols = list(prior_terms)
    totals_df = (
        _build_response_vectors(cells, candidate)
        .mapInArrow(
            _compute_question_terms,
            "question_id string, " + ", ".join(f"{name} double" for name in term_cols),
        )
        .groupBy("question_id")
        .agg(*[F.sum(name).alias(name) for name in term_cols])
    )
    residual = F.col("gradient") / F.col("stiffness")
    state_df = (
        totals_df.join(candidate.drop(*term_cols), "question_id")
        .withColumns({name: F.col(name) + prior_terms[name] for name in term_cols})
        .withColumn("residuals", _push_history("residuals", residual))
    )
    residual_history = [
        F.get("residuals", lag) for lag in range(_ANDERSON_HISTORY_SIZE)
    ]
    return materialize_and_measure(
        state_df,
        "eases",
        error=F.max(F.abs(residual)),
        objective=F.sum("objective"),
        common_shift=F.sum("gradient") / F.sum("stiffness"),
        remembered=F.max(F.array_size("residuals")),
        products=F.array(
            *[
                F.sum(left * right)
                for left in residual_history
                for right in residual_history
            ]
        ),
    )


def _compute_newton_step(sums: dict[str, Any]) -> Column:
    """Return the sum of a Newton step shared by all easiness parameters and a per-question Newton step."""
    shift = sums["common_shift"]
    return shift + (F.col("gradient") - shift * F.col("stiffness")) / F.col("curvature")


def _apply_anderson_acceleration(state: DataFrame, sums: dict[str, Any]) -> DataFrame:
    """Set ``ease`` to the weighted combination of recent Newton updates that minimizes the combined residual norm."""
    history_size = sums["remembered"]
    gram_matrix = np.array(sums["products"], dtype=float).reshape(
        _ANDERSON_HISTORY_SIZE, _ANDERSON_HISTORY_SIZE
    )[:history_size, :history_size]
    weights = np.linalg.solve(
        gram_matrix + 1e-8 * np.diag(np.diag(gram_matrix)), np.ones(history_size)
    )
    ease = sum(
        float(weight) * F.get("targets", lag)
        for lag, weight in enumerate(weights / weights.sum())
    )
    return state.withColumn(
        "targets", _push_history("targets", F.col("ease") + _compute_newton_step(sums))
    ).withColumn("ease", ease)


def _push_history(history_col: str, latest: Column) -> Column:
    return F.slice(F.concat(F.array(latest), history_col), 1, _ANDERSON_HISTORY_SIZE)


def _build_response_vectors(cells: DataFrame, questions: DataFrame) -> DataFrame:
    """Return one row per participant, with one cell per question regardless of how many times it was answered."""
    cell = F.struct("question_id", "observations", "favorable", "ease")
    with_ease_df = cells.join(questions.select("question_id", "ease"), "question_id")
    return with_ease_df.groupBy("participant_id").agg(
        F.collect_list(cell).alias("cells")
    )


class _SolvedResponseBatch:
    """A batch of participant response vectors with traits optimized for the given easiness parameters."""

    def __init__(self, batch: pa.RecordBatch):
        cells = batch["cells"].flatten()
        self.question_id = cells.field("question_id")
        self.owner = np.repeat(
            np.arange(batch.num_rows), batch["cells"].value_lengths().to_numpy()
        )
        self.observations, self.favorable, ease = (
            cells.field(name).to_numpy()
            for name in ("observations", "favorable", "ease")
        )
        self.trait = np.zeros(batch.num_rows)
        while True:
            self.log_odds = self.trait[self.owner] + ease
            probability = (1 + np.tanh(self.log_odds / 2)) / 2
            self.surplus = self.favorable - self.observations * probability
            self.information = self.observations * probability * (1 - probability)
            self.curvature = 1 + self.per_participant(self.information)
            step = (self.per_participant(self.surplus) - self.trait) / self.curvature
            if not np.any(np.abs(step) > 1e-9):
                break
            self.trait += np.clip(step, -1, 1)

    def per_participant(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights=values)


def _estimate_traits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        solution = _SolvedResponseBatch(batch)
        yield pa.record_batch(
            {
                "participant_id": batch["participant_id"],
                "observations": solution.per_participant(solution.observations).astype(
                    np.int64
                ),
                "favorable": solution.per_participant(solution.favorable).astype(
                    np.int64
                ),
                "trait": solution.trait,
            }
        )


def _compute_question_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        solution = _SolvedResponseBatch(batch)
        log_likelihood = (
            solution.favorable * solution.log_odds
            - solution.observations * np.logaddexp(0, solution.log_odds)
        )
        prior_per_cell = solution.trait**2 / 2 / np.bincount(solution.owner)
        terms = {
            "gradient": solution.surplus,
            "curvature": solution.information,
            "stiffness": solution.information / solution.curvature[solution.owner],
            "objective": log_likelihood - prior_per_cell[solution.owner],
        }
        encoded_ids = solution.question_id.dictionary_encode()
        totals = {
            name: np.bincount(encoded_ids.indices.to_numpy(), weights=values)
            for name, values in terms.items()
        }
        yield pa.record_batch({"question_id": encoded_ids.dictionary, **totals})
