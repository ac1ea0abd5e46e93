"""Estimates of participant reach, arrival delay and sampling error, computed from sketches and compact aggregates."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from surveymart.functions.dates import leading_date, leading_timestamp
from surveymart.functions.sketches import distinct_sketch
from surveymart.operators.tasks import register_pickle_by_value
from surveymart.plans.submissions import (
    get_earliest_versions,
    get_latest_versions,
    normalized_participant_id,
    rating_count,
)
from surveymart.schemas import TEXT, Table, struct
from surveymart.storage.warehouse import Warehouse

register_pickle_by_value(__name__)

REACH_SKETCHES = Table(
    "reach_sketches", struct(pulse_id=TEXT, response_month=TEXT, sketch=BinaryType())
)

_RESAMPLE_BATCH_SIZE = 500


def update_reach_sketches(warehouse: Warehouse, submissions: DataFrame) -> None:
    """Merge the submissions' participants into the stored HLL sketch for each pulse and month. This is idempotent."""
    group_keys = ["pulse_id", "response_month"]
    month = F.substring(
        leading_date("responded_at").cast("string"), 1, len("yyyy-MM")
    ).alias("response_month")
    participants_df = submissions.select(
        "pulse_id", month, normalized_participant_id()
    ).dropna()
    sketches_df = warehouse.read(REACH_SKETCHES).union(
        participants_df.groupBy(*group_keys).agg(distinct_sketch("participant_id"))
    )
    warehouse.replace(
        REACH_SKETCHES,
        sketches_df.groupBy(*group_keys).agg(F.hll_union_agg("sketch").alias("sketch")),
    )


def estimate_participant_reach(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct participant count per pulse and month, per pulse, per month and overall."""
    grouping_level = F.get(
        F.lit(["pulse_month", "pulse", "month", "all"]), F.grouping_id().cast("int")
    )
    return (
        sketches.cube("pulse_id", "response_month")
        .agg(
            grouping_level.alias("total_level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("participants"),
        )
        .select("total_level", "pulse_id", "response_month", "participants")
    )


def estimate_arrival_delay(
    submissions: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate per-pulse percentiles of the seconds from response to first arrival, with rank error at most 0.01%."""
    delay = F.col("received_at") - leading_timestamp("responded_at")
    delay_seconds = delay.cast("decimal(24, 6)").cast("double").alias("seconds")
    quantiles = F.percentile_approx(
        "seconds", [pct / 100 for pct in percentiles], accuracy=10_000
    )
    return (
        get_earliest_versions(submissions, "pulse_id", delay_seconds)
        .filter(F.isnotnull("seconds"))
        .groupBy("pulse_id")
        .agg(
            F.count("*").alias("submissions"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("delays"),
        )
        .select(
            "pulse_id", "submissions", F.explode("delays").alias("pct", "delay_seconds")
        )
        .select("pulse_id", "pct", "submissions", "delay_seconds")
    )


def compute_favorability_intervals(
    submissions: DataFrame, resamples: int = 2000, min_participants: int = 30
) -> DataFrame:
    """Compute each window's favorability with a 95% bootstrap confidence interval, resampling by participant.

    Participants with the same rated and favorable answer counts are interchangeable. Each window is therefore
    aggregated to a histogram of these count pairs, and a resample is one multinomial draw over the bins. This is
    exactly equivalent to the standard bootstrap, at a cost independent of the window's size.
    """
    rating_counts = rating_count(True).alias("favorable"), rating_count(False).alias(
        "unfavorable"
    )
    histogram_df = (
        get_latest_versions(
            submissions, "pulse_window_id", normalized_participant_id(), *rating_counts
        )
        .dropna()
        .groupBy("pulse_window_id", "participant_id")
        .agg(
            F.sum(F.col("favorable") + F.col("unfavorable")).alias("rated"),
            F.sum("favorable").alias("favorable"),
        )
        .filter(F.col("rated") > 0)
        .groupBy("pulse_window_id", "rated", "favorable")
        .count()
    )
    intervals_df = histogram_df.groupBy("pulse_window_id").applyInArrow(
        lambda histogram: _bootstrap_window(histogram, resamples),
        "pulse_window_id string, participants bigint, favorable_rate double, ci_low double, ci_high double",
    )
    return intervals_df.filter(F.col("participants") >= min_participants)


def _bootstrap_window(histogram: pa.Table, resamples: int) -> pa.Table:
    window_id = histogram["pulse_window_id"][0].as_py()
    histogram = histogram.sort_by([("rated", "ascending"), ("favorable", "ascending")])
    rated, favorable, frequencies = (
        histogram[name].to_numpy() for name in ("rated", "favorable", "count")
    )
    rng = np.random.default_rng(zlib.crc32(window_id.encode()))
    rates = []
    for offset in range(0, resamples, _RESAMPLE_BATCH_SIZE):
        samples = rng.multinomial(
            frequencies.sum(),
            frequencies / frequencies.sum(),
            size=min(_RESAMPLE_BATCH_SIZE, resamples - offset),
        )
        rates.append(samples @ favorable / (samples @ rated))
    ci_low, ci_high = np.percentile(np.concatenate(rates), [2.5, 97.5])
    return pa.table(
        {
            "pulse_window_id": histogram["pulse_window_id"][:1],
            "participants": [frequencies.sum()],
            "favorable_rate": [frequencies @ favorable / (frequencies @ rated)],
            "ci_low": [ci_low],
            "ci_high": [ci_high],
        }
    )
