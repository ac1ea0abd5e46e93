"""Participant segmentation based on favorability in each dimension."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveymart.functions.parsing import flag
from surveymart.functions.text import fold
from surveymart.plans.submissions import (
    project_answer_fields,
    get_latest_answers,
    normalized_participant_id,
)
from surveymart.storage.scratch import materialize_and_measure

# Maps each profile column to the student survey dimension it measures.
STUDENT_DIMENSIONS: Mapping[str, str] = {
    "belonging": "Belonging",
    "safety": "Safety",
    "adult_support": "Adult Support",
    "engagement": "Engagement",
    "well_being": "Well-Being",
}


def build_profiles(
    submissions: DataFrame, dimensions: Mapping[str, str] = STUDENT_DIMENSIONS
) -> DataFrame:
    """Compute the favorable rate per dimension for each participant with rated answers in every dimension."""
    answers_df = get_latest_answers(
        submissions,
        [normalized_participant_id()],
        project_answer_fields("dimension", "is_favorable"),
    ).select(
        "participant_id",
        fold("dimension").alias("dimension"),
        flag("is_favorable").cast("int").alias("score"),
    )
    favorable_rates = [
        F.avg(
            F.when(F.col("dimension") == fold(F.lit(dimension)), F.col("score"))
        ).alias(name)
        for name, dimension in dimensions.items()
    ]
    return answers_df.groupBy("participant_id").agg(*favorable_rates).dropna()


def assign_segments(
    participant_profiles: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Add a k-means ``segment`` to each profile, numbered from least to most favorable."""
    profiles_df, counts = materialize_and_measure(
        participant_profiles, "profiles", participants=F.count("*")
    )
    if not counts["participants"]:
        return profiles_df.withColumn("segment", F.lit(0))
    features_df = profiles_df.withColumn(
        "features",
        array_to_vector(F.array(*profiles_df.drop("participant_id").columns)),
    )
    model = KMeans(k=num_segments, seed=0, maxIter=100, tol=1e-3).fit(features_df)
    cluster_ranks = np.argsort(
        np.argsort([center.sum() for center in model.clusterCenters()])
    )
    segment_id = F.get(F.lit(cluster_ranks.tolist()), F.col("prediction"))
    return model.transform(features_df).select(
        *profiles_df.columns, segment_id.alias("segment")
    )
