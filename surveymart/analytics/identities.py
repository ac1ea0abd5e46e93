"""Identity resolution across the accounts that one person has had over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveymart.functions.text import is_digits
from surveymart.operators.components import find_connected_components
from surveymart.operators.joins import lookup_join, skew_safe_join
from surveymart.plans.submissions import normalized_participant_id
from surveymart.storage.scratch import materialize


def resolve_person_ids(submissions: DataFrame) -> DataFrame:
    """Map each account to a ``person_id``: the smallest account id transitively linked to it by state id or email."""
    # State ids are all digits and emails contain an @, so the two identifier types cannot collide.
    identifiers = F.array(
        F.when(is_digits("state_id"), F.col("state_id")),
        F.when(F.col("email").contains("@"), F.lower(F.trim("email"))),
    )
    identifiers_df = submissions.select(
        normalized_participant_id(), F.explode(identifiers).alias("identifier")
    )
    identifiers_df = materialize(
        identifiers_df.filter(F.isnotnull("participant_id")).distinct(), "identifiers"
    )

    # Link accounts that share an identifier to the smallest account id, which connects them without pairwise edges.
    shared_identifiers_df = (
        identifiers_df.dropna()
        .groupBy("identifier")
        .agg(
            F.min("participant_id").alias("first_holder"), F.count("*").alias("holders")
        )
        .filter(F.col("holders") > 1)
    )
    edges_df = skew_safe_join(
        identifiers_df, shared_identifiers_df, {"identifier": "identifier"}
    ).select("participant_id", "first_holder")
    components_df = find_connected_components(edges_df)

    component_sizes_df = components_df.groupBy("root").agg(
        (F.count("*") + 1).alias("accounts")
    )
    linked_df = skew_safe_join(
        components_df, component_sizes_df, {"root": "root"}
    ).unionByName(component_sizes_df.withColumn("node", F.col("root")))
    return lookup_join(
        identifiers_df.select("participant_id").distinct(),
        linked_df,
        {"node": "participant_id"},
        "left",
    ).select(
        "participant_id",
        F.coalesce("root", "participant_id").alias("person_id"),
        F.coalesce("accounts", F.lit(1)).alias("accounts"),
    )
