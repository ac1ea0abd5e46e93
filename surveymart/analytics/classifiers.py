"""Classifiers for assistance risk and comment tone, trained on earlier submissions and used to score later ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.functions.dates import timestamp_literal
from surveymart.functions.parsing import flag, is_true
from surveymart.plans.submissions import (
    project_answer_fields,
    get_latest_comments,
    get_latest_versions,
    single_choice_numbers,
)
from surveymart.storage.scratch import materialize_and_measure, new_scratch_path

# Matches a word, including any apostrophes, or a single symbol such as an emoji.
_TOKEN_PATTERN = r"[\p{L}\p{N}'’]+|\p{So}"


def predict_assistance_risk(submissions: DataFrame, score_from: datetime) -> DataFrame:
    """Predict the ``risk`` that the participant needs assistance for each submission received from ``score_from`` on.

    The model is trained on earlier submissions that included the assistance question, using only answers as features.
    """
    label = F.when(is_true("needs_assistance_asked"), flag("needs_assistance")).alias(
        "label"
    )
    answers = project_answer_fields(
        "question_id", "dimension", "is_favorable", number=single_choice_numbers()
    ).alias("answers")

    def build_feature_tokens(key_field: str, value_field: str) -> Column:
        return F.transform(
            "answers",
            lambda answer: F.lower(
                F.concat_ws("|", answer[key_field], answer[value_field])
            ),
        )

    # Dimension-level features let the model generalize to questions absent from the training data.
    tokens = F.coalesce(
        F.concat(
            build_feature_tokens("question_id", "number"),
            build_feature_tokens("dimension", "is_favorable"),
        ),
        F.array(),
    )
    tokenized_df = (
        get_latest_versions(submissions, label, answers)
        .withColumn("tokens", tokens)
        .drop("answers")
    )
    scored_df = _fit_and_score(tokenized_df, score_from, HashingTF(numFeatures=1 << 13))
    return scored_df.select("id", "label", F.col("estimate").alias("risk"))


def predict_comment_tone(submissions: DataFrame, score_from: datetime) -> DataFrame:
    """Predict ``tone``, the probability of a favorable answer, for each comment received from ``score_from`` on.

    The model is trained on earlier comments on rated answers. Bigrams let it distinguish "not great" from "great".
    """
    comments_df = get_latest_comments(submissions, [], ["is_favorable"]).select(
        "id",
        "answer_index",
        "received_at",
        flag("is_favorable").alias("label"),
        F.regexp_extract_all(F.lower("comment"), F.lit(_TOKEN_PATTERN), 0).alias(
            "words"
        ),
    )
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(comments_df)
    tokenized_df = bigrams_df.withColumn("tokens", F.concat("words", "pairs")).drop(
        "words", "pairs"
    )
    scored_df = _fit_and_score(
        tokenized_df, score_from, HashingTF(numFeatures=1 << 16, binary=True)
    )
    return scored_df.select(
        "id", "answer_index", "label", F.col("estimate").alias("tone")
    )


def _fit_and_score(df: DataFrame, score_from: datetime, hasher: HashingTF) -> DataFrame:
    """Fit a logistic regression of ``label`` on hashed ``tokens`` to rows before ``score_from``, and score later rows.

    Feature hashing keeps the model size independent of the vocabulary size.
    """
    is_scoring_row = F.col("received_at") >= timestamp_literal(score_from)
    is_training_row = ~is_scoring_row & F.isnotnull("label")
    features_df = (
        hasher.setInputCol("tokens")
        .setOutputCol("features")
        .transform(df)
        .drop("tokens")
    )
    features_df, counts = materialize_and_measure(
        features_df,
        "features",
        examples=F.count_if(is_training_row),
        positive=F.count_if(is_training_row & F.col("label")),
    )
    scoring_df = features_df.filter(is_scoring_row)
    if counts["positive"] in (0, counts["examples"]):
        return scoring_df.withColumn(
            "estimate", F.lit((counts["positive"] + 1) / (counts["examples"] + 2))
        )

    training_df = features_df.filter(is_training_row).select(
        "features", F.col("label").cast("double").alias("outcome")
    )
    # Save and reload: a newly fitted model references its training data and session, which must not be sent to tasks.
    model_path = new_scratch_path(df.sparkSession, "model")
    LogisticRegression(labelCol="outcome", regParam=0.1, tol=1e-3).fit(
        training_df
    ).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    return model.transform(scoring_df).withColumn(
        "estimate", vector_to_array(F.col("probability"))[1]
    )
