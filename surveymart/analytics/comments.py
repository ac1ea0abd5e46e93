"""Term frequencies and topic extraction for free-text comments."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveymart.functions.parsing import flag
from surveymart.functions.text import fold, strip_white_space, extract_words
from surveymart.operators.joins import skew_safe_join
from surveymart.plans.submissions import get_latest_comments
from surveymart.storage.scratch import materialize

STOP_WORD_LANGUAGES = ("english", "spanish")

# A word is filler if the information it gives about a comment's dimension is below this fraction of the total entropy.
_MAX_FILLER_INFORMATION = 0.2


def find_complaint_terms(
    submissions: DataFrame, min_share: float = 0.025, min_length: int = 4
) -> DataFrame:
    """Return, per dimension, the terms that occur in at least ``min_share`` of the comments on unfavorable answers.

    Counts are exact: each task partially aggregates before the shuffle, which costs no more than a sketch would.
    """
    # Wrap the dimension in a struct to make the join key null-safe.
    comments_df = (
        get_latest_comments(submissions, [], ["dimension", "is_favorable"])
        .filter(~flag("is_favorable"))
        .select(
            F.struct("dimension").alias("group"),
            F.array_distinct(extract_words("comment", min_length)).alias("terms"),
        )
    )
    term_counts_df = (
        comments_df.select("group", F.posexplode("terms").alias("place", "term"))
        .groupBy("group", "term")
        .agg(
            F.count("*").alias("term_comments"),
            F.count_if(F.col("place") == 0).alias("comments_opened"),
        )
    )
    term_counts_df = materialize(term_counts_df, "terms")
    return (
        term_counts_df.join(
            term_counts_df.groupBy("group").agg(
                F.sum("comments_opened").alias("comments")
            ),
            "group",
        )
        .filter(F.col("term_comments") >= min_share * F.col("comments"))
        .select("group.dimension", "term", "term_comments", "comments")
    )


def tag_topics(submissions: DataFrame, min_comments: int = 3) -> DataFrame:
    """Tag each comment with a ``topic``, such as "locker area", and that topic's broader ``theme``.

    A topic is a phrase, delimited by stop words, filler words or punctuation, that occurs in at least ``min_comments``
    comments. Each comment gets the most common of its topics, or null if it has none. A topic's theme is the dimension
    it occurs in most often, which also categorizes comments on open-ended questions.
    """
    comments_df = get_latest_comments(
        submissions, ["pulse_window_id"], ["dimension"]
    ).select(
        "id",
        "answer_index",
        "pulse_window_id",
        F.nullif(fold("dimension"), F.lit("")).alias("dimension"),
        strip_white_space("comment").alias("comment_text"),
    )
    comments_df = materialize(comments_df, "comments")
    mentions_df = materialize(
        _extract_phrases(comments_df, find_filler_words(comments_df)), "mentions"
    )

    theme_sort_key = F.when(F.isnotnull("dimension"), F.struct("count", "dimension"))
    topics_df = (
        mentions_df.groupBy("topic", "dimension")
        .count()
        .groupBy("topic")
        .agg(
            F.sum("count").alias("topic_mentions"),
            F.max(theme_sort_key)["dimension"].alias("theme"),
        )
        .filter(F.col("topic_mentions") >= min_comments)
    )
    tags_df = (
        skew_safe_join(mentions_df, topics_df, {"topic": "topic"})
        .groupBy("id", "answer_index")
        .agg(F.max(F.struct("topic_mentions", "topic", "theme")).alias("tag"))
    )
    return comments_df.join(tags_df, ["id", "answer_index"], "left").select(
        "id",
        "answer_index",
        "pulse_window_id",
        "tag.theme",
        "tag.topic",
        "tag.topic_mentions",
        "comment_text",
    )


def find_filler_words(comments: DataFrame) -> DataFrame:
    """Return each ``word`` that conveys sentiment or style rather than subject matter, regardless of language.

    Filler words occur at similar rates in every dimension: the KL divergence between a word's distribution over
    dimensions and the baseline distribution of all words is small after correcting for sampling bias.
    """
    word_counts_df = (
        comments.filter(F.isnotnull("dimension"))
        .select(
            "dimension",
            F.explode(F.array_distinct(extract_words("comment_text"))).alias("word"),
        )
        .groupBy("word", "dimension")
        .count()
    )
    word_counts_df = materialize(word_counts_df, "words")
    total_count = word_counts_df.agg(F.sum("count")).scalar()
    baseline_df = (
        word_counts_df.groupBy("dimension")
        .agg(F.sum("count").alias("usual"))
        .withColumn("usual", F.col("usual") / total_count)
    )
    entropy = baseline_df.agg(-F.sum(F.col("usual") * F.log("usual"))).scalar()

    divergence = F.sum(F.col("share") * F.log(F.col("share") / F.col("usual")))
    sampling_bias = (F.count("*") - 1) / (2 * F.sum("count"))
    return (
        word_counts_df.withColumn(
            "share", F.col("count") / F.sum("count").over(Window.partitionBy("word"))
        )
        .join(baseline_df, "dimension")
        .groupBy("word")
        .agg((divergence - sampling_bias).alias("divergence"))
        .filter(F.col("divergence") < _MAX_FILLER_INFORMATION * entropy)
        .select("word")
    )


def _extract_phrases(comments: DataFrame, filler_words: DataFrame) -> DataFrame:
    """Split each comment on stop words, filler words and punctuation, and return its distinct phrases as ``topic``."""
    comment_keys = ["id", "answer_index", "dimension"]
    stop_words = [
        word
        for language in STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    tokens = F.regexp_extract_all(
        F.lower("comment_text"), F.lit(r"\p{L}+|[^\p{L} ]+"), 0
    )
    candidates_df = comments.select(
        *comment_keys, F.posexplode(tokens).alias("place", "token")
    ).filter(F.col("token").rlike(r"\p{L}{2}") & ~F.col("token").isin(stop_words))
    # Gaps and islands: consecutive words have the same difference between original position and filtered row number.
    phrase_id = F.col("place") - F.row_number().over(
        Window.partitionBy(*comment_keys).orderBy("place")
    )
    return (
        skew_safe_join(candidates_df, filler_words, {"word": "token"}, "left_anti")
        .withColumn("run", phrase_id)
        .groupBy(*comment_keys, "run")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "token")))["token"], " "
            ).alias("topic")
        )
        .select(*comment_keys, "topic")
        .distinct()
    )
