"""Answer distribution reports and flat exports for dashboards and statistics tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveymart.functions.text import fold, person_key
from surveymart.operators.cooccurrence import compute_pair_sums
from surveymart.operators.joins import skew_safe_join
from surveymart.plans.scoring import RESPONDENT_KEYS, person, with_score
from surveymart.schemas import DEMOGRAPHICS
from surveymart.storage.scratch import materialize

MULTI_SELECT = "multi-select"


def get_respondent_profiles(respondents: DataFrame) -> DataFrame:
    """Return one row of school and demographic attributes per survey and respondent.

    Duplicates are resolved by keeping the first row when ordered by those attributes, with nulls last.
    """
    attributes = ["school_id", *DEMOGRAPHICS]
    sort_key = F.struct(
        *[part for name in attributes for part in (F.isnull(name), F.col(name))]
    )
    return (
        respondents.groupBy("survey_key", person())
        .agg(F.min(sort_key).alias("first"))
        .select(*RESPONDENT_KEYS, *[f"first.{name}" for name in attributes])
    )


def build_scored_responses(
    facts: DataFrame,
    questions: DataFrame,
    respondents: DataFrame,
    items: DataFrame,
    surveys: DataFrame,
) -> DataFrame:
    """Return exactly one denormalized row per fact, with its survey, score and respondent profile."""
    attributes = ["school_id", *DEMOGRAPHICS]
    profiles = get_respondent_profiles(respondents)
    enriched_facts = facts.join(questions, "question_key", "left").join(
        surveys, "survey_key", "left"
    )
    scored_facts = with_score(enriched_facts, items, "response_orig", "left")
    join_keys = {"survey_key": "survey_key", "person": person_key("respondent_key")}
    dimension_columns = [
        "survey_key",
        "question_domain",
        "survey_name",
        "school_year",
        "sentiment",
        "item_value",
    ]
    return skew_safe_join(scored_facts, profiles, join_keys, "left").select(
        *facts.columns, *dimension_columns, *attributes
    )


def compute_answer_distribution(facts: DataFrame, questions: DataFrame) -> DataFrame:
    """Compute the share of each question's respondents who selected each option."""
    selections = materialize(_get_distinct_choices(facts), "picks")
    respondent_counts = selections.groupBy("question_key").agg(
        F.count_distinct("person").alias("question_respondents")
    )
    return (
        selections.groupBy("question_key", "choice")
        .agg(F.count("*").alias("respondents"))
        .join(questions.select("question_key", "survey_key"), "question_key")
        .join(respondent_counts, "question_key")
        .select(
            "question_key",
            "choice",
            "survey_key",
            "respondents",
            "question_respondents",
        )
        .withColumn(
            "respondent_share", F.col("respondents") / F.col("question_respondents")
        )
    )


def compute_option_cooccurrence(
    facts: DataFrame, questions: DataFrame, block_size: int = 256
) -> DataFrame:
    """Compute co-occurrence counts and lift for multi-select option pairs selected by at least two respondents.

    A shared account can accumulate unbounded write-ins, which skews pair generation. Options with a single
    respondent cannot be in a qualifying pair and are dropped first. Each question's respondent with the most
    selections is excluded from pair generation: every reported pair is also generated by a second respondent, so
    the excluded one is added back by lookup. The selections of any other large account are split into blocks of
    about ``block_size``, whose pairs are distributed across tasks.
    """
    multi_select = questions.filter(fold("response_type") == MULTI_SELECT)
    selections = materialize(
        _get_distinct_choices(
            facts.join(multi_select, "question_key", "left_semi")
        ).dropna(),
        "picks",
    )
    options = materialize(_find_shared_options(selections), "options")
    shared_selections = skew_safe_join(
        selections, options, {"question_key": "question_key", "choice": "choice"}
    )
    selections_to_pair = shared_selections.filter(
        F.col("person") != F.col("busiest")
    ).select(*selections.columns)

    def alias_options(suffix: str) -> DataFrame:
        column_mapping = {
            "choice": f"item_{suffix}",
            "count": f"count_{suffix}",
            "busiest_has": f"busiest_has_{suffix}",
        }
        return options.drop("busiest").withColumnsRenamed(column_mapping)

    pair_count = F.col("others") + (
        F.col("busiest_has_a") & F.col("busiest_has_b")
    ).cast("int")
    lift = (
        pair_count.cast("double")
        * F.col("respondents")
        / (F.col("count_a").cast("double") * F.col("count_b"))
    )
    return (
        _count_option_pairs(selections_to_pair, block_size)
        .join(alias_options("a"), ["question_key", "item_a"])
        .join(alias_options("b").drop("respondents"), ["question_key", "item_b"])
        .filter(pair_count >= 2)
        .select(
            "question_key",
            F.col("item_a").alias("choice_a"),
            F.col("item_b").alias("choice_b"),
            pair_count.alias("together"),
            "count_a",
            "count_b",
            lift.alias("lift"),
        )
    )


def _count_option_pairs(selections: DataFrame, block_size: int) -> DataFrame:
    """Count the respondents who selected each option pair (``item_a`` < ``item_b``) per question, as ``others``."""
    basket_keys = ["question_key", "person"]
    large_baskets = (
        selections.groupBy(*basket_keys)
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    entry = F.struct(F.col("choice").alias("item"), F.lit(1).alias("value"))
    blocks = materialize(
        skew_safe_join(
            selections, large_baskets, {name: name for name in basket_keys}, "left"
        )
        .groupBy(
            *basket_keys,
            "blocks",
            F.pmod(F.xxhash64("choice"), F.col("blocks")).alias("block"),
        )
        .agg(F.collect_list(entry).alias("entries")),
        "blocks",
    )
    cross_block_pairs = (
        blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .filter(F.col("other") != F.col("block"))
        .groupBy(*basket_keys, F.least("block", "other"), F.greatest("block", "other"))
        .agg(F.collect_list("entries.item").alias("sides"))
        .withColumn("first", F.explode(F.get("sides", 0)))
        .withColumn("second", F.explode(F.get("sides", 1)))
        .select(
            "question_key",
            F.least("first", "second"),
            F.greatest("first", "second"),
            F.lit(1),
        )
    )
    pairs = compute_pair_sums(
        blocks, "question_key", "entries", {"others": (0, 0)}
    ).union(cross_block_pairs)
    return pairs.groupBy("question_key", "item_a", "item_b").agg(
        F.sum("others").alias("others")
    )


def _find_shared_options(selections: DataFrame) -> DataFrame:
    """Return the options selected by more than one respondent.

    Each row includes the question's respondent count and its respondent with the most selections (``busiest``).
    """
    question_stats = (
        selections.groupBy("question_key", "person")
        .count()
        .groupBy("question_key")
        .agg(
            F.count("*").alias("respondents"),
            F.max_by("person", F.struct("count", "person")).alias("busiest"),
        )
    )
    return (
        skew_safe_join(selections, question_stats, {"question_key": "question_key"})
        .groupBy("question_key", "choice", "respondents", "busiest")
        .agg(
            F.count("*").alias("count"),
            F.bool_or(F.col("person") == F.col("busiest")).alias("busiest_has"),
        )
        .filter(F.col("count") > 1)
    )


def build_codebook(questions: DataFrame) -> DataFrame:
    """Assign each question a zero-based position (``place``) in its survey's answer sheets."""
    window_spec = Window.partitionBy("survey_key")
    return questions.filter(F.isnotnull("survey_key")).select(
        "survey_key",
        (F.row_number().over(window_spec.orderBy("question_key")) - 1).alias("place"),
        F.count("*").over(window_spec).cast("int").alias("places"),
        "question_key",
        "question",
        "question_domain",
        "response_type",
    )


def build_answer_sheets(facts: DataFrame, codebook: DataFrame) -> DataFrame:
    """Return one row per survey and respondent, with an answer array indexed by the ``build_codebook`` positions."""
    cells = (
        _get_distinct_choices(facts)
        .dropna()
        .join(
            codebook.select("question_key", "survey_key", "place", "places"),
            "question_key",
        )
        .groupBy(*RESPONDENT_KEYS, "places", "place")
        .agg(F.array_join(F.sort_array(F.collect_list("choice")), "|").alias("cell"))
        .groupBy(*RESPONDENT_KEYS, "places")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("place", "cell"))).alias("cells")
        )
    )
    return cells.select(
        "survey_key",
        F.col("person").alias("respondent_key"),
        F.transform(
            F.sequence(F.lit(0), F.col("places") - 1),
            lambda position: F.col("cells")[position],
        ).alias("answers"),
        F.size("cells").alias("answered"),
    )


def _get_distinct_choices(facts: DataFrame) -> DataFrame:
    facts_with_respondent = facts.filter(F.isnotnull("respondent_key"))
    return facts_with_respondent.select(
        "question_key", person(), fold("response_orig").alias("choice")
    ).distinct()
