"""Incremental aggregates that count exactly one version of each submission.

When a micro-batch contains a version that supersedes the one counted so far, the old version is retracted and the
new one added. Totals are updated from these deltas and never recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from surveymart.functions.dates import leading_date
from surveymart.functions.parsing import flag
from surveymart.plans.submissions import (
    project_answer_fields,
    normalized_participant_id,
)
from surveymart.schemas import DATE, LONG, TEXT, Table, struct
from surveymart.storage.scratch import materialize_and_measure
from surveymart.storage.warehouse import Warehouse
from surveymart.streaming.runner import (
    Progress,
    process_micro_batches,
    has_started,
    run_stream,
    get_stream_path,
    track_version_histories,
)

_QUESTION_KEY_FIELDS = {"pulse_window_id": TEXT, "question_id": TEXT}
_DAILY_KEY_FIELDS = {
    "pulse_window_id": TEXT,
    "district_id": TEXT,
    "response_date": DATE,
}
_FIRST, _LAST = 1, -1

# Spark would misread state saved with a different schema, so each state schema has its own stream name. A
# warehouse whose stream started with string ratings keeps using that schema.
_RATINGS_STREAM = "question_ratings"
_TEXT_RATINGS_STREAM = "question_favorability"

QUESTION_FAVORABILITY = Table(
    "question_favorability",
    struct(
        **_QUESTION_KEY_FIELDS, rated=LONG, favorable=LONG, favorable_rate=DoubleType()
    ),
)
WINDOW_PROGRESS = Table(
    "window_progress",
    struct(
        **_DAILY_KEY_FIELDS, submissions=LONG, participants=LONG, late_submissions=LONG
    ),
)


def track_question_favorability(
    warehouse: Warehouse, submissions: DataFrame, every: str | None = None
) -> None:
    """Incrementally update each question's favorable rate, using the latest version of each submission."""
    answers = project_answer_fields("question_id", "is_favorable")
    if has_started(warehouse, _TEXT_RATINGS_STREAM):
        stream_name, is_favorable = _TEXT_RATINGS_STREAM, flag("is_favorable")
        stream_df = track_version_histories(
            submissions, F.struct("pulse_window_id", answers.alias("responses"))
        )
    else:
        stream_name, is_favorable = _RATINGS_STREAM, F.col("is_favorable")
        stream_df = _track_rating_histories(submissions)

    def apply_batch(histories: DataFrame, progress: Progress) -> None:
        deltas = (
            _to_signed_deltas(histories, _LAST)
            .select("pulse_window_id", "sign", F.inline(answers))
            .withColumns(
                {
                    "rated": F.col("sign"),
                    "favorable": F.col("sign") * is_favorable.cast("int"),
                }
            )
            .filter(F.isnotnull("favorable"))
        )
        totals = _apply_deltas(
            warehouse.read(QUESTION_FAVORABILITY),
            deltas,
            list(_QUESTION_KEY_FIELDS),
            ["rated", "favorable"],
        )
        totals = totals.filter(F.col("rated") > 0).withColumn(
            "favorable_rate", F.col("favorable") / F.col("rated")
        )
        _commit_totals(warehouse, QUESTION_FAVORABILITY, totals, progress)

    run_stream(warehouse, stream_name, stream_df, apply_batch, every)


def track_window_progress(
    warehouse: Warehouse, submissions: DataFrame, every: str | None = None
) -> None:
    """Incrementally update daily counts per window and district, using the first version of each submission.

    Counting distinct participants requires state per visit (one participant's activity on one day). Update mode
    supports only one aggregation per stream, so each micro-batch stages its per-visit deltas for a second stream.
    """
    deltas_path = get_stream_path(warehouse, "window_progress_changes")

    def apply_batch(histories: DataFrame, progress: Progress) -> None:
        (batch_id,) = progress.values()
        late_delta = F.sum(F.when(F.col("late"), F.col("sign")).otherwise(0)).alias(
            "late_submissions"
        )
        delta = F.struct(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.sum("sign").alias("submissions"),
            late_delta,
        )
        deltas = (
            _to_signed_deltas(histories, _FIRST)
            .groupBy("visit")
            .agg(delta.alias("change"))
        )
        deltas.write.parquet(deltas_path, mode="append")
        # A replayed micro-batch appends the same deltas again; collect_set deduplicates them.
        delta_stream = warehouse.spark.readStream.schema(deltas.schema).parquet(
            deltas_path
        )
        visits = delta_stream.groupBy("visit").agg(
            F.collect_set("change").alias("changes")
        )
        process_micro_batches(
            visits,
            partial(_apply_visits, warehouse, progress),
            get_stream_path(warehouse, "window_progress_visits"),
        )

    dated_submissions = submissions.withColumn(
        "response_date", leading_date("responded_at")
    )
    is_late = F.col("received_at").cast("date") > F.col("response_date")
    content = F.struct(
        F.struct(*_DAILY_KEY_FIELDS, normalized_participant_id()).alias("visit"),
        is_late.alias("late"),
    )
    run_stream(
        warehouse,
        "window_progress",
        track_version_histories(dated_submissions, content),
        apply_batch,
        every,
    )


def _track_rating_histories(submissions: DataFrame) -> DataFrame:
    """Track version histories of the window ID and ``responses``, as parallel arrays of question IDs and booleans.

    This is much smaller than string pairs, in both the shuffle and the state store. Ties on ``received_at`` are
    broken by the raw answers, so the original strings are kept when they cannot be recovered from the booleans.
    """
    raw_ratings = F.col("responses.is_favorable")
    responses = F.struct(
        F.col("responses.question_id").alias("question_id"),
        F.transform(raw_ratings, flag).alias("is_favorable"),
        F.when(
            F.exists(raw_ratings, lambda rating: ~rating.isin("true", "false")),
            raw_ratings,
        ).alias("odd_texts"),
    )

    def build_sort_key(version: Column) -> Column:
        window_id = version["content"]["pulse_window_id"]
        response_arrays = version["content"]["responses"]
        ratings = F.coalesce(
            response_arrays["odd_texts"],
            response_arrays["is_favorable"].cast("array<string>"),
        )
        return F.struct(
            version["received_at"],
            window_id,
            F.arrays_zip(response_arrays["question_id"], ratings),
        )

    def compare_versions(left: Column, right: Column) -> Column:
        left = build_sort_key(left)
        right = build_sort_key(right)
        return F.when(left < right, -1).when(left > right, 1).otherwise(0)

    histories = track_version_histories(
        submissions, F.struct("pulse_window_id", responses.alias("responses"))
    )
    return histories.withColumns(
        {
            name: F.array_sort(name, compare_versions)
            for name in ("versions", "versions_before")
        }
    )


def _apply_visits(
    warehouse: Warehouse, progress: Progress, visits: DataFrame, _: int
) -> bool:
    """Apply this batch's visit deltas, ignoring earlier ones that the second stream may replay after a restart."""
    ((progress_key, batch_id),) = progress.items()
    if warehouse.note(progress_key) == batch_id:
        return False
    latest_delta = F.array_max("changes")
    submission_count = F.aggregate(
        "changes.submissions", F.lit(0).cast("bigint"), lambda acc, delta: acc + delta
    )
    participant_delta = (submission_count > 0).cast("int") - (
        submission_count - latest_delta["submissions"] > 0
    ).cast("int")
    deltas = visits.filter(latest_delta["batch_id"] == batch_id).select(
        "visit.*",
        latest_delta["submissions"].alias("submissions"),
        F.when(F.isnotnull("visit.participant_id"), participant_delta)
        .otherwise(0)
        .alias("participants"),
        latest_delta["late_submissions"].alias("late_submissions"),
    )
    deltas, metrics = materialize_and_measure(deltas, "visits", visits=F.count("*"))
    if metrics["visits"]:
        measures = ["submissions", "participants", "late_submissions"]
        totals = _apply_deltas(
            warehouse.read(WINDOW_PROGRESS), deltas, list(_DAILY_KEY_FIELDS), measures
        )
        _commit_totals(
            warehouse,
            WINDOW_PROGRESS,
            totals.filter(F.col("submissions") > 0),
            progress,
        )
    return True


def _to_signed_deltas(histories: DataFrame, version_index: int) -> DataFrame:
    """Where the content at ``version_index`` changed, emit the new content with ``sign`` 1 and the old with -1."""
    new, old = (
        F.try_element_at(name, F.lit(version_index))["content"]
        for name in ("versions", "versions_before")
    )
    signed_content = F.stack(F.lit(2), F.lit(1), new, F.lit(-1), old).alias(
        "sign", "content"
    )
    return (
        histories.filter(~new.eqNullSafe(old))
        .select(signed_content)
        .filter(F.isnotnull("content"))
        .select("sign", "content.*")
    )


def _apply_deltas(
    totals: DataFrame, deltas: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    combined_df = deltas.select(*keys, *measures).union(totals.select(*keys, *measures))
    return combined_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in measures]
    )


def _commit_totals(
    warehouse: Warehouse, table: Table, totals: DataFrame, progress: Progress
) -> None:
    warehouse.commit(
        add=[warehouse.write(table, totals)],
        remove=warehouse.parts(table),
        notes=progress,
    )
