"""Alerts for submissions that request assistance, updated as edits arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.functions.parsing import is_true
from surveymart.schemas import (
    DATE,
    BOOLEAN,
    LONG,
    TEXT,
    TIMESTAMP,
    Table,
    struct,
    text_fields,
)
from surveymart.storage.scratch import materialize_and_measure
from surveymart.storage.warehouse import Warehouse
from surveymart.streaming.runner import Progress, run_stream, track_version_histories

_CONTACT_FIELDS = text_fields(["participant_id", "display_id", "pulse_window_id"])

ASSISTANCE_ALERTS = Table(
    "assistance_alerts",
    struct(
        id=TEXT,
        raised_at=TIMESTAMP,
        **_CONTACT_FIELDS,
        version_count=LONG,
        withdrawn=BOOLEAN,
        raised_on=DATE,
    ),
    divided_by="raised_on",
)


def track_alerts(
    warehouse: Warehouse, submissions: DataFrame, every: str | None = None
) -> None:
    """Upsert one alert per submission that ever requested assistance, marked withdrawn if its latest version does not.

    New alerts are appended. A date partition is read and rewritten only when one of its existing alerts changes.
    """

    def apply_batch(histories: DataFrame, progress: Progress) -> None:
        alerts = histories.select(
            "id",
            _build_alert("versions").alias("alert"),
            _build_alert("versions_before").alias("stored"),
        )
        changed_alerts, metrics = materialize_and_measure(
            alerts.filter(~F.col("alert").eqNullSafe(F.col("stored"))),
            "alerts",
            days=F.collect_set(F.col("stored.raised_on").cast("string")),
        )
        deletion = warehouse.rewrite_divisions(
            ASSISTANCE_ALERTS,
            metrics["days"],
            lambda df: df.join(changed_alerts, "id", "left_anti"),
        )
        new_part = warehouse.write(
            ASSISTANCE_ALERTS, changed_alerts.select("id", "alert.*")
        )
        warehouse.commit(
            add=[*deletion.add, new_part], remove=deletion.remove, notes=progress
        )
        warehouse.compact(ASSISTANCE_ALERTS)

    request = F.when(is_true("needs_assistance"), F.struct(*_CONTACT_FIELDS))
    run_stream(
        warehouse,
        "assistance_alerts",
        track_version_histories(submissions, request),
        apply_batch,
        every,
    )


def _build_alert(versions_col: str) -> Column:
    first_request = F.get(
        F.filter(versions_col, lambda version: version["content"].isNotNull()), 0
    )
    alert = F.struct(
        first_request["received_at"].alias("raised_at"),
        *[first_request["content"][name].alias(name) for name in _CONTACT_FIELDS],
        F.array_size(versions_col).cast("bigint").alias("version_count"),
        F.try_element_at(versions_col, F.lit(-1))["content"]
        .isNull()
        .alias("withdrawn"),
        first_request["received_at"].cast("date").alias("raised_on"),
    )
    return F.when(first_request.isNotNull(), alert)
