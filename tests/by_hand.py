"""Helpers for testing a named query on a few synthetic rows against hand-computed results."""

from __future__ import annotations
from collections.abc import Mapping
from datetime import datetime
from pathlib import Path
from typing import Any
from surveymart.schemas import Table

START = datetime(2024, 1, 22)
END = datetime(2024, 2, 2)
OLD_END = datetime(2023, 10, 13)


def rows(names: str, *values: tuple, **constants: Any) -> list[dict[str, Any]]:
    return [constants | dict(zip(names.split(), row)) for row in values]


def make_surveys(*values: tuple, **constants: Any) -> list[dict[str, Any]]:
    defaults = {
        "source_system": "PulseFeed",
        "category": "Pulse",
        "audience": "students",
        "window_start": START,
    }
    return rows(
        "survey_key survey_name window_end source_system category",
        *values,
        **defaults | constants,
    )


def make_submission_version(
    submission_id: str, *answers: Mapping[str, Any], day: int = 1, **fields: Any
) -> dict[str, Any]:
    """Build one version of a submission for window ``w``."""
    return {
        "id": submission_id,
        "received_at": datetime(2024, 2, day),
        "pulse_window_id": "w",
        "responses": answers,
        **fields,
    }


def _normalize_value(value: Any) -> Any:
    if isinstance(value, tuple | list):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value
