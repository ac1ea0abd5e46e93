"""Configurable business rules for a load."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveymart.functions.dates import add_weeks, timestamp_literal
from surveymart.functions.text import ColumnOrName, as_column

# Schools whose students are excluded from the warehouse.
EXCLUDED_SCHOOL_IDS = (8, 9, 20, 21, 22)

# Question ID -> response type for reverse-worded questions, which cannot be detected from their options.
RESPONSE_TYPE_OVERRIDES = {1453: "Likert-Agreement-Reverse"}


@dataclass(frozen=True)
class LoadSettings:
    """Settings for one run. The timestamp is captured once, so it is consistent across steps and restarts.

    Attributes:
        as_of: The run's local time.
        look_back_weeks: Facts are loaded for surveys that end after ``as_of`` minus this many weeks. ``None``
            disables the cutoff.
        source_system: With ``category``, identifies the feed's rows in a survey dimension shared with other systems.
        department: Owner recorded on new questions.
        match_survey_names: By default, a window counts as loaded if any survey from the source system has the same
            end time, so a second pulse ending at that time is skipped. When set, name and category must also match.
    """

    as_of: datetime = field(default_factory=datetime.now)
    look_back_weeks: int | None = 1
    source_system: str = "PulseFeed"
    category: str = "Pulse"
    department: str = "School Culture"
    excluded_school_ids: tuple[int, ...] = EXCLUDED_SCHOOL_IDS
    response_type_overrides: Mapping[int, str] = field(
        default_factory=RESPONSE_TYPE_OVERRIDES.copy
    )
    match_survey_names: bool = False
    school_year_start_month: int = 7
    school_year_label: str = "ending"

    def is_recent(self, window_end: ColumnOrName) -> Column:
        """Check whether a window ends strictly after the look-back cutoff. Open windows count as recent."""
        if self.look_back_weeks is None:
            return F.lit(True)
        return as_column(window_end) > add_weeks(
            timestamp_literal(self.as_of), -self.look_back_weeks
        )

    def to_json(self) -> dict[str, Any]:
        """Return the settings as a JSON-serializable dict."""
        return {**asdict(self), "as_of": self.as_of.isoformat()}

    @classmethod
    def from_json(cls, values: Mapping[str, Any]) -> LoadSettings:
        """Build settings from parsed JSON, using defaults for missing keys."""
        converters = {
            "as_of": datetime.fromisoformat,
            "excluded_school_ids": tuple,
            "response_type_overrides": lambda overrides: {
                int(question_id): response_type
                for question_id, response_type in overrides.items()
            },
        }
        return cls(
            **{
                name: converters[name](value) if name in converters else value
                for name, value in values.items()
            }
        )


# The named queries run against a snapshot of the tables, so `as_of` defaults to the snapshot timestamp.
SNAPSHOT = LoadSettings(as_of=datetime(2024, 2, 4, 6))
