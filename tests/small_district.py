"""A synthetic district with seven submissions, small enough to verify every loaded row by hand."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime
from pathlib import Path
from typing import Any

from surveymart import schemas
from surveymart.jobs.load import Extractor

Row = dict[str, Any]

WINDOWS = {"Winter": ("2024-01-22", "2024-02-02"), "Fall": ("2023-10-02", "2023-10-13")}
CHOICE_NUMBERS = {"Disagree": "2", "Maybe": "3", "Agree": "4"}

LOOKUPS = {
    schemas.SCHOOLS: [
        (1, "North Lower", 100, 0, 4),
        (2, "North Upper", 100, 5, 8),
        (20, "Closed", 200, 0, 8),
    ],
    schemas.STUDENTS: [
        ("101", 100, 4),
        ("102", 100, 5),
        ("103", 200, 3),
        ("104", 100, 9),
    ],
    schemas.DIM_RESPONSE_ITEM: [
        ("Likert-Agreement", "Agree", 1, 4),
        ("Likert-Agreement", "Disagree", 0, 2),
        ("Likert-Agreement-Reverse", "Agree", 0, 4),
    ],
}

WINTER_FACTS = Counter(
    [
        ("Winter", "aB", "Question 1", "Agree"),
        ("Winter", "aB", "Question 1453", "Disagree"),
        ("Winter", "Ab", "Question 1", "Agree"),
        ("Winter", "Ab", "Question 1", "Maybe"),
    ]
)
FALL_FACTS = Counter([("Fall", "aB", "Question 1", "Agree")])


def answer(
    question: int, favorable: bool | None, *choices: str | None, **fields: Any
) -> Row:
    return {
        "question_id": str(question),
        "stem": f"Question {question}",
        "is_favorable": None if favorable is None else str(favorable),
        "choices": [
            {"choice": choice, "number": CHOICE_NUMBERS.get(choice)}
            for choice in choices
        ],
        **fields,
    }


def submission(
    submission_id: str,
    participant: str,
    student: str,
    responded_at: str,
    *answers: Row,
    **fields: Any,
) -> Row:
    start, end = WINDOWS["Fall" if fields.get("pulse_name") == "Fall" else "Winter"]
    return {
        "id": submission_id,
        "pulse_name": "Winter",
        "pulse_window_start_date": start,
        "pulse_window_end_date": end,
        "participant_id": participant,
        "display_id": student,
        "responded_at": responded_at,
        "responses": list(answers),
        **fields,
    }


def submissions() -> list[Row]:
    agree_answer = answer(1, True, "Agree")
    return [
        submission(
            "r1",
            "aB",
            "0101",
            "2024-01-23 09:00:00",
            agree_answer,
            answer(1453, False, "Disagree"),
        ),
        submission(
            "r2",
            "Ab",
            "102",
            "2024-01-24 10:00:00",
            answer(1, True, "Agree", "Maybe"),
            answer(2, None),
        ),
        submission("r3", "c", "103", "2024-01-25 10:00:00", agree_answer),
        submission("r4", "d", "104", "2024-01-26 10:00:00", answer(3, False, "Agree")),
        submission(
            "r5", "e", "", "2024-01-31 23:30:00 -0800", answer(4, False, "Maybe")
        ),
        submission(
            "r6", "aB", "101", "2023-10-03 09:00:00", agree_answer, pulse_name="Fall"
        ),
        submission("r7", "f", "102", "2024-02-01 08:00:00"),
    ]


def make_page(
    page_number: int, records: list[Row] | str | None, extract_id: int = 1, day: int = 4
) -> Row:
    body = json.dumps(records) if isinstance(records, list) else records
    return {
        "extract_id": extract_id,
        "page_number": page_number,
        "fetched_at": datetime(2024, 2, day),
        "body": body,
    }


def lookup_rows(table: schemas.Table) -> list[Row]:
    return [dict(zip(table.schema.names, row)) for row in LOOKUPS.get(table, [])]
