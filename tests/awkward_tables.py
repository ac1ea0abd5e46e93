"""Generate small test tables dense in nulls, duplicates, case and whitespace variants, and boundary values.

All names, addresses and comments are synthetic, and the malformed pages are corrupted on purpose.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from typing import Any

from surveymart import schemas
from surveymart.schemas import Table

Row = dict[str, Any]

# (name, pulse ID, window ID, end date). One window ends exactly at the lookback start, and two share an end date.
WINDOWS = [
    ("Check-In", "11", "20005", "2024-02-02"),
    ("Check-In", "11", "11002", "2024-01-28 06:00:00"),
    ("Halls", "12", "12001", "2024-01-31T00:00:00"),
    ("Año", "13", "13001", "2024-02-02"),
    ("Halls", "12", "12002", "2024-02-09"),
    ("Summer", "14", "14001", "2023-07-01"),
]
QUESTIONS = [
    ("1", "I belong here.", "Belonging"),
    ("2", "I feel safe", "Safety"),
    ("1453", "I avoid some halls", "Safety"),
    ("10", "I  belong, here!", "Belonging"),
    ("5", "Who helps?", "Adult Support"),
    ("6", "¿Qué tal?", "Well-Being"),
    ("7", "...", "Engagement"),
]
OPTIONS = ["Agree", "Disagree", "Sí", "Si", " Agree", "", "Other: 🙂"]
LABELS = {
    "grade": ["3", "K"],
    "gender": ["Female", "Male"],
    "race": ["A", "B"],
    "frl": ["Free", "Paid"],
    "ell": ["Learner", "Fluent"],
    "sped": [None, "Speech"],
}
PARTICIPANT_IDS = (
    ["kiosk"] * 12
    + ["aB", "Ab", "ab", "é", "É", ""]
    + [f"p{number}" for number in range(18)]
)


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options: Any) -> Any:
        return self.random.choice(options)

    def mostly(self, default: Any, *edge_cases: Any, chance: float = 0.06) -> Any:
        return (
            self.pick(None, *edge_cases) if self.random.random() < chance else default
        )

    def spelled(self, text: str | None) -> str | None:
        return (
            None
            if text is None
            else self.mostly(
                text, text.upper(), text + "  ", text.lower() + " ", chance=0.2
            )
        )

    def flag(self, value: bool) -> str | None:
        literal = str(value).lower()
        return self.mostly(
            self.pick(literal, literal.upper()), "", f" {literal} ", "yes", chance=0.05
        )

    def number(self, value: Any) -> str | None:
        variants = [f"00{value}", f" {value} ", f"+{value}", f"{value}.0", f"{value}\n"]
        return self.mostly(
            str(value), "", " ", *variants, "9" * 19, "2147483648", "٣", chance=0.04
        )

    def person(self) -> str | None:
        participant_id = self.pick(*PARTICIPANT_IDS)
        return self.mostly(
            participant_id, participant_id + " ", " " + participant_id, chance=0.12
        )

    def repeated(self, rows: list[Row]) -> list[Row]:
        return rows + self.random.choices(rows, k=len(rows) // 8)

    def answer(
        self,
        question: tuple[str, str, str],
        favorable_rate: float,
        fixed_number: int | None,
    ) -> Row | None:
        choices = [
            {
                "choice": self.spelled(self.pick(*OPTIONS)),
                "sort_order": self.number(sort_order),
                "number": self.number(fixed_number or self.random.randint(1, 5)),
            }
            for sort_order in range(3 if question[0] == "5" else 1)
        ]
        comments = [
            "Lunch line is LOUD",
            "the lunch line; again\n",
            " \t\r\n",
            "",
            "très bien 🙂",
            "ok",
        ]
        answer = {
            "question_id": self.number(question[0]),
            "stem": self.spelled(question[1]),
            "dimension": self.mostly(question[2], question[2].upper() + " "),
            "dimension_id": self.mostly("1"),
            "skipped": self.flag(self.random.random() < 0.1),
            "is_favorable": self.flag(self.random.random() < favorable_rate),
            "comment": self.pick(*comments) if self.random.random() < 0.3 else None,
            "comment_share_name": self.flag(self.random.random() < 0.5),
            "choices": self.mostly(choices, [], [None], chance=0.1),
        }
        return self.mostly(answer, chance=0.01)

    def submission(self) -> Row:
        name, pulse_id, window_id, end = self.pick(WINDOWS[0], *WINDOWS)
        favorable_rate = self.pick(0.05, 0.5, 0.95)
        fixed_number = self.pick(None, None, 3)
        questions = [*QUESTIONS, self.pick(*QUESTIONS)]
        day = f"2024-{self.pick('01-10', '01-20', '01-25', '01-27', '01-28', '01-29', '02-01')}"
        edge_case_times = [
            "",
            "unknown",
            "2024-02-30 08:00:00",
            f"{day}T23:30:00.5Z",
            f"{day} 23:30:00 -0800",
            day,
        ]
        return {
            "id": f"s{self.random.randrange(220)}",
            "pulse_id": self.number(pulse_id),
            "pulse_name": self.spelled(name),
            "pulse_window_id": self.number(window_id),
            "pulse_window_number": self.number(self.random.randint(1, 6)),
            "pulse_window_start_date": self.mostly(
                "2024-01-15", "", "2023-03-12 02:30:00", "2024-1-5"
            ),
            "pulse_window_end_date": self.mostly(
                end, f" {end} ", "2023-02-29", "2024-02-02 24:00:00", end + "Z"
            ),
            "pulse_respondent_type": self.spelled("students"),
            "email": self.pick(
                None, "", "none", f" U{self.random.randrange(400)}@example.org"
            ),
            "state_id": self.pick(None, "", self.number(self.random.randrange(900))),
            "district_id": self.mostly("D1", "D1 "),
            "display_id": self.number(self.random.randrange(24)),
            "participant_id": self.person(),
            "responded_at": self.mostly(
                f"{day} 09:15:00", *edge_case_times, "2023-03-12 02:30:00", chance=0.25
            ),
            "needs_assistance": self.flag(self.random.random() < 0.4),
            "needs_assistance_asked": self.flag(True),
            "responses": self.mostly(
                [
                    self.answer(question, favorable_rate, fixed_number)
                    for question in questions
                ],
                [],
            ),
        }

    def submissions(self) -> list[Row]:
        timestamps = [
            datetime(2024, 1, 28, 6) + timedelta(days=days)
            for days in (-150, -12, -7, -3, 0, 2, 5, 7)
        ]
        versions = [
            {**self.submission(), "received_at": self.pick(*timestamps)}
            for _ in range(320)
        ]
        for version in versions:
            if (
                version["received_at"] < datetime(2024, 1, 21)
                and (version["responded_at"] or "") > "2024-01-21"
            ):
                version["responded_at"] = "2024-01-19 12:00:00"
        return self.repeated(
            list({(row["id"], row["received_at"]): row for row in versions}.values())
        )

    def on_the_wire(self, value: Any) -> Any:
        if isinstance(value, list):
            return [self.on_the_wire(element) for element in value]
        if isinstance(value, dict):
            fields = {
                name: self.on_the_wire(field)
                for name, field in value.items()
                if self.random.random() > 0.01
            }
            return fields | self.pick(
                {}, {}, {}, {"Device 2": {"id": 'a "b": [1.50]'}}, {"ID": 1.5}
            )
        is_literal = value in ("true", "false") or (
            value and value.isascii() and value.isdigit() and value[0] != "0"
        )
        return json.loads(value) if is_literal and self.random.random() < 0.7 else value

    def pages(self) -> list[Row]:
        def make_body() -> str:
            records = [
                {**self.submission(), **self.pick({}, {}, {}, {}, {"id": None})}
                for _ in range(12)
            ]
            return json.dumps(
                self.on_the_wire(records),
                indent=self.pick(None, 1),
                ensure_ascii=self.pick(True, False),
            )

        extracts = {
            1: {
                0: make_body(),
                1: '{"error": "busy"}',
                3: make_body(),
                4: " [ ]\n",
                5: make_body(),
                6: "[]",
            },
            2: {
                2: make_body(),
                3: None,
                4: make_body()[:-40],
                5: make_body() + "]",
                70_000: make_body(),
                70_001: "[{}]",
            },
            3: {0: "[]", 1: make_body()},
            4: {
                0: make_body(),
                1: '[{"id": "x"}, 1]',
                2: "[null]",
                3: "<html>",
                4: "",
                5: make_body(),
                6: "[]",
            },
        }
        timestamps = [datetime(2024, 1, 30, 6), datetime(2024, 2, 4, 5)]
        rows = [
            {
                "extract_id": extract_id,
                "page_number": page_number,
                "fetched_at": self.pick(*timestamps),
                "body": body,
            }
            for extract_id, bodies in extracts.items()
            for page_number, body in bodies.items()
        ]
        return rows + rows[:2]

    def staged_row(self) -> Row:
        name, pulse_id, window_id, end = self.pick(WINDOWS[0], *WINDOWS)
        question = self.pick(*QUESTIONS)
        return {
            "id": f"s{self.random.randrange(150)}",
            "pulse_id": int(pulse_id),
            "pulse_name": self.spelled(name),
            "pulse_window_id": self.mostly(int(window_id)),
            "pulse_window_start_date": self.mostly(datetime(2024, 1, 15)),
            "pulse_window_end_date": self.mostly(datetime.fromisoformat(end)),
            "pulse_respondent_type": self.spelled("students"),
            "display_id": self.mostly(self.random.randrange(24)),
            "participant_id": self.person(),
            "responded_at": self.mostly(
                "2024-01-20 09:00:00",
                "unknown",
                "2024-01-27T23:30:00 -0800",
                "2024-02-30",
            ),
            "responses_question_id": self.mostly(int(question[0])),
            "responses_stem": self.spelled(question[1]),
            "responses_dimension": self.spelled(question[2]),
            "responses_is_favorable": self.pick(True, True, False, None),
            "responses_comment": self.pick(None, "  ", "🙂🙂🙂"),
            "choice": self.spelled(self.pick(*OPTIONS)),
            "number": self.pick(1, 2, None),
        }

    def student(self) -> Row:
        student_id = str(self.random.randrange(22))
        return {
            "system_student_id": self.mostly(
                student_id, student_id + " ", "0" + student_id, chance=0.2
            ),
            "school_key_most_recent": self.mostly(self.pick(100, 100, 200, 300), 999),
            "grade_level_numeric": self.mostly(self.pick(-1, 4, 5, 8, 9)),
            **{
                source: self.spelled(self.pick(*LABELS[name]))
                for name, source in schemas.DEMOGRAPHICS.items()
            },
        }

    def respondent(self) -> Row:
        return {
            "respondent_key": self.person(),
            "survey_key": self.mostly(self.pick(1, 1, 1, 2, 4, 5, 7), 99),
            "school_id": self.mostly(self.pick(1, 2, 10)),
            "local_id": self.mostly(self.random.randrange(40)),
            **{
                name: self.spelled(self.mostly(self.pick(*labels), "Unlisted"))
                for name, labels in LABELS.items()
            },
        }

    def questions(self) -> list[Row]:
        loaded_questions = QUESTIONS[:5] + QUESTIONS[6:]
        scales = ("Likert", "Likert-Reverse")
        survey_questions = [
            (survey_key, question)
            for survey_key in (1, 2, 4, 5, 7, 99, None)
            for question in loaded_questions
        ]
        return [
            {
                "question_key": 2 * index,
                "survey_key": survey_key,
                "question": self.spelled(stem),
                "question_domain": self.spelled(dimension),
                "response_type": self.spelled(
                    "Multi-Select" if question_id == "5" else self.pick(*scales)
                ),
            }
            for index, (survey_key, (question_id, stem, dimension)) in enumerate(
                survey_questions[:2] + survey_questions
            )
        ]

    def fact(self) -> Row:
        return {
            "respondent_key": self.person(),
            "question_key": self.mostly(2 * self.random.randrange(self.pick(8, 44)), 1),
            "response_orig": self.spelled(self.pick(*OPTIONS)),
        }


def _rows(table: Table, *values: tuple) -> list[Row]:
    return [dict(zip(table.schema.names, row)) for row in values]


def generate_edge_case_tables(seed: int) -> dict[Table, list[Row]]:
    generator = _RowGenerator(seed)
    start = datetime(2024, 1, 15)
    return {
        schemas.FEED_PAGES: generator.pages(),
        schemas.SUBMISSIONS: generator.submissions(),
        schemas.STAGING: generator.repeated(
            [generator.staged_row() for _ in range(500)]
        ),
        schemas.STUDENTS: generator.repeated([generator.student() for _ in range(40)]),
        schemas.DIM_RESPONDENT: generator.repeated(
            [generator.respondent() for _ in range(150)]
        ),
        schemas.DIM_QUESTION: generator.questions(),
        schemas.FACT_RESPONSE: generator.repeated(
            [generator.fact() for _ in range(1500)]
        ),
        schemas.ERASURE_REQUESTS: _rows(
            schemas.ERASURE_REQUESTS,
            (1, "aB ", datetime(2024, 2, 4, 6)),
            (2, "aB", datetime(2024, 2, 5)),
            (3, "kiosk", None),
            (4, "p1", datetime(2024, 2, 4, 6, 0, 1)),
            (5, " ", start),
            (6, None, start),
            (7, " p2", start),
        ),
        schemas.SCHOOLS: _rows(
            schemas.SCHOOLS,
            (1, "North", 100, -1, 5),
            (1, "NORTH ", 100, -1, 5),
            (10, "North Upper", 100, 5, 8),
            (2, None, 200, -1, 8),
            (20, "Closed", 300, -1, 8),
            (None, "Unnumbered", 200, 9, 12),
            (3, "Open-ended", 100, 9, None),
        ),
        schemas.DIM_SURVEY: _rows(
            schemas.DIM_SURVEY,
            (
                1,
                "Check-In",
                "students",
                "PulseFeed",
                2024,
                start,
                datetime(2024, 2, 2),
                0,
                "Pulse",
            ),
            (
                2,
                "CHECK-IN ",
                "Students ",
                "PULSEFEED ",
                None,
                start,
                datetime(2024, 2, 2),
                0,
                "pulse",
            ),
            (
                4,
                "Check-In",
                "students",
                "PulseFeed",
                2024,
                start,
                datetime(2024, 1, 28, 6),
                0,
                "Pulse",
            ),
            (
                5,
                "Halls",
                "students",
                "PulseFeed",
                2024,
                None,
                datetime(2024, 1, 31),
                0,
                "Trial",
            ),
            (
                7,
                "Halls",
                "students",
                "Paper",
                2024,
                start,
                datetime(2024, 2, 9),
                1,
                "Pulse",
            ),
            (8, None, None, "PulseFeed", None, None, None, None, "Pulse"),
            (9, "Summer", "staff", None, 2023, None, datetime(2023, 6, 30), 0, None),
        ),
        schemas.DIM_RESPONSE_ITEM: _rows(
            schemas.DIM_RESPONSE_ITEM,
            ("Likert", "Agree", 1, 4),
            ("LIKERT ", "agree ", 0, 5),
            ("Likert", "Disagree", 0, 2),
            ("Likert", "Disagree", 0, 2),
            ("Likert-Reverse", "Agree", 0, 4),
            ("Likert-Reverse", "Disagree", 1, None),
            ("Likert", "Sí", None, 3),
            ("Multi-Select", "Sí", 1, 1),
            (None, "", 1, 1),
            ("Likert", None, 1, 1),
        ),
    }
