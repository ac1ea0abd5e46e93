"""Schema definitions for the feed, the staging table, the lookup tables and the star schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Feed fields at each of the three nesting levels, mapped to their staging data types.
SUBMISSION_FIELDS: Mapping[str, DataType] = {
    "id": TEXT,
    "pulse_id": LONG,
    "pulse_name": TEXT,
    "pulse_window_id": LONG,
    "pulse_window_number": LONG,
    "pulse_window_start_date": TIMESTAMP,
    "pulse_window_end_date": TIMESTAMP,
    "pulse_respondent_type": TEXT,
    "email": TEXT,
    "state_id": LONG,
    "district_id": TEXT,
    "display_id": LONG,
    "participant_id": TEXT,
    "responded_at": TEXT,
    "needs_assistance": BOOLEAN,
    "needs_assistance_asked": BOOLEAN,
}
ANSWER_FIELDS: Mapping[str, DataType] = {
    "question_id": LONG,
    "dimension_id": TEXT,
    "skipped": BOOLEAN,
    "stem": TEXT,
    "dimension": TEXT,
    "is_favorable": BOOLEAN,
    "comment": TEXT,
    "comment_share_name": BOOLEAN,
}
CHOICE_FIELDS: Mapping[str, DataType] = {
    "choice": TEXT,
    "sort_order": INT,
    "number": INT,
}

ANSWER_PREFIX = "responses_"
STAGED_ANSWER_FIELDS: Mapping[str, DataType] = {
    ANSWER_PREFIX + name: dtype for name, dtype in ANSWER_FIELDS.items()
}
STAGED_FIELDS: Mapping[str, DataType] = {
    **SUBMISSION_FIELDS,
    **STAGED_ANSWER_FIELDS,
    **CHOICE_FIELDS,
}

# Respondent attribute -> source column in the roster.
DEMOGRAPHICS: Mapping[str, str] = {
    "grade": "grade_level",
    "gender": "gender",
    "race": "primary_ethnicity",
    "frl": "lunch_status",
    "ell": "language_fluency",
    "sped": "primary_disability",
}


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def text_fields(names: Iterable[str]) -> dict[str, DataType]:
    """Map each field name to the string type."""
    return dict.fromkeys(names, TEXT)


@dataclass(frozen=True)
class Table:
    """A stored table's name, schema and partitioning options.

    Attributes:
        divided_by: A low-cardinality integer or date partition column. Each partition can be overwritten separately.
        always_divided: Whether to partition even when the table is small enough that a full rewrite is cheap.
        wide_rows: Whether rows are so large that keeping a file open per partition uses less memory than sorting them.
    """

    name: str
    schema: StructType = field(compare=False, repr=False)
    divided_by: str | None = field(default=None, compare=False)
    always_divided: bool = field(default=False, compare=False)
    wide_rows: bool = field(default=False, compare=False)

    def with_columns(self, **fields: DataType) -> Table:
        """Return a copy of this table definition with columns added or their types overridden."""
        return replace(
            self,
            schema=struct(
                **{column.name: column.dataType for column in self.schema} | fields
            ),
        )


# The feed may send the same field quoted or unquoted, so every leaf field is read as a string and cast later.
RAW_CHOICE = struct(**text_fields(CHOICE_FIELDS))
RAW_ANSWER = struct(**text_fields(ANSWER_FIELDS), choices=ArrayType(RAW_CHOICE))
RAW_SUBMISSION_FIELDS: Mapping[str, DataType] = {
    **text_fields(SUBMISSION_FIELDS),
    "responses": ArrayType(RAW_ANSWER),
}
RAW_SUBMISSION = struct(**RAW_SUBMISSION_FIELDS)

FEED_PAGES = Table(
    "feed_pages",
    struct(extract_id=LONG, page_number=INT, fetched_at=TIMESTAMP, body=TEXT),
)
SUBMISSIONS = Table(
    "pulse_submissions", struct(**RAW_SUBMISSION_FIELDS, received_at=TIMESTAMP)
)
# The same table with each choice pruned to `number`. Spark's schema pruning does not reach fields two arrays deep.
SUBMISSION_NUMBERS = SUBMISSIONS.with_columns(
    responses=ArrayType(
        struct(**text_fields(ANSWER_FIELDS), choices=ArrayType(struct(number=TEXT)))
    )
)
STAGING = Table("staged_responses", struct(**STAGED_FIELDS))

QUARANTINED_PAGES = Table("quarantined_pages", FEED_PAGES.schema)
QUARANTINED_ROWS = Table(
    "quarantined_rows",
    struct(
        **STAGED_FIELDS, invalid_fields=ArrayType(TEXT), raw_values=MapType(TEXT, TEXT)
    ),
)

STUDENTS = Table(
    "students",
    struct(
        system_student_id=TEXT,
        school_key_most_recent=LONG,
        grade_level_numeric=INT,
        **text_fields(DEMOGRAPHICS.values()),
    ),
)
SCHOOLS = Table(
    "schools",
    struct(
        school_id=LONG, school_name=TEXT, school_key=LONG, low_grade=INT, high_grade=INT
    ),
)

DIM_SURVEY = Table(
    "dim_survey",
    struct(
        survey_key=LONG,
        survey_name=TEXT,
        audience=TEXT,
        source_system=TEXT,
        school_year=INT,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        currently_active=INT,
        category=TEXT,
    ),
)
DIM_RESPONDENT = Table(
    "dim_respondent",
    struct(
        respondent_key=TEXT,
        survey_key=LONG,
        respondent_language=TEXT,
        school=TEXT,
        audience=TEXT,
        grade=TEXT,
        gender=TEXT,
        race=TEXT,
        frl=TEXT,
        lgbt=TEXT,
        ell=TEXT,
        sped=TEXT,
        school_id=LONG,
        local_id=LONG,
    ),
    divided_by="survey_key",
)
DIM_RESPONSE_ITEM = Table(
    "dim_response_item",
    struct(response_type=TEXT, response_orig=TEXT, sentiment=INT, item_value=INT),
)
DIM_QUESTION = Table(
    "dim_question",
    struct(
        question_key=LONG,
        survey_key=LONG,
        question=TEXT,
        question_domain=TEXT,
        department=TEXT,
        response_type=TEXT,
        common_question_key=LONG,
        question_cleaned=TEXT,
    ),
)
# Each question belongs to one survey, so partitioning by question also separates surveys.
FACT_RESPONSE = Table(
    "fact_response",
    struct(respondent_key=TEXT, question_key=LONG, response_orig=TEXT),
    divided_by="question_key",
)

ERASURE_REQUESTS = Table(
    "erasure_requests",
    struct(request_id=LONG, participant_id=TEXT, requested_at=TIMESTAMP),
)

# In load order: each table references only those before it.
DIMENSIONS = (DIM_SURVEY, DIM_RESPONDENT, DIM_RESPONSE_ITEM, DIM_QUESTION)
STAR_TABLES = (*DIMENSIONS, FACT_RESPONSE)
LOOKUP_TABLES = (STUDENTS, SCHOOLS)
ALL_TABLES = (
    FEED_PAGES,
    SUBMISSIONS,
    STAGING,
    *LOOKUP_TABLES,
    *STAR_TABLES,
    ERASURE_REQUESTS,
)
