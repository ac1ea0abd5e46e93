"""Column expressions for parsing a feed page body, which is expected to be a JSON array of submission objects."""

from __future__ import annotations

import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from surveymart.functions.dates import leading_date
from surveymart.functions.text import ColumnOrName, as_column
from surveymart.schemas import (
    ANSWER_FIELDS,
    RAW_CHOICE,
    RAW_SUBMISSION,
    SUBMISSION_FIELDS,
    TEXT,
    struct,
    text_fields,
)

PLAIN_VALUE = "[0-9A-Za-z-]*"
_ESCAPED_PLAIN_CHARACTER = r"\\u00(?:2[dD]|3[0-9]|[4-7])"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

_EMPTY_ARRAY = r"\A[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z"

# An unquoted number that Spark would reformat when reading it as a string, such as 1.50, 1e3 or -0.
_LOSSY_NUMBER = r"(?:-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|-0)(?=\s*[,}])"
# Anchor at the end of the previous match and skip whole strings, so nothing is replaced inside a string literal.
_JSON_STRING = r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"'
_UP_TO_LOSSY_NUMBER = (
    rf'\G((?:[^":]++|{_JSON_STRING}|:(?!\s*{_LOSSY_NUMBER}))*+:\s*)({_LOSSY_NUMBER})'
)


def is_end_page(body: ColumnOrName) -> Column:
    """Return whether the body is the empty array that marks the end of an extract."""
    body = as_column(body)
    return ~body.contains("{") & body.rlike(_EMPTY_ARRAY)


def may_contain(
    body: ColumnOrName, field: str, predicate: Callable[[Column], Column]
) -> Column:
    """Prefilter a page by regex without parsing it. False only if no value of ``field`` satisfies ``predicate``.

    The predicate receives each value's prefix of letters, digits and hyphens. A page that encodes these characters
    as Unicode escapes cannot be searched this way, so it always passes.
    """
    body = as_column(body)
    prefixes = F.regexp_extract_all(body, F.lit(rf'"{field}"\s*:\s*"?({PLAIN_VALUE})'))
    return F.exists(prefixes, predicate) | body.rlike(_ESCAPED_PLAIN_CHARACTER)


def record_count(body: ColumnOrName) -> Column:
    """Return the number of submissions on the page, or null if the body is not a well-formed array of objects."""
    return F.array_size(_parse_records_strict(body, struct(id=TEXT)))


def page_summary(body: ColumnOrName) -> Column:
    """Return a struct of the page's record count (``records``) and ``latest_response`` date, parsing it only once."""

    def summarize(records: Column) -> Column:
        latest_date = F.array_max(F.transform(records["responded_at"], leading_date))
        return F.struct(
            F.array_size(records).alias("records"), latest_date.alias("latest_response")
        )

    return _evaluate_once(
        _parse_records_strict(body, struct(id=TEXT, responded_at=TEXT)), summarize
    )


def parse_submissions(body: ColumnOrName) -> Column:
    """Parse the page into nested submissions with every leaf as its original string; null if the page is malformed."""

    def parse(json_text: Column) -> Column:
        strict_result = _parse_records_strict(json_text, RAW_SUBMISSION)
        return F.coalesce(
            strict_result,
            F.when(
                record_count(json_text).isNotNull(), _parse_level_by_level(json_text)
            ),
        )

    return _evaluate_once(_quote_lossy_numbers(as_column(body)), parse)


def mask_string_values(body: ColumnOrName, placeholder: str) -> Column:
    """Replace every JSON string value with ``placeholder``, which must be a plain word. Field names are preserved."""
    up_to_value = rf'\G((?:[^"]++|{_JSON_STRING}(?=\s*:))*+){_JSON_STRING}'
    return F.regexp_replace(body, up_to_value, f'$1"{placeholder}"')


def _parse_records_strict(body: ColumnOrName, record_schema: DataType) -> Column:
    """Parse the body as an array of ``record_schema`` objects; return null unless the entire body is such an array.

    By itself, ``from_json`` accepts a single object as an array and ignores content after the first value. To reject
    both, the body is parsed as the middle element of an array, between two random sentinels. The sentinels end up as
    the first and third elements only if the body is exactly one JSON value.
    """
    sentinel_id = uuid4().hex
    sentinel_json = json.dumps([{"id": sentinel_id}])
    wrapped_body = F.concat(
        F.lit(f'{{"values":[{sentinel_json},'), body, F.lit(f",{sentinel_json}]}}")
    )
    wrapper_schema = struct(values=ArrayType(ArrayType(record_schema)), error=TEXT)

    def unwrap(parsed: Column) -> Column:
        first, records, last = (F.get(parsed["values"], index) for index in range(3))
        sentinels_match = (F.get(first, 0)["id"] == sentinel_id) & (
            F.get(last, 0)["id"] == sentinel_id
        )
        return F.when(
            parsed["error"].isNull() & sentinels_match & F.forall(records, F.isnotnull),
            records,
        )

    return _evaluate_once(
        F.from_json(wrapped_body, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` via a one-element array, so ``value`` is evaluated once however often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def _quote_lossy_numbers(body: Column) -> Column:
    quoted = F.regexp_replace(body, _UP_TO_LOSSY_NUMBER, '$1"$2"')
    return F.when(body.rlike(rf":\s*{_LOSSY_NUMBER}"), quoted).otherwise(body)


def _parse_level_by_level(body: Column) -> Column:
    """Parse each nesting level separately. This slower fallback isolates a malformed answer or choice from the rest."""
    submission_schema = struct(
        **text_fields(SUBMISSION_FIELDS), responses=ArrayType(TEXT)
    )
    answer_schema = struct(**text_fields(ANSWER_FIELDS), choices=ArrayType(TEXT))

    def parse_each(json_strings: Column, schema: DataType) -> Column:
        return F.transform(
            json_strings, lambda json_text: F.from_json(json_text, schema)
        )

    def with_choices(parsed: Column) -> Column:
        return parsed.withField("choices", parse_each(parsed["choices"], RAW_CHOICE))

    def with_answers(parsed: Column) -> Column:
        return parsed.withField(
            "responses",
            F.transform(parse_each(parsed["responses"], answer_schema), with_choices),
        )

    return F.transform(F.from_json(body, ArrayType(submission_schema)), with_answers)
