"""DuckDB equivalents of the column functions, used to build the reference SQL that queries are tested against."""

from __future__ import annotations

from pyspark.sql.types import DataType

from surveymart.schemas import BOOLEAN, TEXT, TIMESTAMP

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def fold(text: str) -> str:
    return f"lower(rtrim({text}, ' '))"


def normalized_equals(left: str, right: str) -> str:
    return f"{fold(left)} = {fold(right)}"


def person(person_id: str) -> str:
    return f"rtrim({person_id}, ' ')"


def flag(text: str) -> str:
    return f"(CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END)"


def strip_whitespace(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(13))"


def leading_date(text: str) -> str:
    return f"(CASE WHEN regexp_matches({text}, '^{_DATE_PATTERN}') THEN try_cast(left({text}, 10) AS DATE) END)"


def leading_timestamp(text: str) -> str:
    return f"(CASE WHEN regexp_matches({text}, '^{_DATE_PATTERN}[ T]{_TIME_PATTERN}') THEN try_cast(left({text}, 19) AS TIMESTAMP) END)"


def school_year(date_expr: str) -> str:
    return f"year({date_expr} + INTERVAL 6 MONTH)::INT"


def parse_expr(raw: str, data_type: DataType) -> str:
    trimmed = f"trim({raw}, ' ')"
    if data_type == TEXT:
        return raw
    if data_type == BOOLEAN:
        return flag(trimmed)
    pattern = (
        f"{_DATE_PATTERN}([ T]{_TIME_PATTERN})?"
        if data_type == TIMESTAMP
        else "[+-]?[0-9]+"
    )
    sql_type = "TIMESTAMP" if data_type == TIMESTAMP else data_type.simpleString()
    return f"(CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS {sql_type}) END)"


def is_rejected_expr(raw: str, data_type: DataType) -> str:
    return f"(coalesce(trim({raw}, ' '), '') <> '' AND {parse_expr(raw, data_type)} IS NULL)"
