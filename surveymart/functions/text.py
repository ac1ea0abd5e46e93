"""String normalization for comparisons and join keys.

Comparisons ignore case and trailing spaces; accents and leading spaces are significant. Person IDs are the
exception: they are case-sensitive, because two accounts may differ only by case. Values are normalized at comparison
time, so tables keep the original text. Unlike a column collation, this still allows hash joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

WHITE_SPACE = " \t\r\n"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def fold(text: ColumnOrName) -> Column:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def person_key(person_id: ColumnOrName) -> Column:
    """Normalize a participant or student ID for comparison by trimming trailing spaces. Case is preserved."""
    return F.rtrim(person_id)


def to_roster_id(student_number: ColumnOrName) -> Column:
    """Cast an integer student number to the roster's ID format, an unpadded decimal string."""
    return as_column(student_number).cast("string")


def strip_white_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_content(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character. Returns null for null input."""
    return strip_white_space(text) != ""


def is_digits(text: ColumnOrName, at_most: int | None = None) -> Column:
    """Check whether the text consists of one or more ASCII digits, up to ``at_most`` if given."""
    return as_column(text).rlike(rf"\A[0-9]{{1,{at_most or ''}}}\z")


def normalize_words(text: ColumnOrName) -> Column:
    """Lowercase the text, collapse non-alphanumeric runs to single spaces and trim. Returns null if empty."""
    return F.nullif(
        F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", " ")), F.lit("")
    )


def extract_words(text: ColumnOrName, min_length: int = 1) -> Column:
    """Tokenize the text into lowercase words of at least ``min_length`` letters, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"\p{{L}}{{{min_length},}}"), 0)


def category(text: ColumnOrName) -> Column:
    """Wrap a normalized label in a struct field ``value``, making set operations and comparisons null-safe."""
    return F.struct(fold(text).alias("value"))
