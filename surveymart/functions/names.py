"""Column name helpers for operators that pass through arbitrary input columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that it resolves literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"
