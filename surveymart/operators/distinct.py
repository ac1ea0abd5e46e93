"""Deduplication operators. Both use partial aggregation before the shuffle, so no task buffers an entire group."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveymart.functions.text import fold, person_key


def deduplicate_normalized(
    df: DataFrame, case_sensitive: Collection[str] = (), weight: str | None = None
) -> DataFrame:
    """Deduplicate rows, ignoring case and trailing spaces in string columns.

    Nulls compare equal, and each string column keeps its group's minimum value in code point order.

    Args:
        case_sensitive: String columns in which only trailing spaces are ignored.
        weight: A column with the number of rows that each row represents. It is summed instead of compared.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    other_cols = [name for name in df.columns if name not in (*string_cols, weight)]
    normalized = [
        (person_key if name in case_sensitive else fold)(name).alias(f"_form_{name}")
        for name in string_cols
    ]
    count_col, total = (weight, F.sum(weight)) if weight else ("_rows", F.count("*"))
    grouped = df.groupBy(*other_cols, *normalized).agg(
        *[F.min(name).alias(name) for name in string_cols], total.alias(count_col)
    )
    # min() on strings requires a sort aggregate, so callers first drop exact duplicates with a hash aggregate. The
    # optimizer would remove that step as redundant if nothing here depended on the count.
    return grouped.filter(F.col(count_col) > 0).select(*df.columns)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *, last: bool
) -> DataFrame:
    """Return the first or last row for each key, ordered by the ``order_by`` columns."""
    agg_fn = F.max_by if last else F.min_by
    payload = F.struct(*[name for name in df.columns if name not in keys])
    deduped = df.groupBy(*keys).agg(
        agg_fn(
            payload, F.struct(*order_by) if len(order_by) > 1 else order_by[0]
        ).alias("_row")
    )
    return deduped.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
