"""Operators for flattening arrays of structs and projecting onto a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_REPEAT_CHUNK_SIZE = 65_536


def explode_records(df: DataFrame, column: str, prefix: str = "") -> DataFrame:
    """Explode an array of structs into rows, with one column per field. Null or empty arrays produce no rows."""
    fields = df.schema[column].dataType.elementType.names
    other_cols = [name for name in df.columns if name != column]
    return df.select(
        *other_cols, F.inline(column).alias(*[prefix + name for name in fields])
    )


def flatten(df: DataFrame, path: Sequence[str], separator: str = "_") -> DataFrame:
    """Flatten the nested arrays along ``path`` to one row per innermost record, repeating all parent fields.

    Fields of intermediate levels are prefixed with their path. Top-level and innermost fields keep their names.
    """
    for depth in range(1, len(path) + 1):
        column = separator.join(path[:depth])
        df = explode_records(
            df, column, prefix="" if depth == len(path) else column + separator
        )
    return df


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row ``times`` times. Two nested sequences bound the array size for very large counts."""
    chunk_starts = F.explode(F.sequence(F.lit(1), times, F.lit(_REPEAT_CHUNK_SIZE)))
    indices = F.explode(
        F.sequence(
            F.col("_start"), F.least(F.col("_start") + _REPEAT_CHUNK_SIZE - 1, times)
        )
    )
    return (
        df.filter(times > 0)
        .withColumn("_start", chunk_starts)
        .withColumn("_start", indices)
        .drop("_start")
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, **overrides: Column
) -> DataFrame:
    """Select exactly the columns of ``schema``, in schema order.

    ``overrides`` take precedence over existing columns. Missing columns are filled with nulls of the declared type.
    """
    existing_cols = set(df.columns)
    columns: list[Column | str] = []
    for field in schema:
        if field.name in overrides:
            columns.append(overrides[field.name].alias(field.name))
        elif field.name in existing_cols:
            columns.append(field.name)
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*columns)
