"""Surrogate keys, row numbers and lag, computed without moving an entire table or group to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveymart.operators.joins import lookup_join, skew_safe_join
from surveymart.storage.scratch import materialize


def with_surrogate_keys(
    new_rows: DataFrame, key_col: str, existing: DataFrame, num_buckets: int = 16
) -> DataFrame:
    """Assign each new row a unique surrogate key greater than any in ``existing``.

    Rows are hashed into buckets by content, and the buckets use interleaved key sequences so that they can be
    numbered independently. Keys have gaps, but are deterministic regardless of partitioning or retries.
    """
    max_key = existing.agg(F.max(key_col)).scalar()
    bucket = F.pmod(F.xxhash64(*new_rows.columns), num_buckets)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*new_rows.columns))
        .cast("bigint")
    )
    return new_rows.withColumn(
        key_col,
        F.coalesce(max_key, F.lit(0)) + (row_number - 1) * num_buckets + bucket + 1,
    )


def with_group_row_number(
    df: DataFrame, output_col: str, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``row_number`` within each group, for groups too large for one task. Nulls group together.

    Rows are range-partitioned into evenly sized slices, which are numbered independently. A group that spans slices
    is offset by its row count in the preceding slices.
    """
    # Range boundaries are sampled, so materialize the result to keep them the same for every use.
    sliced = materialize(
        df.repartitionByRange(*group, *order).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    )
    preceding_slices = (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the last group in a slice can continue into the next slice.
    last_groups = (
        sliced.groupBy("_slice")
        .agg(F.max(F.struct(*group)).alias("group"))
        .select("group")
    )
    offsets = (
        skew_safe_join(sliced, last_groups, {"group": F.struct(*group)}, "left_semi")
        .groupBy(*group, "_slice")
        .count()
        .select(
            F.struct(*group).alias("group"),
            "_slice",
            F.sum("count").over(preceding_slices).alias("_carried"),
        )
        .filter(F.isnotnull("_carried"))
    )
    numbered = sliced.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order)),
    )
    return (
        skew_safe_join(
            numbered,
            offsets,
            {"group": F.struct(*group), "_slice": "_slice"},
            "left",
            key_source=sliced,
        )
        .withColumn(output_col, F.col(output_col) + F.coalesce("_carried", F.lit(0)))
        .drop("_slice", "_carried")
    )


def with_previous_number(
    df: DataFrame, output_col: str, group: str, number: str, block_size: int = 65_536
) -> DataFrame:
    """Add the ``lag`` of an integer that is unique within its non-null group, for groups too large for one task.

    Each window sorts only one block of consecutive numbers. A block's first row gets the previous block's maximum.
    """
    with_block = df.withColumn("_block", F.floor(F.col(number) / block_size))
    previous_max = (
        with_block.groupBy(group, "_block")
        .agg(F.max(number).alias("_top"))
        .select(
            group,
            "_block",
            F.lag("_top")
            .over(Window.partitionBy(group).orderBy("_block"))
            .alias("_top_before"),
        )
    )
    lagged = with_block.withColumn(
        output_col,
        F.lag(number).over(Window.partitionBy(group, "_block").orderBy(number)),
    )
    return (
        lookup_join(lagged, previous_max, {group: group, "_block": "_block"}, "left")
        .withColumn(output_col, F.coalesce(output_col, "_top_before"))
        .drop("_block", "_top_before")
    )
