"""Skew-safe window aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveymart.operators.joins import find_hot_keys
from surveymart.sizing import has_small_inputs


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row, grouping by non-null keys that may be heavily skewed.

    Aggregating and joining back would shuffle the rows twice. A window shuffles once but sends each group to a single
    task, so hot keys bypass it: their aggregates, which have fewer rows than there are tasks, are broadcast instead.
    ``df`` is scanned several times and should be materialized.
    """
    window_exprs = {
        name: expr.over(Window.partitionBy(*keys)) for name, expr in aggregates.items()
    }
    key_hash = F.xxhash64(*keys)
    if has_small_inputs(df) or not (hot_keys := find_hot_keys(df, key_hash)):
        return df.withColumns(window_exprs)
    is_hot = key_hash.isin(list(hot_keys))
    hot_totals = (
        df.filter(is_hot)
        .groupBy(*keys)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    hot_rows = df.filter(is_hot).join(F.broadcast(hot_totals), list(keys))
    return df.filter(~is_hot).withColumns(window_exprs).unionByName(hot_rows)
