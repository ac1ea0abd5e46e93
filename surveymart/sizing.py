"""DataFrame size estimates from optimizer statistics, and partitioning helpers."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the optimizer's size estimate is within the session's broadcast join threshold."""
    return _estimate_size_bytes(_get_optimized_plan(df)) <= _get_broadcast_threshold(df)


def has_small_inputs(df: DataFrame) -> bool:
    """Check whether the plan's total input size is within the broadcast threshold, and so small enough for one task."""
    leaves = _get_optimized_plan(df).collectLeaves()
    return sum(
        _estimate_size_bytes(leaves.apply(index)) for index in range(leaves.size())
    ) <= _get_broadcast_threshold(df)


def repartition_by_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to one partition per core.

    Use this for small inputs, which Spark would otherwise process in a single task regardless of per-row cost.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def _get_optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()


def _estimate_size_bytes(plan: JavaObject) -> int:
    return int(plan.stats().sizeInBytes())


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
