"""Export plain Parquet directories for consumers outside the warehouse."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame

from surveymart.sizing import has_small_inputs, repartition_by_cores

_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file writer uses memory. A task that reaches this limit falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 16


def rebalance_for_write(df: DataFrame, divided_by: str | None) -> DataFrame:
    """Cluster rows by the partition column, so small partitions get one file and skewed ones get multiple writers."""
    if not divided_by:
        return df
    return (
        repartition_by_cores(df, divided_by)
        if has_small_inputs(df)
        else df.hint("rebalance", divided_by)
    )


def write_unsorted(df: DataFrame, path: str, divided_by: str) -> None:
    """Write partitioned Parquet with concurrent file writers. Use when each task writes to only a few partitions.

    By default Spark sorts each task's rows by the partition column, spilling them to disk if they exceed memory.
    Only a session-level setting avoids the sort, so the writer limit is raised for the duration of the write.
    """
    conf = df.sparkSession.conf
    original_limit = conf.get(_MAX_OPEN_FILES_KEY)
    with ExitStack() as cleanup:
        if int(original_limit) < _MAX_OPEN_FILES:
            conf.set(_MAX_OPEN_FILES_KEY, _MAX_OPEN_FILES)
            cleanup.callback(conf.set, _MAX_OPEN_FILES_KEY, original_limit)
        df.write.parquet(path, partitionBy=divided_by)


def export(df: DataFrame, path: str, divided_by: str | None = None) -> DataFrame:
    """Write the DataFrame as Parquet to ``path``, which must not already exist, and read it back."""
    rebalance_for_write(df, divided_by).write.parquet(path, partitionBy=divided_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
