"""Read training corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``base_path`` without enforcing a schema."""
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{name}.parquet")
