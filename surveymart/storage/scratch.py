"""Working space that outlives any executor, under the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import json
import re
import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark).rstrip('/')}/surveymart/{app_id}/{label}-{uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    # In local mode, fall back to a temporary directory. It will contain student data, so delete it on exit.
    temp_dir = tempfile.TemporaryDirectory(
        prefix="surveymart-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and lets Spark plan downstream joins from the actual data size instead of an estimate.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_measure(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and compute aggregate metrics in the same pass, returned as plain JSON values."""
    observation = Observation()
    metrics_struct = F.struct(*[expr.alias(name) for name, expr in metrics.items()])
    materialized = materialize(
        df.observe(observation, F.to_json(metrics_struct).alias("values")), label
    )
    return materialized, dict.fromkeys(metrics) | json.loads(observation.get["values"])
