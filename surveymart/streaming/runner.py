"""Exactly-once micro-batch processing from file streams into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveymart.operators.joins import skew_safe_join
from surveymart.schemas import Table
from surveymart.storage import files
from surveymart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Manifest notes that mark a micro-batch as processed. They must be committed atomically with the batch's changes.
Progress = Mapping[str, Any]


def read_parquet_stream(
    spark: SparkSession, table: Table, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files at or under ``path``, using the table's declared schema."""
    if files.find_last_match(spark, path) is None:
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts the same path as a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, Progress], None],
    every: str | None = None,
) -> None:
    """Process all input that has arrived since the named stream last ran, then return.

    If ``every`` is set to a trigger interval, such as ``"30 seconds"``, keep running and poll for new input. The
    checkpoint is stored inside the warehouse, so that the two are copied and restored together.

    Spark reads every column of ``stream_df`` regardless of what ``apply_batch`` uses, so prune columns beforehand.
    """
    progress_key = f"stream:{name}"

    def apply_once(batch_df: DataFrame, batch_id: int) -> bool:
        committed_batch_id = warehouse.note(progress_key)
        if batch_id == committed_batch_id:
            log.info("%s: batch %d was applied before the last stop", name, batch_id)
            return False
        if committed_batch_id is not None and batch_id < committed_batch_id:
            raise RuntimeError(
                f"the checkpoint of {name} is at batch {batch_id}, but the warehouse is at {committed_batch_id}"
            )
        apply_batch(batch_df, {progress_key: batch_id})
        return True

    process_micro_batches(
        stream_df, apply_once, get_stream_path(warehouse, name), every
    )


def has_started(warehouse: Warehouse, name: str) -> bool:
    """Return whether the named stream has committed progress or a checkpoint in the warehouse."""
    checkpoint_path = files.find_last_match(
        warehouse.spark, get_stream_path(warehouse, name)
    )
    return warehouse.note(f"stream:{name}") is not None or checkpoint_path is not None


def get_stream_path(warehouse: Warehouse, name: str) -> str:
    """Return the warehouse directory for a stream's checkpoint or intermediate data."""
    return f"{warehouse.root}/_streams/{name}"


def process_micro_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], bool],
    checkpoint_path: str,
    every: str | None = None,
) -> None:
    """Pass each micro-batch and its ID to ``batch_handler``, which returns whether it evaluated the batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The state store only advances when a batch is evaluated, so run skipped batches through the noop sink.
        if not batch_handler(batch_df, batch_id):
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def track_version_histories(submissions: DataFrame, content: Column) -> DataFrame:
    """For each ``id`` in a micro-batch, return its history after (``versions``) and before (``versions_before``) it.

    A version is a struct of ``received_at`` and ``content``. Versions are deduplicated and sorted oldest first.
    """
    # In a stream, current_timestamp() is the micro-batch timestamp, even on replay. It only identifies the batch here.
    batch_timestamp = F.current_timestamp()
    tagged_version = F.struct(
        F.struct("received_at", content.alias("content")).alias("version"),
        batch_timestamp.alias("batch"),
    )
    state_df = (
        submissions.select("id", tagged_version.alias("seen"))
        .groupBy("id")
        .agg(F.collect_set("seen").alias("seen"))
    )
    history_cols = {
        "versions": F.col("seen"),
        "versions_before": F.filter(
            "seen", lambda entry: entry["batch"] != F.col("batch")
        ),
    }
    sorted_cols = [
        F.sort_array(F.array_distinct(entries["version"])).alias(name)
        for name, entries in history_cols.items()
    ]
    return state_df.withColumn("batch", batch_timestamp).select("id", *sorted_cols)


def filter_history_by_keys(history_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the history rows whose key appears in the micro-batch.

    Filtering with this semi join first lets a small batch be broadcast, which avoids shuffling the history.
    """
    return skew_safe_join(
        history_df,
        keys_df.distinct(),
        {name: name for name in keys_df.columns},
        "left_semi",
    )
