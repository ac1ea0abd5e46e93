"""Select the top-scoring root-to-leaf paths of reply trees.

Uses pointer jumping: each self-join doubles the distance from a message to its known ancestor, so a path of n messages
takes log n joins and no row ever stores a full path. The selected paths are then reconstructed by applying the same
jump tables from the longest jump to the shortest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveymart.operators.joins import lookup_join, skew_safe_join
from surveymart.storage.scratch import materialize_and_measure

_MESSAGE_KEYS = ["tree_id", "message_id"]
_SUM_COLUMNS = ("n_turns", "n_scored", "total_score")


def select_best_branches(edges: DataFrame, branches_per_tree: int = 1) -> DataFrame:
    """Return one row per message on each of a tree's top ``branches_per_tree`` paths.

    ``edges`` has one row per ``tree_id`` and ``message_id``, with its ``parent_id`` and ``score``. A message whose
    parent is null or missing is a root; one whose ancestor chain contains a cycle is excluded. Paths are ranked by mean
    score, ignoring null and NaN, then by descending length, then by the smaller leaf id. Returns ``tree_id``, a 1-based
    ``branch``, its ``score`` and ``n_turns``, and each 0-based ``position`` with its ``message_id``.
    """
    path_totals, jump_tables = _accumulate_to_root(edges)
    parents = edges.select("tree_id", "parent_id").distinct()
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc_nulls_last("score"), F.desc("n_turns"), "message_id"
    )
    branch_cols = ["tree_id", "branch", "score", "n_turns"]
    branch_messages = (
        lookup_join(
            path_totals,
            parents,
            {"tree_id": "tree_id", "parent_id": "message_id"},
            "left_anti",
        )
        .withColumn("score", F.try_divide("total_score", "n_scored"))
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(F.col("branch") <= branches_per_tree)
        .select(*branch_cols, (F.col("n_turns") - 1).alias("position"), "message_id")
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = F.struct(
            (F.col("position") - 2**level).alias("position"),
            F.col("above").alias("message_id"),
        )
        branch_messages = (
            branch_messages.join(jump_table, _MESSAGE_KEYS, "left")
            .select(
                *branch_cols,
                F.inline(F.array(F.struct("position", "message_id"), ancestor)),
            )
            .filter(F.col("position") >= 0)
        )
    return branch_messages


def _accumulate_to_root(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's totals up to the root, and for each k a jump table of 2**k-th ancestors (``above``)."""
    score = F.nanvl(F.col("score").cast("double"), F.lit(None))
    state = edges.select(
        *_MESSAGE_KEYS,
        F.col("parent_id").alias("above"),
        F.lit(1).cast("bigint").alias("n_turns"),
        score.isNotNull().cast("bigint").alias("n_scored"),
        F.coalesce(score, F.lit(0.0)).alias("total_score"),
    )
    resolved_dfs = []
    jump_tables = []
    prev_pending_count = None
    while True:
        state, metrics = materialize_and_measure(
            state, "ancestors", climbing=F.count("above")
        )
        resolved_dfs.append(state.filter(F.isnull("above")))
        resolved = reduce(DataFrame.union, resolved_dfs)
        pending = state.filter(F.isnotnull("above"))
        # In a tree, at least one message reaches its root on every iteration, so no progress means only cycles remain.
        if metrics["climbing"] in (0, prev_pending_count):
            return resolved, jump_tables
        prev_pending_count = metrics["climbing"]
        jump_tables.append(pending.select(*_MESSAGE_KEYS, "above"))
        ancestors = resolved.union(pending).select(
            *_MESSAGE_KEYS, F.struct("above", *_SUM_COLUMNS).alias("ancestor")
        )
        state = skew_safe_join(
            pending, ancestors, {"tree_id": "tree_id", "message_id": "above"}, "left"
        ).select(
            *_MESSAGE_KEYS,
            "ancestor.above",
            *[
                (F.col(name) + F.coalesce(f"ancestor.{name}", F.lit(0))).alias(name)
                for name in _SUM_COLUMNS
            ],
        )
