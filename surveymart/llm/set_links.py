"""Compute exact similarity link counts for the sets in each neighbourhood, without materializing pairs as rows.

A small neighbourhood is compared as a single matrix. In a large one, each set is first reduced to its differences from
the neighbourhood's consensus set. Sets close enough to the consensus are all linked to each other, which resolves a
cluster of near-duplicates in linear time. Only the remaining sets are compared with all others, one pair of
size-bounded blocks per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.llm.shingles import count_pairwise_overlaps
from surveymart.operators.joins import skew_safe_join
from surveymart.storage.scratch import materialize, materialize_and_measure

# A block is split further if its total shingle count exceeds this, regardless of how many sets it holds.
_BLOCK_SHINGLES = 1_000_000
# Prevents floating-point rounding from dropping a similarity exactly equal to the threshold.
_ROUNDING_TOLERANCE = 1e-9
_MEMBER_COLUMNS = ("hub", "set_id", "copies", "earlier_hubs", "n_shingles")


def count_links(members: DataFrame, threshold: float, sets_per_block: int) -> DataFrame:
    """Return rows with a ``set_id``, a partial ``links`` count and a ``root`` that the set is connected to.

    A set's ``links`` sum to the total ``copies`` of all sets whose Jaccard similarity with it meets the threshold.
    The edges to the roots produce the same connected components as the full link graph.

    Args:
        members: A materialized table with one row per set in each ``hub``'s neighbourhood, including its ``shingles``.
            A pair is skipped if its ``earlier_hubs`` overlap, because another neighbourhood already counts it.
    """
    hub_stats = members.groupBy("hub").agg(
        _block_count(F.col("n_shingles"), sets_per_block).alias("blocks"),
        F.mode(_first_hub(), deterministic=True).alias("usual_first_hub"),
    )
    large, metrics = materialize_and_measure(
        hub_stats.filter(F.col("blocks") > 1), "hubs", hubs=F.count("*")
    )
    small = skew_safe_join(
        members, large, {"hub": "hub"}, "left_anti"
    ).withColumnRenamed("shingles", "differences")
    tiles = small.select(
        *_MEMBER_COLUMNS,
        "differences",
        F.lit(0).alias("block"),
        F.lit(0).alias("other"),
    )
    if not metrics["hubs"]:
        return _compare_tiles(tiles, threshold)
    diffs = _compare_to_consensus(
        skew_safe_join(members, large, {"hub": "hub"}), threshold
    )
    return _compare_tiles(
        tiles.union(_build_comparison_tiles(diffs, sets_per_block)), threshold
    ).union(_core_links(diffs))


def _first_hub() -> Column:
    return F.coalesce(F.get("earlier_hubs", 0), "hub")


def _block_count(sizes: Column, sets_per_block: int) -> Column:
    n_sets = F.count(sizes)
    return F.least(
        n_sets,
        F.ceil(F.greatest(n_sets / sets_per_block, F.sum(sizes) / _BLOCK_SHINGLES)),
    )


def _compare_to_consensus(members: DataFrame, threshold: float) -> DataFrame:
    """Compute each member's ``differences`` from the consensus set and its ``settled`` flag.

    Two settled members never need to be compared. Against a consensus of size c, two sets with a combined m missing
    and e extra shingles have a similarity of at least (c - m) / (c + e). Also, when a neighbourhood mostly overlaps an
    earlier one, their shared pairs have already been counted there.
    """

    def compute_consensus(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            block["shingles"].combine_chunks().flatten(), return_counts=True
        )
        return pa.table(
            {"hub": block["hub"][:1], "consensus": [shingles[2 * counts > len(block)]]}
        )

    # Results are correct for any consensus set, so sampling one block is enough to find a good one.
    sample = members.filter(F.pmod("set_id", F.col("blocks")) == 0).select(
        "hub", "shingles"
    )
    consensus_sets = sample.groupBy("hub").applyInArrow(
        compute_consensus, "hub bigint, consensus array<bigint>"
    )
    missing = F.array_except("consensus", "shingles")
    extra = F.array_except("shingles", "consensus")
    is_close = 2 * (F.size(missing) + threshold * F.size(extra)) <= (
        1 - threshold
    ) * F.size("consensus")
    settled = (_first_hub() == F.col("usual_first_hub")) & (
        is_close | (_first_hub() != F.col("hub"))
    )
    return materialize(
        skew_safe_join(members, consensus_sets, {"hub": "hub"}, "left")
        .withColumn("consensus", F.coalesce("consensus", F.array()))
        .select(
            *_MEMBER_COLUMNS,
            F.concat(missing, extra).alias("differences"),
            settled.alias("settled"),
        ),
        "crowds",
    )


def _core_links(diffs: DataFrame) -> DataFrame:
    core = diffs.filter(F.col("settled") & (_first_hub() == F.col("hub"))).select(
        "hub", "set_id", "copies"
    )
    totals = core.groupBy("hub").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("total")
    )
    links = (F.col("total") - F.col("copies")).alias("links")
    return skew_safe_join(core, totals, {"hub": "hub"}).select("set_id", "root", links)


def _build_comparison_tiles(diffs: DataFrame, sets_per_block: int) -> DataFrame:
    """Assign each member a ``block`` and emit one row per ``other`` block to compare. Unsettled blocks come first."""
    settled, unsettled_blocks, settled_blocks = map(
        F.col, ("settled", "unsettled_blocks", "settled_blocks")
    )
    block_counts = diffs.groupBy("hub").agg(
        _block_count(F.when(~settled, F.size("differences")), sets_per_block).alias(
            "unsettled_blocks"
        ),
        _block_count(F.when(settled, F.size("differences")), sets_per_block).alias(
            "settled_blocks"
        ),
    )
    block = F.when(settled, unsettled_blocks + F.pmod("set_id", settled_blocks))
    n_other_blocks = F.when(settled, unsettled_blocks).otherwise(
        unsettled_blocks + settled_blocks
    )
    return skew_safe_join(
        diffs, block_counts.filter(unsettled_blocks > 0), {"hub": "hub"}
    ).select(
        *_MEMBER_COLUMNS,
        "differences",
        block.otherwise(F.pmod("set_id", unsettled_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), n_other_blocks - 1)).alias("other"),
    )


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    def compare_tile(group_key: tuple, members: pa.Table) -> pa.Table:
        _, low, high = group_key
        ids, blocks, copies, sizes = (
            members[name].to_numpy()
            for name in ("set_id", "block", "copies", "n_shingles")
        )
        adjacency = (
            _jaccard_similarities(members["differences"].combine_chunks(), sizes)
            >= threshold - _ROUNDING_TOLERANCE
        )
        adjacency &= (
            count_pairwise_overlaps(members["earlier_hubs"].combine_chunks()) == 0
        )
        adjacency &= ids[:, None] != ids if low == high else blocks[:, None] != blocks
        has_links = adjacency.any(axis=1)
        roots = _find_component_roots(
            ids[has_links], adjacency[np.ix_(has_links, has_links)]
        )
        return pa.table(
            {
                "set_id": ids[has_links],
                "root": roots,
                "links": adjacency[has_links] @ copies,
            }
        )

    pairs = tiles.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    return pairs.groupBy("hub", "low", "high").applyInArrow(
        compare_tile, "set_id bigint, root bigint, links bigint"
    )


def _jaccard_similarities(differences: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise Jaccard similarities from each set's differences to a shared, possibly empty, reference set."""
    n_diffs = differences.value_lengths().to_numpy()
    distances = n_diffs[:, None] + n_diffs - 2 * count_pairwise_overlaps(differences)
    size_sums = sizes[:, None] + sizes
    return (size_sums - distances) / (size_sums + distances)


def _find_component_roots(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    roots = ids.copy()
    unvisited = np.ones(len(ids), bool)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
