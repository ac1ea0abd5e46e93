"""Candidate bucket generation for set similarity joins, using the Chosen Path algorithm.

The method is from Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). A MinHash sketch
holds one randomly sampled element per position, and two sets match at a position with probability equal to their
Jaccard similarity. A bucket is split on 1 / threshold positions on average, so a pair at the threshold is expected to
collide in one child bucket while less similar pairs are quickly separated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveymart.llm.batches import flat_bytes
from surveymart.llm.shingles import mix64
from surveymart.operators.grouping import with_group_totals
from surveymart.storage.scratch import materialize, materialize_and_measure

_NUM_PERMUTATIONS = 192
_PERMUTATIONS = (
    mix64(np.arange(_NUM_PERMUTATIONS, dtype=np.uint64)).astype(np.uint32)[:, None] | 1
)
_SKETCH_CHUNK = 4096
# Splitting needs no shuffle, but computing bucket sizes does, so sizes are computed only once every few splits.
_SPLITS_PER_LEVEL = 4
# The initial number of runs assumes this many levels; more runs are added if the buckets need deeper splitting.
_EXPECTED_LEVELS = 3
_UNKNOWN_SIZE = 2**62


def compute_minhash(hashes: np.ndarray) -> bytes:
    """Return the MinHash sketch: the low 16 bits of the minimum hash under each fixed random permutation."""
    high_bits = (hashes >> 32).astype(np.uint32)
    chunk_minima = [
        (_PERMUTATIONS * high_bits[i : i + _SKETCH_CHUNK]).min(axis=1)
        for i in range(0, len(high_bits), _SKETCH_CHUNK)
    ]
    return reduce(np.minimum, chunk_minima).astype("<u2").tobytes()


def build_candidate_buckets(
    sets: DataFrame, threshold: float, recall: float, bucket_limit: int
) -> DataFrame:
    """Return each ``set_id`` with the ``leader`` (minimum id) of every leaf bucket it shares with another set.

    Runs are added until a pair at the threshold collides with probability ``recall``, even in the deepest bucket.
    """
    depths: list[int] = []
    buckets: list[DataFrame] = []
    depth = _EXPECTED_LEVELS * _SPLITS_PER_LEVEL
    while collision_probability(threshold, depths) < recall:
        extra_runs = 1
        while collision_probability(threshold, depths + [depth] * extra_runs) < recall:
            extra_runs += 1
        levels = _split_recursively(
            sets, range(len(depths), len(depths) + extra_runs), threshold, bucket_limit
        )
        depth = len(levels) * _SPLITS_PER_LEVEL
        depths += [depth] * extra_runs
        buckets += levels
    return reduce(DataFrame.union, buckets)


def collision_probability(threshold: float, depths: Sequence[int]) -> float:
    """Return the probability that a pair at the threshold shares a leaf bucket in any run, given each run's depth."""
    match_counts = np.arange(_NUM_PERMUTATIONS + 1)
    weights = [
        math.comb(_NUM_PERMUTATIONS, n)
        * threshold**n
        * (1 - threshold) ** (_NUM_PERMUTATIONS - n)
        for n in match_counts.tolist()
    ]
    min_children, p_extra_child = divmod(1 / threshold, 1)
    p_separated = np.zeros(len(match_counts))
    p_missed = np.ones(len(match_counts))
    for depth in range(1, max(depths, default=0) + 1):
        p_child_miss = 1 - match_counts / _NUM_PERMUTATIONS * (1 - p_separated)
        p_separated = p_child_miss**min_children * (
            1 - p_extra_child + p_extra_child * p_child_miss
        )
        p_missed *= p_separated ** depths.count(depth)
    return float(1 - p_missed @ weights)


def _split_recursively(
    sets: DataFrame, runs: range, threshold: float, bucket_limit: int
) -> list[DataFrame]:
    """Split buckets for several runs at once and return the leaf buckets of each level."""
    roots = [
        F.struct(
            F.lit(run).cast("bigint").alias("path"), F.lit(_UNKNOWN_SIZE).alias("size")
        )
        for run in runs
    ]
    frontier = sets.select("set_id", "sketch", F.array(*roots).alias("buckets"))
    # A bucket with more than half of its parent's sets is dense: splitting it would only multiply the comparisons.
    should_split = (F.col("size") > bucket_limit) & (
        2 * F.col("size") <= F.col("parent_size")
    )
    levels = []
    while True:
        child_paths = frontier.mapInArrow(
            partial(_split_buckets, threshold),
            "set_id bigint, path bigint, parent_size bigint",
        )
        members = with_group_totals(
            materialize(child_paths, "paths"),
            ["path"],
            size=F.count("*"),
            leader=F.min("set_id"),
        )
        members = members.filter(F.col("size") > 1)
        assignments, metrics = materialize_and_measure(
            members.groupBy("set_id").agg(
                F.collect_set(F.when(~should_split, F.col("leader"))).alias("leaders"),
                F.collect_list(F.when(should_split, F.struct("path", "size"))).alias(
                    "buckets"
                ),
            ),
            "buckets",
            unfinished=F.count_if(F.size("buckets") > 0),
        )
        levels.append(
            assignments.select("set_id", F.explode("leaders").alias("leader"))
        )
        if not metrics["unfinished"]:
            return levels
        unfinished = assignments.filter(F.size("buckets") > 0).select(
            "set_id", "buckets"
        )
        unfinished_ids = materialize(unfinished.select("set_id"), "unfinished")
        sets = materialize(
            sets.join(unfinished_ids, "set_id", "left_semi").select("set_id", "sketch"),
            "sets",
        )
        frontier = sets.join(unfinished, "set_id")


def _split_buckets(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each set to its child buckets at the next level. How a bucket is split depends only on its path."""
    for batch in batches:
        sketches = (
            flat_bytes(batch["sketch"].cast(pa.large_binary()))[0]
            .view("<u2")
            .reshape(-1, _NUM_PERMUTATIONS)
        )
        buckets = batch["buckets"].flatten()
        row_indices = batch["buckets"].value_parent_indices().to_numpy()
        paths = buckets.field("path").to_numpy().view(np.uint64)
        parents = np.arange(len(buckets))
        for _ in range(_SPLITS_PER_LEVEL):
            path_hashes = mix64(paths)
            child_counts = (1 / threshold + (path_hashes >> 32) / 2**32).astype(
                np.int64
            )
            bucket_idx, child_idx = np.nonzero(
                np.arange(math.ceil(1 / threshold)) < child_counts[:, None]
            )
            branch_hashes = mix64(path_hashes[bucket_idx] + child_idx.astype(np.uint64))
            parents = parents[bucket_idx]
            paths = mix64(
                branch_hashes
                ^ sketches[row_indices[parents], branch_hashes % _NUM_PERMUTATIONS]
            )
        columns = [
            batch["set_id"].take(row_indices[parents]),
            paths.view(np.int64),
            buckets.field("size").take(parents),
        ]
        yield pa.record_batch(columns, ["set_id", "path", "parent_size"])
