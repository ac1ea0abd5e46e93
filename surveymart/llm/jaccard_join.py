"""Self-join documents on the Jaccard similarity of their word n-grams.

Identical shingle sets are deduplicated, then ``chosen_paths`` groups similar sets into candidate buckets. Only the
texts in those buckets are reread, and ``set_links`` verifies every candidate pair exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.llm.batches import map_texts
from surveymart.llm.chosen_paths import build_candidate_buckets, compute_minhash
from surveymart.llm.set_links import count_links
from surveymart.llm.shingles import build_shingle_sets
from surveymart.operators.components import find_connected_components
from surveymart.operators.joins import lookup_join, skew_safe_join
from surveymart.storage.scratch import materialize, materialize_and_measure

# Maximum number of 8-byte ids to broadcast when filtering texts. Above this, fall back to a shuffle join.
_MAX_BROADCAST_IDS = 1_000_000


def compute_similarity_classes(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99,
    bucket_limit: int = 256,
    block_sets: int = 512,
) -> DataFrame:
    """Return the ``doc_id``, ``class_id`` and link count (``n_links``) of every row.

    Two rows are linked if the ``width``-word shingle sets of their full ``text`` have a Jaccard similarity of at least
    ``threshold``. A class is a connected component of linked rows, identified by its smallest id. Null text is treated
    as empty; see ``build_shingle_sets`` for how very short texts are handled. Ids are only labels, so duplicate rows
    are linked like any other copies, and a class whose ids are all null has a null ``class_id``.

    There are no false positives. Runtime is linear in the number of exact or near-exact duplicates. Each less similar
    member of a group is compared with the entire group, in blocks distributed across tasks.

    Args:
        recall: Minimum probability of detecting a link. This bound is reached only for pairs at the threshold in the
            deepest buckets; a pair that is not also similar to many other sets is almost never missed.
        bucket_limit: Buckets of up to this many sets are not split further.
        block_sets: Approximate number of sets per block. Each task compares one block with another.
    """
    if (
        not (0 < threshold <= 1 and 0 < recall < 1)
        or min(width, bucket_limit, block_sets) < 1
    ):
        raise ValueError(
            "threshold must be above 0 and at most 1, recall between 0 and 1, and the sizes positive"
        )
    sketches = materialize(_sketch_documents(documents, width), "sketches")
    sets = materialize(
        sketches.groupBy("digest").agg(
            F.min("row_id").alias("set_id"),
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("sketch").alias("sketch"),
        ),
        "sets",
    )
    members = _build_neighbourhoods(
        build_candidate_buckets(sets, threshold, recall, bucket_limit), sets
    )
    links = count_links(
        _with_shingles(members, documents, width), threshold, block_sets
    )
    classes = skew_safe_join(
        sketches.select("doc_id", "digest"),
        _assign_classes(sets, links),
        {"digest": "digest"},
    )
    return classes.select("doc_id", "class_id", "n_links")


def _row_id() -> Column:
    """Return the surrogate key used to look up a row in the second pass. A set's id is its smallest row id."""
    return F.xxhash64("doc_id", "text")


def _sketch_documents(documents: DataFrame, width: int) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list[tuple]:
        return [
            (xxhash.xxh3_128_digest(shingles), len(shingles), compute_minhash(shingles))
            for shingles in build_shingle_sets(texts, width)
        ]

    set_summary = map_texts(
        "text", sketch_batch, "digest binary, n_shingles bigint, sketch binary"
    ).alias("set")
    return documents.select("doc_id", _row_id().alias("row_id"), set_summary).select(
        "doc_id", "row_id", "set.*"
    )


def _build_neighbourhoods(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Merge overlapping buckets into neighbourhoods so that each group of similar sets is compared only once.

    Each bucket is assigned to a ``hub``: the smallest set id that shares a bucket with its leader. Unlike connected
    components, this never follows long transitive chains. Returns each set that shares a bucket, with its ``hubs``.
    """
    hubs = buckets.groupBy("set_id").agg(F.min("leader").alias("hub"))
    return (
        skew_safe_join(buckets, hubs, {"set_id": "leader"})
        .groupBy("set_id")
        .agg(F.array_sort(F.collect_set("hub")).alias("hubs"))
        .join(sets, "set_id")
        .select("set_id", "copies", "n_shingles", "hubs")
    )


def _with_shingles(members: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    """Add shingles and explode to one row per set and ``hub``. A pair counts only in its first shared neighbourhood."""
    shingles = map_texts(
        "text",
        lambda texts: [
            hashes.view(np.int64) for hashes in build_shingle_sets(texts, width)
        ],
        "array<bigint>",
    )
    members, metrics = materialize_and_measure(
        members, "neighbourhoods", sets=F.count("*")
    )
    member_ids = members.select("set_id")
    return materialize(
        documents.select(_row_id().alias("set_id"), "text")
        .join(
            (
                F.broadcast(member_ids)
                if metrics["sets"] <= _MAX_BROADCAST_IDS
                else member_ids
            ),
            "set_id",
            "left_semi",
        )
        .dropDuplicates(["set_id"])
        .join(members, "set_id")
        .select(*members.columns, shingles.alias("shingles"))
        .select("*", F.posexplode_outer("hubs").alias("place", "hub"))
        .withColumn("earlier_hubs", F.slice("hubs", 1, F.col("place")))
        .drop("hubs", "place"),
        "members",
    )


def _assign_classes(sets: DataFrame, links: DataFrame) -> DataFrame:
    links = materialize(links, "links")
    linked = (
        links.groupBy("set_id").agg(F.sum("links").alias("links")).join(sets, "set_id")
    )
    linked = lookup_join(
        linked,
        find_connected_components(links.select("set_id", "root")),
        {"node": "set_id"},
        "left",
    )
    root = F.coalesce("root", "set_id").alias("root")
    linked = materialize(linked.select("set_id", "first_id", "links", root), "linked")
    class_ids = linked.groupBy("root").agg(F.min("first_id").alias("class_id"))
    labelled_sets = skew_safe_join(linked.drop("first_id"), class_ids, {"root": "root"})
    return sets.join(labelled_sets, "set_id", "left").select(
        "digest",
        F.coalesce("class_id", "first_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
