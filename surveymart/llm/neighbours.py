"""Approximate nearest neighbour search by inner product, using a kd-tree over low-dimensional random projections.

The top levels of the tree partition the vectors into cells, and each task builds the subtree for its own vectors. A
query searches its home cell first. The k-th best score there initialises the chi-square stopping test of
``projected_index``, and the query then probes only the cells that this test cannot prune. To handle skew, large cells
are hash-partitioned into blocks and the queries of a hot block are salted into lanes, so each task holds at most about
``block_rows`` vectors and as many queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from surveymart.llm.batches import as_lists, as_matrix, broadcast_with_code
from surveymart.llm.kd_tree import KdCells
from surveymart.llm.projected_index import (
    ROUNDING_TOLERANCE,
    ProjectedIndex,
    chi_square_quantile,
    project,
)
from surveymart.operators.joins import skew_safe_join
from surveymart.storage.scratch import materialize, materialize_and_measure

_SEED = 0
_SAMPLE_PER_CELL = 64
# A query's cell list can be long, so Arrow batches are limited to this many rows.
_UDF_BATCH_ROWS = 512
_CELL_JOIN_KEYS = {"size": "size", "cell": "cell"}
_BLOCK_JOIN_KEYS = _CELL_JOIN_KEYS | {"block": "block"}


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    *,
    confidence: float = 0.97,
    projections: int = 12,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query, or all vectors if there are fewer.

    Both inputs have an integer ``vec_id`` and an ``embedding``. Returns ``query_id``, a 1-based ``rank``, ``vec_id``
    and the exact ``score`` in double precision, with ties broken by the smaller id. A query never matches its own id or
    vectors of a different dimension. Rows are ignored if their id is null, or their vector is null, zero or has a null
    or non-finite component. Rows are deduplicated by id, keeping the lexicographically greatest vector.

    See ``build_index`` and ``VectorIndex.search`` for the options; call them directly to reuse an index.
    """
    return build_index(vectors, projections=projections, block_rows=block_rows).search(
        queries, k, confidence
    )


def build_index(
    vectors: DataFrame,
    *,
    projections: int = 12,
    block_rows: int = 8192,
    sample_rows: int = 1 << 20,
) -> VectorIndex:
    """Build an index that assigns every valid vector to a cell and a block.

    Args:
        projections: Number of dimensions of the index.
        block_rows: Approximate number of vectors, and of queries, per task.
        sample_rows: Approximate cap on the points sampled to fit the cell boundaries, allowing one cell per 64 points.
            If the vectors would need more cells than that, each cell is split into several blocks.
    """
    if min(projections, block_rows) < 1 or sample_rows < _SAMPLE_PER_CELL:
        raise ValueError(
            f"projections and block_rows must be positive, and sample_rows at least {_SAMPLE_PER_CELL}"
        )
    vectors = _filter_valid_vectors(vectors)
    max_norms = vectors.groupBy("size").agg(
        F.max(_l2_norm()).alias("longest"), F.count("*").alias("rows")
    )
    max_norms, metrics = materialize_and_measure(
        max_norms, "scales", vectors=F.sum("rows")
    )

    def add_projection(df: DataFrame) -> DataFrame:
        with_max_norm = skew_safe_join(df, max_norms.drop("rows"), {"size": "size"})
        return with_max_norm.withColumn(
            "point", _project_embedding(F.col("longest"), projections)
        )

    n_blocks = math.ceil((metrics["vectors"] or 1) / block_rows)
    depth = min(
        (n_blocks - 1).bit_length(), (sample_rows // _SAMPLE_PER_CELL).bit_length() - 1
    )
    sample = np.empty((0, projections), np.float32)
    if depth:
        n_samples = min(sample_rows, 8 * _SAMPLE_PER_CELL << depth, metrics["vectors"])
        points = (
            add_projection(vectors.sample(n_samples / metrics["vectors"], seed=_SEED))
            .select("point")
            .toArrow()["point"]
        )
        sample = points.combine_chunks().flatten().to_numpy().reshape(-1, projections)
    cells = broadcast_with_code(vectors.sparkSession, KdCells(sample, depth))

    indexed = (
        add_projection(_deduplicate_by_id(vectors))
        .withColumn("cell", _assign_cell(cells))
        .drop("point")
    )
    indexed = materialize(indexed, "vectors")
    blocks = materialize(
        indexed.groupBy(*_CELL_JOIN_KEYS).agg(
            F.ceil(F.count("*") / block_rows).alias("blocks")
        ),
        "blocks",
    )
    indexed = (
        skew_safe_join(indexed, blocks, _CELL_JOIN_KEYS)
        .withColumn("block", _hash_bucket("blocks"))
        .drop("blocks")
    )
    return VectorIndex(indexed, blocks, cells, projections, block_rows)


@dataclass(frozen=True)
class VectorIndex:
    """A partitioned index for approximate nearest neighbour search.

    Attributes:
        vectors: The vectors with their assigned cell and block.
        blocks: The number of blocks in each cell.
        cells: The broadcast cell boundaries.
    """

    vectors: DataFrame
    blocks: DataFrame
    cells: Broadcast
    projections: int
    block_rows: int

    def search(
        self, queries: DataFrame, k: int = 20, confidence: float = 0.97
    ) -> DataFrame:
        """Return each query's neighbours, as described in ``find_nearest_neighbours``.

        Each of the true top ``k`` is found with probability at least ``confidence``.
        """
        home_matches, probes = self.route(queries, k, confidence)
        candidates = home_matches.union(self._visit(probes, k, confidence))
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= k)

    def route(
        self, queries: DataFrame, k: int, confidence: float
    ) -> tuple[DataFrame, DataFrame]:
        """Return each query's top matches in one block of its home cell, and one row per remaining block to probe."""
        if k < 1 or not 0 < confidence < 1:
            raise ValueError("k must be positive, and confidence between 0 and 1")
        queries = _deduplicate_by_id(_filter_valid_vectors(queries)).withColumn(
            "point", _project_embedding(_l2_norm(), self.projections)
        )
        queries = materialize(
            queries.withColumn("home", _assign_cell(self.cells)), "queries"
        )
        home_probes = skew_safe_join(
            queries.withColumn("cell", F.col("home")), self.blocks, _CELL_JOIN_KEYS
        )
        home_probes = home_probes.withColumns(
            {"block": _hash_bucket("blocks"), "floor": F.lit(-math.inf)}
        )
        home_matches = materialize(self._visit(home_probes, k, confidence), "nearby")

        kth_scores = (
            home_matches.groupBy(F.col("query_id").alias("vec_id"))
            .agg(
                F.min("score").alias("floor"),
                F.max("longest").alias("longest"),
                F.count("*").alias("found"),
            )
            .where(F.col("found") == k)
        )
        cosine = F.col("floor") / _l2_norm() / F.col(
            "longest"
        ) - ROUNDING_TOLERANCE * F.col("size")
        radius_sq = F.coalesce(
            chi_square_quantile(confidence, self.projections) * (2 - 2 * cosine),
            F.lit(math.inf),
        )
        routes = queries.join(kth_scores, "vec_id", "left").select(
            *queries.drop("point").columns,
            F.coalesce("floor", F.lit(-math.inf)).alias("floor"),
            _find_cells_in_radius(self.cells, radius_sq).alias("cells"),
        )
        cell_probes = (
            materialize(routes, "routes")
            .withColumn("cell", F.explode("cells"))
            .drop("cells")
        )
        return home_matches, (
            skew_safe_join(cell_probes, self.blocks, _CELL_JOIN_KEYS)
            .withColumn("block", _explode_buckets("blocks"))
            .where(
                (F.col("cell") != F.col("home"))
                | (F.col("block") != _hash_bucket("blocks"))
            )
        )

    def _visit(self, probes: DataFrame, k: int, confidence: float) -> DataFrame:
        """For each query and block, return the top ``k`` vectors found before the stopping test ends the search."""
        projections = self.projections

        def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
            block = block.sort_by("vec_id")
            vectors = as_matrix(block["embedding"])
            max_norm = block["longest"][0].as_py()
            index = ProjectedIndex(
                block["vec_id"].to_numpy(), vectors, max_norm, projections, _SEED
            )
            query_ids = queries["vec_id"].to_numpy()
            requests = zip(
                query_ids, as_matrix(queries["embedding"]), queries["floor"].to_pylist()
            )
            ids, scores = zip(
                *(
                    index.search(qid, query, k, confidence, min_score)
                    for qid, query, min_score in requests
                )
            )
            match_query_ids = np.repeat(query_ids, list(map(len, ids)))
            columns = [
                match_query_ids,
                np.concatenate(ids),
                np.concatenate(scores),
                np.full(len(match_query_ids), max_norm),
            ]
            return pa.table(columns, ["query_id", "vec_id", "score", "longest"])

        lanes = materialize(
            probes.groupBy(*_BLOCK_JOIN_KEYS).agg(
                F.ceil(F.count("*") / self.block_rows).alias("lanes")
            ),
            "lanes",
        )
        group_keys = [*_BLOCK_JOIN_KEYS, "lane"]
        salted_queries = skew_safe_join(probes, lanes, _BLOCK_JOIN_KEYS).withColumn(
            "lane", _hash_bucket("lanes")
        )
        salted_queries = salted_queries.select(
            *group_keys, "vec_id", "embedding", "floor"
        ).groupBy(*group_keys)
        salted_vectors = skew_safe_join(
            self.vectors, lanes, _BLOCK_JOIN_KEYS
        ).withColumn("lane", _explode_buckets("lanes"))
        salted_vectors = salted_vectors.select(
            *group_keys, "vec_id", "embedding", "longest"
        ).groupBy(*group_keys)
        return salted_queries.cogroup(salted_vectors).applyInArrow(
            search_block, "query_id bigint, vec_id bigint, score double, longest double"
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so checking the largest absolute component also catches NaN.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = F.forall("embedding", F.isnotnull)
    is_valid = (
        F.col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    return df.where(is_valid).select(
        F.col("vec_id").cast("bigint"), "embedding", F.size("embedding").alias("size")
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding"))
    )


def _l2_norm() -> Column:
    return F.aggregate("embedding", F.lit(0.0), F.hypot)


def _hash_bucket(count_col: str) -> Column:
    """Hash ``vec_id`` into a bucket, taking the number of buckets from ``count_col``.

    The column name is hashed too, so that block and lane assignments are independent.
    """
    return F.pmod(F.xxhash64("vec_id", F.lit(count_col)), F.col(count_col))


def _explode_buckets(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _project_embedding(scale: Column, projections: int) -> Column:
    def project_batch(embeddings: pa.Array, scales: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        points = np.empty((len(dims), projections), np.float32)
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            points[rows] = project(
                as_matrix(embeddings.take(rows)) / scales.to_numpy()[rows, None],
                projections,
                _SEED,
            )
        return as_lists(points)

    return _apply_batched_udf(project_batch, "array<float>", F.col("embedding"), scale)


def _assign_cell(cells: Broadcast) -> Column:
    return _apply_batched_udf(
        lambda points: cells.value.cell_of(as_matrix(points)), "int", F.col("point")
    )


def _find_cells_in_radius(cells: Broadcast, radius_sq: Column) -> Column:
    def find_cells(points: pa.Array, radii_sq: pa.Array) -> list[np.ndarray]:
        return list(map(cells.value.within, as_matrix(points), radii_sq.to_numpy()))

    return _apply_batched_udf(find_cells, "array<int>", F.col("point"), radius_sq)


def _apply_batched_udf(
    func: Callable[..., pa.Array | Sequence], return_type: str, *columns: Column
) -> Column:
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _UDF_BATCH_ROWS):
                yield pa.array(
                    func(*batch[start : start + _UDF_BATCH_ROWS].flatten()), arrow_type
                )

    return F.arrow_udf(process_batches, spark_type)(F.struct(*columns))
