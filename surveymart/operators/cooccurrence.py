"""Item co-occurrence statistics, computed without exploding each array into pairs.

Each task converts a batch of arrays to a matrix and computes the sums for all pairs by matrix multiplication. Only
these partial sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveymart.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Batches whose matrix would exceed this size are split in half, which also limits the cost of many rare items.
_MAX_CELLS = 1 << 18

# Maps each output column name to the exponents applied to the values of a pair's first and second item.
Powers = Mapping[str, tuple[int, int]]


def compute_pair_sums(
    df: DataFrame, group_col: str, entries_col: str, sums: Powers
) -> DataFrame:
    """Compute sums per group and item pair over the arrays that contain both items.

    Args:
        group_col: The grouping column. Must not contain nulls.
        entries_col: An ``array<struct<item, value>>`` column with distinct non-null items and small integer values.
        sums: The exponents for each sum. ``(0, 0)`` counts the arrays, ``(1, 0)`` sums the first item's values,
            ``(1, 1)`` sums the products of both values, and so on.

    Returns:
        One row per group and co-occurring pair, with the group, ``item_a`` < ``item_b``, and the sums.
    """
    item_type = (
        df.schema[entries_col].dataType.elementType["item"].dataType.simpleString()
    )
    key_types = {
        group_col: df.schema[group_col].dataType.simpleString(),
        "item_a": item_type,
        "item_b": item_type,
    }
    schema = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in (key_types | dict.fromkeys(sums, "bigint")).items()
    )
    return (
        df.select(group_col, entries_col)
        .mapInArrow(
            partial(
                _sum_batches,
                sums=dict(sums),
                names=[*key_types, *sums],
                max_cells=_MAX_CELLS,
            ),
            schema,
        )
        .groupBy(*key_types)
        .agg(*[F.sum(name).alias(name) for name in sums])
    )


def _sum_batches(
    batches: Iterator[pa.RecordBatch], sums: Powers, names: list[str], max_cells: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups, lists = batch.columns
        entries = lists.flatten()
        if not len(entries):
            continue
        vocabulary = pc.unique(entries.field("item")).sort()
        rows = np.repeat(
            np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
        )
        items = pc.index_in(entries.field("item"), vocabulary).to_numpy()
        values = entries.field("value").to_numpy()

        group_ids = groups.dictionary_encode().indices.to_numpy()[rows]
        sort_order = np.argsort(group_ids, kind="stable")
        for indices in np.split(
            sort_order, np.flatnonzero(np.diff(group_ids[sort_order])) + 1
        ):
            for first, second, totals in _sum_block(
                rows[indices], items[indices], values[indices], sums, max_cells
            ):
                group = pa.repeat(groups[rows[indices[0]]], len(first))
                yield pa.record_batch(
                    [group, vocabulary.take(first), vocabulary.take(second), *totals],
                    names=names,
                )


def _sum_block(
    rows: np.ndarray,
    items: np.ndarray,
    values: np.ndarray,
    sums: Powers,
    max_cells: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    row_ids, row_idx = np.unique(rows, return_inverse=True)
    item_ids, col_idx = np.unique(items, return_inverse=True)
    height, width = len(row_ids), len(item_ids)
    if height > 1 and max(height, width) * width > max_cells:
        for mask in (row_idx < height // 2, row_idx >= height // 2):
            yield from _sum_block(
                rows[mask], items[mask], values[mask], sums, max_cells
            )
        return

    matrices = {}
    for power in {0}.union(*sums.values()):
        matrices[power] = np.zeros((height, width))
        matrices[power][row_idx, col_idx] = values.astype(float) ** power
    chunk_width = max(1, max_cells // width)
    for start in range(0, width, chunk_width):
        products = {
            (left, right): matrices[left][:, start : start + chunk_width].T
            @ matrices[right]
            for left, right in {(0, 0), *sums.values()}
        }
        first, second = np.nonzero(np.triu(products[0, 0], k=start + 1))
        totals = [
            products[powers][first, second].astype(np.int64) for powers in sums.values()
        ]
        yield item_ids[start + first], item_ids[second], totals
