"""Lookup joins on computed join keys.

None of them uses a broadcast hint. Spark broadcasts a side only when its size is below
``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from surveymart.functions.names import quote_identifier, unique_column_name
from surveymart.functions.text import ColumnOrName, as_column
from surveymart.sizing import fits_broadcast, has_small_inputs, get_shuffle_partitions
from surveymart.storage.scratch import materialize

# Maps each key column of the lookup to the left-side expression it must equal.
JoinKeys = Mapping[str, ColumnOrName]

# Hot keys are detected from a sample. Sampling only affects partition balance; every row is still joined.
_HOT_KEY_SAMPLE_FRACTION = 0.01

# These join types drop unmatched lookup rows, so replicating the lookup does not change the result.
_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Equi-join to ``lookup`` and drop its key columns. Null keys never match, and matches are not deduplicated."""
    aliases = {name: unique_column_name(df, f"_key_{name}") for name in keys}
    condition = [as_column(expr) == F.col(aliases[name]) for name, expr in keys.items()]
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: JoinKeys,
    how: str = "inner",
    *,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup_join`` that handles skewed keys in ``df`` and a lookup that grows with the data.

    Skew is harmless as long as either side is small enough to broadcast. Otherwise, each hot key is salted across
    several tasks, and the lookup rows for that key are replicated to each of them.

    Args:
        key_source: A DataFrame to sample for hot keys, if that is cheaper than recomputing ``df``. It only
            affects partition balance, never the join result.
    """
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(f"how must be one of {_SALTABLE_JOIN_TYPES}, not {how!r}")
    if fits_broadcast(lookup) or has_small_inputs(df):
        return lookup_join(df, lookup, keys, how)
    # Spark greatly overestimates the size of derived DataFrames. Materialize the lookup to get its actual size.
    lookup = materialize(lookup, "lookup")
    if fits_broadcast(lookup):
        return lookup_join(df, lookup, keys, how)
    return _salted_join(df, lookup, keys, how, df if key_source is None else key_source)


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: JoinKeys, how: str, key_source: DataFrame
) -> DataFrame:
    # Cast the left-side keys to the lookup's types so that equal keys hash the same on both sides.
    left_hash = F.xxhash64(
        *[
            as_column(expr).try_cast(lookup.schema[name].dataType)
            for name, expr in keys.items()
        ]
    )
    salt_counts = find_hot_keys(key_source, left_hash)
    if not salt_counts:
        return lookup_join(df, lookup, keys, how)
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )

    def get_salt_count(key_hash: Column) -> Column:
        return F.when(
            key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
        ).otherwise(1)

    # The partition id spreads identical rows, and the column values spread rows within a partition. Both are
    # reproducible on task retry.
    salt_col = unique_column_name(df, "_salt")
    salted = df.withColumn(
        salt_col,
        F.pmod(
            F.hash(F.spark_partition_id(), *_select_salt_columns(df)),
            get_salt_count(left_hash),
        ),
    )
    replicated = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), get_salt_count(F.xxhash64(*keys)) - 1))
    )
    return lookup_join(salted, replicated, {**keys, salt_col: salt_col}, how).drop(
        salt_col
    )


def _select_salt_columns(df: DataFrame) -> list[str]:
    """Return the first few numeric or string columns, typically ids. Hashing all would prevent column pruning."""
    candidates = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | StringType)
    ]
    return [
        quote_identifier(name) for name in candidates if df.columns.count(name) == 1
    ][:3]


def find_hot_keys(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return the number of salt buckets for each key hash with more rows than an average task.

    Each bucket holds about a quarter of an average task's rows. There are fewer hot keys than tasks, which bounds the
    data collected to the driver.
    """
    num_tasks = get_shuffle_partitions(df)
    counts = (
        df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .select(key_hash.alias("key"))
        .rollup("key")
        .count()
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(num_tasks + 1))
    rows_per_task = max(top_counts.pop(None, 0) / num_tasks, 1)
    return {
        key: math.ceil(4 * count / rows_per_task)
        for key, count in top_counts.items()
        if count > rows_per_task
    }


def band_join(
    df: DataFrame,
    bands: DataFrame,
    *,
    key: tuple[str, str],
    value: str,
    between: tuple[str, str],
    how: str = "inner",
) -> DataFrame:
    """Range-join each row to every band with the same key whose inclusive bounds contain ``value``.

    ``key`` names the join key in ``df`` and in ``bands``. The equality condition lets Spark use a hash or sort-merge
    join, with the range condition evaluated on its matches.
    """
    row_key, band_key = map(F.col, key)
    return df.join(
        bands, (row_key == band_key) & F.col(value).between(*map(F.col, between)), how
    )
