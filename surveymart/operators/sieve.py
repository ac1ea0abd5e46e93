"""A bitmap pre-filter that isolates the few wide rows that need a shuffle, so that the rest can skip it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.storage.scratch import materialize

# The bitmap is a table of 64-bit words. It has at most this many 16-byte rows, regardless of the number of keys.
_BITMAP_WORDS = 1 << 20


def key_hash(key_col: str) -> Column:
    """Return the ``key_hash`` column that ``split_by_key_bitmap`` matches on. Null is treated as a regular key."""
    return F.xxhash64(key_col).alias("key_hash")


def split_by_key_bitmap(
    df: DataFrame, key_col: str, target_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows whose ``key_hash`` may be in ``target_hashes`` and the remaining rows.

    Each output scans ``df`` without shuffling it. The hashes are broadcast as a bitmap of bounded size, so the first
    output includes false positives: about 1.5% of the other keys per million target keys. The caller must apply
    exact matching to that output.
    """

    def get_word_index(hash_col: Column) -> Column:
        return F.pmod(F.shiftright(hash_col, 6), _BITMAP_WORDS)

    def get_bit_mask(hash_col: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), hash_col.bitwiseAND(63).cast("int")
        )

    target_hash = F.col("key_hash")
    row_hash = key_hash(key_col)
    words = target_hashes.groupBy(get_word_index(target_hash).alias("_word")).agg(
        F.bit_or(get_bit_mask(target_hash)).alias("_bits")
    )
    bitmap = F.broadcast(materialize(words, "sieve"))
    is_set = (get_word_index(row_hash) == F.col("_word")) & (
        get_bit_mask(row_hash).bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")
