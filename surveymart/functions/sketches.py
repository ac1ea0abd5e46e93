"""Fixed-size sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveymart.functions.text import ColumnOrName

# 2^14 registers give a standard error of about 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _LOG_REGISTERS
    )
