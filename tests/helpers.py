"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
import hypothesis
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from surveymart.schemas import ALL_TABLES, Table

Rows = Iterable[Mapping[str, Any]]

# Keep the example count low because each example runs a Spark job.
few_examples = hypothesis.settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def make_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table with the given table's schema, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(table.schema))


def write_rows(path: Path, table: Table, rows: Rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def write_tables(output_dir: Path, rows_by_table: Mapping[Table, Rows]) -> str:
    """Write every table as Parquet and return the directory. Tables not provided are written empty."""
    for table in ALL_TABLES:
        write_rows(
            output_dir / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(output_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def to_multiset(df: DataFrame, *names: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only the named columns."""
    return Counter(tuple(row) for row in (df.select(*names) if names else df).collect())


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString(), (
        actual.dtypes,
        expected_schema,
    )
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _same_value(first: Any, second: Any) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second


# Disable auto-broadcast and partition coalescing so small tables use the same join strategy as large ones.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
