"""Resolve tables from a location, which is either a warehouse or a plain directory of ``<table>.parquet`` files."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from surveymart.schemas import Table
from surveymart.storage.scratch import new_scratch_path
from surveymart.storage.warehouse import Warehouse


@dataclass(frozen=True)
class ParquetFolder:
    """A directory that stores each table as a file or subdirectory named ``<table>.parquet``."""

    spark: SparkSession
    root: str

    def paths(self, table: Table) -> list[str]:
        """Return the table's data paths."""
        return [f"{self.root.rstrip('/')}/{table.name}.parquet"]

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(table.schema).parquet(*self.paths(table))


def open_tables(spark: SparkSession, location: str) -> Warehouse | ParquetFolder:
    """Open the warehouse at ``location``, falling back to a plain Parquet directory if there is none."""
    warehouse = Warehouse(spark, str(location))
    return warehouse if warehouse.version else ParquetFolder(spark, str(location))


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a single table from ``location``."""
    return open_tables(spark, location).read(table)


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from the same snapshot of ``location``."""
    return list(map(open_tables(spark, location).read, tables))


def attach_tables(
    warehouse: Warehouse, source: Warehouse | ParquetFolder, tables: Collection[Table]
) -> None:
    """Register the source tables in the warehouse without copying their data."""
    if isinstance(source, Warehouse):
        warehouse.attach_from(source, tables)
    else:
        warehouse.attach({table: source.paths(table) for table in tables})


def create_scratch_warehouse(
    spark: SparkSession, location: str, tables: Collection[Table] = ()
) -> Warehouse:
    """Create a warehouse in scratch storage and attach the given tables without copying their data.

    Jobs can write to it without modifying the tables at ``location``.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    attach_tables(warehouse, open_tables(spark, location), tables)
    return warehouse
