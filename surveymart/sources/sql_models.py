"""Run user-defined models written as Spark SQL files.

A model is a single query whose result is appended to a target table, named after the file by default. Two header
comments describe that table::

    -- columns: student_key BIGINT, local_id BIGINT
    -- generated key: student_key

``columns`` declares the schema of a user-defined table, so that models can read it before it has any rows.
``generated key`` names a surrogate key that the query omits and the run assigns, above the table's current maximum.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from surveymart.operators.numbering import with_surrogate_keys
from surveymart.schemas import ALL_TABLES, LONG, Table, struct
from surveymart.sizing import get_shuffle_partitions
from surveymart.storage.warehouse import Part, Warehouse

log = logging.getLogger(__name__)

BUNDLED_MODELS = files("surveymart.sources") / "models"

_TABLES_METADATA_KEY = "model_tables"
_SCHOOL_YEAR_FUNCTION = """
CREATE TEMPORARY FUNCTION school_year(moment TIMESTAMP_NTZ, start_month INT DEFAULT 7) RETURNS INT
RETURN year(moment) + CAST(month(moment) >= start_month AS INT)
"""

Parameters = Mapping[str, Any] | None


@dataclass(frozen=True)
class Model:
    """A SQL query and the metadata of its target table."""

    query: str
    table_name: str
    columns: str | None = None
    generated_key: str | None = None

    @classmethod
    def read(cls, file: Traversable, table_name: str | None = None) -> Model:
        """Load a model from a SQL file, given as a ``Path`` or a package resource."""
        query = file.read_text(encoding="utf-8")
        header = dict(
            re.findall(r"^-- (columns|generated key): *(.*\S)", query, re.MULTILINE)
        )
        name = table_name or file.name.removesuffix(".sql")
        return cls(query, name, header.get("columns"), header.get("generated key"))


def get_known_tables(
    warehouse: Warehouse, models: Sequence[Model] = ()
) -> dict[str, Table]:
    """Return built-in tables, tables populated by earlier models and tables declared by ``models``, keyed by name."""
    declared = {
        model.table_name: StructType.fromDDL(model.columns)
        for model in models
        if model.columns
    }
    stored = {
        name: StructType.fromJson(schema)
        for name, schema in (warehouse.note(_TABLES_METADATA_KEY) or {}).items()
    }
    user_tables = {
        name: Table(name, schema) for name, schema in (declared | stored).items()
    }
    return user_tables | {table.name: table for table in ALL_TABLES}


def run_models(
    warehouse: Warehouse, files: Sequence[Traversable], parameters: Parameters = None
) -> list[int]:
    """Run the models in order, appending each result before the next model runs. Return the appended row counts.

    Queries can reference tables by name, ``parameters`` as ``:name``, and the function
    ``school_year(moment, start_month)``. Progress is committed with each model's rows, so an interrupted run resumes
    from the first unfinished model when restarted with the same file names and parameters.
    """
    models = [Model.read(file) for file in files]
    run_key = "models:" + json.dumps(
        [[file.name for file in files], dict(parameters or {})],
        sort_keys=True,
        default=str,
    )
    row_counts = list(warehouse.note(run_key) or [])
    for model in models[len(row_counts) :]:
        table, part = _write_result(warehouse, model, models, parameters)
        row_counts.append(part.rows)
        progress = {run_key: row_counts if len(row_counts) < len(models) else None}
        warehouse.commit(
            add=[part], notes=progress | _build_schema_metadata(warehouse, table, part)
        )
        log.info("%s: appended %d rows", table.name, part.rows)
    return row_counts


def append_model(
    warehouse: Warehouse,
    file: Traversable,
    table_name: str,
    parameters: Parameters = None,
) -> DataFrame:
    """Append a model's result, if non-empty, to the named table and return the appended rows."""
    model = Model.read(file, table_name)
    table, part = _write_result(warehouse, model, [model], parameters)
    warehouse.commit(add=[part], notes=_build_schema_metadata(warehouse, table, part))
    return warehouse.read(table, [part])


def _write_result(
    warehouse: Warehouse, model: Model, models: Sequence[Model], parameters: Parameters
) -> tuple[Table, Part]:
    session = _create_isolated_session(warehouse.spark)
    snapshot = Warehouse(session, warehouse.root)
    tables = get_known_tables(warehouse, models)
    for table in tables.values():
        # Creating a view triggers a file listing, so only register tables that the query might reference.
        if table.name.lower() in f"{model.query} {parameters}".lower():
            snapshot.read(table).createTempView(table.name)
    session.sql(_SCHOOL_YEAR_FUNCTION)
    result = session.sql(model.query, args=dict(parameters or {}))

    key_field = {model.generated_key: LONG} if model.generated_key else {}
    inferred_schema = struct(
        **key_field | {column.name: column.dataType for column in result.schema}
    )
    table = tables.get(model.table_name, Table(model.table_name, inferred_schema))
    if model.generated_key:
        result = with_surrogate_keys(
            result,
            model.generated_key,
            snapshot.read(table),
            get_shuffle_partitions(result),
        )
    return table, warehouse.write(
        table, result.select(*table.schema.names).to(table.schema)
    )


def _build_schema_metadata(
    warehouse: Warehouse, table: Table, part: Part
) -> dict[str, Any]:
    if table in ALL_TABLES or not part.rows:
        return {}
    return {
        _TABLES_METADATA_KEY: {
            **(warehouse.note(_TABLES_METADATA_KEY) or {}),
            table.name: table.schema.jsonValue(),
        }
    }


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's SQL configuration but isolated temporary views and functions."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
