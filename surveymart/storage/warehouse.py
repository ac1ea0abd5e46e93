"""Parquet tables with atomic commits.

Overwriting a Parquet directory loses the table if the write fails, and retrying an append duplicates rows. Instead,
every write goes to a new directory, and a small JSON manifest lists the directories that make up each table::

    <root>/_manifests/0000000007.json
    <root>/fact_response/write=<id>/question_key=824/part-*.parquet

A change is committed by creating the next manifest. Jobs store their progress in the same manifest, as notes, so
data and progress stay consistent after a crash. Files are never deleted; see ``Warehouse.unused_folders``.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from surveymart.schemas import Table
from surveymart.sizing import has_small_inputs
from surveymart.storage import files
from surveymart.storage.exports import rebalance_for_write, write_unsorted

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentModificationError(RuntimeError):
    """Another writer committed to the warehouse after this instance was opened."""


@dataclass(frozen=True)
class Part:
    """An immutable directory of table data.

    ``folder`` is relative to the warehouse root. For attached external files it is a URI, and ``rows`` is unknown.
    A ``divided`` part is partitioned by one column, and ``dropped`` lists its logically deleted partitions.
    """

    table: str
    folder: str
    rows: int | None = None
    divided: bool = False
    dropped: list[str] = field(default_factory=list)

    @property
    def is_attached(self) -> bool:
        """Whether the files are external to the warehouse."""
        return bool(urlparse(self.folder).scheme)


@dataclass(frozen=True)
class Change:
    """An uncommitted set of parts to add and remove."""

    add: Sequence[Part] = ()
    remove: Sequence[Part] = ()

    @classmethod
    def of_all(cls, changes: Collection[Change]) -> Change:
        """Combine changes to different tables into a single change."""
        return cls(
            [part for change in changes for part in change.add],
            [part for change in changes for part in change.remove],
        )


class Warehouse:
    """A snapshot of the tables under a root directory, taken on open and updated by this instance's commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        manifest_path = files.find_last_match(spark, f"{self.root}/_manifests/*.json")
        manifest = (
            json.loads(files.read_text(spark, manifest_path)) if manifest_path else {}
        )
        self.version: int = manifest.get("version", 0)
        self._parts = [Part(**part) for part in manifest.get("parts", ())]
        self._notes: dict[str, Any] = manifest.get("notes", {})

    def parts(self, table: Table) -> list[Part]:
        """Return the table's parts, from least to most recently changed."""
        return [part for part in self._parts if part.table == table.name]

    def paths(self, table: Table) -> list[str]:
        """Return the full paths of the table's parts."""
        return [self._path(part) for part in self.parts(table)]

    def note(self, key: str) -> Any:
        """Return the JSON value last committed under ``key``, or ``None``."""
        return self._notes.get(key)

    def read(self, table: Table, parts: Iterable[Part] | None = None) -> DataFrame:
        """Read the table, or only the given ``parts``. Later commits do not affect the returned DataFrame."""
        selected_parts = [
            part
            for part in (self.parts(table) if parts is None else parts)
            if part.rows != 0
        ]
        if not selected_parts:
            return (
                self.spark.range(1)
                .select(F.lit(None).cast(table.schema).alias("row"))
                .select("row.*")
                .limit(0)
            )

        # All paths in a scan must share a partition layout, and attached directories can have any layout.
        path_groups = defaultdict(list)
        for part in selected_parts:
            path_groups[
                part.is_attached and part.folder, part.divided, tuple(part.dropped)
            ].append(self._path(part))
        scans = []
        for (attached, is_partitioned, dropped), paths in path_groups.items():
            options = (
                {"basePath": f"{self.root}/{table.name}"}
                if is_partitioned and not attached
                else {}
            )
            scan = (
                self.spark.read.schema(table.schema).options(**options).parquet(*paths)
            )
            scans.append(scan.filter(~_partition_filter(dropped)) if dropped else scan)
        return reduce(
            DataFrame.union, [scan.select(*table.schema.names) for scan in scans]
        )

    def write(self, table: Table, rows: DataFrame, is_clustered: bool = False) -> Part:
        """Write rows to a new directory. They are not visible in the table until the part is committed.

        Set ``is_clustered`` to skip the shuffle when the rows are already clustered by the partition column.
        """
        folder = self._new_folder(table)
        observation = Observation()
        rows = rows.select(*table.schema.names)
        is_partitioned = bool(table.divided_by) and (
            table.always_divided or not has_small_inputs(rows)
        )
        partition_col = table.divided_by if is_partitioned else None
        rows = (
            rows if is_clustered else rebalance_for_write(rows, partition_col)
        ).observe(observation, F.count("*").alias("rows"))
        if is_partitioned and (is_clustered or table.wide_rows):
            write_unsorted(rows, f"{self.root}/{folder}", partition_col)
        else:
            rows.write.parquet(f"{self.root}/{folder}", partitionBy=partition_col)
        return Part(table.name, folder, observation.get["rows"], is_partitioned)

    def write_split(
        self, rows: DataFrame, flag_col: str, if_true: Table, if_false: Table
    ) -> tuple[Part, Part]:
        """Write parts for two tables in a single pass, routing rows by a non-null boolean column."""
        folder = self._new_folder(if_true)
        observation = Observation()
        counts = F.count_if(flag_col).alias("true"), F.count_if(~F.col(flag_col)).alias(
            "false"
        )
        write_unsorted(
            rows.observe(observation, *counts), f"{self.root}/{folder}", flag_col
        )
        return (
            Part(if_true.name, f"{folder}/{flag_col}=true", observation.get["true"]),
            Part(if_false.name, f"{folder}/{flag_col}=false", observation.get["false"]),
        )

    def rewrite(
        self,
        table: Table,
        concerned: Transform,
        change: Transform,
        *,
        keeps_balance: bool = False,
    ) -> Change:
        """Prepare a copy-on-write update that applies ``change`` only to parts with rows selected by ``concerned``.

        In a partitioned part, only the matching partitions are replaced. Set ``keeps_balance`` if ``change``
        preserves clustering by the partition column, so that the rows can be written back without a shuffle.
        """
        parts = self.parts(table)
        matches = self._subfolders_holding(table, parts, concerned)
        if not matches:
            return Change()
        unpartitioned_df = self.read(
            table, [parts[index] for index in matches if not parts[index].divided]
        )
        affected_dfs = [
            (
                rebalance_for_write(unpartitioned_df, table.divided_by)
                if keeps_balance
                else unpartitioned_df
            )
        ]
        retained_parts = []
        for index, partitions in matches.items():
            if (part := parts[index]).divided:
                affected_dfs.append(
                    self.read(table, [part]).filter(_partition_filter(partitions))
                )
                retained_count = part.rows - affected_dfs[-1].count()
                retained_parts.append(
                    replace(
                        part, rows=retained_count, dropped=part.dropped + partitions
                    )
                )
        rewritten_part = self.write(
            table, change(reduce(DataFrame.union, affected_dfs)), keeps_balance
        )
        return Change(
            [*retained_parts, rewritten_part], [parts[index] for index in matches]
        )

    def rewrite_divisions(
        self,
        table: Table,
        partition_values: Collection[object],
        change: Transform,
        *,
        keeps_balance: bool = False,
    ) -> Change:
        """Prepare a ``rewrite`` for the given partition values. All other partitions are pruned from the scan."""
        if not partition_values:
            return Change()
        literals = [
            F.lit(value).cast(table.schema[table.divided_by].dataType)
            for value in partition_values
        ]
        predicate = F.col(table.divided_by).isin(literals)
        return self.rewrite(
            table,
            lambda rows: rows.filter(predicate),
            change,
            keeps_balance=keeps_balance,
        )

    def without(self, table: Table, condition: Column) -> Change:
        """Prepare a change that deletes the rows where ``condition`` is true."""
        keep_condition = ~condition.eqNullSafe(True)
        return self.rewrite(
            table,
            lambda rows: rows.filter(condition),
            lambda rows: rows.filter(keep_condition),
        )

    def count(self, table: Table, parts: Iterable[Part]) -> int:
        """Return the total row count of the given parts."""
        return sum(
            self.read(table, [part]).count() if part.rows is None else part.rows
            for part in parts
        )

    def commit(
        self,
        add: Sequence[Part] = (),
        remove: Sequence[Part] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically add and remove parts across tables and update notes.

        Empty parts are skipped, and setting a note to ``None`` removes it.
        """
        parts = [part for part in self._parts if part not in remove] + [
            part for part in add if part.rows != 0
        ]
        merged_notes = {
            key: value
            for key, value in {**self._notes, **(notes or {})}.items()
            if value is not None
        }
        if parts == self._parts and merged_notes == self._notes:
            return
        version = self.version + 1
        manifest = json.dumps(
            {
                "version": version,
                "parts": list(map(asdict, parts)),
                "notes": merged_notes,
            },
            indent=1,
        )
        try:
            files.create_text_file(
                self.spark, f"{self.root}/_manifests/{version:010d}.json", manifest
            )
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"{self.root} has moved past version {self.version}"
            ) from error
        self.version, self._parts, self._notes = (
            version,
            parts,
            json.loads(manifest)["notes"],
        )
        log.debug("%s is at version %d", self.root, version)

    def append(self, table: Table, rows: DataFrame) -> Part:
        """Append rows to the table. Nothing is committed if the input is empty."""
        part = self.write(table, rows)
        self.commit(add=[part])
        log.info("%s: appended %d rows", table.name, part.rows)
        return part

    def replace(self, table: Table, rows: DataFrame) -> Part:
        """Overwrite the table with ``rows``, which may be derived from it. A failed write leaves it unchanged."""
        part = self.write(table, rows)
        self.commit(add=[part], remove=self.parts(table))
        log.info("%s: replaced by %d rows", table.name, part.rows)
        return part

    def compact(self, table: Table, max_parts: int = 64) -> None:
        """If the table has more than ``max_parts`` parts, merge the smaller half of them into one."""
        parts = sorted(
            (part for part in self.parts(table) if part.rows),
            key=lambda part: part.rows,
        )
        if len(parts) > max_parts:
            smallest_parts = parts[: len(parts) // 2 + 1]
            self.commit(
                add=[self.write(table, self.read(table, smallest_parts))],
                remove=smallest_parts,
            )

    def attach(self, paths: Mapping[Table, Sequence[str]]) -> None:
        """Replace each table's contents with external Parquet files. The files are never copied or modified."""
        attached_parts = [
            Part(table.name, files.qualify_path(self.spark, path))
            for table in paths
            for path in paths[table]
        ]
        self.commit(
            add=attached_parts,
            remove=[part for table in paths for part in self.parts(table)],
        )

    def attach_from(self, source: Warehouse, tables: Collection[Table]) -> None:
        """Attach the current snapshot of the given tables from another warehouse; see ``attach``."""
        attached_parts = [
            replace(part, folder=source._path(part))
            for table in tables
            for part in source.parts(table)
        ]
        self.commit(
            add=attached_parts,
            remove=[part for table in tables for part in self.parts(table)],
        )

    def unused_folders(self) -> list[str]:
        """List directories that no table or note references. They can be deleted once no job reads or writes them."""
        if not self.version:
            raise FileNotFoundError(
                f"{self.root} has no manifest to tell used folders from unused ones"
            )
        references_json = json.dumps(
            [[part.folder for part in self._parts], self._notes]
        )
        split_dirs = files.matches(
            self.spark, f"{self.root}/*/write=*/*={{true,false}}"
        )
        split_parents = {split_dir.rpartition("/")[0] for split_dir in split_dirs}
        unsplit_dirs = [
            folder
            for folder in files.matches(self.spark, f"{self.root}/*/write=*")
            if folder not in split_parents
        ]
        unused_dirs = [
            folder
            for folder in unsplit_dirs + split_dirs
            if folder[folder.rindex("write=") :] not in references_json
        ]
        managed_parts = [part for part in self._parts if not part.is_attached]
        dropped_dirs = [
            f"{self._path(part)}/{partition}"
            for part in managed_parts
            for partition in part.dropped
        ]
        return unused_dirs + [
            folder for folder in dropped_dirs if files.matches(self.spark, folder)
        ]

    def _subfolders_holding(
        self, table: Table, parts: Sequence[Part], concerned: Transform
    ) -> dict[int, list[str]]:
        """Map the index of each part with rows selected by ``concerned`` to the partitions that contain them."""
        if len(parts) < 2 and not any(part.divided for part in parts):
            return dict.fromkeys(range(len(parts)), [])

        def read_with_location(index: int, part: Part) -> DataFrame:
            partition = (
                _partition_path(table.divided_by)
                if part.divided
                else F.lit(None).cast("string")
            )
            return self.read(table, [part]).withColumns(
                {"_part": F.lit(index), "_subfolder": partition}
            )

        matched_df = concerned(
            reduce(
                DataFrame.union,
                [read_with_location(index, part) for index, part in enumerate(parts)],
            )
        )
        return dict(
            sorted(
                matched_df.groupBy("_part")
                .agg(F.sort_array(F.collect_set("_subfolder")))
                .collect()
            )
        )

    def _new_folder(self, table: Table) -> str:
        return f"{table.name}/write={uuid4().hex}"

    def _path(self, part: Part) -> str:
        return part.folder if part.is_attached else f"{self.root}/{part.folder}"


def _partition_path(partition_col: str) -> Column:
    return F.concat(
        F.lit(f"{partition_col}="),
        F.coalesce(F.col(partition_col).cast("string"), F.lit(_NULL_PARTITION)),
    )


def _partition_filter(partitions: Sequence[str]) -> Column:
    """Build a predicate on the partition column only, so Spark can prune partitions without opening any files."""
    return _partition_path(partitions[0].partition("=")[0]).isin(*partitions)
