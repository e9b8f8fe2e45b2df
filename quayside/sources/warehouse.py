"""A warehouse of plain Parquet tables with atomic multi-table transactions.

A job writes to a private staging directory and commits by renaming that directory::

    <location>/version=00000007/table=stg_orders/part-....parquet
    <location>/version=00000007/_tables.json

The ``_tables.json`` manifest lists the directories, new and existing, that make up each table.
Committed files are never modified or deleted, so readers keep a consistent snapshot while other
jobs commit, and a failed job leaves every table unchanged. The file system must support atomic
directory renames.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.catalog import TABLES
from quayside.catalog.model import Field, PartitionSpec, Table
from quayside.operators.conform import apply_defaults
from quayside.operators.joins import union_all
from quayside.runtime import configure, new_shared_path
from quayside.sources.files import FileSystem, escape_glob_path

# Partition column (and directory prefix) that identifies a row's target table.
TARGET = "table"

PARQUET_OPTIONS = {
    # One task reads a whole row group, which would take minutes to parse at the default size.
    "parquet.block.size": str(8 << 20),
    # Most of the bytes are UUIDs, which zstd halves in size and Snappy cannot compress.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_MANIFEST_FILE = "_tables.json"
_PUBLISH_LOCK = threading.Lock()


class ConcurrentUpdateError(RuntimeError):
    """Raised when another job committed first. Nothing was changed, so it is safe to retry."""


class Warehouse:
    """Versioned tables stored at ``location``. ``warehouse[name]`` reads a table's latest version.

    If ``location`` is omitted, this is a new, empty warehouse in the session's shared directory.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        location = new_shared_path(spark, "warehouse") if location is None else location
        self.spark = configure(spark)
        self.files = FileSystem(spark, location)
        self.location = self.files.absolute(location)
        self._latest = Snapshot(self, 0, {}, {})

    def __getitem__(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (default: latest). Version 0 is always empty."""
        if version is None:
            self._latest = latest = self.snapshot(self._latest_version())
            return latest
        if version == (cached := self._latest).version:
            return cached
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = self.files.read_text(
            f"{self.location}/{_folder(version)}/{_MANIFEST_FILE}"
        )
        return Snapshot(self, version, **json.loads(manifest))

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an error."""
        staging_dir = f"{self.location}/_unpublished/{uuid.uuid4().hex}"
        transaction = Transaction(self.snapshot(), staging_dir)
        try:
            yield transaction
            transaction.publish()
        finally:
            self.files.remove(staging_dir)

    def published_files(self, table: Table) -> str:
        """Return a glob for all files ever committed to a table, e.g. to stream its appends."""
        return f"{escape_glob_path(self.location)}/version=*/{TARGET}={table.name}"

    def _latest_version(self) -> int:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        version, step = self._latest.version, 1
        while step:
            if self.files.exists(f"{self.location}/{_folder(version + step)}"):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class Snapshot:
    """One version of the warehouse: its tables and job progress metadata (``notes``)."""

    def __init__(self, warehouse: Warehouse, version: int, tables: dict, notes: dict):
        self.warehouse = warehouse
        self.version = version
        self.tables = tables
        self.notes = notes
        self._frames: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table. A catalog table that has never been written is empty."""
        if name not in self._frames:
            self._frames[name] = self.read(name, self.folders(name))
        return self._frames[name]

    def folders(
        self, name: str, partition_values: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's directories, optionally filtered by partition value.

        Paths are relative to the warehouse, except for attached data, which uses full URIs.
        """
        paths = self.tables[name]["folders"] if name in self else []
        return (
            paths
            if partition_values is None
            else [
                path
                for path in paths
                if _parse_partition_value(path) in partition_values
            ]
        )

    def holds_any(self, tables: Iterable[Table]) -> bool:
        """Return whether data has been written to any of the tables."""
        return any(self.folders(table.name) for table in tables)

    def changed_since(self, tables: Iterable[Table], version: int) -> bool:
        """Return whether any of the tables was modified after ``version``."""
        previous = self.warehouse.snapshot(version)
        return any(
            self.folders(table.name) != previous.folders(table.name) for table in tables
        )

    def added_since(self, name: str, version: int) -> DataFrame:
        """Read the rows written to a table after ``version``, without scanning older files."""
        previous = set(self.warehouse.snapshot(version).folders(name))
        return self.read(
            name, [folder for folder in self.folders(name) if folder not in previous]
        )

    def layout_values(self, name: str) -> set[str]:
        """Return a table's distinct partition values."""
        return set(map(_parse_partition_value, self.folders(name)))

    def partitions(self, name: str, partition_values: Collection[str]) -> DataFrame:
        """Read only the given partitions of a table."""
        return self.read(name, self.folders(name, partition_values))

    def stacked(self, tables: Iterable[Table], field: Field) -> DataFrame:
        """Union a shared column across tables with ``table_name``, one scan per partition spec."""
        metadata = {"columns": {field.name: field.kind.sql_type, TARGET: "string"}}
        folders_by_spec: dict[PartitionSpec | None, list[str]] = defaultdict(list)
        for table in tables:
            folders_by_spec[table.layout] += self.folders(table.name)
        scans = (
            self._scan(metadata | {"partitioned_by": TARGET}, folders)
            for folders in folders_by_spec.values()
        )
        return union_all(scans).withColumnRenamed(TARGET, "table_name")

    def read(self, name: str, folders: list[str]) -> DataFrame:
        """Read the given directories of a table."""
        return self._scan(
            self.tables.get(name) or _build_table_metadata(TABLES[name]), folders
        )

    def _scan(self, metadata: dict, folders: list[str]) -> DataFrame:
        return _read_folders(
            self.warehouse.spark, metadata, self.warehouse.location, folders
        )


class Transaction:
    """A job's pending writes. Threads may write concurrently, but only to different tables."""

    def __init__(self, base: Snapshot, staging_dir: str):
        self.base = base
        self.spark = base.warehouse.spark
        self._files = base.warehouse.files
        self._private_folder = staging_dir
        self._changes: dict[str, tuple[Table, list[str], list[str]]] = {}
        self._notes: dict[str, Any] = {}

    @property
    def has_writes(self) -> bool:
        return bool(self._changes)

    def create(self, table: Table) -> None:
        """Create an empty table if it does not already exist."""
        if table.name not in self.base and table.name not in self._changes:
            self._record(table, kept=[], written=[])

    def attach(self, table: Table, path: str) -> None:
        """Add existing Parquet data to an unpartitioned table without copying it."""
        if table.layout:
            raise ValueError(f"{table.name} is partitioned; append to it instead.")
        uri = FileSystem(self.spark, path).absolute(path)
        if uri not in (existing_folders := self._stored_folders(table)):
            self._record(table, kept=[*existing_folders, uri], written=[])

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, matching columns by name. Missing columns get their default or null."""
        self._write(table, df, kept=self._stored_folders(table))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(table, df, kept=[])

    def replace_folders(
        self, table: Table, folders: Collection[str], df: DataFrame
    ) -> None:
        """Replace the given directories of a table with the rows in ``df``."""
        removed = set(folders)
        self._write(
            table,
            df,
            [name for name in self._stored_folders(table) if name not in removed],
        )

    def replace_partitions(
        self, table: Table, partition_values: Collection[str], df: DataFrame
    ) -> None:
        """Replace the given partitions of a table with the rows in ``df``."""
        self.replace_folders(table, self.base.folders(table.name, partition_values), df)

    def distribute(
        self,
        df: DataFrame,
        tables: Sequence[Table],
        append_tables: Collection[Table] = (),
    ) -> None:
        """Write several tables in a single pass over ``df``, routing rows by its ``table`` column.

        ``df`` must contain the columns of all the tables with their declared types, and the output
        files share that combined schema. Tables not in ``append_tables`` are overwritten. Only the
        first table may be partitioned.
        """
        path = f"{self._private_folder}/_{uuid.uuid4().hex}"
        _write_files(df, path, tables[0].layout, split_by=[TARGET])
        for name in self._files.names(path):
            if name.startswith(TARGET):
                self._files.rename(f"{path}/{name}", f"{self._private_folder}/{name}")
        self._files.remove(path)
        for table in tables:
            retained_folders = (
                self._stored_folders(table) if table in append_tables else []
            )
            self._record(table, retained_folders, self._written_folders(table))

    def written(self, table: Table) -> DataFrame:
        """Read the rows this transaction has written to a table, for validation before commit."""
        _, _, folders = self._changes[table.name]
        return _read_folders(
            self.spark, _build_table_metadata(table), self._private_folder, folders
        )

    def note(self, name: str, value: Any) -> None:
        """Record a small JSON metadata value to be committed atomically with the data."""
        self._notes[name] = value

    def publish(self) -> None:
        """Commit all writes as the next version. An empty transaction creates no version."""
        if not self._changes and not self._notes:
            return
        with _PUBLISH_LOCK:
            self._publish_after(self.base.warehouse.snapshot())

    def _publish_after(self, latest: Snapshot) -> None:
        base = self.base
        folder = _folder(latest.version + 1)
        conflicts = [
            name for name in self._changes if latest.folders(name) != base.folders(name)
        ]
        conflicts += [
            name
            for name in self._notes
            if latest.notes.get(name) != base.notes.get(name)
        ]
        if conflicts:
            raise ConcurrentUpdateError(
                f"Another job changed {', '.join(conflicts)} in the meantime."
            )
        changed_tables = {
            name: _build_table_metadata(
                table, kept + [f"{folder}/{path}" for path in written]
            )
            for name, (table, kept, written) in self._changes.items()
        }
        manifest = {
            "tables": latest.tables | changed_tables,
            "notes": latest.notes | self._notes,
        }
        self._files.write_text(
            f"{self._private_folder}/{_MANIFEST_FILE}", json.dumps(manifest)
        )
        try:
            self._files.rename(
                self._private_folder, f"{latest.warehouse.location}/{folder}"
            )
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"Another process published {folder} first."
            ) from error

    def _stored_folders(self, table: Table) -> list[str]:
        folders = self.base.folders(table.name)
        if (
            folders
            and _build_table_metadata(table, folders) != self.base.tables[table.name]
        ):
            raise ValueError(
                f"{table.name} is stored with other columns; replace it first."
            )
        return folders

    def _write(self, table: Table, df: DataFrame, kept: list[str]) -> None:
        path = f"{self._private_folder}/{TARGET}={table.name}"
        _write_files(apply_defaults(df, table), path, table.layout)
        self._record(table, kept, self._written_folders(table))

    def _written_folders(self, table: Table) -> list[str]:
        folder = f"{TARGET}={table.name}"
        path = f"{self._private_folder}/{folder}"
        if partitions := self._files.names(path, "*=*"):
            return [f"{folder}/{name}" for name in partitions]
        return [folder] if table.layout is None and self._files.exists(path) else []

    def _record(self, table: Table, kept: list[str], written: list[str]) -> None:
        if table.name in self._changes:
            raise ValueError(f"{table.name} was already written in this update.")
        self._changes[table.name] = (table, kept, written)


def _read_folders(
    spark: SparkSession, metadata: dict, root: str, folders: list[str]
) -> DataFrame:
    columns = metadata["columns"]
    if not folders:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")
    paths = [escape_glob_path(_path(root, folder)) for folder in folders]
    reader = spark.read.schema(
        ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    )
    if metadata["partitioned_by"] not in columns:
        return reader.parquet(*paths)
    return reader.option("basePath", root).parquet(*paths).selectExpr(*columns)


def _write_files(
    df: DataFrame,
    path: str,
    partition_spec: PartitionSpec | None,
    split_by: Sequence[str] = (),
) -> None:
    if partition_spec:
        split_by = [*split_by, partition_spec.column]
        df = df.withColumn(partition_spec.column, expr(partition_spec.value))
        if partition_spec.gather:
            # Unlike repartitioning, rebalancing splits a partition that is too large for one task.
            df = df.hint("rebalance", partition_spec.column, *partition_spec.sort_by)
        df = df.sortWithinPartitions(*split_by, *partition_spec.sort_by)
    df.write.options(**PARQUET_OPTIONS).partitionBy(*split_by).parquet(path)


def _folder(version: int) -> str:
    return f"version={version:08d}"


def _path(root: str, folder: str) -> str:
    return folder if ":/" in folder else f"{root}/{folder}"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _build_table_metadata(table: Table, folders: Collection[str] = ()) -> dict:
    return {
        "columns": {field.name: field.kind.sql_type for field in table.fields},
        "partitioned_by": table.layout and table.layout.column,
        "folders": list(folders),
    }
