"""Jobs that create, inspect and compact warehouse tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame

from quayside.catalog import CORE_TABLES, STAGING
from quayside.catalog.audit import EVENT_ORIGINS, QUARANTINE_FINAL, SKIPPED_LINES
from quayside.catalog.facts import FACT_EVENTS, LIVE_ORDERS, ROUTED_EVENTS
from quayside.catalog.model import Table
from quayside.operators.summaries import literal_rows, row_counts
from quayside.plans.staging import destination
from quayside.runtime import run_concurrently
from quayside.sources.files import FileSystem, escape_glob_path
from quayside.sources.warehouse import Transaction, Warehouse

# Tables that gain a folder on every run. The event log does too, but it is never compacted because
# its readers detect new events by folder.
GROWING_TABLES = (*STAGING, LIVE_ORDERS, QUARANTINE_FINAL, EVENT_ORIGINS, SKIPPED_LINES)
SMALL_FOLDER_BYTES = 128 << 20


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing core tables, leaving existing ones unchanged."""
    with warehouse.update() as update:
        for table in CORE_TABLES:
            update.create(table)


def attach_log(warehouse: Warehouse, path: str) -> None:
    """Register an existing Parquet event log in the warehouse. This is idempotent.

    A log that matches the ``fact_events`` schema is attached in place. It is copied if its time
    column is named ``timestamp`` or its types differ. Missing columns raise ``ValueError``.
    """
    log_df = warehouse.spark.read.parquet(escape_glob_path(path))
    expected_dtypes = {
        (field.name, field.kind.sql_type) for field in FACT_EVENTS.fields
    }
    schema_matches = expected_dtypes <= set(log_df.dtypes)
    if "event_time" not in log_df.columns:
        log_df = log_df.withColumnRenamed("timestamp", "event_time")
    if missing := [name for name in FACT_EVENTS.columns if name not in log_df.columns]:
        missing_names = ", ".join(missing).replace(
            "event_time", "event_time (or timestamp)"
        )
        raise ValueError(f"The log at {path} lacks {missing_names}.")
    note_key = f"adopted:{FileSystem(warehouse.spark, path).absolute(path)}"
    with warehouse.update() as update:
        if schema_matches:
            update.attach(FACT_EVENTS, path)
        elif note_key not in update.base.notes:
            update.append(
                FACT_EVENTS, log_df.sortWithinPartitions("event_type", "event_id")
            )
            update.note(note_key, True)


def describe_tables(
    warehouse: Warehouse, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Return column and row counts for ``tables``, skipping any that do not exist."""
    snapshot = warehouse.snapshot()
    dfs = {
        table.name: snapshot[table.name] for table in tables if table.name in snapshot
    }
    column_counts = [
        {"table_name": name, "column_count": len(df.columns)}
        for name, df in dfs.items()
    ]
    row_counts_df = row_counts(snapshot, tables)
    return literal_rows(
        warehouse.spark, column_counts, "table_name string, column_count int"
    ).join(row_counts_df, "table_name")


def route_events(warehouse: Warehouse) -> None:
    """Copy the log into ``routed_events``, one folder per staging table and one for the rest."""
    with warehouse.update() as update:
        events = update.base[FACT_EVENTS.name]
        update.replace(ROUTED_EVENTS, events.withColumn("destination", destination()))


def compact_tables(
    warehouse: Warehouse, threshold_bytes: int = SMALL_FOLDER_BYTES
) -> None:
    """Compact the small folders produced by many short runs. Large folders are not rewritten."""
    with warehouse.update() as update:
        jobs = [
            partial(_compact_table, update, table, threshold_bytes)
            for table in GROWING_TABLES
        ]
        run_concurrently(update.spark, jobs)


def _compact_table(update: Transaction, table: Table, threshold_bytes: int) -> None:
    snapshot = update.base
    warehouse = update.base.warehouse
    small_folders = [
        folder
        for folder in snapshot.folders(table.name)
        if warehouse.files.size(f"{warehouse.location}/{folder}") < threshold_bytes
    ]
    # Only folders with the same basename (e.g. the same month partition) can be merged.
    name_counts = Counter(map(basename, small_folders))
    if to_merge := [
        folder for folder in small_folders if name_counts[basename(folder)] > 1
    ]:
        update.replace_folders(
            table, to_merge, snapshot.read(table.name, to_merge).hint("rebalance")
        )
