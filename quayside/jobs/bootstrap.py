"""Master data loads and the initial load of an empty warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from quayside.catalog.audit import (
    EVENT_ORIGINS,
    QUARANTINE_WAITING,
    SKIPPED_LINES,
    rejects_of,
)
from quayside.catalog.dimensions import (
    APPROVED_SUPPLIERS,
    DIM_PARTS,
    DIMENSIONS,
    MASTER_TABLES,
)
from quayside.catalog.facts import FACT_EVENTS
from quayside.catalog.model import SOURCE_EVENT_ID, Table, Tables
from quayside.catalog.staging import STAGING
from quayside.jobs.ingest import append_history
from quayside.jobs.staging import load_staging
from quayside.jobs.tables import create_tables
from quayside.jobs.writing import replace_table_and_rejects
from quayside.operators.joins import union_all
from quayside.operators.summaries import named_rows
from quayside.plans import dimensions
from quayside.runtime import ScratchSpace, run_concurrently
from quayside.sources.landing import HISTORY_FILE
from quayside.sources.master_files import MasterFiles
from quayside.sources.warehouse import Transaction, Warehouse


def bootstrap_warehouse(
    warehouse: Warehouse, master_folder: str, landing_folder: str
) -> DataFrame:
    """Create the tables, then load master data and event history in one transaction.

    Idempotent: rerunning after a failed or successful run creates no duplicates. Returns the
    number of records read, loaded and rejected per table.
    """
    create_tables(warehouse)
    sources = MasterFiles(warehouse.spark, master_folder)
    with warehouse.update() as update:
        load_tasks = [
            partial(_replace_master_table, update, sources, table)
            for table in MASTER_TABLES
        ]
        run_concurrently(
            update.spark, [partial(append_history, update, landing_folder), *load_tasks]
        )
    return _build_load_summary(warehouse.snapshot())


def load_master_data(
    warehouse: Warehouse, sources: Tables, tables: Sequence[Table] = MASTER_TABLES
) -> None:
    """Overwrite master tables from the ``raw_`` tables in ``sources``.

    Rejected dimension records are written to ``<dimension>_rejects`` with a reason.
    """
    with warehouse.update() as update:
        run_concurrently(
            update.spark,
            [
                partial(_replace_master_table, update, sources, table)
                for table in tables
            ],
        )


def load_late_master_data(warehouse: Warehouse, master_folder: str) -> DataFrame:
    """Insert master records with new ids, then stage the quarantined events that depend on them.

    Existing rows are never updated. Returns the newly staged rows that had been quarantined, as
    ``source_event_id``, ``table_name`` and ``earlier_outcome``.
    """
    master_data = dimensions.MasterData(MasterFiles(warehouse.spark, master_folder))
    with warehouse.update() as update:
        available_tables = [
            table for table in MASTER_TABLES if table.name in master_data
        ]
        run_concurrently(
            update.spark,
            [
                partial(_append_new_records, update, master_data, table)
                for table in available_tables
            ],
        )
    snapshot_before = warehouse.snapshot()
    load_staging(warehouse)
    snapshot_after = warehouse.snapshot()
    staged_ids_df = union_all(
        snapshot_after.added_since(table.name, snapshot_before.version).select(
            SOURCE_EVENT_ID
        )
        for table in STAGING
    )
    quarantined_df = snapshot_before[QUARANTINE_WAITING.name].selectExpr(
        f"event_id AS {SOURCE_EVENT_ID}", "table_name", "outcome AS earlier_outcome"
    )
    return staged_ids_df.join(quarantined_df, SOURCE_EVENT_ID)


def _append_new_records(update: Transaction, master_data: Tables, table: Table) -> None:
    # An existing part's supplier list is never changed, even if it is empty.
    existing_df = update.base[
        (DIM_PARTS if table is APPROVED_SUPPLIERS else table).name
    ]
    with ScratchSpace(update.spark) as scratch:
        new_df = scratch.table(
            master_data[table.name].join(existing_df, table.key[0], "left_anti")
        )
        if not new_df.isEmpty():
            update.append(table, new_df)


def _replace_master_table(update: Transaction, sources: Tables, table: Table) -> None:
    if table in DIMENSIONS:
        replace_table_and_rejects(
            update, table, dimensions.flag_dimension_records(sources, table)
        )
    elif table.name in (master_data := dimensions.MasterData(sources)):
        update.replace(table, master_data[table.name])


def _build_load_summary(snapshot: Tables) -> DataFrame:
    is_history = col("file_name") == HISTORY_FILE
    origins_df = snapshot[EVENT_ORIGINS.name].filter(is_history)
    load_results = {
        table: (snapshot[table.name], snapshot[rejects_of(table).name])
        for table in DIMENSIONS
    }
    load_results[FACT_EVENTS] = (
        snapshot[FACT_EVENTS.name].join(origins_df, "event_id", "left_semi"),
        snapshot[SKIPPED_LINES.name].filter(is_history),
    )
    status_dfs = [
        df.selectExpr(f"'{table.name}' AS table_name", f"{is_loaded} AS loaded")
        for table, (loaded_df, rejected_df) in load_results.items()
        for df, is_loaded in ((loaded_df, True), (rejected_df, False))
    ]
    return (
        union_all(
            [
                *status_dfs,
                named_rows(origins_df.sparkSession, load_results, "table_name"),
            ]
        )
        .groupBy("table_name")
        .agg(
            count("loaded").alias("records_read"),
            count_if("loaded").alias("rows_loaded"),
            count_if(~col("loaded")).alias("rows_rejected"),
        )
    )
