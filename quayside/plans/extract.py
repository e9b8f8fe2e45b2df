"""Warehouse tables derived on demand, for analyses that do not need a persisted warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.catalog import TABLES
from quayside.catalog.dimensions import MASTER_TABLES
from quayside.catalog.facts import FACT_EVENTS
from quayside.catalog.model import StagingTable, Tables
from quayside.catalog.staging import STG_PAYMENTS
from quayside.plans import dimensions, marts, staging
from quayside.plans.common import RECEIVED_PAYMENTS
from quayside.runtime import configure, write_aside
from quayside.sources.extract_files import ExtractFiles


class DerivedTables:
    """Staging tables and marts as lazy plans over ``events`` and the tables in ``master_data``.

    Staging tables contain the unpacked rows. Foreign keys are not checked, so valid events are
    included even if their customer or order is unknown. The exception is payments, which require
    a matching invoice.
    """

    def __init__(self, events: DataFrame, master_data: Tables):
        self._master_data = master_data
        self._plans = {FACT_EVENTS.name: events}
        self._unpacked: dict[StagingTable, DataFrame] = {}

    def in_one_pass(self, *names: str) -> DerivedTables:
        """Return a copy with the named staging tables eagerly unpacked and stored in one pass.

        Without this, every use of a staging table rescans the log and reparses its events.
        """
        events = self[FACT_EVENTS.name]
        tables = [TABLES[name] for name in names]
        unpacked = write_aside(staging.unpack(events, tables), "table_name")
        derived = DerivedTables(events, self._master_data)
        derived._unpacked = self._unpacked | dict.fromkeys(tables, unpacked)
        return derived

    def __contains__(self, name: str) -> bool:
        return name in TABLES or name == RECEIVED_PAYMENTS

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._plans:
            self._plans[name] = self._plan(name)
        return self._plans[name]

    def _plan(self, name: str) -> DataFrame:
        if name == RECEIVED_PAYMENTS:
            return staging.select_valid_rows(
                self._unpacked_for(STG_PAYMENTS), STG_PAYMENTS
            )
        table = TABLES[name]
        if table in MASTER_TABLES:
            return self._master_data[name]
        if isinstance(table, StagingTable):
            return staging.build_staging_table(self._unpacked_for, table)
        return marts.build_mart(self, table)

    def _unpacked_for(self, table: StagingTable) -> DataFrame:
        if table not in self._unpacked:
            self._unpacked[table] = staging.unpack(self[FACT_EVENTS.name], [table])
        return self._unpacked[table]


class Extract(DerivedTables):
    """Tables built from a folder of ``event_log.parquet`` and ``raw_*.parquet`` master files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.raw = ExtractFiles(spark, folder)
        self.log_path = self.raw.path("event_log")
        super().__init__(self.raw["event_log"], dimensions.MasterData(self.raw))


def derive_tables_before(tables: Tables, cutoff_date: date) -> DerivedTables:
    """Derive the tables using only events with an event time before ``cutoff_date``."""
    return DerivedTables(
        tables[FACT_EVENTS.name].filter(col("event_time") < lit(cutoff_date)), tables
    )
