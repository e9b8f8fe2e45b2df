"""Read an extract's Parquet datasets: the event log, raw event lines and master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.catalog.dimensions import RECORD_SCHEMAS
from quayside.catalog.facts import FACT_EVENTS
from quayside.sources.files import FileSystem, escape_glob_path

# Columns that locate a record in its source JSON file. Other tables use only record_no.
_LOCATOR_COLUMNS_DDL = {
    "raw_routes": "record_no bigint, list_name string",
    "raw_inventory": "item_id string",
    "raw_bom": "product_id string",
}
SCHEMAS = {
    "event_log": FACT_EVENTS.ddl,
    "event_lines": "line_id bigint, file_name string, line_text string",
    **{
        name: f"{_LOCATOR_COLUMNS_DDL.get(name, 'record_no bigint')}, {fields}"
        for name, fields in RECORD_SCHEMAS.items()
    },
}


class ExtractFiles:
    """Dict-like access to the ``<name>.parquet`` files or folders inside ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __contains__(self, name: str) -> bool:
        return FileSystem(self._spark, self._folder).exists(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[name]).parquet(
            escape_glob_path(self.path(name))
        )

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"
