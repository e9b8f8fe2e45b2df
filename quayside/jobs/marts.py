"""Full refreshes of the marts and upserts into the revenue mart."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from quayside.catalog import DIMENSIONS, STAGING
from quayside.catalog.audit import MART_CHANGES
from quayside.catalog.marts import CONTROL_COLUMNS, MART_SALES_REVENUE, MARTS
from quayside.catalog.model import Table, Tables
from quayside.functions.measures import total
from quayside.jobs.writing import (
    merge_into,
    replace_table_and_rejects,
    require_unique_key,
)
from quayside.operators.joins import sieve, union_all
from quayside.operators.merge import differences, upsert
from quayside.operators.summaries import named_rows
from quayside.plans import marts
from quayside.runtime import ScratchSpace, run_concurrently
from quayside.sources.warehouse import Transaction, Warehouse

_INPUT_VERSION_NOTE = "mart_input_version"
_KEY_HASH = "_key_hash"
_ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def refresh_marts(
    warehouse: Warehouse,
    tables: Sequence[Table] = MARTS,
    source: Tables | None = None,
    record_changes: bool = False,
) -> None:
    """Rebuild marts or derived fact tables from the stored staging tables and dimensions.

    All tables are committed atomically; if one fails, readers keep seeing the previous versions.
    Rows that fail validation are written to ``<table>_rejects`` instead. If given, ``source``
    supplies the input tables in place of the warehouse.

    With ``record_changes``, each inserted, updated or deleted row is appended to ``mart_changes``
    with its new values as JSON. Changes are committed with the marts, so none is lost or duplicated.
    """
    with warehouse.update() as update:
        inputs = update.base if source is None else source
        run_concurrently(
            update.spark,
            [partial(_rebuild_table, update, inputs, table) for table in tables],
        )
        if record_changes:
            _record_changes(update, tables)
        if source is None and set(MARTS) <= set(tables):
            update.note(_INPUT_VERSION_NOTE, update.base.version)


def marts_are_stale(warehouse: Warehouse) -> bool:
    """Return whether a staging table or dimension has changed since all marts were last rebuilt."""
    snapshot = warehouse.snapshot()
    return snapshot.changed_since(
        [*DIMENSIONS, *STAGING], snapshot.notes.get(_INPUT_VERSION_NOTE, 0)
    )


def upsert_sales_revenue(warehouse: Warehouse, updates_df: DataFrame) -> None:
    """Upsert into the revenue mart, updating only the payment columns of existing invoices."""
    with warehouse.update() as update, ScratchSpace(warehouse.spark) as scratch:
        updates_df = scratch.table(updates_df)
        require_unique_key(updates_df, MART_SALES_REVENUE)
        merge_fn = partial(
            upsert, key=MART_SALES_REVENUE.key, updated=marts.PAYMENT_COLUMNS
        )
        merge_into(update, MART_SALES_REVENUE, updates_df, merge_fn)


def compute_control_totals(source: Tables) -> DataFrame:
    """Compute each mart's ``row_count`` and the sum of one measure, to reconcile refreshes and copies."""
    measures_df = union_all(
        source[name].selectExpr(
            f"'{name}' AS mart_name", "1 AS n", f"{column} AS measure"
        )
        for name, column in CONTROL_COLUMNS.items()
    )
    return (
        union_all(
            [measures_df, named_rows(measures_df.sparkSession, MARTS, "mart_name")]
        )
        .groupBy("mart_name")
        .agg(
            count("n").alias("row_count"),
            total("measure").cast("decimal(24,2)").alias("control_total"),
        )
    )


def _record_changes(update: Transaction, tables: Sequence[Table]) -> None:
    with ScratchSpace(update.spark) as scratch:
        changed_keys_df = scratch.table(_find_changed_keys(update, tables))
        update.append(
            MART_CHANGES,
            union_all(_changes(update, table, changed_keys_df) for table in tables),
        )


def _key_hash(table: Table) -> Column:
    return xxhash64(lit(table.name), *table.key).alias(_KEY_HASH)


def _find_changed_keys(update: Transaction, tables: Sequence[Table]) -> DataFrame:
    """Return the key hashes of rows that differ between the old and new table versions.

    Most rows are unchanged, so only hashes are shuffled rather than full rows.
    """
    row_json = to_json(struct("*"), _ROW_JSON_OPTIONS)
    digest = substring(unhex(sha2(row_json, 256)), 1, 16).alias("digest")
    digests_df = union_all(
        df.select(_key_hash(table), digest, lit(sign).alias("side"))
        for table in tables
        for df, sign in ((update.base[table.name], -1), (update.written(table), 1))
    )
    net_counts_df = digests_df.groupBy(_KEY_HASH, "digest").agg(
        F.sum("side").alias("balance")
    )
    return net_counts_df.filter("balance != 0").select(_KEY_HASH)


def _changes(
    update: Transaction, table: Table, changed_keys_df: DataFrame
) -> DataFrame:
    old_df, new_df = (
        sieve(df.select("*", _key_hash(table)), changed_keys_df, col(_KEY_HASH)).drop(
            _KEY_HASH
        )
        for df in (update.base[table.name], update.written(table))
    )
    return differences(old_df, new_df, table.key).select(
        lit(update.base.version).alias("as_of_version"),
        lit(table.name).alias("mart_name"),
        concat_ws("|", *table.key).alias("row_key"),
        "change_type",
        "changed_columns",
        to_json("new", _ROW_JSON_OPTIONS).alias("new_row"),
    )


def _rebuild_table(update: Transaction, source: Tables, table: Table) -> None:
    replace_table_and_rejects(update, table, marts.build_flagged_rows(source, table))
    require_unique_key(update.written(table), table)
