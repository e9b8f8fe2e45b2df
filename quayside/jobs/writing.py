"""Table write helpers shared across jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from quayside.catalog.audit import rejects_of
from quayside.catalog.model import Table
from quayside.operators.conform import (
    REJECT_REASON_COLUMN,
    conform_field_sql,
    record_json_sql,
)
from quayside.operators.keys import find_duplicate_candidates, find_duplicate_keys
from quayside.sources.warehouse import TARGET, Transaction

logger = logging.getLogger(__name__)


class DuplicateKeyError(ValueError):
    """The rows to write contain a duplicate key, indicating corrupt input. No data was changed."""


def require_unique_key(df: DataFrame, table: Table) -> None:
    """Raise :class:`DuplicateKeyError` if two rows share a key. Only the key columns are read."""
    if duplicates := find_duplicate_keys(
        find_duplicate_candidates(df, table.key), table.key
    ).take(1):
        raise DuplicateKeyError(
            f"{table.name} would repeat a key: {duplicates[0].asDict()}"
        )


def replace_table_and_rejects(
    update: Transaction, table: Table, flagged_df: DataFrame
) -> None:
    """Overwrite ``table`` with the valid rows and ``<table>_rejects`` with the rejected rows.

    A row is valid if its reject reason is null. Both tables are written in a single pass, so
    ``flagged_df`` is neither cached nor recomputed.
    """
    rejects = rejects_of(table)
    is_valid = f"{REJECT_REASON_COLUMN} IS NULL"
    routed_df = flagged_df.selectExpr(
        f"IF({is_valid}, '{table.name}', '{rejects.name}') AS {TARGET}",
        *(
            f"IF({is_valid}, {conform_field_sql(field)}, NULL) AS {field.name}"
            for field in table.fields
        ),
        REJECT_REASON_COLUMN,
        f"IF({is_valid}, NULL, {record_json_sql(flagged_df)}) AS record",
    )
    update.distribute(routed_df, [table, rejects])
    if n_rejected := update.written(rejects).count():
        logger.warning(
            "%d rows were left out of %s; see %s", n_rejected, table.name, rejects.name
        )


def merge_into(
    update: Transaction,
    table: Table,
    changes_df: DataFrame,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    folders: DataFrame | None = None,
) -> None:
    """Overwrite only the affected partitions with ``combine(existing_df, changes_df)``.

    A partition is affected if it contains a changed key or a changed row belongs in it. If the
    partition values are known, pass them as the single column of ``folders`` to avoid reading other
    partitions. Otherwise they are found by scanning the keys of all partitions. ``changes_df`` is
    read several times, so it should be materialized first.
    """
    snapshot = update.base
    if not snapshot.holds_any([table]):
        update.replace(table, combine(snapshot[table.name], changes_df))
        return
    if folders is None:
        projection = (
            f"struct({', '.join(table.key)}) AS key",
            f"string({table.layout.value}) folder",
        )
        changed_keys = changes_df.selectExpr(*projection).distinct()
        matched_keys = (
            snapshot[table.name]
            .selectExpr(*projection)
            .join(changed_keys, "key", "left_semi")
        )
        folders = matched_keys.union(changed_keys).select("folder")
    affected_partitions = [value for (value,) in folders.distinct().collect()]
    if affected_partitions:
        merged_df = combine(
            snapshot.partitions(table.name, affected_partitions), changes_df
        )
        update.replace_partitions(table, affected_partitions, merged_df)
