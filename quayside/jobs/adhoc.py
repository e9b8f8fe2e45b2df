"""Ad-hoc SQL over the warehouse."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import DataFrame

from quayside.catalog import TABLES
from quayside.catalog.model import MONTH_PARTITION_COLUMN
from quayside.functions.measures import to_utc_datetime
from quayside.sources.warehouse import Snapshot, Warehouse


def run_query(
    warehouse: Warehouse, sql: str, params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a Spark SQL query against a single snapshot of the warehouse tables.

    ``:name`` markers are bound from ``params`` as values and are never interpreted as SQL.
    Tables referenced in the query are registered as temporary views in the session.
    """
    return _execute_sql(warehouse.snapshot(), sql, params or {}, {})


def query_date_range(
    warehouse: Warehouse,
    sql: str,
    start: date | str,
    end: date | str | None = None,
    params: Mapping[str, Any] | None = None,
    bounded: Collection[str] = (),
) -> DataFrame:
    """Run a query like :func:`run_query`, binding ``:start`` and ``:end`` as dates or timestamps.

    A bound with a time component is a timestamp, in UTC unless it specifies a zone. To include the
    whole end date, compare it with ``to_date(column)`` rather than with a timestamp.

    ``bounded`` lists month-partitioned tables from which the query needs only the date range.
    Partitions outside the range are pruned.
    """
    snapshot = warehouse.snapshot()
    bounds = date_range(start, end)
    start_month, end_month = (bound.isoformat()[:7] for bound in bounds.values())
    pruned_tables = {}
    for name in bounded:
        if getattr(TABLES[name].layout, "column", None) != MONTH_PARTITION_COLUMN:
            raise ValueError(f"{name} is not stored by month.")
        months = [
            month
            for month in snapshot.layout_values(name)
            if start_month <= month <= end_month
        ]
        pruned_tables[name] = snapshot.partitions(name, months)
    return _execute_sql(snapshot, sql, {**(params or {}), **bounds}, pruned_tables)


def date_range(start: date | str, end: date | str | None = None) -> dict[str, date]:
    """Parse the range parameters. ``end`` defaults to today in UTC; an empty string is an error."""
    resolved_end = datetime.now(timezone.utc).date() if end is None else end
    return {
        "start": _parse_date_bound("start", start),
        "end": _parse_date_bound("end", resolved_end),
    }


def _execute_sql(
    snapshot: Snapshot,
    sql: str,
    params: Mapping[str, Any],
    pruned_tables: Mapping[str, DataFrame],
) -> DataFrame:
    for name in set(re.findall(r"\w+", sql.lower())):
        if name in TABLES or name in snapshot:
            (pruned_tables if name in pruned_tables else snapshot)[
                name
            ].createOrReplaceTempView(name)
    return snapshot.warehouse.spark.sql(sql, args=dict(params))


def _parse_date_bound(name: str, value: date | str) -> date:
    try:
        timestamp = to_utc_datetime(value)
    except ValueError:
        raise ValueError(
            f"The {name} of a date range must be a date, not {value!r}."
        ) from None
    return timestamp if ":" in str(value) else timestamp.date()
