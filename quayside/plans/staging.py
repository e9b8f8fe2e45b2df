"""Parse logged events into typed rows, using one catalog-driven parser for all event types."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from quayside.catalog.facts import FACT_EVENTS
from quayside.catalog.model import SOURCE_EVENT_ID, StagingTable
from quayside.catalog.staging import STAGING, STG_INVOICES, STG_PAYMENTS
from quayside.functions.json_objects import (
    IS_OBJECT,
    KEYS_COLUMN,
    parse_json_object,
    value_at,
)
from quayside.functions.kinds import ColumnType
from quayside.functions.sql_text import evaluate_once, to_sql_list
from quayside.operators.conform import REJECT_REASON_COLUMN, conform_field_sql
from quayside.operators.joins import skew_join
from quayside.operators.keys import first_per_key

UNROUTED = "unrouted"

_TABLE_NO = "_table_no"


def destination() -> Column:
    """Map ``event_type`` to its staging table name by exact match, or to ``UNROUTED``."""
    branches = " ".join(
        f"WHEN '{table.event_type}' THEN '{table.name}'" for table in STAGING
    )
    return expr(f"CASE event_type {branches} ELSE '{UNROUTED}' END")


def filter_events_for_tables(
    events: DataFrame, tables: Sequence[StagingTable] = STAGING
) -> DataFrame:
    """Return the events whose type maps to one of the given tables."""
    return events.filter(
        f"event_type IN ({to_sql_list(table.event_type for table in tables)})"
    )


def table_filter_sql(tables: Iterable[StagingTable]) -> str:
    """Build a SQL predicate matching unpacked events for any of the given tables."""
    return f"table_name IN ({to_sql_list(table.name for table in tables)})"


def unpack(events: DataFrame, tables: Sequence[StagingTable] = STAGING) -> DataFrame:
    """Parse and validate the events for the given tables in one pass, parsing each payload once.

    The result has ``source_event_id``, ``event_time``, ``table_name``, a typed column for each
    slot of the tables, and a reject reason for invalid events. An event is valid if its payload is
    a JSON object with no unknown keys, every value conforms to its column type and no required
    field is missing. Each row is independent of the other events in its batch.
    """
    slot_types = {
        slot: field.kind for table in tables for slot, field in table.slots.items()
    }
    event_types = to_sql_list(table.event_type for table in tables)
    indexed = filter_events_for_tables(events, tables).selectExpr(
        *FACT_EVENTS.columns,
        f"int(array_position(array({event_types}), event_type)) - 1 AS {_TABLE_NO}",
    )
    typed = _add_typed_slots(parse_json_object(indexed, "payload"), tables, slot_types)
    return _add_reject_reason(typed, tables, list(slot_types)).selectExpr(
        f"event_id AS {SOURCE_EVENT_ID}",
        "event_time",
        f"{_table_constant_sql(tables, lambda table: to_sql_list([table.name]))} AS table_name",
        *slot_types,
        REJECT_REASON_COLUMN,
    )


def select_valid_rows(unpacked: DataFrame, table: StagingTable) -> DataFrame:
    """Select a table's valid unpacked events and project them to its schema."""
    envelope = {SOURCE_EVENT_ID: SOURCE_EVENT_ID, table.time_column: "event_time"}
    return unpacked.filter(
        f"{table_filter_sql([table])} AND {REJECT_REASON_COLUMN} IS NULL"
    ).selectExpr(
        *(
            f"{conform_field_sql(field, envelope.get(field.name) or table.slot_of(field.name))}"
            f" AS {field.name}"
            for field in table.fields
        )
    )


def parse_valid_rows(events: DataFrame, table: StagingTable) -> DataFrame:
    """Parse a table's valid events into typed rows without deduplicating. Supports streaming."""
    return select_valid_rows(unpack(events, [table]), table)


def exclusion_filter_sql(table: StagingTable) -> str:
    """Build a SQL predicate matching the unpacked events that the table excludes."""
    column, prefix = table.excludes
    return f"startswith({table.slot_of(column)}, '{prefix}') IS TRUE"


def build_unchecked_table(events: DataFrame, table: StagingTable) -> DataFrame:
    """Build a staging table without foreign key checks; see :func:`build_staging_table`."""
    return build_staging_table(lambda t: unpack(events, [t]), table)


def build_staging_table(
    get_unpacked: Callable[[StagingTable], DataFrame], table: StagingTable
) -> DataFrame:
    """Return a table's valid rows, dropping duplicate keys, excluded rows and unmatched payments.

    ``get_unpacked`` must return all unpacked events for the given table and may include others.
    """
    unpacked = get_unpacked(table)
    if table.excludes:
        unpacked = unpacked.filter(f"NOT ({exclusion_filter_sql(table)})")
    valid_rows = select_valid_rows(unpacked, table)
    if table is STG_PAYMENTS:
        payments = _add_has_invoice(
            valid_rows, select_valid_rows(get_unpacked(STG_INVOICES), STG_INVOICES)
        )
        return payments.filter("has_invoice").drop("has_invoice")
    return (
        first_per_key(valid_rows, table.key, SOURCE_EVENT_ID)
        if table.own_key
        else valid_rows
    )


def match_payments(events: DataFrame) -> DataFrame:
    """Return valid payments with a ``has_invoice`` flag, false until the invoice arrives."""
    return _add_has_invoice(
        parse_valid_rows(events, STG_PAYMENTS), parse_valid_rows(events, STG_INVOICES)
    )


def _add_has_invoice(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    invoice_keys = invoices.selectExpr("invoice_id", "true AS has_invoice").distinct()
    return skew_join(payments, invoice_keys, "invoice_id").fillna(False, "has_invoice")


def _add_typed_slots(
    parsed: DataFrame, tables: Sequence[StagingTable], slot_types: dict[str, ColumnType]
) -> DataFrame:
    """Add each slot's typed value (null if invalid for the type) and its raw text as ``_<slot>``."""
    raw_exprs = {
        f"_{slot}": value_at(
            _table_constant_sql(tables, partial(_slot_field_name_sql, slot))
        )
        for slot in slot_types
    }
    typed_exprs = {
        slot: column_type.read(f"_{slot}") for slot, column_type in slot_types.items()
    }
    return evaluate_once(evaluate_once(parsed, **raw_exprs), **typed_exprs)


def _add_reject_reason(
    typed: DataFrame, tables: Sequence[StagingTable], slots: list[str]
) -> DataFrame:
    """Add a reject reason column with each event's first validation error."""
    checks = []
    for slot_index, slot in enumerate(slots):
        required_by = [
            str(table_index)
            for table_index, table in enumerate(tables)
            if table.slots.get(slot) in table.required_fields
        ]
        is_required = (
            f"{_TABLE_NO} IN ({', '.join(required_by)})" if required_by else "false"
        )
        checks.append(
            f"WHEN {slot} IS NULL AND (_{slot} IS NOT NULL OR {is_required}) THEN {slot_index}"
        )
    field_names = _table_constant_sql(
        tables,
        lambda t: f"array({', '.join(_slot_field_name_sql(slot, t) for slot in slots)})",
    )
    allowed_keys = _table_constant_sql(
        tables, lambda table: f"array({to_sql_list(table.allowed_keys)})"
    )
    checked = evaluate_once(
        typed,
        _unknown_key=f"get(array_except({KEYS_COLUMN}, {allowed_keys}), 0)",
        _faulty_key=f"get({field_names}, CASE {' '.join(checks)} END)",
    )
    reject_reason = f"""coalesce(
        IF({IS_OBJECT}, _unknown_key || ': unknown_key', 'payload: not_object'),
        _faulty_key || IF({value_at("_faulty_key")} IS NULL, ': missing', ': unfit')
    )"""
    return checked.withColumn(REJECT_REASON_COLUMN, expr(reject_reason))


def _table_constant_sql(
    tables: Sequence[StagingTable], get_constant: Callable[[StagingTable], str]
) -> str:
    """Build SQL that looks up a per-table constant by the event's table index."""
    if len(tables) == 1:
        return get_constant(tables[0])
    return f"get(array({', '.join(map(get_constant, tables))}), {_TABLE_NO})"


def _slot_field_name_sql(slot: str, table: StagingTable) -> str:
    return f"'{table.slots[slot].name}'" if slot in table.slots else "NULL"
