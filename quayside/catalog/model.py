"""Classes for defining table schemas, keys and partitioning."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame

from quayside.functions.kinds import ColumnType

SOURCE_EVENT_ID = "source_event_id"
MONTH_PARTITION_COLUMN = "stored_month"


class Tables(Protocol):
    """A source of DataFrames by table name, such as a warehouse snapshot, an extract or a dict."""

    def __contains__(self, name: str) -> bool: ...

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is SQL to fill nulls; ``parent`` is the referenced table."""

    name: str
    kind: ColumnType
    required: bool = False
    default: str | None = None
    parent: str | None = None

    def with_default(self, expr: str) -> str:
        """Return SQL that coalesces ``expr`` with the column's default, if it has one."""
        return expr if self.default is None else f"coalesce({expr}, {self.default})"


def required(field: Field) -> Field:
    """Return a non-nullable copy of ``field``."""
    return replace(field, required=True)


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partitioning scheme, which lets filters and merges prune partitions.

    ``derived_from`` is SQL for a string column stored only in the partition path. ``gather`` adds
    a shuffle to write fewer files per partition; without it, every task writes to every partition.
    """

    column: str
    derived_from: str | None = None
    sort_by: tuple[str, ...] = ()
    gather: bool = True

    @property
    def value(self) -> str:
        """The SQL expression for a row's partition value."""
        return self.derived_from or self.column


def partition_by_month(time_expr: str, gather: bool = True) -> PartitionSpec:
    """Return a spec that partitions by the calendar month of the SQL expression ``time_expr``."""
    month_expr = f"coalesce(date_format({time_expr}, 'yyyy-MM'), 'undated')"
    return PartitionSpec(MONTH_PARTITION_COLUMN, month_expr, gather=gather)


@dataclass(frozen=True, kw_only=True, eq=False)
class Table:
    """A table's name, columns and primary key."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    layout: PartitionSpec | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.kind.sql_type}" for field in self.fields)

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    def requires(self, field: Field) -> bool:
        """Return whether ``field`` must be non-null in this table."""
        return field.required or field.name in self.key


@dataclass(frozen=True, kw_only=True, eq=False)
class StagingTable(Table):
    """A typed staging table for a single event type.

    ``source_event_id`` and ``time_column`` come from the event envelope; all other columns come
    from the payload key of the same name. ``discards`` lists payload keys that are accepted but
    dropped. ``excludes`` is a (column, prefix) pair that identifies rows to filter out.
    """

    event_type: str
    key: tuple[str, ...] = (SOURCE_EVENT_ID,)
    time_column: str | None = "event_timestamp"
    discards: tuple[str, ...] = ()
    excludes: tuple[str, str] | None = None

    @property
    def own_key(self) -> str | None:
        """The payload's natural key field, or None if each event produces its own row."""
        return None if self.key == (SOURCE_EVENT_ID,) else self.key[0]

    @property
    def ignored_keys(self) -> list[str]:
        return [
            name for name in (SOURCE_EVENT_ID, self.time_column, *self.discards) if name
        ]

    @cached_property
    def payload_fields(self) -> list[Field]:
        return [field for field in self.fields if field.name not in self.ignored_keys]

    @cached_property
    def required_fields(self) -> list[Field]:
        return [field for field in self.payload_fields if self.requires(field)]

    @property
    def allowed_keys(self) -> list[str]:
        return [field.name for field in self.payload_fields] + self.ignored_keys

    @cached_property
    def slots(self) -> dict[str, Field]:
        """Payload fields keyed by slot: ``uuid_1`` is the first UUID, ``int_2`` the second integer.

        Slots let all event types share a small set of columns in a single DataFrame.
        """
        slots, type_counts = {}, Counter()
        for field in self.payload_fields:
            type_counts[field.kind] += 1
            slots[f"{field.kind.name}_{type_counts[field.kind]}"] = field
        return slots

    def slot_of(self, name: str) -> str:
        return next(slot for slot, field in self.slots.items() if field.name == name)
