"""Audit tables for event lineage, skipped and rejected records, and change history."""

from quayside.catalog.facts import FACT_EVENTS
from quayside.catalog.model import Field, Table, partition_by_month
from quayside.functions.kinds import ANY_TEXT, BIGINT, TEXT_LIST, text

_LINE_FIELDS = (Field("file_name", ANY_TEXT), Field("line_no", BIGINT))

EVENT_ORIGINS = Table(
    name="event_origins",
    key=("event_id",),
    fields=(Field("event_id", BIGINT), *_LINE_FIELDS),
)

SKIPPED_LINES = Table(
    name="skipped_lines",
    key=("file_name", "line_no"),
    fields=(*_LINE_FIELDS, Field("line_class", text(50)), Field("line_text", ANY_TEXT)),
)

_QUARANTINE_FIELDS = (
    *FACT_EVENTS.fields,
    Field("table_name", text(100)),
    Field("outcome", text(50)),
    Field("broken_column", text(100)),
    Field("reject_reason", ANY_TEXT),
)

# Invalid, duplicate and filtered events: no later event can change their outcome.
QUARANTINE_FINAL = Table(
    name="quarantine_final", key=("event_id",), fields=_QUARANTINE_FIELDS
)

# Deferred payments and orphan events. Each row stores its first missing parent and its own key,
# so a staging run can decide whether to reprocess it without reading the payload.
QUARANTINE_WAITING = Table(
    name="quarantine_waiting",
    key=("event_id",),
    layout=partition_by_month("event_time", gather=False),
    fields=(
        *_QUARANTINE_FIELDS,
        Field("missing_key", text(100)),
        Field("missing_from", text(100)),
        Field("own_key", text(100)),
    ),
)

# Change log for mart refreshes. ``as_of_version`` is the warehouse version the refresh read.
MART_CHANGES = Table(
    name="mart_changes",
    key=("as_of_version", "mart_name", "row_key"),
    fields=(
        Field("as_of_version", BIGINT),
        Field("mart_name", text(100)),
        Field("row_key", ANY_TEXT),
        Field("change_type", text(10)),
        Field("changed_columns", TEXT_LIST),
        Field("new_row", ANY_TEXT),
    ),
)


def rejects_of(table: Table) -> Table:
    """Define the table that stores rows rejected by the latest build of ``table`` as JSON."""
    return Table(
        name=f"{table.name}_rejects",
        key=(),
        fields=(Field("reject_reason", ANY_TEXT), Field("record", ANY_TEXT)),
    )
