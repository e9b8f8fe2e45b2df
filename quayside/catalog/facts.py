"""The event log, the two derived fact tables and the tables maintained by streaming jobs."""

from quayside.catalog.model import Field, PartitionSpec, Table, partition_by_month
from quayside.catalog.staging import STG_INVOICES
from quayside.functions.kinds import (
    ANY_TEXT,
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    TIMESTAMP,
    UUID,
    decimal,
    text,
)

# Expected keys and types of each raw JSON line. Other keys are ignored.
ENVELOPE = {"timestamp": TIMESTAMP, "event_type": text(100), "payload": ANY_TEXT}

FACT_EVENTS = Table(
    name="fact_events",
    key=("event_id",),
    fields=(
        Field("event_id", BIGINT),
        Field("event_time", TIMESTAMP, required=True),
        Field("event_type", text(100), required=True),
        Field("payload", ANY_TEXT),
    ),
)

FACT_ORDERS = Table(
    name="fact_orders",
    key=("order_id",),
    fields=(
        Field("order_id", UUID),
        Field("customer_id", text(100)),
        Field("order_date", TIMESTAMP),
        Field("total_amount", decimal(12)),
        Field("status", text(50)),
    ),
)

FACT_INVENTORY_SNAPSHOTS = Table(
    name="fact_inventory_snapshots",
    key=("snapshot_id",),
    fields=(
        Field("snapshot_id", BIGINT),
        Field("snapshot_time", TIMESTAMP, required=True),
        Field("part_id", text(50)),
        Field("qty_on_hand", INT),
    ),
)

FACTS = (FACT_EVENTS, FACT_ORDERS, FACT_INVENTORY_SNAPSHOTS)

ROUTED_EVENTS = Table(
    name="routed_events",
    key=("event_id",),
    layout=PartitionSpec("destination", gather=False),
    fields=(*FACT_EVENTS.fields, Field("destination", text(100), required=True)),
)

# Lookup table of invoiced orders for the revenue stream, partitioned by invoice month.
LIVE_ORDERS = Table(
    name="live_orders",
    key=("order_id", "invoice_month"),
    layout=partition_by_month("invoice_month"),
    fields=(
        Field("order_id", UUID),
        Field("invoice_month", DATE),
        Field("order_date", TIMESTAMP),
        Field("unit_price", decimal(10)),
    ),
)

# Invoices buffered by the revenue stream until their order arrives, with payments to date.
LIVE_WAITING_INVOICES = Table(
    name="live_waiting_invoices",
    key=("invoice_id",),
    fields=(
        *STG_INVOICES.fields,
        Field("amount_paid", decimal(22)),
        Field("paid_at", TIMESTAMP),
        Field("on_time", BOOLEAN),
    ),
)

LIVE_DAILY_DEMAND = Table(
    name="live_daily_demand",
    key=("product_id", "order_day"),
    layout=partition_by_month("order_day"),
    fields=(
        Field("product_id", text(100)),
        Field("order_day", DATE),
        Field("orders", BIGINT),
        Field("total_qty", BIGINT),
        Field("total_amount", decimal(22)),
    ),
)

# Stock levels for all parts, including unknown ones. Classified against dim_parts at read time.
LIVE_STOCK_LEVELS = Table(
    name="live_stock_levels",
    key=("part_id",),
    layout=PartitionSpec("stored_bucket", "string(pmod(hash(part_id), 32))"),
    fields=(
        Field("part_id", text(50)),
        Field("qty_on_hand", INT),
        Field("reported_at", TIMESTAMP),
        Field("readings", BIGINT),
    ),
)

# In-transit loads have their own partition because every batch must check if they are overdue.
IN_TRANSIT = "in_transit"
_FIRST_STOP_MONTH = partition_by_month("least(picked_up_at, delivered_at)").value
LIVE_LOAD_TRANSIT = Table(
    name="live_load_transit",
    key=("load_id",),
    layout=PartitionSpec(
        "stored_under", f"IF(status = '{IN_TRANSIT}', status, {_FIRST_STOP_MONTH})"
    ),
    fields=(
        Field("load_id", UUID),
        Field("picked_up_at", TIMESTAMP),
        Field("delivered_at", TIMESTAMP),
        Field("transit_hours", DOUBLE),
        Field("status", text(50)),
    ),
)
