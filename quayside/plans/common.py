"""Business logic shared by several marts and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, min_by, struct, to_date

from quayside.catalog.model import SOURCE_EVENT_ID, Tables
from quayside.catalog.staging import DELIVERY

# All valid payments, including those that stg_payments excludes. Only available when tables are
# derived on the fly.
RECEIVED_PAYMENTS = "received_payments"


def max_event_time(tables: Tables) -> Column:
    """Return the latest event time as a scalar subquery. Reports use it as the current time."""
    return tables["fact_events"].select(F.max("event_time")).scalar()


def content_hash_sql(payload: str = "payload") -> str:
    """Build SQL for a SHA-256 of an event's time, type and payload, to avoid shuffling payloads."""
    content = f"concat_ws(':', unix_micros(event_time), length(event_type), event_type, {payload})"
    return f"unhex(sha2({content}, 256))"


def payments_to_match(tables: Tables) -> DataFrame:
    """Return payments for plans that do their own join to invoices, avoiding a redundant join."""
    return tables[RECEIVED_PAYMENTS if RECEIVED_PAYMENTS in tables else "stg_payments"]


def get_dispatches(tables: Tables) -> DataFrame:
    """Return all order dispatches: the union of shipments and backorder fulfilments."""
    common_cols = (
        "order_id",
        "allocated_from_production_job_id AS job_id",
        "event_timestamp",
    )
    shipments = tables["stg_shipments"].selectExpr(*common_cols, "qty")
    return shipments.union(
        tables["stg_backorder_fulfillments"].selectExpr(*common_cols, "qty_shipped")
    )


def aggregate_dispatches_by_order(tables: Tables) -> DataFrame:
    """Return the ``dispatched_qty`` and ``first_dispatch`` time of each order with a dispatch."""
    return (
        get_dispatches(tables)
        .groupBy("order_id")
        .agg(
            F.sum("qty").alias("dispatched_qty"),
            F.min("event_timestamp").alias("first_dispatch"),
        )
    )


def get_deliveries(tables: Tables) -> DataFrame:
    """Return the first logged delivery stop for each delivered load. Pickups are excluded."""
    stops = tables["stg_delivery_events"].filter(col("event_type") == DELIVERY)
    first_values = [
        min_by(c, SOURCE_EVENT_ID).alias(c) for c in ("on_time_flag", "actual_datetime")
    ]
    return stops.groupBy("load_id").agg(*first_values)


def load_order_ids() -> Column:
    """Return a load's distinct order ids from ``order_id`` and ``order_ids``, sorted ascending."""
    order_ids_sql = "IF(order_id IS NULL, order_ids, array_append(order_ids, order_id))"
    return expr(f"sort_array(array_distinct({order_ids_sql}))")


def explode_load_orders(tables: Tables) -> DataFrame:
    """Explode loads into one row per ``load_id`` and ``order_id``."""
    return tables["stg_loads"].select(
        "load_id", explode(load_order_ids()).alias("order_id")
    )


def aggregate_part_demand(
    tables: Tables, period: Column, period_alias: str
) -> DataFrame:
    """Return the number of ``orders`` and their ``required_qty`` per part and period."""
    # Pre-aggregate orders by product and period before the bill of materials join fans them out.
    product_demand = (
        tables["stg_orders"]
        .filter("qty IS NOT NULL")
        .groupBy("product_id", period.alias(period_alias))
        .agg(count("*").alias("orders"), F.sum("qty").alias("qty"))
    )
    return (
        product_demand.join(tables["product_components"], "product_id")
        .groupBy("part_id", period_alias)
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(col("qty") * col("qty_per_unit")).alias("required_qty"),
        )
    )


def get_stock_readings(tables: Tables) -> DataFrame:
    """Return all reported part stock levels, from goods receipts and reorder triggers."""
    reorders = tables["stg_reorders"].selectExpr(
        "part_id", "event_timestamp AS reported_at", SOURCE_EVENT_ID, "qty_on_hand"
    )
    receipts = tables["stg_po_receipts"].select(
        "part_id", "received_timestamp", SOURCE_EVENT_ID, "new_qty_on_hand"
    )
    return reorders.union(receipts)


def latest_reading() -> Column:
    """Return an aggregate for the latest stock reading, breaking ties by the highest event id."""
    return F.max(struct("reported_at", SOURCE_EVENT_ID, "qty_on_hand"))


def get_closing_stock_readings(tables: Tables) -> DataFrame:
    """Return the last stock reading per part and day. Days without a reading are omitted."""
    return (
        get_stock_readings(tables)
        .groupBy("part_id", to_date("reported_at"))
        .agg(latest_reading().alias("reading"))
        .select("part_id", "reading.*")
    )
