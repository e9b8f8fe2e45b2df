"""Table definitions for the nine reporting marts."""

from quayside.catalog.model import (
    SOURCE_EVENT_ID,
    Field,
    PartitionSpec,
    Table,
    partition_by_month,
)
from quayside.functions.kinds import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    TIMESTAMP,
    UUID,
    decimal,
    text,
)

_CUSTOMER_FIELDS = (Field("customer_id", text(100)), Field("customer_name", text(255)))
_PRODUCT_FIELDS = (Field("product_id", text(100)), Field("product_name", text(255)))

MART_SALES_REVENUE = Table(
    name="mart_sales_revenue",
    key=("invoice_id",),
    layout=partition_by_month("invoice_date"),
    fields=(
        Field("invoice_id", UUID),
        Field("order_id", UUID, required=True),
        *_CUSTOMER_FIELDS,
        Field("customer_segment", text(100)),
        Field("customer_region", text(100)),
        *_PRODUCT_FIELDS,
        Field("product_type", text(100)),
        Field("order_date", TIMESTAMP),
        Field("invoice_date", TIMESTAMP),
        Field("due_date", TIMESTAMP),
        Field("paid_at", TIMESTAMP),
        Field("qty", INT),
        Field("unit_price", decimal(10)),
        Field("amount", decimal(12)),
        Field("amount_paid", decimal(12), default="0"),
        Field("currency", text(10)),
        Field("on_time_payment", BOOLEAN),
        Field(SOURCE_EVENT_ID, BIGINT),
    ),
)

MART_ORDERS_FULFILLMENT = Table(
    name="mart_orders_fulfillment",
    key=("order_id",),
    fields=(
        Field("order_id", UUID),
        *_CUSTOMER_FIELDS,
        Field("customer_region", text(100)),
        *_PRODUCT_FIELDS,
        Field("order_date", TIMESTAMP),
        Field("order_qty", INT),
        Field("unit_price", decimal(10)),
        Field("line_total", decimal(12)),
        Field("backorder_qty", INT),
        Field("backorder_timestamp", TIMESTAMP),
        Field("shipped_qty", INT, default="0"),
        Field("ship_date", TIMESTAMP),
        Field("fulfillment_amount", decimal(12), default="0"),
    ),
)

MART_LOGISTICS = Table(
    name="mart_logistics",
    key=("load_id",),
    fields=(
        Field("load_id", UUID),
        Field("order_id", UUID),
        Field("route_id", text(100)),
        Field("origin_facility_id", text(100)),
        Field("destination_facility_id", text(100)),
        Field("customer_id", text(100)),
        *_PRODUCT_FIELDS,
        Field("qty", INT),
        Field("distance_miles", INT),
        Field("load_status", text(50)),
        Field("scheduled_pickup", TIMESTAMP),
        Field("scheduled_delivery", TIMESTAMP),
        Field("actual_delivery", TIMESTAMP),
        Field("delivery_on_time", BOOLEAN),
        Field("created_at", TIMESTAMP),
    ),
)

MART_PROCUREMENT = Table(
    name="mart_procurement",
    key=("purchase_order_id",),
    fields=(
        Field("purchase_order_id", UUID),
        Field("part_id", text(50)),
        Field("part_name", text(255)),
        Field("supplier_id", text(100)),
        Field("supplier_name", text(255)),
        Field("supplier_country", text(100)),
        Field("order_date", TIMESTAMP),
        Field("qty", INT),
        Field("unit_cost", decimal(12)),
        Field("total_cost", decimal(14)),
        Field("lead_time_hours", INT),
        Field("eta", TIMESTAMP),
        Field("is_reorder", BOOLEAN),
        Field("qty_received", INT, default="0"),
        Field("qty_rejected", INT, default="0"),
        Field("actual_receipt_time", TIMESTAMP),
    ),
)

MART_PRODUCTION = Table(
    name="mart_production",
    key=("job_id",),
    fields=(
        Field("job_id", UUID),
        *_PRODUCT_FIELDS,
        Field("status", text(50)),
        Field("qty_per_job", INT),
        Field("qty_produced", INT),
        Field("start_timestamp", TIMESTAMP),
        Field("completion_timestamp", TIMESTAMP),
        Field("production_duration_hours", INT),
        Field("new_qty_on_hand", INT),
    ),
)

MART_DEMAND_FORECASTS = Table(
    name="mart_demand_forecasts",
    key=(SOURCE_EVENT_ID,),
    fields=(
        Field(SOURCE_EVENT_ID, BIGINT),
        *_PRODUCT_FIELDS,
        Field("snapshot_date", DATE),
        Field("forecast_date", DATE),
        Field("horizon_days", INT),
        Field("forecast_qty", decimal(12)),
        Field("event_timestamp", TIMESTAMP),
    ),
)

MART_SOP_SNAPSHOTS = Table(
    name="mart_sop_snapshots",
    key=(SOURCE_EVENT_ID,),
    fields=(
        Field(SOURCE_EVENT_ID, BIGINT),
        Field("plan_date", DATE, required=True),
        Field("scenario", text(100)),
        *_PRODUCT_FIELDS,
        Field("demand_forecast_qty", decimal(12)),
        Field("supply_plan_qty", decimal(12)),
        Field("inventory_plan_qty", decimal(12)),
        Field("event_timestamp", TIMESTAMP, required=True),
    ),
)

MART_ORDERS_BY_CUSTOMER_MONTH = Table(
    name="mart_orders_by_customer_month",
    key=("customer_id", "year", "month"),
    layout=PartitionSpec("year", sort_by=("month_start",)),
    fields=(
        *_CUSTOMER_FIELDS,
        Field("customer_region", text(100)),
        Field("year", INT),
        Field("month", INT),
        Field("month_start", DATE, required=True),
        Field("order_count", INT, required=True),
        Field("total_qty", INT, default="0"),
        Field("total_amount", decimal(14), default="0"),
    ),
)

MART_FORECAST_VS_ACTUAL = Table(
    name="mart_forecast_vs_actual",
    key=("product_id", "period_type", "period_start"),
    layout=PartitionSpec("period_type", sort_by=("period_start",)),
    fields=(
        *_PRODUCT_FIELDS,
        Field("period_type", text(10)),
        Field("period_start", DATE),
        Field("forecast_qty", decimal(14), default="0"),
        Field("actual_qty", decimal(14), default="0"),
        Field("variance_qty", decimal(14)),
        Field("variance_pct", decimal(8)),
        Field("actual_amount", decimal(14), default="0"),
    ),
)

MARTS = (
    MART_SALES_REVENUE,
    MART_ORDERS_FULFILLMENT,
    MART_LOGISTICS,
    MART_PROCUREMENT,
    MART_PRODUCTION,
    MART_DEMAND_FORECASTS,
    MART_SOP_SNAPSHOTS,
    MART_ORDERS_BY_CUSTOMER_MONTH,
    MART_FORECAST_VS_ACTUAL,
)

# The measure column summed to compute each mart's control total.
CONTROL_COLUMNS = {
    "mart_sales_revenue": "amount_paid",
    "mart_orders_fulfillment": "shipped_qty",
    "mart_logistics": "qty",
    "mart_procurement": "qty_received",
    "mart_production": "qty_produced",
    "mart_demand_forecasts": "forecast_qty",
    "mart_sop_snapshots": "supply_plan_qty",
    "mart_orders_by_customer_month": "total_amount",
    "mart_forecast_vs_actual": "variance_qty",
}
