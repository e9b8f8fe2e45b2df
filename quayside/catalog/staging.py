"""Staging table definitions for the seventeen business event types."""

from quayside.catalog.model import (
    SOURCE_EVENT_ID,
    Field,
    StagingTable,
    partition_by_month,
    required,
)
from quayside.functions.kinds import (
    ANY_TEXT,
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    TIMESTAMP,
    UUID,
    UUID_LIST,
    enum_type,
    decimal,
    text,
)

PICKUP, DELIVERY = "P", "D"
# ID prefix for purchased parts. Plans are staged for finished products only.
PART_ID_PREFIX = "P-"

_ORDER_ID_FIELD = Field("order_id", UUID, parent="stg_orders")
_JOB_ID_FIELD = Field("job_id", UUID, parent="stg_production_jobs")
_ALLOCATED_JOB_ID_FIELD = Field(
    "allocated_from_production_job_id", UUID, parent="stg_production_jobs"
)
_CUSTOMER_ID_FIELD = Field("customer_id", text(100), parent="dim_customers")
_PRODUCT_ID_FIELD = Field("product_id", text(100), parent="dim_products")
_PART_ID_FIELD = Field("part_id", text(50), parent="dim_parts")
SOURCE_EVENT_ID_FIELD = Field(SOURCE_EVENT_ID, BIGINT)
_EVENT_TIME_FIELD = Field("event_timestamp", TIMESTAMP)

STG_ORDERS = StagingTable(
    name="stg_orders",
    event_type="SalesOrderCreated",
    key=("order_id",),
    time_column="order_date",
    # The log is roughly time-ordered, so each task covers few months even without a shuffle.
    layout=partition_by_month("order_date", gather=False),
    fields=(
        Field("order_id", UUID),
        _CUSTOMER_ID_FIELD,
        _PRODUCT_ID_FIELD,
        Field("order_date", TIMESTAMP),
        Field("qty", INT),
        Field("unit_price", decimal(10)),
        Field("line_total", decimal(12)),
        Field("promo_id", UUID),
        SOURCE_EVENT_ID_FIELD,
    ),
)

STG_BACKORDERS = StagingTable(
    name="stg_backorders",
    event_type="BackorderCreated",
    key=("order_id",),
    time_column="backorder_timestamp",
    fields=(
        _ORDER_ID_FIELD,
        _CUSTOMER_ID_FIELD,
        _PRODUCT_ID_FIELD,
        Field("backorder_timestamp", TIMESTAMP),
        Field("qty_backordered", INT),
        Field("original_order_qty", INT),
        Field("reason", text(100)),
        SOURCE_EVENT_ID_FIELD,
    ),
)

STG_LOADS = StagingTable(
    name="stg_loads",
    event_type="LoadCreated",
    key=("load_id",),
    time_column=None,
    fields=(
        Field("load_id", UUID),
        _ORDER_ID_FIELD,
        Field("order_ids", UUID_LIST, default="array()"),
        _CUSTOMER_ID_FIELD,
        Field("route_id", text(100), parent="dim_routes"),
        _PRODUCT_ID_FIELD,
        Field("qty", INT),
        Field("weight_lbs", decimal(10)),
        Field("pieces", INT),
        Field("load_status", text(50)),
        Field("scheduled_pickup", TIMESTAMP),
        Field("scheduled_delivery", TIMESTAMP),
        Field("actual_delivery", TIMESTAMP),
        Field("created_at", TIMESTAMP),
        Field("distance_miles", INT),
        SOURCE_EVENT_ID_FIELD,
    ),
)

STG_DELIVERY_EVENTS = StagingTable(
    name="stg_delivery_events",
    event_type="DeliveryEvent",
    key=("event_id",),
    fields=(
        Field("event_id", UUID),
        Field("load_id", UUID, parent="stg_loads"),
        Field(
            "event_type",
            enum_type("stop", Pickup=PICKUP, Delivery=DELIVERY),
            required=True,
        ),
        Field("facility_id", text(100), parent="dim_facilities"),
        _EVENT_TIME_FIELD,
        Field("scheduled_datetime", TIMESTAMP),
        Field("actual_datetime", TIMESTAMP),
        Field("detention_minutes", INT),
        Field("on_time_flag", BOOLEAN),
        SOURCE_EVENT_ID_FIELD,
    ),
)

STG_INVOICES = StagingTable(
    name="stg_invoices",
    event_type="InvoiceCreated",
    key=("invoice_id",),
    time_column="invoice_timestamp",
    discards=("timestamp",),
    fields=(
        Field("invoice_id", UUID),
        _ORDER_ID_FIELD,
        _CUSTOMER_ID_FIELD,
        _PRODUCT_ID_FIELD,
        Field("qty", INT),
        Field("amount", decimal(12)),
        Field("currency", text(10)),
        Field("due_date", TIMESTAMP),
        Field("invoice_timestamp", TIMESTAMP),
        SOURCE_EVENT_ID_FIELD,
    ),
)

STG_DEMAND_FORECASTS = StagingTable(
    name="stg_demand_forecasts",
    event_type="DemandForecastCreated",
    fields=(
        Field("snapshot_date", DATE, required=True),
        _PRODUCT_ID_FIELD,
        Field("forecast_qty", decimal(12)),
        Field("horizon_days", INT),
        Field("forecast_date", DATE, required=True),
        SOURCE_EVENT_ID_FIELD,
        _EVENT_TIME_FIELD,
    ),
)

STG_PRODUCTION_JOBS = StagingTable(
    name="stg_production_jobs",
    event_type="ProductionJobCreated",
    key=("job_id",),
    fields=(
        Field("job_id", UUID),
        _PRODUCT_ID_FIELD,
        Field("status", text(50)),
        Field("production_duration_hours", INT),
        Field("qty_per_job", INT),
        SOURCE_EVENT_ID_FIELD,
        _EVENT_TIME_FIELD,
    ),
)

STG_PURCHASE_ORDERS = StagingTable(
    name="stg_purchase_orders",
    event_type="PurchaseOrderCreated",
    key=("purchase_order_id",),
    # Diagnostic metrics added by the ordering system.
    discards=(
        "cost_variance_pct",
        "supplier_reliability",
        "effective_reliability",
        "seasonal_lead_time_mult",
        "seasonal_reliability_mult",
    ),
    fields=(
        Field("purchase_order_id", UUID),
        _PART_ID_FIELD,
        Field("qty", INT),
        Field("supplier_id", text(100), parent="dim_suppliers"),
        Field("supplier_country", text(100)),
        Field("lead_time_hours", INT),
        Field("eta", TIMESTAMP),
        Field("is_reorder", BOOLEAN),
        Field("unit_cost", decimal(12)),
        Field("total_cost", decimal(14)),
        Field("base_cost", decimal(12)),
        SOURCE_EVENT_ID_FIELD,
        _EVENT_TIME_FIELD,
    ),
)

STG_PO_RECEIPTS = StagingTable(
    name="stg_po_receipts",
    event_type="PurchaseOrderReceived",
    time_column="received_timestamp",
    fields=(
        Field("purchase_order_id", UUID, required=True, parent="stg_purchase_orders"),
        required(_PART_ID_FIELD),
        Field("qty_ordered", INT, required=True),
        Field("qty_received", INT, required=True),
        Field("qty_rejected", INT, default="0"),
        Field("supplier_id", text(100), required=True),
        Field("was_partial_shipment", BOOLEAN, default="false"),
        Field("new_qty_on_hand", INT, required=True),
        Field("projected_eta", TIMESTAMP),
        Field("actual_receipt_time", TIMESTAMP),
        Field("received_timestamp", TIMESTAMP),
        SOURCE_EVENT_ID_FIELD,
    ),
)

STG_BACKORDER_FULFILLMENTS = StagingTable(
    name="stg_backorder_fulfillments",
    event_type="BackorderFulfilled",
    fields=(
        _ORDER_ID_FIELD,
        _CUSTOMER_ID_FIELD,
        _PRODUCT_ID_FIELD,
        Field("qty_shipped", INT),
        Field("qty_still_pending", INT),
        Field("original_order_qty", INT),
        Field("remaining_stock", INT),
        Field("allocation_source", text(100)),
        Field("unit_price", decimal(12)),
        Field("amount", decimal(12)),
        _ALLOCATED_JOB_ID_FIELD,
        SOURCE_EVENT_ID_FIELD,
        _EVENT_TIME_FIELD,
    ),
)

STG_SHIPMENTS = StagingTable(
    name="stg_shipments",
    event_type="ShipmentCreated",
    fields=(
        _ORDER_ID_FIELD,
        _CUSTOMER_ID_FIELD,
        _PRODUCT_ID_FIELD,
        Field("qty", INT),
        Field("qty_ordered", INT),
        Field("fulfillment_type", text(100)),
        Field("remaining_stock", INT),
        Field("allocation_source", text(100)),
        Field("unit_price", decimal(12)),
        Field("amount", decimal(12)),
        _ALLOCATED_JOB_ID_FIELD,
        SOURCE_EVENT_ID_FIELD,
        _EVENT_TIME_FIELD,
    ),
)

STG_MATERIAL_REQUIREMENTS = StagingTable(
    name="stg_material_requirements",
    event_type="MaterialRequirementsCreated",
    fields=(
        _ORDER_ID_FIELD,
        _PRODUCT_ID_FIELD,
        Field("source", text(100)),
        Field("required_by_date", DATE),
        Field("requirements", ANY_TEXT),
        SOURCE_EVENT_ID_FIELD,
        _EVENT_TIME_FIELD,
    ),
)

STG_PRODUCTION_STARTS = StagingTable(
    name="stg_production_starts",
    event_type="ProductionStarted",
    fields=(
        _JOB_ID_FIELD,
        _PRODUCT_ID_FIELD,
        Field("status", text(50)),
        Field("expected_completion", TIMESTAMP),
        _EVENT_TIME_FIELD,
        SOURCE_EVENT_ID_FIELD,
    ),
)

STG_PRODUCTION_COMPLETIONS = StagingTable(
    name="stg_production_completions",
    event_type="ProductionCompleted",
    fields=(
        _JOB_ID_FIELD,
        _PRODUCT_ID_FIELD,
        Field("status", text(50)),
        Field("qty_produced", INT),
        Field("new_qty_on_hand", INT),
        _EVENT_TIME_FIELD,
        SOURCE_EVENT_ID_FIELD,
    ),
)

STG_SOP_SNAPSHOTS = StagingTable(
    name="stg_sop_snapshots",
    event_type="SOPSnapshotCreated",
    excludes=("product_id", PART_ID_PREFIX),
    fields=(
        Field("plan_date", DATE, required=True),
        Field("scenario", text(100)),
        _PRODUCT_ID_FIELD,
        Field("demand_forecast_qty", decimal(12)),
        Field("supply_plan_qty", decimal(12)),
        Field("inventory_plan_qty", decimal(12)),
        _EVENT_TIME_FIELD,
        SOURCE_EVENT_ID_FIELD,
    ),
)

STG_PAYMENTS = StagingTable(
    name="stg_payments",
    event_type="PaymentReceived",
    fields=(
        Field("invoice_id", UUID, required=True, parent="stg_invoices"),
        _ORDER_ID_FIELD,
        Field("amount", decimal(12)),
        Field("paid_at", TIMESTAMP),
        Field("on_time", BOOLEAN),
        SOURCE_EVENT_ID_FIELD,
        _EVENT_TIME_FIELD,
    ),
)

STG_REORDERS = StagingTable(
    name="stg_reorders",
    event_type="ReorderTriggered",
    fields=(
        required(_PART_ID_FIELD),
        Field("qty_on_hand", INT, required=True),
        Field("reorder_point", INT, required=True),
        Field("net_position", INT, required=True),
        Field("order_qty", INT, required=True),
        SOURCE_EVENT_ID_FIELD,
        _EVENT_TIME_FIELD,
    ),
)

STAGING = (
    STG_ORDERS,
    STG_BACKORDERS,
    STG_LOADS,
    STG_DELIVERY_EVENTS,
    STG_INVOICES,
    STG_DEMAND_FORECASTS,
    STG_PRODUCTION_JOBS,
    STG_PURCHASE_ORDERS,
    STG_PO_RECEIPTS,
    STG_BACKORDER_FULFILLMENTS,
    STG_SHIPMENTS,
    STG_MATERIAL_REQUIREMENTS,
    STG_PRODUCTION_STARTS,
    STG_PRODUCTION_COMPLETIONS,
    STG_SOP_SNAPSHOTS,
    STG_PAYMENTS,
    STG_REORDERS,
)
